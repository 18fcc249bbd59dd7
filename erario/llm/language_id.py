"""Language identification using rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the top character n-grams of a text or a language by descending frequency. Each text
is assigned the language whose profile has the smallest out-of-place distance from its own.

The n-grams have one to three characters and come from lowercased runs of letters, padded with a
space on both sides. Each is packed into a single integer, using 21 bits per character.
"""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    row_number,
    sort_array,
    struct,
)

from erario.llm.batches import Batches, map_batches, run_starts, iter_text_slices
from erario.llm.columns import select_id_and_text

UNDETERMINED = "und"

_SPACE = ord(" ")
_CHARACTER_BITS = 21
# Chunk size in characters; longer texts are counted chunk by chunk to limit the n-grams held in memory.
_STEP = 1 << 19


@dataclass(frozen=True)
class LanguageProfiles:
    """N-grams per language, most frequent first. An n-gram missing from a profile has a rank penalty of ``size``."""

    size: int
    grams: dict[str, list[int]]


def _normalize_code_points(text: str) -> np.ndarray:
    """Return the text's lowercased code points, replacing anything other than a letter or mark with a space."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.int32)
    lookup = np.bincount(code_points)
    for code_point in np.flatnonzero(lookup).tolist():
        character = chr(code_point)
        lookup[code_point] = (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in "LM"
            else _SPACE
        )
    return lookup[code_points]


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of the full text in ascending order, and their counts."""
    padded = f" {text}  "
    ngrams = counts = np.empty(0, np.int64)
    for start in range(0, len(padded) - 2, _STEP):
        code_points = _normalize_code_points(padded[start : start + _STEP + 2])
        first = code_points[:-2]
        second = code_points[1:-1]
        third = code_points[2:]
        bigrams = first << _CHARACTER_BITS | second
        first_in_word = first != _SPACE
        second_in_word = second != _SPACE
        trigrams = bigrams << _CHARACTER_BITS | third
        chunk_ngrams = np.concatenate(
            [
                first[first_in_word],
                bigrams[first_in_word | second_in_word],
                trigrams[second_in_word],
            ]
        )
        chunk_ngrams.sort()
        starts = run_starts(chunk_ngrams)
        ngrams = np.append(ngrams, chunk_ngrams[starts])
        counts = np.append(counts, np.diff(starts, append=len(chunk_ngrams)))
        if start:
            ngrams, inverse_indices = np.unique(ngrams, return_inverse=True)
            counts = np.bincount(inverse_indices, counts).astype(np.int64)
    return ngrams, counts


def _count_by_language(batches: Batches) -> Batches:
    for batch in iter_text_slices(batches):
        for lang in batch["lang"].unique():
            ngrams, counts = _count_ngrams(
                " ".join(
                    batch["text"].filter(pc.equal(batch["lang"], lang)).to_pylist()
                )
            )
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "count": counts}
            )


def fit_profiles(
    docs: DataFrame, size: int = 1000, max_languages: int = 1000
) -> LanguageProfiles:
    """Fit a profile of the top ``size`` n-grams for each ``lang``, using the full ``text`` of every labelled row.

    Duplicate rows are all counted, and frequency ties are broken by n-gram length and code point. Raises
    ``ValueError`` for more than ``max_languages`` labels, since the profiles are sent to every task.
    """
    labelled_df = docs.select("lang", "text").dropna()
    counts = map_batches(
        labelled_df, _count_by_language, "lang string, gram long, count long"
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "gram"))
    profiles = (
        counts.groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("place", rank)
        .filter(col("place") <= size)
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("place", "gram"))).gram)
        .take(max_languages + 1)
    )
    if len(profiles) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values.")
    return LanguageProfiles(size, dict(sorted(profiles)))


class _Matcher:
    """Matches text to language profiles using a rank matrix with a row per n-gram and a column per language."""

    def __init__(self, profiles: LanguageProfiles, max_text_ngrams: int) -> None:
        self._languages = list(profiles.grams)
        self._penalty = profiles.size
        self._text_grams = min(max_text_ngrams, profiles.size)
        # The last row is a sentinel for out-of-vocabulary n-grams.
        self._grams = np.unique(
            np.concatenate([*profiles.grams.values(), [np.iinfo(np.int64).max]])
        )
        self._places = np.full(
            (len(self._grams), len(self._languages)), 2 * profiles.size, np.int32
        )
        for column, ngrams in enumerate(profiles.grams.values()):
            self._places[np.searchsorted(self._grams, ngrams), column] = np.arange(
                len(ngrams)
            )

    def match(self, text: str) -> tuple[str, float]:
        """Return the closest language and its score."""
        if not self._languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        ngrams, counts = _count_ngrams(text)
        profile = ngrams[np.argsort(-counts, kind="stable")[: self._text_grams]]
        rows = np.searchsorted(self._grams, profile)
        ranks = self._places[np.where(self._grams[rows] == profile, rows, -1)]
        distances = np.minimum(
            np.abs(ranks - np.arange(len(profile))[:, None]), self._penalty
        ).sum(axis=0)
        return self._languages[distances.argmin()], 1 - distances.min() / (
            self._penalty * len(profile)
        )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, max_text_ngrams: int = 300
) -> DataFrame:
    """Return ``(doc_id, lang_pred, score)`` per row, using the top ``max_text_ngrams`` n-grams of its full text.

    The score is 1 minus the out-of-place distance normalized by its maximum. Ties go to the first
    language in code point order. The result is ``und`` with score 0 if the text is null or has no letters,
    or if no languages were fitted. Duplicate rows and null ids are processed like any other row, extra
    columns are ignored, and empty input returns an empty result.
    """

    def predict(batches: Batches) -> Batches:
        matcher = _Matcher(profiles, max_text_ngrams)
        for batch in iter_text_slices(batches):
            languages, scores = zip(*map(matcher.match, batch["text"].to_pylist()))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lang_pred": languages, "score": scores}
            )

    return map_batches(
        select_id_and_text(docs), predict, "doc_id long, lang_pred string, score double"
    )
