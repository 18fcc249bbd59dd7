"""Quality filters that reject texts whose character or word distribution is far from every known language.

A text's character class and common word histograms are compared with each language's reference
by Jensen-Shannon distance. The text is evaluated against the nearest language, so it is not
penalized for a missing or wrong label. Only built-in Spark functions are used, and evaluation
requires no shuffle.
"""

import math
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_min,
    array_remove,
    coalesce,
    col,
    concat_ws,
    desc,
    explode_outer,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log2,
    map_from_entries,
    regexp_replace,
    replace,
    row_number,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from erario.llm.columns import (
    WORD_PATTERN,
    array_sum,
    let,
    text_or_empty,
    extract_words,
)
from erario.sources.scratch import materialize

SYMBOLS = "[#*$%&|<>]"
# Uppercase letters, caseless letters and marks, digits, and prose punctuation. The histogram
# has three more bins: whitespace, lowercase letters and everything else.
_CHAR_CLASS_PATTERNS = (
    r"[\p{Lu}\p{Lt}]",
    r"[\p{Lo}\p{Lm}\p{M}]",
    r"\p{N}",
    r"""[.,;:?'"()\p{Pd}\p{Pi}\p{Pf}。、，]""",
)
_CLASS_BINS = len(_CHAR_CLASS_PATTERNS) + 3
_NON_LETTER_PATTERN = r"[^\p{L}\p{M}]"
_COMMON_WORD_LETTERS = 6
_WINDOW_WORDS = 5
# Enough bits for any array index.
_START_BITS = 31


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. Distances range from 0 for identical histograms to 1 for disjoint ones.

    The character check requires at least ``min_words_for_chars`` words, and the common word check at
    least ``min_words_for_words``. Both distance thresholds are relaxed by ``noise_allowance`` times the
    divergence expected from sampling noise at the text's word count.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_char_distance: float = 0.15
    max_word_distance: float = 0.2
    min_words_for_chars: int = 15
    min_words_for_words: int = 50
    noise_allowance: float = 2.5


@dataclass(frozen=True)
class LanguageReference:
    """Typical relative frequencies of a language's character classes, and of its top words among all words."""

    lang: str | None
    char_shares: list[float]
    common_words: list[str]
    word_shares: list[float]


def _count_matching_chars(text: Column, char_class: str) -> Column:
    return length(text) - length(regexp_replace(text, f"{char_class}+", ""))


def _char_stats(text: Column) -> Column:
    """Return a struct of ``word_chars``, ``n_symbols`` and the character class histogram ``classes``."""

    def build_stats(non_lower: Column, word_chars: Column) -> Column:
        class_counts = [
            _count_matching_chars(non_lower, char_class)
            for char_class in _CHAR_CLASS_PATTERNS
        ]
        n_other = _count_matching_chars(
            non_lower, f"[^{''.join(_CHAR_CLASS_PATTERNS)}]"
        )
        return struct(
            word_chars.alias("word_chars"),
            _count_matching_chars(non_lower, SYMBOLS).alias("n_symbols"),
            array(
                length(text) - word_chars,
                word_chars - length(non_lower),
                *class_counts,
                n_other,
            ).alias("classes"),
        )

    def classify_chars(remaining: Column) -> Column:
        non_lower = regexp_replace(remaining, r"[\p{Ll}\x09-\x0D]+", "")
        word_chars = length(replace(text, lit(" "))) - _count_matching_chars(
            remaining, r"[\x09-\x0D]"
        )
        return let(
            non_lower,
            lambda chars: let(
                word_chars, lambda n_word_chars: build_stats(chars, n_word_chars)
            ),
        )

    # Most text is a-z and spaces, so strip those before matching the expensive Unicode classes.
    return let(
        regexp_replace(text, f"[{string.ascii_lowercase} ]+", ""), classify_chars
    )


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        lines, lambda non_blank: size(non_blank) - size(array_distinct(non_blank))
    )


def _values_with_duplicate_keys(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the values whose key occurs more than once. Sorting the values must make equal keys adjacent."""

    def filter_duplicates(sorted_values: Column) -> Column:
        def has_duplicate_key(value: Column, i: Column) -> Column:
            return key(value).isin(
                key(get(sorted_values, i - 1)), key(get(sorted_values, i + 1))
            )

        return F.filter(sorted_values, has_duplicate_key)

    return let(sort_array(values), filter_duplicates)


def _candidate_window_starts(words: Column) -> Column:
    """Return the start indices of five-word windows with duplicate hashes. Requires at least one window.

    Only these windows can be duplicates. The hash covers a window's first two and last two words, so
    only one hash per bigram is computed.
    """
    n_windows = size(words) - (_WINDOW_WORDS - 1)

    def hash_windows(hashes: Column) -> Column:
        prefixes, suffixes = (
            F.slice(hashes, start, n_windows) for start in (1, _WINDOW_WORDS - 1)
        )
        return zip_with(
            prefixes,
            suffixes,
            lambda prefix, suffix: shiftleft(prefix, 1).bitwiseXOR(suffix),
        )

    def find_collisions(hashes: Column) -> Column:
        # Integers sort much faster than structs, so pack the start index into the low bits below the hash.
        packed = transform(
            hashes,
            lambda window_hash, start: shiftleft(window_hash, _START_BITS).bitwiseOR(
                start
            ),
        )
        collisions = _values_with_duplicate_keys(
            packed, lambda value: shiftright(value, _START_BITS)
        )
        starts = transform(
            collisions, lambda value: value.bitwiseAND(2**_START_BITS - 1).cast("int")
        )
        return when(size(array_distinct(hashes)) < n_windows, starts).otherwise(array())

    bigram_hashes = zip_with(
        words, F.slice(words, 2, size(words)), lambda left, right: xxhash64(left, right)
    )
    return let(let(bigram_hashes, hash_windows), find_collisions)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate five-word windows. Candidates are verified by exact comparison."""

    def build_window(start: Column) -> Column:
        ngram = concat_ws(
            " ", *[get(words, start + offset) for offset in range(_WINDOW_WORDS)]
        )
        return struct(ngram.alias("words"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(lit(_WINDOW_WORDS), start - get(starts, i - 1)),
        )
        return array_sum(increments)

    repeated = _values_with_duplicate_keys(
        transform(_candidate_window_starts(words), build_window), lambda w: w.words
    )
    return when(
        size(words) > _WINDOW_WORDS,
        let(sort_array(repeated.start), count_covered_words),
    ).otherwise(0)


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the square root of the base-2 Jensen-Shannon divergence between two probability arrays."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    divergence = (
        array_sum(
            zip_with(left, right, lambda p, q: kl_term(p, q) + kl_term(q, p)), "double"
        )
        / 2
    )
    return sqrt(greatest(divergence, lit(0.0)))


def _nearest_language(
    words: Column, char_shares: Column, references: Sequence[LanguageReference]
) -> Column:
    """Return ``(word_distance, char_distance, lang)`` for the nearest reference by word distance; null if no words."""
    if not references:
        return lit(None).cast(
            "struct<word_distance: double, char_distance: double, lang: string>"
        )
    reference_array = array(
        *[
            struct(
                lit(reference.lang).cast("string").alias("lang"),
                lit(reference.char_shares).alias("char_shares"),
                lit(reference.common_words).cast("array<string>").alias("words"),
                lit(
                    [*reference.word_shares, max(0.0, 1.0 - sum(reference.word_shares))]
                ).alias("word_shares"),
            )
            for reference in references
        ]
    )
    vocabulary = sorted(
        {word for reference in references for word in reference.common_words}
    )

    def count_words(hits: Column) -> Column:
        return map_from_entries(
            transform(
                array_distinct(hits),
                lambda w: struct(w, size(hits) - size(array_remove(hits, w))),
            )
        )

    def to_word_shares(counts: Column) -> Column:
        n_other = size(words) - array_sum(counts, "int")
        return transform(
            array_append(counts, n_other), lambda count: count / size(words)
        )

    def compute_distances(counts_by_word: Column, reference: Column) -> Column:
        counts = transform(
            reference.words, lambda word: coalesce(counts_by_word[word], lit(0))
        )
        return struct(
            jensen_shannon_distance(
                let(counts, to_word_shares), reference.word_shares
            ).alias("word_distance"),
            jensen_shannon_distance(char_shares, reference.char_shares).alias(
                "char_distance"
            ),
            reference.lang.alias("lang"),
        )

    word_counts = let(F.filter(words, lambda word: word.isin(vocabulary)), count_words)
    distances = let(
        word_counts,
        lambda counts: transform(
            reference_array, lambda ref: compute_distances(counts, ref)
        ),
    )
    return when(size(words) > 0, array_min(distances))


def _normalize_counts(counts: Column) -> Column:
    return let(
        array_sum(counts),
        lambda total: transform(counts, lambda count: try_divide(count, total)),
    )


def _quality_metrics(text: Column, references: Sequence[LanguageReference]) -> Column:
    def build_metrics(words: Column, char_stats: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": char_stats.word_chars,
            "n_symbols": char_stats.n_symbols,
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()],
            _nearest_language(
                words, _normalize_counts(char_stats.classes), references
            ).alias("nearest"),
        )

    return let(
        extract_words(text),
        lambda words: let(_char_stats(text), lambda stats: build_metrics(words, stats)),
    )


def assess_text(
    text: Column,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> Column:
    """Return a struct of metrics and filter results for a non-null text. See ``assess_quality`` for the fields."""
    word_bins = 1 + max(
        (len(reference.common_words) for reference in references), default=0
    )

    def is_outlier(
        distance: Column, threshold: float, bins: int, n_words: Column, min_words: int
    ) -> Column:
        # A sample of size n from the reference itself diverges by about (bins - 1) / (8 n ln 2) bits.
        sampling_noise = try_divide(lit((bins - 1) / (8 * math.log(2))), n_words)
        return (n_words >= min_words) & (
            distance**2 > threshold**2 + rules.noise_allowance * sampling_noise
        )

    def apply_rules(metrics: Column) -> Column:
        n, nearest = metrics.n_words, metrics.nearest
        too_short = n < rules.min_words
        repetitive = 100 * metrics.n_repeat_words > rules.max_repeat_percent * n
        char_outlier = is_outlier(
            nearest.char_distance,
            rules.max_char_distance,
            _CLASS_BINS,
            n,
            rules.min_words_for_chars,
        )
        word_outlier = is_outlier(
            nearest.word_distance,
            rules.max_word_distance,
            word_bins,
            n,
            rules.min_words_for_words,
        )
        reason = (
            when(too_short, "too_short")
            .when(repetitive, "repetitive")
            .when(char_outlier, "odd_characters")
            .when(word_outlier, "odd_words")
        )
        result_fields = {
            "base_failed": too_short | repetitive,
            "kept": reason.isNull(),
            "reason": reason,
            "nearest_lang": nearest.lang,
            "char_distance": nearest.char_distance,
            "word_distance": nearest.word_distance,
        }
        result = metrics.dropFields("nearest")
        for name, value in result_fields.items():
            result = result.withField(name, value)
        return result

    return let(_quality_metrics(text, references), apply_rules)


def _median_char_shares(texts: DataFrame) -> DataFrame:
    """Compute the median share of each character class per language."""
    doc_shares = texts.select(
        "lang", let(_char_stats(col("text")).classes, _normalize_counts).alias("shares")
    )
    # Round to bound the memory used by the exact median.
    medians = [F.median(F.round(col("shares")[i], 3)) for i in range(_CLASS_BINS)]
    return doc_shares.groupBy("lang").agg(array(*medians)).orderBy("lang")


def _most_common_words(texts: DataFrame, top_k: int) -> DataFrame:
    """Return ``(lang, word, share)`` for each language's top words. Tasks shuffle only their top k, limiting skew."""
    word = col("word")
    # Longer words are grouped under null and only count towards the total.
    counts = materialize(
        texts.select("lang", explode_outer(extract_words(col("text"))).alias("word"))
        .groupBy("lang", when(length(word) <= _COMMON_WORD_LETTERS, word).alias("word"))
        .count()
    )
    totals = counts.groupBy(col("lang").alias("counted_lang")).agg(
        F.sum("count").alias("n_words")
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), word))
    top_words = (
        counts.filter(~word.rlike(_NON_LETTER_PATTERN))
        .withColumn("place", rank)
        .filter(col("place") <= top_k)
    )
    with_totals = top_words.join(totals, col("lang").eqNullSafe(col("counted_lang")))
    return with_totals.select("lang", word, col("count") / col("n_words"))


def fit_references(
    docs: DataFrame, common_words: int = 16, max_languages: int = 1000
) -> list[LanguageReference]:
    """Fit one reference per ``lang`` from all documents with at least one word.

    Character shares are medians over documents, making them robust to outliers. Common words are
    the most frequent words of up to six letters, with ties broken by code point. Unlabelled
    documents produce a reference only if no document has a label. Raises ``ValueError`` for more
    than ``max_languages`` labels, since every reference is inlined in the query plan.
    """
    texts = docs.select("lang", "text").filter(col("text").rlike(WORD_PATTERN))
    languages = _median_char_shares(texts).take(max_languages + 1)
    if len(languages) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values.")
    shares: dict[str | None, dict[str, float]] = {
        language.lang: {} for language in languages
    }
    for lang, word, share in sorted(
        _most_common_words(texts, common_words).collect(), key=lambda row: row.word
    ):
        shares[lang][word] = share
    references = [
        LanguageReference(
            lang,
            [median / (sum(medians) or 1) for median in medians],
            list(shares[lang]),
            list(shares[lang].values()),
        )
        for lang, medians in languages
    ]
    return [
        reference for reference in references if reference.lang is not None
    ] or references


def assess_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return metrics and filter results for each ``(doc_id, text)`` row, including duplicates and null ids.

    * ``n_words``, ``word_chars`` and ``n_symbols`` count words, their code points and ``SYMBOLS``.
    * ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts
      the words in five-word windows that occur more than once.
    * ``base_failed`` is true if the text is too short (including null or empty) or too repetitive.
    * ``kept`` is true if all rules pass; otherwise ``reason`` names the first rule that failed.
    * ``nearest_lang``, ``char_distance`` and ``word_distance`` are null without words or references.

    Texts are not truncated. Other columns are ignored, and empty input gives an empty result.
    """
    return docs.select(
        "doc_id", inline(array(assess_text(text_or_empty(), references, rules)))
    )


def filter_by_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving all columns."""
    return docs.filter(assess_text(text_or_empty(), references, rules).kept)
