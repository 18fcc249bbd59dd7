"""Best-fit packing of tokenized documents into training sequences, based on length patterns.

Only the histogram of piece lengths is collected to the driver, which plans the layouts from it. The
executors then index the pieces of each length and look up the placement for each index.
Token ids are stored as little-endian unsigned 32-bit integers in a binary column.
"""

import os
from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from erario.llm.batches import (
    Batches,
    map_rows,
    cache_per_worker,
    split_words,
    iter_text_slices,
)
from erario.llm.columns import select_id_and_text
from erario.llm.length_patterns import Layout, plan_layouts
from erario.sources.scratch import materialize

SEQUENCE_TOKENS = 2048

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_WORD_CACHE_SIZE = 1_000_000
_WORDS_PER_CALL = 250
_WORD_SEPARATOR = "~"
# Pieces of the same length are numbered in salted groups of about this size.
_PIECES_PER_GROUP = 2000


class _Encoder:
    """Encodes texts as token ids, caching per word if the tokenizer drops whitespace and splits on punctuation."""

    def __init__(self, definition: str) -> None:
        # Spark already runs a worker on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, bytes] = {}
        self._by_words = np.array_equal(
            self._ids("one, two.\nthree"), self._ids(" one , two . three ")
        )

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            _TOKEN_ID_DTYPE,
        )

    def _learn(self, words: list[str]) -> None:
        """Encode and cache words in one delimited batch, or individually if any of them contains the separator."""
        ids = self._ids("".join(f"{word} {_WORD_SEPARATOR} " for word in words))
        sep_ids = self._ids(_WORD_SEPARATOR)
        ends = (np.flatnonzero(ids == sep_ids[0]) * _TOKEN_ID_DTYPE.itemsize).tolist()
        if len(ends) != len(words):
            self._known.update((word, self._ids(word).tobytes()) for word in words)
            return
        id_bytes = ids.tobytes()
        starts = [0, *(end + sep_ids.nbytes for end in ends)]
        self._known.update(
            zip(words, [id_bytes[start:end] for start, end in zip(starts, ends)])
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the serialized token ids of each text."""
        if not self._by_words:
            return [self._ids(text).tobytes() for text in texts.to_pylist()]
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        words = split_words(
            pc.replace_substring_regex(texts, "([a-z])([.,])", r"\1 \2")
        )
        distinct_words = words.distinct.to_numpy(zero_copy_only=False).tolist()
        uncached_words = [word for word in distinct_words if word not in self._known]
        for start in range(0, len(uncached_words), _WORDS_PER_CALL):
            self._learn(uncached_words[start : start + _WORDS_PER_CALL])
        ids = pa.array(
            [self._known[word] for word in distinct_words], pa.binary()
        ).take(words.codes)
        return pc.binary_join(
            pa.LargeListArray.from_arrays(words.offsets, ids), b""
        ).to_pylist()


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: Path,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each row, append ``eos_id`` and split the ids into pieces only if they exceed ``capacity``.

    Returns ``(doc_id, piece, start, length, ids)``. A null or empty text yields one piece containing only
    the EOS token. Duplicate rows and null ids each get their own pieces. Other columns are ignored.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, _Encoder, Path(tokenizer_path).read_text(encoding="utf-8")
    )
    eos_bytes = np.array([eos_id], _TOKEN_ID_DTYPE).tobytes()

    def iter_pieces(batches: Batches) -> Iterator[tuple]:
        for batch in iter_text_slices(batches):
            for doc_id, text_ids in zip(
                batch["doc_id"].to_pylist(), get_encoder().encode(batch["text"])
            ):
                ids = np.frombuffer(text_ids + eos_bytes, _TOKEN_ID_DTYPE)
                for piece_index, start in enumerate(range(0, len(ids), capacity)):
                    chunk = ids[start : start + capacity]
                    yield doc_id, piece_index, start, len(chunk), chunk.tobytes()

    return map_rows(select_id_and_text(docs), iter_pieces, _PIECE_SCHEMA)


def _places(spark: SparkSession, layouts: list[Layout]) -> DataFrame:
    """Build a lookup table of piece number ranges per layout and length. Its size depends only on the capacity."""
    rows = []
    next_number = Counter()
    next_sequence_id = 0
    for layout in layouts:
        offset = 0
        for length, count in sorted(layout.lengths.items(), reverse=True):
            rows.append(
                (
                    length,
                    next_number[length],
                    count * layout.repeats,
                    count,
                    next_sequence_id,
                    offset,
                )
            )
            next_number[length] += count * layout.repeats
            offset += count * length
        next_sequence_id += layout.repeats
    names = [
        "length",
        "first_number",
        "pieces",
        "per_sequence",
        "first_sequence",
        "first_offset",
    ]
    return spark.createDataFrame(
        pa.table(list(np.array(rows, np.int64).reshape(-1, len(names)).T), names=names)
    )


def _number_pieces_by_length(
    pieces: DataFrame, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Number the pieces of each length from 0, salting the window because lengths may be heavily skewed."""
    n_salts = lit(
        np.array(
            [
                1 + histogram.get(length, 0) // _PIECES_PER_GROUP
                for length in range(capacity + 1)
            ]
        )
    )
    salted = pieces.withColumn(
        "group", pmod(xxhash64("serial"), get(n_salts, col("length").cast("int")))
    )
    offset = F.sum("count").over(Window.partitionBy("length").orderBy("group")) - col(
        "count"
    )
    group_offsets = (
        salted.groupBy("length", "group")
        .count()
        .select("length", "group", offset.alias("earlier"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "group").orderBy("serial")
    )
    return salted.join(group_offsets, ["length", "group"]).withColumn(
        "number", col("earlier") + row_number - 1
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` based on its ``length``; sequences are contiguous from 0.

    Existing columns with these two names are overwritten, and all others are preserved. Duplicate rows are
    placed separately, pieces of equal length are interchangeable, and empty input gives an empty result.
    Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    row_id = monotonically_increasing_id().alias("serial")
    materialized = materialize(
        pieces.select(struct("*").alias("row"), "length", row_id)
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}."
        )
    placements = _places(pieces.sparkSession, plan_layouts(histogram, capacity))
    index = col("number") - col("first_number")
    row = (
        col("row")
        .withField(
            "sequence_id",
            col("first_sequence") + call_function("div", index, col("per_sequence")),
        )
        .withField(
            "offset", col("first_offset") + index % col("per_sequence") * col("length")
        )
    )
    joined = _number_pieces_by_length(materialized, histogram, capacity).join(
        broadcast(placements), "length"
    )
    return (
        joined.filter(index.between(0, col("pieces") - 1))
        .select(row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate into ``(sequence_id, ids, pieces)``; ``pieces`` holds the document boundaries for attention masks."""
    piece = struct("offset", "length", "doc_id", "piece").alias("piece")
    grouped = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(struct(piece, "ids"))).alias("parts")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    return grouped.select(
        "sequence_id", ids.alias("ids"), col("parts.piece").alias("pieces")
    )
