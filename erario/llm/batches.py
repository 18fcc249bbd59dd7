"""Helpers for processing Arrow batches of text inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from erario.sources.task_io import rows_to_batches

MAX_SLICE_BYTES = 4 * 1024 * 1024

Batches = Iterable[pa.RecordBatch]

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of several texts: text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each distinct word."""
        words = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values across the sorted columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split non-null texts on ASCII whitespace and dictionary-encode them, so later steps run once per distinct word."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.values, "")
    encoded = tokens.values.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))[
        tokens.offsets.to_numpy()
    ]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def iter_text_slices(
    batches: Batches, size: int = MAX_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``size`` bytes of ``text`` each. Texts must be non-null and are never split."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        starts = run_starts(lengths_to_offsets(lengths)[:-1] // size).tolist()
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def map_batches(
    df: DataFrame, map_fn: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow``, setting the session's batch size limit to ``MAX_SLICE_BYTES`` if it is unset.

    The limit bounds off-heap memory, as the executor and its Python worker hold several copies of each batch.
    """
    conf = df.sparkSession.conf
    if conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        conf.set(_MAX_BATCH_BYTES_CONF, MAX_SLICE_BYTES)
    return df.mapInArrow(map_fn, schema)


def map_rows(
    df: DataFrame, map_fn: Callable[[Batches], Iterable[tuple]], schema: pa.Schema
) -> DataFrame:
    """Map each partition's batches to rows matching the schema, returned to Spark in batches of bounded size."""
    return map_batches(
        df,
        lambda batches: rows_to_batches(map_fn(batches), schema),
        from_arrow_schema(schema),
    )


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[str], T], definition: str
) -> Callable[[], T]:
    """Return a getter for use in tasks that lazily calls ``factory(definition)`` and caches it per Python worker.

    The definition is broadcast, so executors do not need access to its source file.
    """
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def get_or_create() -> T:
        if "built" not in broadcast_state.value:
            broadcast_state.value["built"] = factory(
                broadcast_state.value["definition"]
            )
        return broadcast_state.value["built"]

    return get_or_create
