"""Aggregations over low-dimensional vector columns: NumPy computes partial sums and Spark combines them."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, lit, xxhash64, zip_with

# Maximum number of matrix entries that a task computes at once: 32 MB of doubles.
MAX_MATRIX_ENTRIES = 4_000_000


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two numeric array columns."""
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def row_chunks(row_count: int, width: int) -> Iterator[slice]:
    """Return row slices sized so that a matrix with ``width`` columns fits within ``MAX_MATRIX_ENTRIES``."""
    chunk_size = max(MAX_MATRIX_ENTRIES // width, 1)
    return (
        slice(start, start + chunk_size) for start in range(0, row_count, chunk_size)
    )


def distributed_sum(
    points: DataFrame, partial_sum: Callable[[np.ndarray], np.ndarray], shape: tuple
) -> np.ndarray:
    """Sum ``partial_sum(matrix)`` over all batches of the ``vector`` column.

    Each task emits one result of the given shape and Spark sums them element-wise, so the data
    collected to the driver is bounded by ``shape``, regardless of the number of points or tasks.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_sums = (
            partial_sum(as_matrix(batch["vector"]))
            for batch in batches
            if batch.num_rows
        )
        entries = sum(batch_sums, np.zeros(shape)).ravel()
        nonzero_indices = np.flatnonzero(entries)
        yield pa.record_batch(
            [nonzero_indices, entries[nonzero_indices]], names=["index", "entry"]
        )

    partition_sums = points.select("vector").mapInArrow(
        sum_partition, "index bigint, entry double"
    )
    indices, entries = (
        partition_sums.groupBy("index").agg(F.sum("entry")).toArrow().columns
    )
    result = np.zeros(shape)
    result.flat[indices.to_numpy()] = entries.to_numpy()
    return result


def deterministic_sample(points: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Return the ``size`` points with the lowest ``id`` hashes. The sample is stable across runs and partitionings."""
    return points.orderBy(xxhash64("id", lit(seed)), "id").limit(size)
