"""Partitioning and join helpers for data skew and task sizing that adaptive query execution (AQE) misses."""

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from erario.session import temporary_conf

# About 100 MB per executor.
MAX_BROADCAST_KEYS = 1_000_000

# Spark sizes tasks by bytes on disk, but a ledger row takes about 5 bytes in Parquet and 250 in memory.
SPLIT_SIZE = "8m"
ROWS_PER_TASK = 750_000


def join_summary(
    rows: DataFrame, summary: DataFrame, join_keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a summary that was aggregated by the join keys and may be too large to broadcast.

    AQE applies its skew join optimization only if both sides of the join read directly from a
    shuffle, but the summary would reuse the shuffle from its aggregation. Rebalancing the summary
    re-enables the optimization. It also provides runtime size statistics, so Spark can broadcast
    the summary if it is small.
    """
    return rows.join(summary.hint("rebalance"), join_keys, how)


def repartition_full(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the full shuffle partition count, for small inputs that fan out or are expensive to process."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def repartition_by_row_count(rows: DataFrame, *keys: str) -> DataFrame:
    """Count the rows and repartition by ``keys``, targeting ``ROWS_PER_TASK`` rows per partition.

    Call this before a high-cardinality aggregation, with a subset of its grouping keys. Scan tasks then avoid
    building a hash table of all their rows, and adjacent rows with the same keys compress well in the shuffle.
    """
    n_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(rows.count() / ROWS_PER_TASK),
    )
    return rows.repartition(n_partitions, *keys)


def use_small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily reduce the input split size so that each task's rows fit in memory for aggregation."""
    return temporary_conf(spark, "spark.sql.files.maxPartitionBytes", SPLIT_SIZE)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow DataFrame and add a broadcast hint if it has at most ``MAX_BROADCAST_KEYS`` rows.

    AQE would switch to a broadcast join only after it had started shuffling the other, wide side.
    """
    return broadcast(df) if df.count() <= MAX_BROADCAST_KEYS else df


def with_lookup_join_hint(table: DataFrame) -> DataFrame:
    """Like ``broadcast_if_small`` for a table with unique keys, but fall back to a shuffle hash join to avoid sorts."""
    return table.hint(
        "broadcast" if table.count() <= MAX_BROADCAST_KEYS else "shuffle_hash"
    )


def filter_by_ids(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Filter rows with a ``semi`` or ``anti`` join against a single column of ids, preserving column order."""
    (id_col,) = ids.columns
    lookup_ids = broadcast_if_small(ids.toDF("wanted"))
    return rows.join(lookup_ids, rows[id_col] == lookup_ids["wanted"], how)
