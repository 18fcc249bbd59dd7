"""Exact ranks and quantiles within groups of any size.

``rank().over(...)`` and ``percentile`` process a whole group in one task, and here a group can span
all entities. Instead, rows are first counted per value, which removes skew from hot values, and the
distinct values are bucketed into narrow bands by magnitude. Each band is sorted independently. Only
the band totals, whose number does not depend on the row count, are shuffled to a single task.

Group keys must not be null. Null values are ignored.
"""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    row_number,
    signum,
    spark_partition_id,
    when,
)

from erario.sources.scratch import materialize

_BANDS_PER_DOUBLING = 1024
_EXPONENT_OFFSET = 1075


def _band(value: Column) -> Column:
    """Return a log-scale band index that is non-decreasing in ``value``. A band spans 0.07% of its magnitude."""
    exponent = log2(F.abs(value)) + _EXPONENT_OFFSET
    return coalesce(floor(signum(value) * exponent * _BANDS_PER_DOUBLING), lit(0))


def _exclusive_running_sum(size: str, keys: list[str], order_by: str) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(size).over(window) - col(size)


def _quantile_position(fraction: float) -> Column:
    return (col("group_size") - 1) * float(fraction)


def _covers_position(start_col: str, size: str, position: Column) -> Column:
    """Check whether the range of ``size`` positions from ``start_col`` includes ``position`` rounded up or down."""
    return (col(start_col) <= ceil(position)) & (
        floor(position) < col(start_col) + col(size)
    )


def value_positions(
    df: DataFrame, keys: list[str], value_col: str, around: Iterable[float] = ()
) -> DataFrame:
    """Return the ``ties``, ``smaller`` and ``group_size`` row counts per group and distinct value.

    If ``around`` is given, only the bands needed for those quantiles are sorted and returned.
    """
    value_counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("ties"))
        .withColumn("value_band", _band(col(value_col)))
    )
    bands = (
        value_counts.groupBy(*keys, "value_band")
        .agg(F.sum("ties").alias("band_size"))
        .withColumns(
            {
                "band_start": _exclusive_running_sum("band_size", keys, "value_band"),
                "group_size": F.sum("band_size").over(Window.partitionBy(*keys)),
            }
        )
    )
    if predicates := [
        _covers_position("band_start", "band_size", _quantile_position(fraction))
        for fraction in around
    ]:
        bands = bands.filter(reduce(or_, predicates))
    smaller_count = col("band_start") + _exclusive_running_sum(
        "ties", [*keys, "value_band"], value_col
    )
    return value_counts.join(bands, [*keys, "value_band"]).select(
        *keys, value_col, "ties", smaller_count.alias("smaller"), "group_size"
    )


def ranks_from_positions(
    positions: DataFrame, keys: list[str], value_col: str
) -> DataFrame:
    """Rank ``value_positions`` output in descending order: ``place`` is 1 plus the count of rows with greater values."""
    rank = col("group_size") - col("smaller") - col("ties") + 1
    return positions.select(
        *keys, value_col, rank.alias("place"), col("group_size").alias("ranked_count")
    )


def quantiles_from_positions(
    positions: DataFrame,
    keys: list[str],
    value_col: str,
    fractions: Mapping[str, float],
) -> DataFrame:
    """Compute ``value_count`` and each named, linearly interpolated quantile from ``value_positions`` output."""

    def interpolate_quantile(fraction: float) -> Column:
        neighbour = when(
            _covers_position("smaller", "ties", _quantile_position(fraction)),
            col(value_col),
        )
        low = F.min(neighbour)
        high = F.max(neighbour)
        weight = F.max(_quantile_position(fraction) % 1)
        return when(low == high, low).otherwise(low * (1 - weight) + high * weight)

    return positions.groupBy(*keys).agg(
        F.max("group_size").alias("value_count"),
        *(
            interpolate_quantile(fraction).alias(name)
            for name, fraction in fractions.items()
        ),
    )


def with_rank(df: DataFrame, keys: list[str], value_col: str) -> DataFrame:
    """Add the descending rank ``place`` and ``ranked_count``, both null for null values.

    Ties share a rank and leave a gap. The input is scanned twice, so materialise it if it is expensive to compute.
    """
    ranks = ranks_from_positions(value_positions(df, keys, value_col), keys, value_col)
    return df.join(ranks, [*keys, value_col], "left").select(
        *df.columns, "place", "ranked_count"
    )


def exact_quantiles(
    df: DataFrame, keys: list[str], value_col: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with ``value_count`` and a quantile column for each entry in ``fractions``."""
    return quantiles_from_positions(
        value_positions(df, keys, value_col, around=fractions.values()),
        keys,
        value_col,
        fractions,
    )


def top_n_per_group(
    df: DataFrame, keys: list[str], order_by: list[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``place``.

    Spark also applies the ``row_number`` limit before the shuffle, so each task shuffles
    at most ``n`` rows per group.
    """
    numbered = df.withColumn(
        "place", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return numbered.filter(col("place") <= n).withColumn(
        "place", col("place").cast("bigint")
    )


def with_position(df: DataFrame, order_by: list[Column | str]) -> DataFrame:
    """Add ``position``, a zero-based global row index in the given order.

    The rows are range-partitioned, sorted and materialised to fix the partition boundaries. A row's
    position is its index within its partition plus the sizes of the preceding partitions, which
    requires only one offset per partition.
    """
    id_columns = {
        "range_no": spark_partition_id(),
        "serial": monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(id_columns))
    partitions = sorted_df.groupBy("range_no").agg(
        count("*").alias("size"), F.min("serial").alias("first_serial")
    )
    offsets = partitions.select(
        "range_no",
        (_exclusive_running_sum("size", [], "range_no") - col("first_serial")).alias(
            "offset"
        ),
    )
    position = col("serial") + col("offset")
    return sorted_df.join(broadcast(offsets), "range_no").select(
        *df.columns, position.alias("position")
    )
