"""Commitments carried over to later years, and whether they explain execution rates above 100%.

Each window partition holds the years of one entity and function, or the functions of one year, so
partition size does not grow with the number of entities.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, greatest, lag, least, lit, when

from erario.functions.money import (
    cast_to_sum_type,
    zero_if_null,
    share_pct,
    stage_total,
)
from erario.operators.cells import (
    CELL_KEYS,
    SERIES_KEYS,
    cell_balances,
    with_function_code,
    previous_year_value,
)
from erario.operators.ledger import function_rows
from erario.vocabulary import CARRIED_UNVERIFIED, CARRIED_VERIFIED, COMMITTED


def carry_over_by_function(ledger: DataFrame) -> DataFrame:
    """Rank each year's functions by the share of their commitments that was carried over."""
    function_totals = (
        with_function_code(function_rows(ledger))
        .groupBy("year", "function_code")
        .agg(
            zero_if_null(stage_total(COMMITTED)).alias("committed"),
            zero_if_null(stage_total(CARRIED_UNVERIFIED)).alias("carried_unverified"),
            zero_if_null(stage_total(CARRIED_VERIFIED)).alias("carried_verified"),
        )
    )
    carried = col("carried_unverified") + col("carried_verified")
    rank = F.rank().over(
        Window.partitionBy("year").orderBy(desc_nulls_last("carried_pct"))
    )
    return function_totals.withColumn(
        "carried_pct", share_pct(carried, col("committed"))
    ).withColumn("place", when(col("carried_pct").isNotNull(), rank.cast("bigint")))


def overpayment_vs_prior_carry_over(ledger: DataFrame) -> DataFrame:
    """Find cells where payments exceed commitments and check if the prior year's carry-over covers the excess."""
    committed = col("committed")
    paid = col("paid")
    prior_carried = col("prior_carried")
    coverage_status = (
        when(prior_carried.isNull(), "no_prior_year")
        .when(prior_carried >= paid - committed, "covered")
        .otherwise("not_covered")
    )
    return (
        cell_balances(ledger)
        .withColumn("prior_carried", previous_year_value("carried", SERIES_KEYS))
        .filter((committed > 0) & (paid > committed))
        .select(
            *CELL_KEYS,
            committed,
            paid,
            cast_to_sum_type(paid - committed).alias("excess"),
            prior_carried,
            coverage_status.alias("verdict")
        )
    )


def compute_carry_over_backlog(ledger: DataFrame) -> DataFrame:
    """Roll each series' carried amounts forward and settle overpayments from that backlog.

    A year's closing balance is ``max(opening + carried - excess, carried, 0)``: a running sum with a
    lower bound at every step. This equals the plain running sum plus the running maximum of the lower
    bound minus that sum, so two window functions replace a loop over the years.
    """
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("year")
    cumulative_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    carried = col("carried")
    excess = col("excess")
    running_sum = col("unfloored")
    floor_adjustment = F.max(greatest(carried, lit(0)) - running_sum).over(
        cumulative_window
    )
    return (
        cell_balances(ledger)
        .withColumn(
            "excess", cast_to_sum_type(greatest(col("paid") - col("committed"), lit(0)))
        )
        .withColumn("unfloored", F.sum(carried - excess).over(cumulative_window))
        .withColumn("closing", cast_to_sum_type(running_sum + floor_adjustment))
        .withColumn("opening", zero_if_null(lag("closing").over(series_window)))
        .withColumn("settled", least("excess", "opening"))
        .withColumn("unexplained", cast_to_sum_type(excess - col("settled")))
        .select(
            *CELL_KEYS,
            "opening",
            "carried",
            "excess",
            "settled",
            "unexplained",
            "closing"
        )
    )
