"""Execution rate analyses: rankings, extremes, low streaks, subfunctions and the effect of incomplete years."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count,
    row_number,
    struct,
)

from erario.functions import accounts, money
from erario.indicators.figures import (
    average_yearly_rates,
    compare_rankings,
    yearly_execution,
)
from erario.operators.cells import (
    CELL_KEYS,
    SERIES_KEYS,
    cell_rates,
    with_function_code,
)
from erario.operators.ledger import entities_per_year
from erario.operators.order_statistics import with_rank
from erario.settings import DEFAULTS, ReportSettings
from erario.sources.scratch import materialize
from erario.vocabulary import COMMITTED, PAID


def function_execution_rank(ledger: DataFrame) -> DataFrame:
    """Rank entities by rounded execution rate within each function and year."""
    rate = money.rounded_percentage(col("paid"), col("committed"))
    rates = materialize(
        cell_rates(ledger).select(*CELL_KEYS, rate.alias("execution_pct"))
    )
    return with_rank(rates, ["function_code", "year"], "execution_pct")


def best_worst_execution_by_function(ledger: DataFrame) -> DataFrame:
    """Return the entities with the highest and lowest mean rate per function. Ties go to the smaller entity code."""
    mean_rates = money.mean_percentages(
        cell_rates(ledger), SERIES_KEYS, "paid", "committed", "score"
    )
    extremes = mean_rates.groupBy("function_code").agg(
        count("*").alias("entity_count"),
        F.min(struct(-col("score"), "entity_code", "score")).alias("best"),
        F.min(struct("score", "entity_code")).alias("worst"),
    )
    return extremes.select(
        "function_code",
        "entity_count",
        col("best.entity_code").alias("best_entity_code"),
        col("best.score").alias("best_pct"),
        col("worst.entity_code").alias("worst_entity_code"),
        col("worst.score").alias("worst_pct"),
    )


def persistent_low_execution(
    ledger: DataFrame, threshold_pct: float = 90, min_years: int = 3
) -> DataFrame:
    """Find streaks of consecutive years in which an entity paid under ``threshold_pct`` of a function's commitments.

    Uses gaps and islands: among a series' low years, year minus row number uniquely identifies each streak.
    """
    committed = col("committed")
    paid = col("paid")
    low_years = cell_rates(ledger).filter(
        money.multiply_exact(paid, 100) < money.multiply_exact(committed, threshold_pct)
    )
    streak_id = col("year").cast("bigint") - row_number().over(
        Window.partitionBy(*SERIES_KEYS).orderBy("year")
    )
    return (
        low_years.withColumn("run", streak_id)
        .groupBy(*SERIES_KEYS, "run")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            count("*").cast("int").alias("year_count"),
            money.total(committed - paid).alias("unpaid"),
            F.min("rate").alias("lowest_pct"),
        )
        .filter(col("year_count") >= min_years)
        .drop("run")
    )


def subfunction_execution_rate(ledger: DataFrame) -> DataFrame:
    """Compute each subfunction's yearly execution rate and its share of the function's unpaid amount."""
    account, committed, paid, unpaid = map(
        col, ("account", "committed", "paid", "unpaid")
    )
    function_unpaid = F.sum(unpaid).over(Window.partitionBy("year", "function_code"))
    return (
        with_function_code(
            ledger.filter(
                col("stage").isin(COMMITTED, PAID) & accounts.is_subfunction(account)
            )
        )
        .groupBy(
            "year",
            "function_code",
            accounts.subfunction_code(account).alias("subfunction_code"),
        )
        .agg(
            money.zero_if_null(money.stage_total(COMMITTED)).alias("committed"),
            money.zero_if_null(money.stage_total(PAID)).alias("paid"),
        )
        .withColumns(
            {
                "execution_pct": money.share_pct(paid, committed),
                "unpaid": money.cast_to_sum_type(committed - paid),
            }
        )
        .withColumn("unpaid_share_pct", money.share_pct(unpaid, function_unpaid))
    )


def ranking_on_complete_years(
    ledger: DataFrame, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Compare the published ranking (before) with one that excludes incomplete years (after).

    The published ranking averages over all years available for an entity, so early reporters are scored
    on a year that the others are not. The comparison shows which ranks this affects.
    """
    yearly_rates = materialize(yearly_execution(ledger))
    complete_years = entities_per_year(ledger).filter(
        col("entity_count") >= settings.min_entities
    )
    complete_year_rates = yearly_rates.filter(
        array_contains(complete_years.agg(collect_list("year")).scalar(), col("year"))
    )
    return compare_rankings(
        average_yearly_rates(yearly_rates), average_yearly_rates(complete_year_rates)
    )
