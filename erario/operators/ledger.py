"""Common ledger transformations: filter by account level or year, and pair the committed and paid stages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from erario.functions import accounts
from erario.functions.money import stage_total
from erario.vocabulary import COMMITTED, FUNCTION, PAID


def classify_accounts(ledger: DataFrame) -> DataFrame:
    """Add ``account_kind``. Total rows are tagged, never removed."""
    return ledger.withColumn("account_kind", accounts.account_kind(col("account")))


def function_rows(ledger: DataFrame, *stages: str) -> DataFrame:
    """Return the function-level rows for the given stages, or for all stages if none is given.

    Filters on ``account_kind`` when that column is present, which avoids pattern matching.
    Otherwise falls back to matching the account label.
    """
    stage_rows = ledger.filter(col("stage").isin(*stages)) if stages else ledger
    if "account_kind" in ledger.columns:
        return stage_rows.filter(col("account_kind") == FUNCTION)
    return stage_rows.filter(accounts.is_function(col("account")))


def entities_per_year(ledger: DataFrame) -> DataFrame:
    """Return ``(year, entity_count)``. The distinct count is exact because it is compared with a threshold."""
    return ledger.groupBy("year").agg(count_distinct("entity").alias("entity_count"))


def year_profile(ledger: DataFrame, *measures: Column) -> DataFrame:
    """Return ``row_count``, ``entity_count`` and any ``measures`` per year, plus ``total_rows``, sorted by year."""
    yearly_stats = ledger.groupBy("year").agg(
        count("*").alias("row_count"),
        count_distinct("entity").alias("entity_count"),
        *measures
    )
    return yearly_stats.withColumn(
        "total_rows", F.sum("row_count").over(Window.partitionBy())
    ).orderBy("year")


def reference_year(ledger: DataFrame, min_entities: int) -> Column:
    """Return the latest complete year (at least ``min_entities`` entities), or null if there is none.

    The result is a scalar subquery: Spark evaluates it first and then uses it as a literal to prune
    year partitions and Parquet row groups.
    """
    complete_years = entities_per_year(ledger).filter(
        col("entity_count") >= min_entities
    )
    return complete_years.agg(F.max("year")).scalar()


def filter_to_reference_year(ledger: DataFrame, min_entities: int) -> DataFrame:
    """Filter to the latest complete year. The result is empty if no year is complete."""
    return ledger.filter(col("year") == reference_year(ledger, min_entities))


def sum_committed_and_paid(ledger: DataFrame, keys: list[str]) -> DataFrame:
    """Sum function-level ``committed`` and ``paid`` amounts per non-null key, and count each stage's rows."""
    stage = col("stage")
    stage_rows = function_rows(ledger, COMMITTED, PAID)
    for key in keys:
        stage_rows = stage_rows.filter(col(key).isNotNull())
    return stage_rows.groupBy(*keys).agg(
        stage_total(COMMITTED).alias("committed"),
        stage_total(PAID).alias("paid"),
        count_if(stage == COMMITTED).alias("committed_rows"),
        count_if(stage == PAID).alias("paid_rows"),
    )


def pair_stages(ledger: DataFrame, keys: list[str]) -> DataFrame:
    """Return the ``committed`` and ``paid`` totals for keys that have rows in both stages.

    Equivalent to an inner join of the two stages' totals, but with one scan and one shuffle. Presence
    is based on row counts rather than sums, so a paid row with a null amount still counts as a match.
    """
    totals = sum_committed_and_paid(ledger, keys)
    return totals.filter((col("committed_rows") > 0) & (col("paid_rows") > 0)).select(
        *keys, "committed", "paid"
    )
