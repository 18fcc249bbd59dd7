"""Aggregate the ledger into cells: one row per municipality code, function code and year.

The indicators group by name and label as stored. The analyses group by code instead, so that a
spelling change in a name or label does not split a series. Each rollup is one partial aggregation,
after which an entity has at most 100 rows per year regardless of its ledger row count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when

from erario.functions.accounts import leading_code
from erario.functions.money import zero_if_null, percentage, ratio, stage_total, total
from erario.operators.ledger import function_rows
from erario.vocabulary import CARRIED, COMMITTED, PAID, VERIFIED

SERIES_KEYS = ["entity_code", "function_code"]
CELL_KEYS = [*SERIES_KEYS, "year"]
STATEMENT_KEYS = ["entity_code", "year"]


def previous_year_value(value: Column | str, keys: list[str]) -> Column:
    """Return the value for the same keys in the previous calendar year, or null if that year is missing."""
    window = Window.partitionBy(*keys).orderBy("year")
    return when(lag("year").over(window) + 1 == col("year"), lag(value).over(window))


def with_function_code(df: DataFrame) -> DataFrame:
    """Add a ``function_code`` column. Every input row must be a function or subfunction row."""
    return df.withColumn("function_code", leading_code(col("account")))


def coded_function_rows(ledger: DataFrame, *stages: str) -> DataFrame:
    """Return function rows with a non-null municipality code, adding ``function_code``."""
    return with_function_code(
        function_rows(ledger, *stages).filter(col("entity_code").isNotNull())
    )


def cell_payments(ledger: DataFrame) -> DataFrame:
    """Aggregate paid rows into each cell's ``paid`` total and maximum ``population``, dropping null totals."""
    return (
        coded_function_rows(ledger, PAID)
        .groupBy(*CELL_KEYS)
        .agg(total().alias("paid"), F.max("population").alias("population"))
        .filter(col("paid").isNotNull())
    )


def cell_per_capita(ledger: DataFrame) -> DataFrame:
    """Compute unrounded ``per_capita`` payments for cells with a paid total and a positive population."""
    valid_cells = cell_payments(ledger).filter(col("population") > 0)
    return valid_cells.withColumn("per_capita", ratio(col("paid"), col("population")))


def cell_execution(ledger: DataFrame) -> DataFrame:
    """Sum ``committed`` and ``paid`` for cells with rows in either stage. A total with no values is null."""
    rows = coded_function_rows(ledger, COMMITTED, PAID)
    return rows.groupBy(*CELL_KEYS).agg(
        stage_total(COMMITTED).alias("committed"), stage_total(PAID).alias("paid")
    )


def cell_rates(ledger: DataFrame) -> DataFrame:
    """Compute the unrounded execution ``rate``, in percent, for cells with a paid total and positive commitments."""
    committed = col("committed")
    paid = col("paid")
    valid_cells = cell_execution(ledger).filter(paid.isNotNull() & (committed > 0))
    return valid_cells.withColumn("rate", percentage(paid, committed))


def cell_balances(ledger: DataFrame) -> DataFrame:
    """Sum ``committed``, ``verified``, ``paid`` and ``carried`` for every cell, defaulting missing totals to zero."""
    return (
        coded_function_rows(ledger)
        .groupBy(*CELL_KEYS)
        .agg(
            zero_if_null(stage_total(COMMITTED)).alias("committed"),
            zero_if_null(stage_total(VERIFIED)).alias("verified"),
            zero_if_null(stage_total(PAID)).alias("paid"),
            zero_if_null(stage_total(*CARRIED)).alias("carried"),
        )
    )
