"""Pre-aggregated tables that let dashboards and spreadsheets avoid scanning the ledger."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from erario import vocabulary
from erario.functions.money import percentage, share_pct, stage_total, total
from erario.operators.cells import (
    CELL_KEYS,
    SERIES_KEYS,
    STATEMENT_KEYS,
    cell_execution,
    coded_function_rows,
)

STAGE_COLUMNS = {
    "committed": vocabulary.COMMITTED,
    "verified": vocabulary.VERIFIED,
    "paid": vocabulary.PAID,
    "carried_unverified": vocabulary.CARRIED_UNVERIFIED,
    "carried_verified": vocabulary.CARRIED_VERIFIED,
}


def stage_wide_table(ledger: DataFrame) -> DataFrame:
    """Pivot stages into columns, with one row per entity, year and function, and add the function's payment share."""
    cells = (
        coded_function_rows(ledger, *STAGE_COLUMNS.values())
        .groupBy(*STATEMENT_KEYS, "function_code")
        .agg(*(stage_total(stage).alias(name) for name, stage in STAGE_COLUMNS.items()))
    )
    statement_paid = F.sum("paid").over(Window.partitionBy(*STATEMENT_KEYS))
    return cells.withColumn("paid_share_pct", share_pct(col("paid"), statement_paid))


def dashboard_cube(ledger: DataFrame) -> DataFrame:
    """Build a cube of totals and execution rates by entity, function and year; null marks a rolled-up dimension.

    The four per-entity grouping sets are computed first. Aggregating them across entities gives the
    other four, and counting their rows gives the exact number of entities without a distinct count.
    """
    sum_exprs = [total("committed").alias("committed"), total("paid").alias("paid")]
    # Repartition by entity so that each entity's subtotals are fully aggregated before they are shuffled.
    cells = cell_execution(ledger).repartition("entity_code")
    per_entity = cells.unionByName(
        cells.groupingSets(
            [SERIES_KEYS, STATEMENT_KEYS, ["entity_code"]], *CELL_KEYS
        ).agg(*sum_exprs)
    )
    across_entities = per_entity.groupBy("function_code", "year").agg(
        *sum_exprs, count("*").alias("entity_count")
    )
    return (
        per_entity.withColumn("entity_count", lit(1).cast("bigint"))
        .unionByName(across_entities, allowMissingColumns=True)
        .withColumn("execution_pct", percentage(col("paid"), col("committed")))
    )
