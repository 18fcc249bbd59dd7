"""Ledger audits for duplicate keys, invalid populations and column statistics.

Aggregations group by value first and count afterwards to mitigate skew, so even a hot key with a third
of all rows is distributed across the cluster by its values.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, lit, when, xxhash64
from pyspark.sql.types import StringType

from erario.functions.accounts import is_function
from erario.functions.money import total
from erario.functions.text import is_padded
from erario.operators.balance import use_small_splits, repartition_by_row_count
from erario.sources.scratch import materialize
from erario.vocabulary import EXTRACT_HEADERS, PAID

LEDGER_KEY = ["entity", "year", "stage", "account"]


def duplicate_ledger_keys(ledger: DataFrame) -> DataFrame:
    """Find duplicate keys and report how much of each key's total comes from duplicated amounts.

    Most keys are unique. Counting 8-byte key hashes filters those out, so only the remaining rows are
    grouped by the long string key. Hash collisions are harmless: they only add rows to that exact grouping.
    """
    amount = col("amount")
    occurrences = col("copies")
    hashed = ledger.withColumn("key_hash", xxhash64(*LEDGER_KEY))
    duplicate_hashes = materialize(
        hashed.groupBy("key_hash").count().filter(col("count") > 1).select("key_hash")
    )
    return (
        hashed.join(duplicate_hashes, "key_hash", "left_semi")
        .groupBy(*LEDGER_KEY, amount)
        .agg(count("*").alias("copies"))
        .groupBy(*LEDGER_KEY)
        .agg(
            F.sum(occurrences).alias("row_count"),
            count(amount).alias("distinct_amounts"),
            total(amount * occurrences).alias("amount_sum"),
            total(amount * (occurrences - 1)).alias("repeated_amount"),
        )
        .filter(col("row_count") > 1)
    )


def repeated_statements(ledger: DataFrame) -> DataFrame:
    """Find statements in which every line is duplicated, with the resulting overstatement of function payments.

    Such a statement was reloaded in full. Its rates and reconciliations look correct because all
    amounts are scaled equally, but its totals and per-capita values are inflated.
    """
    amount = col("amount")
    occurrences = col("copies")
    payment = when((col("stage") == PAID) & is_function(col("account")), amount)
    duplicate_statements = (
        repartition_by_row_count(
            ledger.filter(col("entity_code").isNotNull()),
            "entity_code",
            "year",
            "account",
        )
        .groupBy("entity_code", "year", "stage", "account", amount)
        .agg(count("*").alias("copies"))
        .groupBy("entity_code", "year")
        .agg(
            count("*").alias("line_count"),
            F.min(occurrences).alias("times_loaded"),
            total(payment * (occurrences - 1)).alias("overstated_paid"),
        )
        .filter(col("times_loaded") > 1)
    )
    with use_small_splits(ledger.sparkSession):
        return materialize(duplicate_statements)


def population_conflicts(ledger: DataFrame) -> DataFrame:
    """Find statements whose population is missing, non-positive or inconsistent across rows."""
    population = col("population")
    occurrences = col("copies")
    return (
        ledger.filter(col("entity_code").isNotNull())
        .groupBy("entity_code", "year", population)
        .agg(count("*").alias("copies"))
        .groupBy("entity_code", "year")
        .agg(
            F.sum(occurrences).alias("row_count"),
            F.sum(when(population > 0, 0).otherwise(occurrences)).alias(
                "unusable_rows"
            ),
            count(population).alias("distinct_populations"),
            F.min(population).alias("min_population"),
            F.max(population).alias("max_population"),
        )
        .filter((col("distinct_populations") > 1) | (col("unusable_rows") > 0))
    )


def _distinct_values(ledger: DataFrame, column_name: str) -> DataFrame:
    """Return one row per year and distinct value of a column, using a schema common to all columns."""
    value = col(column_name)
    is_text = isinstance(ledger.schema[column_name].dataType, StringType)
    text = value if is_text else lit(None).cast("string")
    value_counts = ledger.groupBy("year", value).agg(count("*").alias("copies"))
    return value_counts.select(
        "year",
        lit(column_name).alias("column_name"),
        lit(is_text).alias("is_text"),
        "copies",
        value.isNull().alias("is_null"),
        is_padded(text).alias("is_padded"),
        length(text).alias("length"),
    )


def ledger_column_profile(ledger: DataFrame) -> DataFrame:
    """Profile nulls, distinct values, padding and length per column and year. Each scan reads two columns."""
    occurrences = col("copies")
    value_counts = reduce(
        DataFrame.unionByName,
        (_distinct_values(ledger, name) for name in EXTRACT_HEADERS),
    )
    return value_counts.groupBy("year", "column_name").agg(
        F.sum(occurrences).alias("row_count"),
        F.sum(when(col("is_null"), occurrences).otherwise(0)).alias("null_count"),
        count_if(~col("is_null")).alias("distinct_count"),
        F.sum(when(col("is_padded"), occurrences).when(col("is_text"), 0)).alias(
            "padded_count"
        ),
        F.max("length").alias("max_length"),
    )
