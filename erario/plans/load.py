"""Step 3: convert the consolidated CSV to Parquet and register it as the ledger table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from erario.functions.money import total
from erario.operators.ledger import year_profile
from erario.running import log_rows
from erario.sources.catalog import LEDGER_TABLE, read_ledger_table, replace_table
from erario.sources.csv_files import read_ledger_csv, translate_csv_errors
from erario.sources.parquet import write_ledger_parquet
from erario.vocabulary import FUNCTION


def completeness_check(ledger: DataFrame) -> DataFrame:
    """Return row counts, entity counts and a control total per year, for reconciling a load with its source."""
    return year_profile(
        ledger,
        count_if(col("account_kind") == FUNCTION).alias("function_rows"),
        count("amount").alias("amount_count"),
        total().alias("amount_sum"),
    )


def store_ledger(
    ledger: DataFrame, parquet_path: str, table: str = LEDGER_TABLE
) -> DataFrame:
    """Overwrite the Parquet dataset and the table with a classified ledger, and return the completeness check."""
    replace_table(ledger, parquet_path, table, write_ledger_parquet)
    load_stats = completeness_check(read_ledger_table(ledger.sparkSession, table))
    log_rows("Loaded", load_stats)
    return load_stats


def load_ledger(
    spark: SparkSession, csv_path: str, parquet_path: str, table: str = LEDGER_TABLE
) -> DataFrame:
    """Load a consolidated CSV. A missing or malformed CSV raises an error and leaves the existing table unchanged."""
    with translate_csv_errors(csv_path):
        return store_ledger(read_ledger_csv(spark, csv_path), parquet_path, table)
