"""Readers for the input tables in a data folder, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from erario import schemas
from erario.sources.storage import join_path

SCHEMAS = {
    "ledger": schemas.LEDGER,
    "late_filings": schemas.FILINGS,
    "extract_files": schemas.FILE_TREE,
    "archive_files": schemas.FILE_TREE,
    "municipalities": schemas.MUNICIPALITIES,
    "budget_functions": schemas.BUDGET_FUNCTIONS,
    "price_index": schemas.PRICE_INDEX,
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder of Parquet files."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the consolidated statements."""
    return read_table(spark, data_dir, "ledger")


def read_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the late-arriving statements filed after the ledger was loaded."""
    return read_table(spark, data_dir, "late_filings")
