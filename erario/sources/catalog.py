"""Expose the ledger as a catalog table that analysts can query with SQL."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from erario.errors import MissingInputError
from erario.schemas import CLASSIFIED_LEDGER
from erario.sources.storage import Storage

LEDGER_TABLE = "despesas"


def unique_table_name() -> str:
    """Generate a table name that will not collide with the user's tables."""
    return f"erario_{uuid.uuid4().hex}"


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop the table, along with any temporary view of the same name that would shadow its replacement."""
    spark.catalog.dropTempView(table)
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:table)", {"table": table})


def attach_table(
    spark: SparkSession,
    table: str,
    parquet_path: str,
    schema: StructType = CLASSIFIED_LEDGER,
) -> None:
    """Create or replace an external table over existing Parquet files, without copying data.

    A table previously attached with the same schema has its location updated in one step, so it stays available.
    """
    storage = Storage(spark)
    storage.require(parquet_path, "Load the ledger first.")
    sql_params = {
        "table": table,
        "location": storage.absolute(parquet_path),
        "mark": f"erario: {schema.simpleString()}",
    }
    spark.catalog.dropTempView(table)
    if (
        spark.catalog.tableExists(table)
        and spark.catalog.getTable(table).description == sql_params["mark"]
    ):
        spark.sql("ALTER TABLE IDENTIFIER(:table) SET LOCATION :location", sql_params)
        spark.catalog.refreshTable(table)
    else:
        drop_table(spark, table)
        columns_ddl = schema.toNullable().toDDL()
        spark.sql(
            f"CREATE TABLE IDENTIFIER(:table) ({columns_ddl}) USING parquet COMMENT :mark LOCATION :location",
            sql_params,
        )


def replace_table(
    df: DataFrame,
    parquet_path: str,
    table: str,
    write: Callable[[DataFrame, str], DataFrame],
) -> None:
    """Replace a Parquet folder and its external table using ``write(df, path)``. The table never exposes partial data.

    Data is first written to a sibling staging folder, so invalid input changes nothing. The table points to the
    staging folder while the target is overwritten, so that folder is retained if the job fails during this step.
    """
    spark = df.sparkSession
    storage = Storage(df.sparkSession)
    staging = storage.new_folder_beside(parquet_path)
    try:
        staged_df = write(df, staging.path)
    except BaseException:
        staging.remove()
        raise
    if storage.exists(parquet_path):
        attach_table(spark, table, staging.path, df.schema)
        write(staged_df, parquet_path)
    else:
        staging.rename(parquet_path)
    attach_table(spark, table, parquet_path, df.schema)
    staging.remove()


def read_ledger_table(spark: SparkSession, table: str = LEDGER_TABLE) -> DataFrame:
    """Read the ledger table, raising ``MissingInputError`` if it has not been loaded."""
    if not spark.catalog.tableExists(table):
        raise MissingInputError(
            f"The table {table} does not exist. Load the ledger first."
        )
    return spark.table(table)


@contextmanager
def as_table(ledger: DataFrame) -> Iterator[str]:
    """Register a DataFrame as a temporary view for the duration of a ``with`` block, and yield the view name."""
    view_name = unique_table_name()
    ledger.createTempView(view_name)
    try:
        yield view_name
    finally:
        ledger.sparkSession.catalog.dropTempView(view_name)


def query_ledger(
    spark: SparkSession,
    statement: str,
    parameters: Mapping[str, Any] | None = None,
    table: str = LEDGER_TABLE,
) -> DataFrame:
    """Run SQL on the ledger table. Values are bound to ``:name`` parameter markers, never interpolated into the SQL."""
    read_ledger_table(spark, table)
    return spark.sql(statement, dict(parameters or {}))
