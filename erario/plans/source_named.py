"""Publish the ledger with the source system's column names, for dashboards that depend on them."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, length, lit, nullif, struct
from pyspark.sql.types import StringType

from erario.schemas import AMOUNT_SUM, CLASSIFIED_LEDGER
from erario.sources.catalog import replace_table
from erario.sources.csv_files import PORTUGUESE_HEADERS, read_csv, write_csv
from erario.sources.parquet import replace_parquet
from erario.sources.storage import Storage


def publish_source_named(
    ledger: DataFrame,
    csv_path: str,
    parquet_path: str,
    table: str,
    compression: str = "none",
) -> dict[str, DataFrame]:
    """Overwrite the CSV, Parquet and table copies of a classified ledger, and return each stored copy.

    CSV cannot distinguish empty strings from nulls, so empty strings become null in all three. The Parquet copy is
    unpartitioned, so any tool finds all ten columns, in order, in every file. ``compression`` applies only to the CSV.
    """
    spark = ledger.sparkSession
    string_cols = [
        field.name for field in CLASSIFIED_LEDGER if field.dataType == StringType()
    ]
    normalized_df = ledger.withColumns(
        {name: nullif(name, lit("")) for name in string_cols}
    ).select(*PORTUGUESE_HEADERS)
    replace_table(
        normalized_df.toDF(*PORTUGUESE_HEADERS.values()),
        parquet_path,
        table,
        replace_parquet,
    )
    # Use the same absolute path as the catalog, so Spark treats the folder and table as one source and reuses work.
    parquet_df = spark.read.parquet(Storage(spark).absolute(parquet_path))
    write_csv(parquet_df, csv_path, compression)
    return {
        "csv": read_csv(spark, csv_path, parquet_df.schema),
        "parquet": parquet_df,
        "table": spark.table(table),
    }


def _column_totals(target: str, copy: DataFrame) -> DataFrame:
    column_stats = []
    for position, field in enumerate(copy.schema, 1):
        column = col(f"`{field.name}`")
        # Numeric sums can overflow bigint. Sums of string lengths cannot, so they skip the slower decimal sum.
        measure = (
            length(column)
            if field.dataType == StringType()
            else column.cast(AMOUNT_SUM)
        )
        column_stats.append(
            struct(
                lit(position).alias("column_no"),
                lit(field.name).alias("column_name"),
                count("*").alias("row_count"),
                count(column).alias("value_count"),
                F.sum(measure).cast("decimal(38,2)").alias("control_total"),
            )
        )
    yearly_stats_df = copy.groupBy(col(PORTUGUESE_HEADERS["year"]).alias("year")).agg(
        array(*column_stats).alias("figures")
    )
    return yearly_stats_df.select(
        lit(target).alias("target"), "year", inline("figures")
    )


def control_totals(copies: dict[str, DataFrame]) -> DataFrame:
    """Compute control totals per copy, year and column. They must match across copies.

    The totals are the row count, the non-null count, and the sum of numeric values or string lengths.
    """
    return reduce(DataFrame.union, map(_column_totals, copies, copies.values()))
