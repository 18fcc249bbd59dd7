"""Batch jobs that run on a data folder. Each writes to ``output`` or a scratch folder and returns the written data."""

from pyspark.sql import DataFrame, SparkSession

from erario.operators.ledger import classify_accounts, filter_to_reference_year
from erario.plans import (
    chain,
    consolidate,
    long_format,
    mart,
    publish,
    source_named,
    unpack,
)
from erario.settings import DEFAULTS
from erario.sources import catalog
from erario.sources.csv_files import write_ledger_csv
from erario.sources.scratch import create_scratch_folder
from erario.sources.storage import join_path
from erario.sources.tables import read_ledger, read_table, table_path

YEAR_SUMMARY_SQL = """
    SELECT
        account_kind,
        stage,
        count(*) AS row_count,
        count(DISTINCT entity) AS entity_count,
        sum(amount) AS amount_sum
    FROM IDENTIFIER(:ledger)
    WHERE year = :year
    GROUP BY account_kind, stage
"""


def unpack_archives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Unpack the downloaded archives and list the extracted files with their source archive and checksum."""
    output_dir = output or create_scratch_folder(spark, "extracts")
    return unpack.unpack_archives(
        spark, table_path(data_dir, "archive_files"), output_dir
    ).files


def _consolidate(
    spark: SparkSession, data_dir: str, output: str | None, first_only: bool
) -> DataFrame:
    extract_root = table_path(data_dir, "extract_files")
    csv_path = join_path(
        output or create_scratch_folder(spark, "consolidated"), "ledger"
    )
    return consolidate.consolidate_extracts(
        spark, extract_root, csv_path, first_only=first_only
    ).ledger


def consolidate_extracts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Consolidate all raw extracts into a ledger."""
    return _consolidate(spark, data_dir, output, first_only=False)


def consolidate_first_extracts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Consolidate the first extract of each year into a ledger."""
    return _consolidate(spark, data_dir, output, first_only=True)


def export_ledger_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    compression: str = "gzip",
) -> DataFrame:
    """Export the classified ledger as standard CSV, gzipped by default, and read it back."""
    output_dir = output or create_scratch_folder(spark, "export")
    return write_ledger_csv(
        classify_accounts(read_ledger(spark, data_dir)), output_dir, compression
    )


def sql_on_ledger_table(
    spark: SparkSession, data_dir: str, year: int = DEFAULTS.chart_year
) -> DataFrame:
    """Compute one year's row counts, entity counts and totals by account level and stage, using parameterised SQL."""
    with catalog.as_table(classify_accounts(read_ledger(spark, data_dir))) as table:
        return catalog.query_ledger(
            spark, YEAR_SUMMARY_SQL, {"ledger": table, "year": year}, table
        )


def publish_indicator_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the six CSV reports and read their rows back in long format."""
    output = output or create_scratch_folder(spark, "reports")
    with catalog.as_table(read_ledger(spark, data_dir)) as table:
        publish.publish_reports(spark, table, output)
    return long_format.report_rows(spark, output)


def publish_chart_datasets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the five chart datasets and read their data points back in long format."""
    with catalog.as_table(read_ledger(spark, data_dir)) as table:
        return long_format.chart_points(
            publish.publish_charts(
                spark, table, output or create_scratch_folder(spark, "charts")
            )
        )


def publish_source_named_ledger(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    compression: str = "gzip",
) -> DataFrame:
    """Publish gzipped CSV, Parquet and table copies with the source column names, and return their control totals."""
    output_dir = output or create_scratch_folder(spark, "source-named")
    ledger = classify_accounts(read_ledger(spark, data_dir))
    paths = [join_path(output_dir, "csv"), join_path(output_dir, "parquet")]
    copies = source_named.publish_source_named(
        ledger, *paths, catalog.unique_table_name(), compression
    )
    return source_named.control_totals(copies)


def publish_spending_mart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the dashboard data mart and return the stored facts joined to their dimensions."""
    lookup_dfs = [
        read_table(spark, data_dir, name)
        for name in ("municipalities", "budget_functions")
    ]
    with catalog.as_table(read_ledger(spark, data_dir)) as table:
        return mart.publish_mart(
            spark, table, *lookup_dfs, output or create_scratch_folder(spark, "mart")
        ).described_facts()


def archives_to_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the pipeline end to end from the downloaded archives and return the rows of the six reports."""
    archive_root = table_path(data_dir, "archive_files")
    table = catalog.unique_table_name()
    try:
        reports_dir = chain.archives_to_reports(
            spark, archive_root, table, output or create_scratch_folder(spark, "chain")
        )
    finally:
        catalog.drop_table(spark, table)
    return long_format.report_rows(spark, reports_dir)
