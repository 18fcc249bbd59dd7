"""Step 4: publish the six indicator reports and the five chart datasets from the ledger table."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DecimalType, StructField, StructType

from erario.functions.accounts import is_function
from erario.indicators import charts, reports
from erario.indicators.figures import starts_with_code
from erario.running import log, run_concurrently
from erario.settings import DEFAULTS, ReportSettings
from erario.sources.catalog import read_ledger_table
from erario.sources.csv_files import read_csv, write_csv
from erario.sources.parquet import replace_parquet
from erario.sources.scratch import materialize
from erario.sources.storage import join_path
from erario.vocabulary import COMMITTED, FUNCTION, PAID

# DDL schemas of the published reports, needed to read them back because CSV does not store types.
REPORT_COLUMNS = {
    "reporting_coverage": "year int, entity_count bigint",
    "execution_rate": (
        "entity string, account string, year int, committed decimal(28,2), paid decimal(28,2), execution_pct double"
    ),
    "execution_ranking": "entity string, mean_execution_pct double",
    "per_capita_spending": "entity string, account string, population bigint, paid decimal(28,2), per_capita double",
    "focus_vs_mean": "year int, account string, focus_paid decimal(28,2), mean_paid double",
    "subfunction_breakdown": "account string, paid decimal(28,2)",
}

# Decimal scale of each rounded column. As doubles, large values would be written in scientific notation (3.2E10).
DECIMAL_PLACES = {
    "execution_pct": 1,
    "mean_execution_pct": 1,
    "per_capita": 2,
    "mean_paid": 2,
}

# Portuguese column headers for each report.
PORTUGUESE_HEADERS = {
    "reporting_coverage": ["ano", "qtd_capitais"],
    "execution_rate": [
        "capital",
        "funcao",
        "ano",
        "valor_empenhado",
        "valor_pago",
        "taxa_execucao_pct",
    ],
    "execution_ranking": ["capital", "taxa_execucao_media_pct"],
    "per_capita_spending": [
        "capital",
        "funcao",
        "populacao",
        "total_pago",
        "gasto_per_capita",
    ],
    "focus_vs_mean": ["ano", "funcao", "foco_pago", "media_capitais_pago"],
    "subfunction_breakdown": ["subfuncao", "total_pago"],
}

CHARTS = {
    "coverage_status_chart": charts.coverage_status_chart,
    "ranking_vs_median_chart": charts.ranking_vs_median_chart,
    "per_capita_panel_chart": charts.per_capita_panel_chart,
    "focus_trend_chart": charts.focus_trend_chart,
    "subfunction_chart": charts.subfunction_chart,
}


@dataclass(frozen=True)
class PublishResult:
    """Summary of a report publishing run.

    Attributes:
        complete_years: The years in which enough entities reported, in ascending order.
        reference_year: The latest complete year, used by both single-year reports, or None if no year is complete.
    """

    complete_years: list[int]
    reference_year: int | None


def _write_report(report: DataFrame, output: str, name: str, portuguese: bool) -> None:
    decimal_cols = DECIMAL_PLACES.keys() & report.columns
    formatted_df = report.withColumns(
        {
            col_name: col(col_name).cast(DecimalType(38, DECIMAL_PLACES[col_name]))
            for col_name in decimal_cols
        }
    )
    write_csv(
        formatted_df.toDF(*PORTUGUESE_HEADERS[name]) if portuguese else formatted_df,
        join_path(output, name),
    )


def read_report(
    spark: SparkSession, output: str, name: str, portuguese: bool = False
) -> DataFrame:
    """Read a published report with English column names, preserving string values exactly as written."""
    schema = StructType.fromDDL(REPORT_COLUMNS[name])
    headers = PORTUGUESE_HEADERS[name] if portuguese else schema.names
    csv_schema = StructType(
        [StructField(header, field.dataType) for header, field in zip(headers, schema)]
    )
    return read_csv(
        spark, join_path(output, name), csv_schema, keep_empty_text=True
    ).toDF(*schema.names)


def _materialize_report_input(ledger: DataFrame, settings: ReportSettings) -> DataFrame:
    """Materialize the small ledger subset used by all indicators except coverage, so they share a single scan."""
    account, stage = col("account"), col("stage")
    is_function_total = (
        col("account_kind") == FUNCTION
        if "account_kind" in ledger.columns
        else is_function(account)
    )
    is_selected_account = (
        starts_with_code(settings.function_codes)
        | account.isin(*settings.panel_accounts)
        | account.startswith(f"{settings.breakdown_code}.")
    )
    filtered_df = ledger.filter(
        stage.isin(COMMITTED, PAID)
        & (is_function_total | (stage == PAID) & is_selected_account)
    )
    return materialize(filtered_df.drop("entity_code", "state", "account_id"))


def publish_reports(
    spark: SparkSession,
    table: str,
    output: str,
    settings: ReportSettings = DEFAULTS,
    portuguese: bool = False,
) -> PublishResult:
    """Write each indicator as sorted CSV to ``<output>/<indicator>``.

    All six folders are overwritten on every run. If no year is complete, the two reference-year
    reports are written with a header only, so no stale data remains. The ledger is scanned
    twice: once for the coverage report and once for the input to the other five.
    """
    ledger = read_ledger_table(spark, table)

    def write_reports(**report_dfs: DataFrame) -> None:
        run_concurrently(
            spark,
            [
                partial(_write_report, df, output, name, portuguese)
                for name, df in report_dfs.items()
            ],
        )

    def write_coverage() -> PublishResult:
        write_reports(reporting_coverage=reports.reporting_coverage(ledger))
        coverage_df = read_report(spark, output, "reporting_coverage", portuguese)
        complete_years = sorted(
            year
            for year, entity_count in coverage_df.collect()
            if entity_count >= settings.min_entities
        )
        return PublishResult(complete_years, max(complete_years, default=None))

    result, input_df = run_concurrently(
        spark, [write_coverage, partial(_materialize_report_input, ledger, settings)]
    )
    reference_year_df = input_df.filter(col("year") == lit(result.reference_year))
    write_reports(
        execution_rate=reports.execution_rate(input_df),
        execution_ranking=reports.execution_ranking(input_df),
        focus_vs_mean=reports.focus_vs_mean(input_df, settings),
        per_capita_spending=reports.per_capita_report(reference_year_df).drop("year"),
        subfunction_breakdown=reports.subfunction_report(reference_year_df, settings),
    )
    log.info(
        "Complete years: %s. Reference year: %s.",
        result.complete_years,
        result.reference_year,
    )
    return result


def publish_charts(
    spark: SparkSession, table: str, output: str, settings: ReportSettings = DEFAULTS
) -> dict[str, DataFrame]:
    """Overwrite ``<output>/<chart>`` with each chart's dataset as Parquet, and return the stored datasets."""
    ledger = read_ledger_table(spark, table)
    input_df = _materialize_report_input(ledger, settings)

    def publish_chart(name: str) -> DataFrame:
        source_df = ledger if CHARTS[name] is charts.coverage_status_chart else input_df
        return replace_parquet(
            CHARTS[name](source_df, settings), join_path(output, name)
        )

    return dict(
        zip(
            CHARTS,
            run_concurrently(spark, [partial(publish_chart, name) for name in CHARTS]),
        )
    )
