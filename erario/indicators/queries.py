"""Entry points that build the indicators and chart datasets from a data directory, using the default settings."""

from pyspark.sql import DataFrame, SparkSession

from erario.indicators import charts, figures, reports
from erario.sources.tables import read_ledger


def reporting_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reporting entities per year."""
    return reports.reporting_coverage(read_ledger(spark, data_dir))


def execution_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of commitments paid, by entity, function and year."""
    return reports.execution_rate(read_ledger(spark, data_dir))


def execution_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank entities by mean yearly execution rate."""
    return reports.execution_ranking(read_ledger(spark, data_dir))


def per_capita_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-capita payments for the latest complete year."""
    return reports.per_capita_spending(read_ledger(spark, data_dir))


def focus_vs_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the focus entity's health and education payments with the mean."""
    return reports.focus_vs_mean(read_ledger(spark, data_dir))


def subfunction_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down health payments by subfunction for the latest complete year."""
    return reports.subfunction_breakdown(read_ledger(spark, data_dir))


def yearly_execution_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly totals and execution rates that the ranking is based on."""
    return figures.yearly_execution(read_ledger(spark, data_dir))


def report_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first rows of the execution-rate and per-capita reports."""
    return reports.report_previews(read_ledger(spark, data_dir))


def coverage_status_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data for reporting entities per year, flagged as full or complete."""
    return charts.coverage_status_chart(read_ledger(spark, data_dir))


def ranking_vs_median_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data for the execution ranking and its median."""
    return charts.ranking_vs_median_chart(read_ledger(spark, data_dir))


def per_capita_panel_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return panel chart data for per-capita health and education payments."""
    return charts.per_capita_panel_chart(read_ledger(spark, data_dir))


def focus_trend_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line chart data for the focus entity's payments and the mean over time."""
    return charts.focus_trend_chart(read_ledger(spark, data_dir))


def subfunction_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data for health payments by subfunction."""
    return charts.subfunction_chart(read_ledger(spark, data_dir))
