"""Union all reports, or all chart datasets, into one long-format table for tools that accept a single data source."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from erario.plans.publish import REPORT_COLUMNS, read_report

# Maps report column names to long-format column names.
_LONG_FORMAT_NAMES = {
    "entity_count": "figure",
    "execution_pct": "figure",
    "mean_execution_pct": "figure",
    "per_capita": "figure",
    "mean_paid": "figure",
    "focus_paid": "paid",
}


def report_rows(
    spark: SparkSession, output: str, portuguese: bool = False
) -> DataFrame:
    """Union the six reports published under ``output``, filling missing columns with null."""
    report_dfs = (
        read_report(spark, output, name, portuguese)
        .withColumnsRenamed(_LONG_FORMAT_NAMES)
        .withColumn("report", lit(name))
        for name in REPORT_COLUMNS
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), report_dfs
    )
    return combined_df.select(
        "report",
        "year",
        "entity",
        "account",
        "population",
        "committed",
        "paid",
        "figure",
    )


def chart_points(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return the data points of the five charts, each with its panel, category, series and highlight flag."""

    def select_points(
        chart: str, panel: Column, category_col: str, series_col: str, highlight: Column
    ) -> DataFrame:
        return datasets[chart].select(
            lit(chart).alias("chart"),
            panel.alias("panel"),
            col(category_col).cast("string").alias("category"),
            lit(series_col).alias("series"),
            col(series_col).cast("double").alias("figure"),
            highlight.alias("highlight"),
        )

    no_panel = lit(None).cast("string")
    account_panel = col("account")
    return reduce(
        DataFrame.unionByName,
        [
            select_points(
                "coverage_status_chart",
                no_panel,
                "year",
                "entity_count",
                col("is_full"),
            ),
            select_points(
                "ranking_vs_median_chart",
                no_panel,
                "short_name",
                "mean_execution_pct",
                col("is_focus"),
            ),
            select_points(
                "per_capita_panel_chart",
                account_panel,
                "short_name",
                "per_capita",
                col("is_focus"),
            ),
            select_points(
                "focus_trend_chart", account_panel, "year", "focus_millions", lit(True)
            ),
            select_points(
                "focus_trend_chart", account_panel, "year", "mean_millions", lit(False)
            ),
            select_points(
                "subfunction_chart", no_panel, "account", "paid_billions", lit(False)
            ),
        ],
    )
