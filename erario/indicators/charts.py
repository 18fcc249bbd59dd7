"""Datasets for the five charts, sorted in plotting order and usable with any plotting library."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, col, desc_nulls_last

from erario.functions import labels
from erario.functions.money import BILLION, MILLION, in_units
from erario.indicators import figures
from erario.operators.ledger import entities_per_year
from erario.operators.order_statistics import (
    ranks_from_positions,
    quantiles_from_positions,
    value_positions,
)
from erario.settings import DEFAULTS, ReportSettings
from erario.sources.scratch import materialize


def coverage_status_chart(
    ledger: DataFrame, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Count reporting entities per year. Full means exactly the expected count; complete means at least the minimum."""
    entity_count = col("entity_count")
    return (
        entities_per_year(ledger)
        .withColumns(
            {
                "is_full": entity_count == settings.expected_entities,
                "is_complete": entity_count >= settings.min_entities,
                "year_label": col("year").cast("string"),
            }
        )
        .orderBy("year")
    )


def ranking_vs_median_chart(
    ledger: DataFrame, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Rank entities by mean execution rate, with the median of the rounded rates as a reference line."""
    metric = "mean_execution_pct"
    entity = col("entity")
    ranking = materialize(figures.mean_execution(ledger))
    positions = value_positions(ranking, [], metric)
    median = (
        quantiles_from_positions(positions, [], metric, {"median": 0.5})
        .select("median")
        .scalar()
    )
    return (
        ranking.join(ranks_from_positions(positions, [], metric), metric, "left")
        .select(
            "entity",
            metric,
            labels.short_name(entity).alias("short_name"),
            labels.is_focus(entity, settings.focus).alias("is_focus"),
            "place",
            median.alias("median_pct"),
            labels.format_percent(col(metric)).alias("bar_label"),
        )
        .orderBy(desc_nulls_last(metric), "entity")
    )


def per_capita_panel_chart(
    ledger: DataFrame, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Build one panel of per-capita payments for each configured account; ``panel_max`` scales its axis."""
    entity = col("entity")
    panel_rows = ledger.filter(
        (col("year") == settings.chart_year)
        & col("account").isin(*settings.panel_accounts)
    )
    bars = figures.paid_per_capita(panel_rows)
    panel_maxima = bars.groupBy("account").agg(F.max("per_capita").alias("panel_max"))
    # Safe to broadcast: there is at most one row per configured account.
    return (
        bars.join(broadcast(panel_maxima), "account")
        .select(
            "entity",
            "account",
            "population",
            "per_capita",
            labels.short_name(entity).alias("short_name"),
            labels.is_focus(entity, settings.focus).alias("is_focus"),
            "panel_max",
            labels.format_currency(col("per_capita")).alias("bar_label"),
        )
        .orderBy(
            "account", *map(asc_nulls_last, ["per_capita", "entity", "population"])
        )
    )


def focus_trend_chart(
    ledger: DataFrame, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Return yearly time series of the focus entity's payments and the mean payment, in millions."""
    trends = figures.focus_and_mean(
        ledger, col("account").isin(*settings.panel_accounts), settings
    )
    return trends.select(
        "year",
        "account",
        in_units(col("focus_paid"), MILLION).alias("focus_millions"),
        in_units(col("mean_paid"), MILLION).alias("mean_millions"),
    ).orderBy("account", "year")


def subfunction_chart(
    ledger: DataFrame, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Return the configured function's payments by subfunction for the chart year, in billions."""
    subfunction_totals = figures.paid_per_subfunction(
        ledger.filter(col("year") == settings.chart_year), settings.breakdown_code
    )
    bars = subfunction_totals.select(
        "account", in_units(col("paid"), BILLION).alias("paid_billions")
    )
    return bars.orderBy(desc_nulls_last("paid_billions"), "account")
