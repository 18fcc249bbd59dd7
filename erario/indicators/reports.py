"""The six indicator reports, each sorted for publication with the key columns as tiebreakers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    lit,
    row_number,
)

from erario.functions.money import rounded_percentage
from erario.indicators import figures
from erario.operators.ledger import (
    entities_per_year,
    filter_to_reference_year,
    pair_stages,
)
from erario.settings import DEFAULTS, ReportSettings


def _execution_rate_order() -> list[Column]:
    return [
        desc("year"),
        asc("account"),
        desc_nulls_last("execution_pct"),
        asc("entity"),
    ]


def _per_capita_order() -> list[Column]:
    return [
        asc("account"),
        desc_nulls_last("per_capita"),
        asc_nulls_last("entity"),
        asc_nulls_last("population"),
    ]


def reporting_coverage(ledger: DataFrame) -> DataFrame:
    """Count reporting entities per year. Use this to check completeness before comparing years."""
    return entities_per_year(ledger).orderBy("year")


def execution_rate(ledger: DataFrame) -> DataFrame:
    """Compute the percentage of commitments paid per entity, function and year, including incomplete years.

    The rate is not capped, since payments of earlier commitments can push it past 100.
    """
    stage_totals = pair_stages(ledger, ["entity", "account", "year"])
    rate = rounded_percentage(col("paid"), col("committed"))
    return stage_totals.withColumn("execution_pct", rate).orderBy(
        *_execution_rate_order()
    )


def execution_ranking(ledger: DataFrame) -> DataFrame:
    """Rank entities by mean yearly execution rate, highest first."""
    return figures.mean_execution(ledger).orderBy(
        desc_nulls_last("mean_execution_pct"), "entity"
    )


def per_capita_report(year_rows: DataFrame) -> DataFrame:
    """Compute per-capita payments from one year's rows, highest first within each function."""
    return figures.paid_per_capita(year_rows).orderBy(*_per_capita_order())


def per_capita_spending(
    ledger: DataFrame, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Compute per-capita payments for the latest complete year; empty if no year is complete."""
    return per_capita_report(
        filter_to_reference_year(ledger, settings.min_entities)
    ).drop("year")


def focus_vs_mean(ledger: DataFrame, settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Compare the focus entity's payments in the configured functions with the mean across all entities."""
    account_filter = figures.starts_with_code(settings.function_codes)
    return figures.focus_and_mean(ledger, account_filter, settings).orderBy(
        "account", "year"
    )


def subfunction_report(
    year_rows: DataFrame, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Break down one function's payments by subfunction from one year's rows, highest first."""
    subfunction_totals = figures.paid_per_subfunction(
        year_rows, settings.breakdown_code
    )
    return subfunction_totals.orderBy(desc_nulls_last("paid"), "account")


def subfunction_breakdown(
    ledger: DataFrame, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Break down one function's payments by subfunction for the latest complete year; empty if no year is complete."""
    return subfunction_report(
        filter_to_reference_year(ledger, settings.min_entities), settings
    )


def report_previews(
    ledger: DataFrame, settings: ReportSettings = DEFAULTS, row_count: int = 20
) -> DataFrame:
    """Return the first rows of the two long reports. Spark uses a per-task top-k instead of a full sort."""

    def build_preview(
        name: str, report: DataFrame, sort_order: list[Column], metric: str
    ) -> DataFrame:
        return report.limit(row_count).select(
            lit(name).alias("report"),
            row_number().over(Window.orderBy(*sort_order)).alias("row_no"),
            "entity",
            "account",
            "year",
            "paid",
            col(metric).alias("figure"),
        )

    per_capita = per_capita_report(
        filter_to_reference_year(ledger, settings.min_entities)
    )
    return build_preview(
        "execution_rate",
        execution_rate(ledger),
        _execution_rate_order(),
        "execution_pct",
    ).unionByName(
        build_preview(
            "per_capita_spending", per_capita, _per_capita_order(), "per_capita"
        )
    )
