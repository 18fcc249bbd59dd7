"""Comparisons between years with different sets of reporting entities."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, when

from erario.functions import accounts
from erario.functions.money import zero_if_null, ratio, share_pct, total, sum_if
from erario.operators.cells import SERIES_KEYS, cell_payments, previous_year_value
from erario.operators.ledger import reference_year
from erario.settings import DEFAULTS, ReportSettings
from erario.vocabulary import PAID


def _growth_pct(current_col: str, prior_col: str) -> Column:
    return share_pct(col(current_col) - col(prior_col), col(prior_col))


def like_for_like_growth(ledger: DataFrame) -> DataFrame:
    """Compute each function's growth for entities present in both years, and its naive growth over all entities."""
    return (
        cell_payments(ledger)
        .withColumn("prior_paid", previous_year_value("paid", SERIES_KEYS))
        .groupBy("year", "function_code")
        .agg(
            count("prior_paid").alias("panel_count"),
            sum_if(col("prior_paid").isNotNull(), "paid").alias("paid"),
            total("prior_paid").alias("prior_paid"),
            total("paid").alias("all_paid"),
        )
        .withColumn(
            "all_prior_paid", previous_year_value("all_paid", ["function_code"])
        )
        .filter(col("panel_count") > 0)
        .withColumns(
            {
                "growth_pct": _growth_pct("paid", "prior_paid"),
                "naive_growth_pct": _growth_pct("all_paid", "all_prior_paid"),
            }
        )
        .drop("all_paid", "all_prior_paid")
    )


def incomplete_year_estimate(
    ledger: DataFrame, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Compute a ratio estimate of each function's total payments in the year after the latest complete one.

    Entities yet to report are assumed to have grown at the same rate as those that have. An entity with any
    row counts as having reported, so rows other than function payments are kept with a null function code.
    """
    base_year = reference_year(ledger, settings.min_entities)
    account = col("account")
    is_payment = (col("stage") == PAID) & accounts.is_function(account)
    period_rows = ledger.filter(
        col("entity_code").isNotNull() & col("year").between(base_year, base_year + 1)
    ).select(
        "entity_code",
        when(is_payment, accounts.leading_code(account)).alias("function_code"),
        "year",
        (col("year") == base_year).alias("is_base"),
        when(is_payment, col("amount")).alias("amount"),
    )
    is_base = col("is_base")
    is_reporter = col("is_reporter")
    series_totals = period_rows.groupBy(*SERIES_KEYS).agg(
        F.max(when(is_base, col("year"))).alias("base_year"),
        sum_if(is_base).alias("base_paid"),
        sum_if(~is_base).alias("new_paid"),
        bool_or(~is_base).alias("has_new_rows"),
    )
    function_totals = (
        series_totals.withColumn(
            "is_reporter",
            bool_or("has_new_rows").over(Window.partitionBy("entity_code")),
        )
        .groupBy("function_code")
        .agg(
            (F.max("base_year") + 1).alias("year"),
            zero_if_null(total("new_paid")).alias("reported_paid"),
            zero_if_null(sum_if(is_reporter, "base_paid")).alias("reporter_base"),
            zero_if_null(sum_if(~is_reporter, "base_paid")).alias("missing_base"),
        )
        .dropna(subset=["year", "function_code"])
    )
    reported_paid = col("reported_paid")
    reporter_base = col("reporter_base")
    missing_base = col("missing_base")
    estimate = when(
        reporter_base > 0,
        reported_paid.cast("double")
        * ratio(reporter_base + missing_base, reporter_base),
    )
    return function_totals.select(
        "year",
        "function_code",
        reported_paid,
        reporter_base,
        missing_base,
        estimate.alias("estimated_paid"),
    )
