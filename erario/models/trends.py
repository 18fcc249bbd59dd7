"""Least-squares linear regressions, fitted with aggregate functions to avoid collecting any group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    covar_pop,
    ln,
    regr_intercept,
    regr_slope,
    try_divide,
    var_pop,
    when,
)

from erario.operators.cells import SERIES_KEYS, cell_payments, cell_per_capita
from erario.operators.ledger import reference_year
from erario.settings import DEFAULTS, ReportSettings

MIN_POINTS = 3


def per_capita_forecast(
    ledger: DataFrame, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Fit each series' per capita trend through the latest complete year, and forecast one year ahead.

    Years are measured relative to the forecast year, which makes the forecast the regression
    intercept and avoids catastrophic cancellation.
    """
    latest_year = reference_year(ledger, settings.min_entities)
    history = cell_per_capita(ledger.filter(col("year") <= latest_year)).withColumn(
        "forecast_year", latest_year + 1
    )
    year_offset = col("year") - col("forecast_year")
    return (
        history.groupBy(*SERIES_KEYS)
        .agg(
            count("*").alias("year_count"),
            regr_slope("per_capita", year_offset).alias("slope"),
            F.max("forecast_year").alias("forecast_year"),
            regr_intercept("per_capita", year_offset).alias("forecast"),
        )
        .filter(col("year_count") >= MIN_POINTS)
    )


def population_elasticity(ledger: DataFrame) -> DataFrame:
    """Regress log payments on log population for each function and year.

    An elasticity of 1 means that spending grows in proportion to population; above 1, larger
    municipalities spend more per capita.
    """
    observations = cell_payments(ledger).filter(
        (col("paid") > 0) & (col("population") > 0)
    )
    y, x = ln("paid"), ln("population")
    r_squared = try_divide(covar_pop(y, x) ** 2, var_pop(x) * var_pop(y))
    return (
        observations.groupBy("year", "function_code")
        .agg(
            count("*").alias("entity_count"),
            regr_slope(y, x).alias("elasticity"),
            regr_intercept(y, x).alias("intercept"),
            when(F.min("paid") < F.max("paid"), r_squared).alias("r_squared"),
            count_distinct("population").alias("populations"),
        )
        .filter(col("populations") >= MIN_POINTS)
        .drop("populations")
    )
