"""Additive decompositions of headline metrics, showing what drives a change or a gap."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, ln, try_divide

from erario.functions.money import percentage, ratio, total
from erario.operators.cells import (
    SERIES_KEYS,
    STATEMENT_KEYS,
    cell_per_capita,
    cell_rates,
    previous_year_value,
)


def _weighted_mean(value: Column, weight_col: str) -> Column:
    """Return an aggregate for the mean of ``value`` weighted by ``weight_col``; null if the weights sum to zero."""
    weight = col(weight_col).cast("double")
    return try_divide(F.sum(weight * value), F.sum(weight))


def execution_change_split(ledger: DataFrame) -> DataFrame:
    """Decompose the year-over-year change in each entity's overall execution rate (Kitagawa, 1955).

    ``rate_effect`` is the part of the change, in percentage points, due to rate changes within
    functions. ``mix_effect`` is the rest, due to commitments shifting between functions with high and
    low rates. Only functions with a rate in both years are included, and the years must be consecutive.
    """
    rate = col("rate")
    prior_rate = col("prior_rate")
    rate_change = rate - prior_rate
    midpoint_rate = (rate + prior_rate) / 2
    rate_effect = (
        _weighted_mean(rate_change, "committed")
        + _weighted_mean(rate_change, "prior_committed")
    ) / 2
    mix_effect = _weighted_mean(midpoint_rate, "committed") - _weighted_mean(
        midpoint_rate, "prior_committed"
    )
    return (
        cell_rates(ledger)
        # Repartition by entity so that the window and the aggregation share one shuffle.
        .repartition("entity_code")
        .withColumns(
            {
                f"prior_{name}": previous_year_value(name, SERIES_KEYS)
                for name in ("committed", "paid", "rate")
            }
        )
        .filter(prior_rate.isNotNull())
        .groupBy(*STATEMENT_KEYS)
        .agg(
            count("*").alias("function_count"),
            percentage(total("prior_paid"), total("prior_committed")).alias(
                "prior_execution_pct"
            ),
            percentage(total("paid"), total("committed")).alias("execution_pct"),
            rate_effect.alias("rate_effect"),
            mix_effect.alias("mix_effect"),
        )
    )


def per_capita_inequality(ledger: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Compute Theil's T index of per-capita payments for each function and year.

    ``theil`` is 0 when every entity pays the same per capita. It is the sum of ``between_states`` and
    ``within_states``; entity codes not on the roster are grouped as one separate state. Entities with a
    negative total or no population are excluded, and the indices are null where nothing was paid.
    """
    state_stats = (
        cell_per_capita(ledger)
        .filter(col("paid") >= 0)
        .join(municipalities.select("entity_code", "state"), "entity_code", "left")
        .groupBy("year", "function_code", "state")
        .agg(
            count("*").alias("entity_count"),
            total("paid").alias("paid"),
            F.sum("population").alias("population"),
            _weighted_mean(ln("per_capita"), "paid").alias("entity_level"),
        )
    )
    # Payment-weighted mean of log per-capita payments at the entity, state and overall levels.
    entity_mean_log = _weighted_mean(col("entity_level"), "paid")
    state_mean_log = _weighted_mean(ln(ratio(col("paid"), col("population"))), "paid")
    overall_mean_log = ln(ratio(total("paid"), F.sum("population")))
    return state_stats.groupBy("year", "function_code").agg(
        F.sum("entity_count").alias("entity_count"),
        count("*").alias("state_count"),
        (entity_mean_log - overall_mean_log).alias("theil"),
        (state_mean_log - overall_mean_log).alias("between_states"),
        (entity_mean_log - state_mean_log).alias("within_states"),
    )
