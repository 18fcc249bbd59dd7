"""Decompose execution rates into entity effects and function effects.

The model is ``rate = mean + entity effect + function effect``, fitted by ridge regression. Given the
function effects, each entity's effect is a shrunken mean of its own residuals. Substituting that
leaves a linear system in the function effects alone, with at most 100 unknowns, whose coefficients
come from one distributed sum over the entities. The solution is exact and needs no iteration.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    map_from_arrays,
    map_from_entries,
    struct,
    transform,
)

from erario.functions.money import multiply_exact
from erario.operators.cells import SERIES_KEYS, cell_rates
from erario.operators.vectors import distributed_sum, dot
from erario.sources.scratch import materialize


def _entity_totals(ledger: DataFrame, max_pct: float) -> DataFrame:
    """Count and sum each entity's rates between 0 and ``max_pct``, overall and in a ``by_function`` map."""
    paid = col("paid")
    valid_rates = cell_rates(ledger).filter(
        (paid >= 0)
        & (multiply_exact(paid, 100) <= multiply_exact(col("committed"), max_pct))
    )
    series_totals = valid_rates.groupBy(*SERIES_KEYS).agg(
        count("*").alias("rate_count"), F.sum("rate").alias("rate_sum")
    )
    map_entry = struct("function_code", struct("rate_count", "rate_sum"))
    return series_totals.groupBy("entity_code").agg(
        F.sum("rate_count").alias("rate_count"),
        F.sum("rate_sum").alias("rate_sum"),
        map_from_entries(collect_list(map_entry)).alias("by_function"),
    )


def execution_effects(
    ledger: DataFrame, penalty: float = 10, max_pct: float = 200
) -> DataFrame:
    """Return each entity's rate adjusted for its function mix, and each function's rate adjusted for its entity mix.

    The ridge ``penalty`` shrinks every effect towards zero, like adding that many observations at the mean.
    """
    entity_totals = materialize(_entity_totals(ledger, max_pct))
    function_totals = (
        entity_totals.select(explode("by_function").alias("function_code", "own"))
        .groupBy("function_code")
        .agg(
            F.sum("own.rate_count").alias("rate_count"),
            F.sum("own.rate_sum").alias("rate_sum"),
        )
    )
    codes, counts, sums = (
        column.to_numpy()
        for column in function_totals.toArrow().sort_by("function_code").columns
    )
    mean = float(sums.sum() / max(counts.sum(), 1))

    code_array = lit(codes.tolist()).cast("array<string>")
    counts_by_function = transform(
        code_array,
        lambda code: coalesce(col("by_function")[code]["rate_count"], lit(0.0)),
    )
    residual = col("rate_sum") - mean * col("rate_count")
    weight = 1 / (col("rate_count") + penalty)
    entity_terms = distributed_sum(
        entity_totals.select(
            concat(counts_by_function, array(residual, weight)).alias("vector")
        ),
        lambda batch: (batch[:, :-2] * batch[:, -1:]).T @ batch[:, :-1],
        (len(codes), len(codes) + 1),
    )
    solution = np.linalg.solve(
        np.diag(counts + penalty) - entity_terms[:, :-1],
        sums - mean * counts - entity_terms[:, -1],
    )
    effects = lit(solution.tolist()).cast("array<double>")

    function_effect_sum = dot(counts_by_function, effects)
    function_effect = map_from_arrays(code_array, effects)[col("function_code")]

    def select_adjusted_rates(df: DataFrame, key: str, effect: Column) -> DataFrame:
        return df.select(key, "rate_count", (mean + effect).alias("adjusted_pct"))

    return (
        select_adjusted_rates(
            entity_totals, "entity_code", (residual - function_effect_sum) * weight
        )
        .unionByName(
            select_adjusted_rates(function_totals, "function_code", function_effect),
            allowMissingColumns=True,
        )
        .select(*SERIES_KEYS, "rate_count", "adjusted_pct")
    )
