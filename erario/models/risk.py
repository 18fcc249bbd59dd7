"""Predict which entities will pay under 90% of what they commit to a function.

A logistic regression is trained on past pairs of consecutive years, using series, entity and
function history to predict the next year's outcome. It then scores features from the year before
the latest complete year, and is evaluated on the latest complete year's held-out outcomes.
"""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    lead,
    tanh,
    try_divide,
    when,
)

from erario.functions.money import multiply_exact
from erario.operators.cells import CELL_KEYS, SERIES_KEYS, cell_rates
from erario.operators.ledger import reference_year
from erario.running import log, log_rows, run_concurrently
from erario.settings import DEFAULTS, ReportSettings
from erario.sources.parquet import replace_parquet
from erario.sources.scratch import materialize
from erario.sources.storage import join_path

# Distance from the threshold, in percentage points, at which a rate is clearly low or clearly safe.
_MARGIN_SCALE = 15


@dataclass(frozen=True)
class RiskForecast:
    """Predictions and evaluation metrics from a risk model run.

    Attributes:
        scores: ``prior_pct``, ``risk`` and the outcome ``was_low`` per entity and function.
        quality: Outcome count, ROC AUC and mean squared error, for the model and for a
            persistence baseline that assumes next year's rate will match this year's.
    """

    scores: DataFrame
    quality: DataFrame


def _margin(rate: Column, threshold_pct: float) -> Column:
    """Scale a rate's distance from the threshold to [-1, 1], so that a unit error cannot dominate a mean."""
    return tanh((rate - threshold_pct) / _MARGIN_SCALE)


def _baseline_risk(threshold_pct: float) -> Column:
    """Compute a baseline risk from the prior year's rate alone: a lower rate gives a higher risk."""
    return (1 - _margin(col("prior_pct"), threshold_pct)) / 2


def _build_examples(
    ledger: DataFrame, settings: ReportSettings, threshold_pct: float
) -> DataFrame:
    """Build features for each series and year before the reference year, labelled with the next year's outcome.

    To prevent leakage, every feature window ends at the row's own year. Only the label looks ahead.
    """
    latest_year = reference_year(ledger, settings.min_entities)
    rates = materialize(
        cell_rates(ledger.filter(col("year") <= latest_year)).select(
            *CELL_KEYS,
            "rate",
            _margin(col("rate"), threshold_pct).alias("margin"),
            (
                multiply_exact(col("paid"), 100)
                < multiply_exact(col("committed"), threshold_pct)
            )
            .cast("double")
            .alias("low"),
            (latest_year - col("year")).alias("years_back"),
        )
    )
    # Small enough to broadcast: at most 100 function codes per year.
    function_margins = rates.groupBy("function_code", "year").agg(
        avg("margin").alias("function_margin")
    )
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("year")
    entity_window = Window.partitionBy("entity_code").orderBy("year")
    features = [
        col("margin"),
        avg("margin").over(series_window),
        avg("low").over(series_window),
        avg("margin").over(
            entity_window.rangeBetween(Window.currentRow, Window.currentRow)
        ),
        avg("margin").over(entity_window),
        avg("low").over(entity_window),
        col("function_margin"),
    ]
    label = when(
        lead("year").over(series_window) == col("year") + 1,
        lead("low").over(series_window),
    )
    return (
        rates.join(broadcast(function_margins), ["function_code", "year"])
        .repartition("entity_code")
        .select(
            *SERIES_KEYS,
            "years_back",
            col("rate").alias("prior_pct"),
            array(*features).alias("features"),
            label.alias("label"),
        )
        .filter(col("years_back") > 0)
    )


def _evaluate_predictions(scores: DataFrame, threshold_pct: float) -> DataFrame:
    """Compute ROC AUC and MSE for the model and the baseline from risk histograms of at most 10,001 bins each."""
    risk = col("risk")
    label = col("was_low").cast("int")
    predictions = scores.filter(label.isNotNull()).unpivot(
        "was_low",
        [risk.alias("model"), _baseline_risk(threshold_pct).alias("rule_of_thumb")],
        "predictor",
        "risk",
    )
    histogram = predictions.groupBy("predictor", F.round(risk, 4).alias("bar")).agg(
        F.sum(label).alias("low"),
        F.sum(1 - label).alias("safe"),
        F.sum((risk - label) ** 2).alias("error"),
    )
    positives, negatives = col("low"), col("safe")
    negatives_below = (
        F.sum(negatives).over(Window.partitionBy("predictor").orderBy("bar"))
        - negatives / 2
    )
    return (
        histogram.withColumn("safe_below", negatives_below)
        .groupBy("predictor")
        .agg(
            F.sum(positives + negatives).alias("outcomes"),
            try_divide(
                F.sum(positives * col("safe_below")),
                F.sum(positives).cast("double") * F.sum(negatives),
            ).alias("roc_area"),
            (F.sum("error") / F.sum(positives + negatives)).alias("mean_squared_error"),
        )
    )


def low_execution_risk(
    ledger: DataFrame,
    output_dir: str,
    settings: ReportSettings = DEFAULTS,
    threshold_pct: float = 90,
) -> RiskForecast:
    """Train the model, score the latest complete year, and save ``<output_dir>/model`` and ``<output_dir>/quality``.

    If the training data does not contain both classes, no model is trained or saved and the
    scores fall back to the baseline risk.
    """
    examples = materialize(_build_examples(ledger, settings, threshold_pct)).withColumn(
        "features", array_to_vector("features")
    )
    training = examples.filter(col("years_back") > 1).dropna(subset="label")
    holdout = examples.filter("years_back = 1")
    write_jobs = []
    if training.select("label").distinct().count() == 2:
        model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(training)
        predictions = model.transform(holdout).withColumn(
            "risk", vector_to_array("probability")[1]
        )
        write_jobs.append(
            lambda: model.write().overwrite().save(join_path(output_dir, "model"))
        )
    else:
        log.warning(
            "The earlier years do not hold both low and safe outcomes, so no model was trained."
        )
        predictions = holdout.withColumn("risk", _baseline_risk(threshold_pct))

    scores = predictions.select(
        *SERIES_KEYS, "prior_pct", "risk", (col("label") == 1).alias("was_low")
    )
    write_jobs.append(
        lambda: replace_parquet(
            _evaluate_predictions(scores, threshold_pct),
            join_path(output_dir, "quality"),
        )
    )
    metrics = run_concurrently(ledger.sparkSession, write_jobs)[-1]
    log_rows("Risk model", metrics)
    return RiskForecast(scores, metrics)
