"""Rank statements for manual review by anomaly score."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    ln,
    log1p,
    sqrt,
    struct,
    try_divide,
    when,
)

from erario.functions.money import ratio, total
from erario.operators.cells import (
    SERIES_KEYS,
    STATEMENT_KEYS,
    cell_balances,
    previous_year_value,
)
from erario.operators.order_statistics import exact_quantiles, with_position
from erario.sources.scratch import materialize

SIGNALS = [
    "mix_distance",
    "mix_change",
    "paid_ratio",
    "verified_ratio",
    "carry_over_gap",
    "paid_growth",
]

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

# Lower bound on the spread, because valid statements have identical values for some signals.
_MIN_SPREAD = 0.01


def _hellinger(share_col: str, other_share_col: str) -> Column:
    """Aggregate two share columns into their Hellinger distance, from 0 (identical) to 1 (disjoint)."""
    overlap = coalesce(F.sum(sqrt(col(share_col) * col(other_share_col))), lit(0.0))
    return when(
        count(share_col) > 0, sqrt(greatest(F.round(1 - overlap, 12), lit(0.0)))
    )


def compute_statement_signals(ledger: DataFrame) -> DataFrame:
    """Compute six anomaly signals per statement with an entity code and function rows. Undefined signals are null.

    * ``mix_distance``: Hellinger distance between its payment shares and the year's average shares.
    * ``mix_change``: Hellinger distance from its own shares in the previous year.
    * ``paid_ratio`` and ``verified_ratio``: paid and verified amounts divided by commitments.
    * ``carry_over_gap``: the share of commitments that is neither paid nor carried over.
    * ``paid_growth``: year-over-year log growth in payments.
    """
    clamped_paid = greatest("paid", lit(0))
    cells = materialize(
        cell_balances(ledger)
        .repartition("entity_code")
        .withColumn(
            "share",
            ratio(
                clamped_paid,
                F.sum(clamped_paid).over(Window.partitionBy(*STATEMENT_KEYS)),
            ),
        )
        .withColumn("prior_share", previous_year_value("share", SERIES_KEYS))
    )
    # Small enough to broadcast: at most 100 function codes per year.
    average_shares = (
        cells.groupBy("year", "function_code")
        .agg(F.sum("share").alias("shares"))
        .withColumn(
            "typical_share",
            try_divide("shares", F.sum("shares").over(Window.partitionBy("year"))),
        )
    )
    committed = when(total("committed") > 0, total("committed"))
    statements = (
        cells.join(broadcast(average_shares), ["year", "function_code"])
        .groupBy(*STATEMENT_KEYS)
        .agg(
            _hellinger("share", "typical_share").alias("mix_distance"),
            _hellinger("share", "prior_share").alias("mix_change"),
            ratio(total("paid"), committed).alias("paid_ratio"),
            ratio(total("verified"), committed).alias("verified_ratio"),
            ratio(committed - total("paid") - total("carried"), committed).alias(
                "carry_over_gap"
            ),
            ln(total(clamped_paid)).alias("log_paid"),
        )
        .withColumn(
            "paid_growth",
            col("log_paid") - previous_year_value("log_paid", ["entity_code"]),
        )
    )
    has_prior_year = col("paid_growth").isNotNull()
    return statements.withColumn(
        "mix_change", when(has_prior_year, col("mix_change"))
    ).select(*STATEMENT_KEYS, *SIGNALS)


def unusual_statement_scores(ledger: DataFrame) -> DataFrame:
    """Return each statement's anomaly ``score``, 1-based rank (``review_place``), strongest signal and all signals.

    Signals are converted to robust z-scores using the median and IQR, so outliers cannot inflate
    the scale. The score sums ``ln(1 + z^2)`` over the signals, the surprisal under a heavy-tailed
    distribution, so several anomalous signals together outweigh a single extreme one.
    """
    statements = materialize(compute_statement_signals(ledger))
    signal_values = statements.unpivot(STATEMENT_KEYS, SIGNALS, "signal", "value")
    quartiles = exact_quantiles(
        signal_values, ["signal"], "value", {"q1": 0.25, "median": 0.5, "q3": 0.75}
    )
    robust_std = greatest((col("q3") - col("q1")) / _NORMAL_IQR, lit(_MIN_SPREAD))
    z = (col("value") - col("median")) / robust_std
    strongest_signal = F.max(
        when(z.isNotNull(), struct(F.abs(z), "signal", z.alias("z")))
    )
    scored = (
        signal_values.join(broadcast(quartiles), "signal", "left")
        .groupBy(*STATEMENT_KEYS)
        .agg(
            coalesce(F.round(F.sum(log1p(z * z)), 6), lit(0.0)).alias("score"),
            strongest_signal["signal"].alias("main_signal"),
            strongest_signal["z"].alias("main_deviation"),
            *(
                F.max(when(col("signal") == name, col("value"))).alias(name)
                for name in SIGNALS
            ),
        )
    )
    ranked = with_position(scored, [desc("score"), *STATEMENT_KEYS])
    return ranked.select((col("position") + 1).alias("review_place"), *scored.columns)
