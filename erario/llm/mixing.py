"""Mix sources to target weights by Pareto order sampling (Rosén, 1997).

If a source's target is 2.4 times its size, each of its documents gets two guaranteed copies. The
remaining 0.4 is sampled without replacement: documents are ranked by their random odds divided by
their inclusion odds, and selected in that order until the sample reaches its target word count.

Planning uses only a few numeric columns per document and produces one rank cutoff per source.
Applying the plan is a map-side operation, so document text is never shuffled.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    count,
    floor,
    inline,
    lag,
    lit,
    ln,
    log2,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from erario.llm.columns import text_or_empty, extract_words
from erario.sources.scratch import materialize

Source = str | None
Weights = Mapping[Source, float]
WeightRule = Callable[[Sequence[Source]], Weights]

_LEVELS_PER_DOUBLING = 8
# Log rank for documents with inclusion probability 1; random ranks are always far higher.
_ALWAYS_INCLUDE_RANK = -1000.0


@dataclass(frozen=True)
class MixSettings:
    """``total_share`` is the mix size relative to the corpus, and ``max_repeats`` caps the copies per document.

    Inclusion probabilities are proportional to a document's size to the power ``size_exponent``;
    0 samples uniformly regardless of length. Exceeding ``max_sources`` raises an error, because
    the plan holds one row per source and is broadcast.
    """

    total_share: float = 1.0
    max_repeats: int = 3
    size_exponent: float = 1.0
    seed: int = 0
    max_sources: int = 1_000_000


def repeating_weights(*pattern: float) -> WeightRule:
    """Return a rule that assigns ``pattern`` cyclically to the sources, sorted by code point with null last."""
    return lambda sources: dict(
        zip(sorted(sources, key=lambda name: (name is None, name)), cycle(pattern))
    )


def source_targets(
    sizes: Mapping[Source, int], weights: Weights, settings: MixSettings
) -> dict[Source, Fraction]:
    """Allocate the word budget by weight, capping sources at ``max_repeats`` and redistributing the excess by weight."""
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    remaining_words = Fraction(settings.total_share) * sum(sizes.values())
    remaining_weight = sum(positive_weights.values())
    targets = dict.fromkeys(sizes, Fraction(0))
    for source in sorted(
        positive_weights, key=lambda name: sizes[name] / positive_weights[name]
    ):
        uncapped_target = remaining_words * positive_weights[source] / remaining_weight
        targets[source] = min(
            uncapped_target, Fraction(settings.max_repeats * sizes[source])
        )
        remaining_words -= targets[source]
        remaining_weight -= positive_weights[source]
    return targets


def _build_sampling_frame(
    docs: DataFrame, settings: MixSettings, *passthrough_cols: Column
) -> DataFrame:
    """Compute each row's ``stratum``, ``size``, ``importance`` and random log-odds."""
    uniform = (
        shiftrightunsigned(xxhash64(lit(settings.seed), "doc_id", "text"), 12) + 0.5
    ) / 2**52
    sampling_frame = docs.select(
        *passthrough_cols,
        struct("source").alias("stratum"),
        F.size(extract_words(text_or_empty())).cast("long").alias("size"),
        ln(uniform / (1 - uniform)).alias("random_odds"),
    )
    # Quantise importance to a few levels, so that each source can be aggregated by level.
    level = F.round(log2("size") * _LEVELS_PER_DOUBLING) / _LEVELS_PER_DOUBLING
    return sampling_frame.withColumn(
        "importance", F.pow(2.0, level * settings.size_exponent)
    )


def _pareto_rank() -> Column:
    """Return the log ratio of random odds to inclusion odds, or null for a document that cannot be sampled."""
    inclusion_prob = col("scale") * col("importance")
    return when(inclusion_prob >= 1, _ALWAYS_INCLUDE_RANK).otherwise(
        col("random_odds") - ln(inclusion_prob / (1 - inclusion_prob))
    )


def _compute_quotas(
    sampling_frame: DataFrame, weights: Weights | WeightRule, settings: MixSettings
) -> DataFrame:
    """Compute each source's target, split into whole copies and the remaining words to sample."""
    totals = (
        sampling_frame.groupBy("stratum.source")
        .agg(F.sum("size"), count("*"))
        .take(settings.max_sources + 1)
    )
    if len(totals) > settings.max_sources:
        raise ValueError(f"source has more than {settings.max_sources} values.")
    sizes = {source: size for source, size, _ in totals}
    targets = source_targets(
        sizes, weights(list(sizes)) if callable(weights) else weights, settings
    )
    rows = []
    for source, size, num_docs in totals:
        whole_copies, sample_words = divmod(targets[source], size or 1)
        rows.append(
            (
                (source,),
                num_docs,
                size,
                float(targets[source]),
                whole_copies,
                float(sample_words),
            )
        )
    schema = (
        "stratum struct<source: string>, documents long, source_size long, "
        "target double, whole_copies int, sample_words double"
    )
    return materialize(
        sampling_frame.sparkSession.createDataFrame(rows, schema).coalesce(1)
    )


def _compute_scales(candidates: DataFrame) -> DataFrame:
    """Solve for the ``scale`` at which probabilities ``min(1, scale * importance)`` fill each sample in expectation.

    Fixing the probability at 1 for all levels above a given one makes the expected size linear in the scale. The
    true expectation is the minimum of those linear functions, so its solution is the maximum of their solutions.
    """
    levels = candidates.groupBy("stratum", "sample_words", "importance").agg(
        F.sum("size").alias("words")
    )
    source_window = Window.partitionBy("stratum")
    running_window = source_window.orderBy("importance")
    guaranteed_words = F.sum("words").over(source_window) - F.sum("words").over(
        running_window
    )
    solution = (col("sample_words") - guaranteed_words) / F.sum(
        col("words") * col("importance")
    ).over(running_window)
    return (
        levels.withColumn("scale", solution)
        .groupBy("stratum")
        .agg(F.max("scale").alias("scale"))
    )


def _compute_rank_cutoffs(candidates: DataFrame) -> DataFrame:
    """Find the rank at which each source's cumulative word count is closest to its sample size.

    Word counts are aggregated into rank bands, and only the band containing the cutoff is sorted. For a
    source with ``n`` documents, both steps hold about ``sqrt(n)`` rows in one task.
    """
    rank = col("rank")
    banded = candidates.withColumn("rank", _pareto_rank()).withColumn(
        "band", floor(rank * sqrt("documents") / 8)
    )
    aggregates = F.sum("size").alias("words"), F.max(rank).alias("top")
    bands = banded.groupBy("stratum", "sample_words", "band").agg(*aggregates)
    band_window = Window.partitionBy("stratum").orderBy("band")
    cutoff_band = (
        bands.withColumn("before", F.sum("words").over(band_window) - col("words"))
        .withColumn("floor", lag("top").over(band_window))
        .filter(
            (col("before") < col("sample_words"))
            & (col("sample_words") <= col("before") + col("words"))
        )
        .select(
            "stratum",
            "band",
            "floor",
            (col("sample_words") - col("before")).alias("missing"),
        )
    )
    ranks = (
        banded.join(broadcast(cutoff_band), ["stratum", "band"])
        .groupBy("stratum", "floor", "missing", "rank")
        .agg(F.sum("size").alias("words"))
    )
    midpoint = (
        F.sum("words").over(Window.partitionBy("stratum").orderBy("rank"))
        - col("words") / 2
    )
    candidate_cutoff = when(midpoint < col("missing"), col("rank")).otherwise(
        col("floor")
    )
    return (
        ranks.withColumn("cutoff", candidate_cutoff)
        .groupBy("stratum")
        .agg(F.max("cutoff").alias("cutoff"))
    )


class SourceMix:
    """A weighted mix of ``(doc_id, text, source)`` rows, planned eagerly on construction.

    ``weights`` maps sources to weights, or is a callable that builds that mapping from the list of sources.
    Sources without a weight are excluded, and null is treated as a separate source. A null or empty text has
    size 0 and gets only the guaranteed copies. Randomness depends only on the seed, id and text, so reruns are
    deterministic and duplicate rows are sampled together or not at all. A source misses its target by at most
    half of one draw. Other columns do not affect sampling, and empty input gives an empty mix.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights | WeightRule,
        settings: MixSettings = MixSettings(),
    ) -> None:
        self._docs = docs
        self._settings = settings
        sampling_frame = materialize(_build_sampling_frame(docs, settings))
        self._plan = _compute_quotas(sampling_frame, weights, settings)
        for step in (_compute_scales, _compute_rank_cutoffs):
            sampled_sources = broadcast(self._plan.filter(col("sample_words") > 0))
            candidates = sampling_frame.filter(col("size") > 0).join(
                sampled_sources, "stratum"
            )
            self._plan = materialize(
                self._plan.join(step(candidates), "stratum", "left")
            )

    def _allotted(self, passthrough_col: Column) -> DataFrame:
        is_sampled = (_pareto_rank() <= col("cutoff")).eqNullSafe(True)
        with_plan = _build_sampling_frame(
            self._docs, self._settings, passthrough_col
        ).join(broadcast(self._plan), "stratum")
        return with_plan.withColumn(
            "copies", col("whole_copies") + is_sampled.cast("int")
        )

    def allocation(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, source size and target, selected words (``taken``) and ``copies``."""
        selected_words = (col("size") * col("copies")).alias("taken")
        return self._allotted(col("doc_id")).select(
            "doc_id", "size", "source_size", "target", selected_words, "copies"
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus: each input row, with all its columns, once per allocated copy."""
        allocated = self._allotted(struct("*").alias("document"))
        return allocated.select(inline(array_repeat("document", col("copies"))))
