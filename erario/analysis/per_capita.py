"""Per-capita spending: trends, state aggregates, peer benchmarks and distributions.

Aggregates by function code and year are broadcast: codes have two digits, so there are at most
100 rows per year regardless of how many entities report.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    first,
    lit,
    map_from_entries,
    percentile_approx,
    struct,
    when,
)

from erario.functions.labels import is_focus
from erario.functions.money import DOUBLE_TOLERANCE, ratio, total
from erario.indicators.figures import paid_per_capita
from erario.operators.balance import join_summary
from erario.operators.cells import (
    CELL_KEYS,
    SERIES_KEYS,
    cell_per_capita,
    previous_year_value,
)
from erario.operators.ledger import filter_to_reference_year
from erario.operators.order_statistics import (
    exact_quantiles,
    ranks_from_positions,
    quantiles_from_positions,
    value_positions,
)
from erario.settings import DEFAULTS, ReportSettings
from erario.sources.scratch import materialize

# Population band -> exclusive upper bound.
POPULATION_BANDS = {"small": 20_000, "medium": 100_000, "large": 500_000}
LARGEST_BAND = "metro"

PERCENTILES = {"p10": 0.10, "p50": 0.50, "p90": 0.90, "p99": 0.99}


def _select_per_capita_series(ledger: DataFrame, settings: ReportSettings) -> DataFrame:
    per_capita_df = cell_per_capita(
        ledger.filter(col("year").between(settings.first_year, settings.last_year))
    )
    return per_capita_df.filter(
        col("function_code").isin(*settings.function_codes)
    ).select(*CELL_KEYS, "per_capita")


def _with_growth(series: DataFrame, prefix: str, first_year: int) -> DataFrame:
    """Add the year-over-year change in ``<prefix>per_capita`` and an index with ``first_year`` = 100."""
    value = col(f"{prefix}per_capita")
    prior_value = previous_year_value(value, SERIES_KEYS)
    base_value = first(when(col("year") == first_year, value)).over(
        Window.partitionBy(*SERIES_KEYS).orderBy("year")
    )
    return series.withColumns(
        {
            f"{prefix}change_pct": when(
                prior_value > 0, 100 * (value / prior_value - 1)
            ),
            f"{prefix}index_{first_year}": when(
                base_value > 0, 100 * (value / base_value)
            ),
        }
    )


def per_capita_trend(
    ledger: DataFrame, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Compute each entity's yearly per-capita change and index (first year = 100) for the configured functions."""
    return _with_growth(
        _select_per_capita_series(ledger, settings), "", settings.first_year
    )


def real_per_capita_trend(
    ledger: DataFrame, price_index: DataFrame, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Compute the per-capita trend at final-year prices. Years without a positive price index get null real values."""
    year = col("year")
    valid_indices = price_index.filter(
        year.between(settings.first_year, settings.last_year) & (col("index") > 0)
    )
    index_entry = struct(year.cast("int"), col("index").cast("double"))
    index_by_year = valid_indices.agg(map_from_entries(collect_list(index_entry)))
    real_per_capita = col("per_capita") * (
        index_by_year.scalar()[settings.last_year] / index_by_year.scalar()[year]
    )
    series = _select_per_capita_series(ledger, settings).withColumn(
        "real_per_capita", real_per_capita
    )
    return _with_growth(series, "real_", settings.first_year)


def state_per_capita(ledger: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Compute per-capita payments by roster state; entity codes not on the roster are grouped under a null state."""
    return (
        cell_per_capita(ledger)
        .join(municipalities.select("entity_code", "state"), "entity_code", "left")
        .groupBy("state", "year", "function_code")
        .agg(
            count("*").alias("entity_count"),
            total("paid").alias("paid"),
            F.sum("population").alias("population"),
        )
        .withColumn("per_capita", ratio(col("paid"), col("population")))
    )


def _population_band(population: Column) -> Column:
    band_exprs = (
        when(population < upper_bound, band)
        for band, upper_bound in POPULATION_BANDS.items()
    )
    return coalesce(*band_exprs, lit(LARGEST_BAND))


def population_band_benchmark(
    ledger: DataFrame, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Compare each entity's per-capita payments with its population band's median in the latest complete year."""
    peer_keys = ["band", "function_code"]
    median = col("band_median")
    per_capita_df = materialize(
        cell_per_capita(filter_to_reference_year(ledger, settings.min_entities)).select(
            *SERIES_KEYS,
            _population_band(col("population")).alias("band"),
            "per_capita",
        )
    )
    medians = exact_quantiles(
        per_capita_df, peer_keys, "per_capita", {"band_median": 0.5}
    )
    return per_capita_df.join(broadcast(medians), peer_keys).select(
        *per_capita_df.columns,
        col("value_count").alias("peer_count"),
        median,
        when(median > 0, col("per_capita") / median).alias("ratio_to_median"),
    )


def per_capita_outliers(ledger: DataFrame, iqr_multiplier: float = 3) -> DataFrame:
    """Find values more than ``iqr_multiplier`` interquartile ranges outside the quartiles of their function and year.

    A value on the threshold is not an outlier, even if floating-point error puts it slightly beyond.
    """
    group_keys = ["function_code", "year"]
    value = col("per_capita")
    q1 = col("q1")
    q3 = col("q3")
    per_capita_df = materialize(cell_per_capita(ledger).select(*CELL_KEYS, value))
    quartiles = exact_quantiles(
        per_capita_df, group_keys, "per_capita", {"q1": 0.25, "q3": 0.75}
    )
    max_distance = (
        iqr_multiplier * (q3 - q1) + (F.abs(q1) + F.abs(q3)) * DOUBLE_TOLERANCE
    )
    outlier_side = when(value - q3 > max_distance, "high").when(
        q1 - value > max_distance, "low"
    )
    flagged_df = per_capita_df.join(broadcast(quartiles), group_keys).select(
        *CELL_KEYS, value, q1, q3, outlier_side.alias("side")
    )
    return flagged_df.filter(col("side").isNotNull())


def approx_per_capita_quantiles(
    ledger: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate percentiles per function and year from mergeable sketches, each within ``rank_error`` in rank."""
    estimates = percentile_approx(
        "per_capita", list(PERCENTILES.values()), round(1 / rank_error)
    )
    return (
        cell_per_capita(ledger)
        .groupBy("year", "function_code")
        .agg(
            count("*").alias("value_count"),
            *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )


def focus_position_by_function(
    ledger: DataFrame, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Return the focus entity's rows from the per-capita report, with their rank and the function's median."""
    value = col("per_capita")
    median = col("median_per_capita")
    report = paid_per_capita(filter_to_reference_year(ledger, settings.min_entities))
    per_capita_df = materialize(report.select("entity", "account", "population", value))
    positions = value_positions(per_capita_df, ["account"], "per_capita")
    ranked_df = per_capita_df.filter(is_focus(col("entity"), settings.focus)).join(
        ranks_from_positions(positions, ["account"], "per_capita"),
        ["account", "per_capita"],
    )
    medians = quantiles_from_positions(
        positions, ["account"], "per_capita", {"median_per_capita": 0.5}
    )
    median_comparison = (
        when(value > median, "above").when(value < median, "below").otherwise("at")
    )
    return join_summary(ranked_df, medians, ["account"]).select(
        *per_capita_df.columns,
        "place",
        "ranked_count",
        median,
        median_comparison.alias("standing"),
    )


def focus_gap_by_size(
    ledger: DataFrame, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Decompose the focus entity's gap to the mean payment into population size and per-capita spending.

    For each focus entity code, configured function and year, ``paid_ratio`` (its payments relative to the
    mean) is the product of ``size_ratio`` (its population relative to the mean) and ``level_ratio`` (its
    per-capita payments relative to those of all entities combined).
    """
    period_rows = ledger.filter(
        col("year").between(settings.first_year, settings.last_year)
    )
    per_capita_df = cell_per_capita(period_rows).filter(
        col("function_code").isin(*settings.function_codes)
    )
    focus_codes = (
        period_rows.filter(col("entity").contains(settings.focus))
        .select("entity_code")
        .distinct()
    )
    means = per_capita_df.groupBy("function_code", "year").agg(
        ratio(total("paid"), count("*")).alias("mean_paid"),
        avg("population").alias("mean_population"),
    )
    paid_ratio = when(col("mean_paid") > 0, col("paid") / col("mean_paid"))
    size_ratio = col("population") / col("mean_population")
    return (
        per_capita_df.join(focus_codes, "entity_code")
        .join(broadcast(means), ["function_code", "year"])
        .select(
            *CELL_KEYS,
            paid_ratio.alias("paid_ratio"),
            size_ratio.alias("size_ratio"),
            (paid_ratio / size_ratio).alias("level_ratio"),
        )
    )
