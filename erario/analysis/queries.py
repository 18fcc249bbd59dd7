"""Queries that run the drill-down analyses on a data folder with the default settings."""

from pyspark.sql import DataFrame, SparkSession

from erario.analysis import (
    carry_over,
    concentration,
    dashboard,
    decomposition,
    execution,
    growth,
    per_capita,
)
from erario.sources.scratch import create_scratch_folder
from erario.sources.tables import read_ledger, read_table


def function_execution_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank entities by execution rate within each function and year."""
    return execution.function_execution_rank(read_ledger(spark, data_dir))


def best_worst_execution_by_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entities with the highest and lowest mean execution rate per function across all years."""
    return execution.best_worst_execution_by_function(read_ledger(spark, data_dir))


def persistent_low_execution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive years with an execution rate under 90%."""
    return execution.persistent_low_execution(read_ledger(spark, data_dir))


def subfunction_execution_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute execution rates by subfunction to show which ones account for the unpaid amounts."""
    return execution.subfunction_execution_rate(read_ledger(spark, data_dir))


def ranking_on_complete_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the execution ranking with and without incomplete years."""
    return execution.ranking_on_complete_years(read_ledger(spark, data_dir))


def execution_change_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the year-over-year change in each entity's execution rate into rate and mix effects."""
    return decomposition.execution_change_split(read_ledger(spark, data_dir))


def carry_over_by_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank functions by the share of their commitments that was carried over."""
    return carry_over.carry_over_by_function(read_ledger(spark, data_dir))


def overpayment_vs_prior_carry_over(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare payments in excess of commitments with the prior year's carry-over."""
    return carry_over.overpayment_vs_prior_carry_over(read_ledger(spark, data_dir))


def carry_over_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running carry-over backlog and the overpayments it does not cover."""
    return carry_over.compute_carry_over_backlog(read_ledger(spark, data_dir))


def per_capita_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in per-capita health and education payments."""
    return per_capita.per_capita_trend(read_ledger(spark, data_dir))


def real_per_capita_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inflation-adjusted year-over-year change in per-capita health and education payments."""
    return per_capita.real_per_capita_trend(
        read_ledger(spark, data_dir), read_table(spark, data_dir, "price_index")
    )


def state_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-capita payments for each state's municipalities combined."""
    return per_capita.state_per_capita(
        read_ledger(spark, data_dir), read_table(spark, data_dir, "municipalities")
    )


def per_capita_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose inequality in per-capita payments into between-state and within-state components."""
    municipalities = read_table(spark, data_dir, "municipalities")
    return decomposition.per_capita_inequality(
        read_ledger(spark, data_dir), municipalities
    )


def population_band_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark per-capita payments against municipalities in the same population band."""
    return per_capita.population_band_benchmark(read_ledger(spark, data_dir))


def per_capita_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in each function's per-capita payments using the interquartile range."""
    return per_capita.per_capita_outliers(read_ledger(spark, data_dir))


def approx_per_capita_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of per-capita payments."""
    return per_capita.approx_per_capita_quantiles(read_ledger(spark, data_dir))


def focus_position_by_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the focus entity's rank by per-capita payments for each function."""
    return per_capita.focus_position_by_function(read_ledger(spark, data_dir))


def focus_gap_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the focus entity's gap to the mean into population size and per-capita spending."""
    return per_capita.focus_gap_by_size(read_ledger(spark, data_dir))


def subfunction_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subfunction's share and cumulative share of its function's payments."""
    return concentration.subfunction_shares(read_ledger(spark, data_dir))


def cross_function_subfunctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each subfunction's payments across all functions that use it."""
    return concentration.cross_function_subfunctions(read_ledger(spark, data_dir))


def top_spenders_by_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten entities by payments for each function and year."""
    return concentration.top_spenders_by_function(read_ledger(spark, data_dir))


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth for the entities that reported in both years."""
    return growth.like_for_like_growth(read_ledger(spark, data_dir))


def incomplete_year_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the incomplete year's total payments once all entities have reported."""
    return growth.incomplete_year_estimate(read_ledger(spark, data_dir))


def stage_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot all five stages into columns for each entity, year and function."""
    return dashboard.stage_wide_table(read_ledger(spark, data_dir))
