"""Fit the models on a data directory with default settings. Models are saved to ``output_dir`` or a scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from erario.models import anomalies, effects, profiles, risk, trends
from erario.sources.scratch import create_scratch_folder
from erario.sources.tables import read_ledger


def focus_spending_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the focus entity's ten nearest neighbours by spending profile."""
    return profiles.focus_spending_peers(read_ledger(spark, data_dir))


def approx_spending_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each entity's five approximate nearest neighbours by spending profile."""
    return profiles.approx_spending_peers(read_ledger(spark, data_dir))


def spending_profile_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each entity to one of five spending clusters and compute its distance to the centroid."""
    model_path = output_dir or create_scratch_folder(spark, "clusters")
    return profiles.spending_profile_clusters(read_ledger(spark, data_dir), model_path)


def per_capita_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast per capita payments for the year after the latest complete year."""
    return trends.per_capita_forecast(read_ledger(spark, data_dir))


def population_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the elasticity of each function's payments with respect to population."""
    return trends.population_elasticity(read_ledger(spark, data_dir))


def execution_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate execution rates for entities and functions, each adjusted for the other's effects."""
    return effects.execution_effects(read_ledger(spark, data_dir))


def low_execution_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the predicted probability of a rate below 90% in the latest complete year, with the actual outcome."""
    return risk.low_execution_risk(
        read_ledger(spark, data_dir), output_dir or create_scratch_folder(spark, "risk")
    ).scores


def unusual_statement_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all statements for manual review by anomaly score."""
    return anomalies.unusual_statement_scores(read_ledger(spark, data_dir))
