"""Named queries that run the audits on a data folder."""

from pyspark.sql import DataFrame, SparkSession

from erario.audits import (
    cleaning,
    deliveries,
    identity,
    labels,
    reconciliation,
    recovery,
    rows,
)
from erario.operators.ledger import year_profile
from erario.sources.file_tree import read_tree
from erario.sources.scratch import create_scratch_folder
from erario.sources.tables import read_ledger, read_table, table_path


def archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the archives and their extracted files per folder."""
    return deliveries.archive_manifest(
        read_tree(spark, table_path(data_dir, "archive_files"))
    )


def archive_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the integrity of each archive to identify which to download again."""
    return deliveries.archive_integrity_audit(
        read_tree(spark, table_path(data_dir, "archive_files"))
    )


def extract_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which folders can be loaded and the first extract in each."""
    return deliveries.extract_discovery(
        read_tree(spark, table_path(data_dir, "extract_files"))
    )


def duplicate_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate extracts stored under different names."""
    return deliveries.duplicate_extract_files(
        read_tree(spark, table_path(data_dir, "extract_files"))
    )


def extract_layout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each extract's preamble and header differ from the standard layout."""
    return deliveries.extract_layout_audit(
        read_tree(spark, table_path(data_dir, "extract_files"))
    )


def load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the result of consolidating the raw extracts, per year."""
    return deliveries.load_profile(
        read_tree(spark, table_path(data_dir, "extract_files"))
    )


def ledger_year_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger's row and entity counts per year, along with the total row count."""
    return year_profile(read_ledger(spark, data_dir))


def classify_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the level and codes of each account label."""
    return labels.classify_accounts(read_ledger(spark, data_dir))


def function_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported function labels with the standard list."""
    return labels.function_label_audit(
        read_ledger(spark, data_dir), read_table(spark, data_dir, "budget_functions")
    )


def approx_reporters_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct entities that use each label."""
    return labels.approx_reporters_per_account(read_ledger(spark, data_dir))


def duplicate_ledger_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statement lines with duplicate keys."""
    return rows.duplicate_ledger_keys(read_ledger(spark, data_dir))


def repeated_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statements that were loaded in full more than once."""
    return rows.repeated_statements(read_ledger(spark, data_dir))


def population_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statements with a missing, non-positive or inconsistent population."""
    return rows.population_conflicts(read_ledger(spark, data_dir))


def ledger_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics for each ledger column per year."""
    return rows.ledger_column_profile(read_ledger(spark, data_dir))


def function_subtotal_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find functions whose subtotal differs from the sum of their detail rows."""
    return reconciliation.function_subtotal_reconciliation(read_ledger(spark, data_dir))


def unit_slip_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts that appear 100 times too large based on a subtotal or the entity's other years."""
    return reconciliation.unit_slip_candidates(read_ledger(spark, data_dir))


def recover_missing_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing amounts with the values inferred from their statements' subtotals and stage flow."""
    return recovery.recover_missing_amounts(read_ledger(spark, data_dir))


def grand_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile declared totals with the sum of the functions."""
    return reconciliation.grand_total_reconciliation(read_ledger(spark, data_dir))


def stage_flow_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find functions whose amounts are inconsistent across stages."""
    return reconciliation.stage_flow_violations(read_ledger(spark, data_dir))


def unpaired_function_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find functions excluded from the execution rate because a stage is missing."""
    return reconciliation.unpaired_function_cells(read_ledger(spark, data_dir))


def entity_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entity codes that appear under more than one name."""
    return identity.entity_name_variants(read_ledger(spark, data_dir))


def entity_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster names and codes that are transitively linked by name variants and mistyped codes."""
    return identity.entity_identity_clusters(read_ledger(spark, data_dir))


def match_uncoded_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each entity name without a code to its most likely municipality."""
    return identity.match_uncoded_entities(
        read_ledger(spark, data_dir), read_table(spark, data_dir, "municipalities")
    )


def missing_reporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find municipalities that are missing from a loaded year."""
    municipalities = read_table(spark, data_dir, "municipalities")
    filings = read_table(spark, data_dir, "late_filings")
    return identity.missing_reporters(
        municipalities, read_ledger(spark, data_dir), filings
    )


def clean_ledger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate and publish the ledger, and return the clean rows."""
    municipalities = read_table(spark, data_dir, "municipalities")
    return cleaning.clean_ledger(
        read_ledger(spark, data_dir),
        municipalities,
        output or create_scratch_folder(spark, "clean"),
    ).clean
