"""Publish a validated ledger and quarantine the rows that fail validation."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    lit,
    lower,
    try_element_at,
    when,
)

from erario.errors import ReconciliationError
from erario.functions.text import strip
from erario.operators.balance import (
    broadcast_if_small,
    use_small_splits,
    repartition_by_row_count,
)
from erario.operators.cells import STATEMENT_KEYS
from erario.operators.ledger import classify_accounts
from erario.schemas import CLASSIFIED_LEDGER, LEDGER
from erario.sources.parquet import replace_parquet
from erario.vocabulary import OTHER, STAGES


@dataclass(frozen=True)
class CleaningResult:
    """Output tables and row counts of a cleaning run.

    Attributes:
        clean: The validated ledger.
        rejected: The distinct rows that failed validation, unchanged, each with its ``reason``.
        row_counts: How many input rows were ``kept``, ``rejected`` and ``repeated`` (dropped as duplicates).
    """

    clean: DataFrame
    rejected: DataFrame
    row_counts: dict[str, int]


def _normalize_stage(stage: Column) -> Column:
    """Return the canonical stage name, ignoring case and surrounding whitespace, or null if it is unknown."""
    canonical_names = create_map(
        *(lit(text) for name in STAGES for text in (name.lower(), name))
    )
    return when(stage.isin(*STAGES), stage).otherwise(
        try_element_at(canonical_names, lower(strip(stage)))
    )


def validate_rows(ledger: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Deduplicate rows, counting ``copies``. Normalize valid rows and leave invalid ones as is, with a ``reason``."""
    roster = municipalities.withColumnsRenamed(
        {"entity": "registered_name", "state": "registered_state"}
    )
    repartitioned_df = repartition_by_row_count(ledger, *STATEMENT_KEYS, "account")
    deduplicated_df = classify_accounts(
        repartitioned_df.groupBy(*LEDGER.names).agg(count("*").alias("copies"))
    )
    rejection_reason = (
        when(col("entity_code").isNull(), "no_entity_code")
        .when(col("registered_name").isNull(), "not_on_roster")
        .when(col("amount").isNull(), "no_amount")
        .when(col("account_kind") == OTHER, "unknown_account")
        .when(col("standard_stage").isNull(), "unknown_stage")
    )
    normalized_columns = {
        "entity": col("registered_name"),
        "state": col("registered_state"),
        "population": when(col("population") > 0, col("population")),
        "stage": col("standard_stage"),
        "account": strip("account"),
    }
    is_valid = col("reason").isNull()
    return (
        deduplicated_df.join(broadcast_if_small(roster), "entity_code", "left")
        .withColumn("standard_stage", _normalize_stage(col("stage")))
        .withColumn("reason", rejection_reason)
        .withColumns(
            {
                name: when(is_valid, expr).otherwise(col(name))
                for name, expr in normalized_columns.items()
            }
        )
        .select(*CLASSIFIED_LEDGER.names, "reason", "copies")
    )


def clean_ledger(
    ledger: DataFrame, municipalities: DataFrame, output: str
) -> CleaningResult:
    """Overwrite ``<output>/verdict=kept`` and ``<output>/verdict=rejected``, and reconcile row counts with the input.

    Both tables come from a single write, so the ledger is shuffled once and they are always consistent.
    """
    verdict = col("verdict")
    validated_df = validate_rows(ledger, municipalities).withColumn(
        "verdict", when(col("reason").isNull(), "kept").otherwise("rejected")
    )
    with use_small_splits(ledger.sparkSession):
        written_df = replace_parquet(validated_df, output, "verdict")
    row_counts = written_df.agg(
        count_if(verdict == "kept").alias("kept"),
        count_if(verdict == "rejected").alias("rejected"),
        coalesce(F.sum(col("copies") - 1), lit(0)).alias("repeated"),
    ).first()
    if sum(row_counts) != (input_count := ledger.count()):
        raise ReconciliationError(
            f"{row_counts} does not add up to the {input_count} rows of the ledger."
        )
    return CleaningResult(
        written_df.filter(verdict == "kept").select(*CLASSIFIED_LEDGER.names),
        written_df.filter(verdict == "rejected").drop("verdict"),
        row_counts.asDict(),
    )
