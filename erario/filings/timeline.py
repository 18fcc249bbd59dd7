"""Change tracking and point-in-time reports for late filings."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count, count_if, lit, when

from erario.filings import versions
from erario.functions.money import cast_to_sum_type, zero_if_null, sum_if
from erario.indicators.reports import per_capita_report
from erario.operators.cells import STATEMENT_KEYS
from erario.operators.ledger import reference_year
from erario.operators.order_statistics import top_n_per_group
from erario.settings import DEFAULTS, ReportSettings
from erario.sources.scratch import materialize


def restatement_changes(ledger: DataFrame, filings: DataFrame) -> DataFrame:
    """Return the lines added, removed or changed by the latest filing of each loaded statement.

    Uses a union and aggregation because an equi-join would not match null stages and labels.
    """
    group_keys = [*STATEMENT_KEYS, "stage", "account"]
    is_new = col("is_new")
    restated = materialize(
        versions.get_latest_filings(filings).join(
            ledger.select(*STATEMENT_KEYS).distinct(), STATEMENT_KEYS
        )
    )
    old_lines = ledger.join(restated, STATEMENT_KEYS, "left_semi")
    new_lines = versions.filter_lines_by_filings(
        filings.select(*group_keys, "amount", *versions.LINEAGE_COLUMNS).distinct(),
        restated,
    )
    combined = old_lines.select(
        *group_keys, "amount", lit(False).alias("is_new")
    ).union(new_lines.select(*group_keys, "amount", lit(True)))

    old_amount = sum_if(~is_new)
    new_amount = sum_if(is_new)
    change_kind = (
        when(bool_and(is_new), "added")
        .when(~bool_or(is_new), "removed")
        .when(~old_amount.eqNullSafe(new_amount), "changed")
    )
    diff = combined.groupBy(*group_keys).agg(
        change_kind.alias("change_kind"),
        old_amount.alias("old_amount"),
        new_amount.alias("new_amount"),
        cast_to_sum_type(zero_if_null(new_amount) - zero_if_null(old_amount)).alias(
            "difference"
        ),
    )
    return diff.filter(col("change_kind").isNotNull())


def year_completion_times(
    ledger: DataFrame, filings: DataFrame, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Return each year's completeness status and, if a late filing completed it, that filing's arrival time."""
    min_entities = settings.min_entities
    loaded_count = col("loaded_count")
    is_loaded = col("is_loaded")
    entity_records = ledger.select("year", "entity").unionByName(
        filings.select("year", "entity", "received_at"), allowMissingColumns=True
    )
    entity_years = materialize(
        entity_records.groupBy("year", "entity").agg(
            bool_or(col("received_at").isNull()).alias("is_loaded"),
            F.min("received_at").alias("arrived_at"),
        )
    )
    has_entity = col("entity").isNotNull()
    year_stats = entity_years.groupBy("year").agg(
        count_if(has_entity & is_loaded).alias("loaded_count"),
        count("entity").alias("final_count"),
        F.max(when(has_entity & ~is_loaded, col("arrived_at"))).alias(
            "last_arrival_at"
        ),
    )
    first_arrivals = top_n_per_group(
        entity_years.filter(has_entity & ~is_loaded),
        ["year"],
        ["arrived_at"],
        min_entities,
    )
    completions = first_arrivals.select(
        "year", "place", col("arrived_at").alias("completed_at")
    )
    status = (
        when(loaded_count >= min_entities, "complete_at_load")
        .when(col("final_count") >= min_entities, "completed_late")
        .otherwise("incomplete")
    )
    return (
        year_stats.withColumn("place", min_entities - loaded_count)
        .join(completions, ["year", "place"], "left")
        .select(
            "year",
            loaded_count,
            "final_count",
            status.alias("status"),
            "completed_at",
            "last_arrival_at",
        )
    )


def per_capita_as_of(
    ledger: DataFrame,
    filings: DataFrame,
    cutoff: datetime,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Build the per-capita report from data received before the cutoff, using the reference year as of that time."""
    if cutoff.tzinfo is None:
        raise ValueError("The cut-off needs a time zone.")
    received = filings.filter(col("received_at") < lit(cutoff))
    latest_filings = materialize(versions.get_latest_filings(received))
    columns = [*STATEMENT_KEYS, "entity", "population", "stage", "account", "amount"]
    unchanged_rows = versions.exclude_restated(ledger.select(*columns), latest_filings)
    lines = received.select(*columns, *versions.LINEAGE_COLUMNS)
    merged = unchanged_rows.union(
        versions.filter_lines_by_filings(lines.distinct(), latest_filings).select(
            *columns
        )
    )

    # Duplicates do not affect the entity count, so only the few lines used in the report are deduplicated.
    entity_years = (
        unchanged_rows.select("year", "entity")
        .distinct()
        .union(
            versions.filter_lines_by_filings(lines, latest_filings).select(
                "year", "entity"
            )
        )
    )
    return per_capita_report(
        merged.filter(
            col("year") == reference_year(entity_years, settings.min_entities)
        )
    )
