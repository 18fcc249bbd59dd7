"""Named queries that apply a data folder's late filings to its ledger. Tables are written to a new scratch folder."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from erario.filings import timeline
from erario.filings.history import FilingHistory
from erario.filings.merge import StoredLedger
from erario.filings.ranking import MaterializedRanking
from erario.indicators.figures import compare_rankings
from erario.sources.scratch import create_scratch_folder
from erario.sources.tables import read_filings, read_ledger
from erario.streaming.feeds import run_available_now, replay

# Statements are due on the last day of April.
FILING_DEADLINE = datetime(2026, 5, 1, tzinfo=UTC)


def merge_late_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest filing of each statement into the stored ledger and return the result."""
    stored_ledger = StoredLedger(spark, create_scratch_folder(spark, "merged"))
    stored_ledger.load(read_ledger(spark, data_dir))
    stored_ledger.apply(read_filings(spark, data_dir))
    return stored_ledger.read()


def refresh_ranking_after_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the materialized ranking before and after applying the late filings."""
    ranking = MaterializedRanking(spark, create_scratch_folder(spark, "ranking"))
    ranking.load(read_ledger(spark, data_dir))
    previous_ranking = ranking.read()
    ranking.apply(read_filings(spark, data_dir))
    return compare_rankings(previous_ranking, ranking.read())


def filing_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of the late statements with its validity period."""
    folder = create_scratch_folder(spark, "history")
    history = FilingHistory(spark, folder)
    run_available_now(
        replay(spark, data_dir, "late_filings", batches=1), history, folder
    )
    return history.read()


def restatement_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between loaded statements and their restatements."""
    return timeline.restatement_changes(
        read_ledger(spark, data_dir), read_filings(spark, data_dir)
    )


def year_completion_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp at which each year reached the required number of reporters."""
    return timeline.year_completion_times(
        read_ledger(spark, data_dir), read_filings(spark, data_dir)
    )


def per_capita_as_of(
    spark: SparkSession, data_dir: str, cut_off: datetime = FILING_DEADLINE
) -> DataFrame:
    """Return the per-capita report as of the cut-off timestamp."""
    return timeline.per_capita_as_of(
        read_ledger(spark, data_dir), read_filings(spark, data_dir), cut_off
    )
