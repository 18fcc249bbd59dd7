"""Run the streaming jobs as backfills over a data folder. Each job writes its tables to a new scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from erario.sources.scratch import create_scratch_folder
from erario.sources.tables import read_ledger
from erario.streaming.alerts import RestatementAlerts
from erario.streaming.coverage import CoverageTracker
from erario.streaming.feeds import run_available_now, replay
from erario.streaming.ingest import ArchiveIngest, summarize_members
from erario.streaming.rates import RateTracker
from erario.streaming.volume import VolumeTracker


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all downloaded archives and summarize the ledger by archive member."""
    folder = create_scratch_folder(spark, "ingest")
    job = ArchiveIngest(spark, folder)
    run_available_now(replay(spark, data_dir, "archive_files"), job, folder)
    return summarize_members(job.read())


def stream_reporting_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all late filings and return the reporting coverage and reference year."""
    folder = create_scratch_folder(spark, "coverage")
    job = CoverageTracker(spark, folder)
    job.start_from(read_ledger(spark, data_dir))
    run_available_now(replay(spark, data_dir, "late_filings"), job, folder)
    return job.read()


def stream_execution_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all late filings and return the execution rates from each statement's latest filing."""
    folder = create_scratch_folder(spark, "rates")
    job = RateTracker(spark, folder)
    run_available_now(replay(spark, data_dir, "late_filings"), job, folder)
    return job.read()


def stream_daily_filing_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all late filings and return line, filing and delayed filing counts per signing day."""
    folder = create_scratch_folder(spark, "volume")
    job = VolumeTracker(spark, folder)
    run_available_now(replay(spark, data_dir, "late_filings"), job, folder)
    return job.read()


def stream_restatement_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filings that change a budget function's published payments by more than 10%."""
    folder = create_scratch_folder(spark, "alerts")
    job = RestatementAlerts(spark, folder)
    job.start_from(read_ledger(spark, data_dir))
    run_available_now(replay(spark, data_dir, "late_filings"), job, folder)
    return job.read()
