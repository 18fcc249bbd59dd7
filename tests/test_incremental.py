"""Incremental tables reach the same state regardless of batch boundaries, batch order, replays and failures."""

import os
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from erario.errors import MissingInputError
from erario.filings.history import FilingHistory
from erario.filings.merge import StoredLedger
from erario.filings.ranking import MaterializedRanking
from erario.indicators.figures import compare_rankings
from erario.schemas import CLASSIFIED_LEDGER, FILE_TREE, FILINGS
from erario.settings import ReportSettings
from erario.sources.change_log import ChangeLog
from erario.sources.tables import read_ledger
from erario.sql_definitions import build_sql_definition
from erario.streaming import queries
from erario.streaming.alerts import RestatementAlerts
from erario.streaming.coverage import CoverageTracker
from erario.streaming.feeds import (
    ArchiveWatcher,
    run_available_now,
    read_parquet_stream,
)
from erario.streaming.ingest import ArchiveIngest
from erario.streaming.rates import RateTracker
from erario.streaming.volume import VolumeTracker
from erario.vocabulary import COMMITTED
from tests.support import messy, plain_ingest
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.support.tables import (
    EDUCATION,
    make_zip_archive,
    to_arrow_table,
    day_to_timestamp,
    make_extract,
    make_filing_rows,
    create_filings_df,
    create_ledger_df,
    make_ledger_row,
    make_extract_line,
    override_spark_conf,
    read_table_files,
    read_table_rows,
    write_files,
)


@pytest.fixture(scope="module", autouse=True)
def few_state_stores(spark):
    """Limit shuffle partitions, since every streaming run opens one state store per partition."""
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture(scope="module")
def batches(messy_dir):
    """Return the messy filings as overlapping batches, newest first, with filings split across batches."""
    rows = sorted(
        read_table_rows(messy_dir, "late_filings"),
        key=lambda row: row["filed_at"],
        reverse=True,
    )
    midpoint = len(rows) // 2
    return [rows[:midpoint:2], rows[midpoint:], rows[: midpoint + 100]]


@pytest.fixture
def folder(tmp_path):
    """Return the directory where the job under test stores its tables."""
    return str(tmp_path / "job")


@pytest.fixture
def feed(spark, tmp_path, folder):
    """Return a helper that writes any given filing rows to the landing directory and runs a job on that directory.

    Each new file gets an earlier modification time than the previous one.
    """
    landing_dir = Path(write_files(tmp_path / "landing", {}))

    def write_and_run(job, rows=()):
        if rows:
            path = landing_dir / f"{len(os.listdir(landing_dir))}.parquet"
            pq.write_table(to_arrow_table(rows, FILINGS), path)
            os.utime(path, (0, 1.7e9 - len(os.listdir(landing_dir)) * 1e8))
        run_available_now(
            read_parquet_stream(spark, str(landing_dir), FILINGS), job, folder
        )
        return job

    return write_and_run


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a helper that makes the next change log append fail after writing its files but before committing."""

    def inject_failure():
        original_append = ChangeLog.append

        def failing_append(log, rows):
            monkeypatch.setattr(ChangeLog, "append", original_append)
            writer = rows.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
            )
            writer.parquet(log._path(log.batch_count() + 1))
            raise InterruptedError("stopped")

        monkeypatch.setattr(ChangeLog, "append", failing_append)

    return inject_failure


def test_merged_ledger_is_independent_of_batching(spark, messy_dir, batches, folder):
    with pytest.raises(MissingInputError):
        StoredLedger(spark, folder).apply(create_filings_df(spark, batches[0]))
    StoredLedger(spark, folder).load(read_ledger(spark, messy_dir))
    for batch in batches:
        stored_ledger = StoredLedger(spark, folder)
        stored_ledger.apply(create_filings_df(spark, batch))
    assert_matches_sql(
        stored_ledger.read(), build_sql_definition("merge_late_filings"), messy_dir
    )
    null_entity_code_sql = (
        "SELECT DISTINCT * FROM late_filings WHERE entity_code IS NULL"
    )
    assert_matches_sql(stored_ledger.quarantine(), null_entity_code_sql, messy_dir)

    compacted_ledger = stored_ledger.compact_into(f"{folder}-compacted")
    compacted_ledger.apply(create_filings_df(spark, batches[1]))
    assert_matches_sql(
        compacted_ledger.read(), build_sql_definition("merge_late_filings"), messy_dir
    )


def test_refreshed_ranking_is_independent_of_batching(
    spark, messy_dir, batches, folder
):
    ranking = MaterializedRanking(spark, folder)
    ranking.load(read_ledger(spark, messy_dir))
    initial_df = ranking.read()
    for batch in batches:
        ranking.apply(create_filings_df(spark, batch))
    rank_changes_df = compare_rankings(initial_df, ranking.read())
    assert_matches_sql(
        rank_changes_df,
        build_sql_definition("refresh_ranking_after_filings"),
        messy_dir,
    )


@pytest.mark.parametrize(
    ("job_type", "definition"),
    [
        (FilingHistory, "filing_version_history"),
        (CoverageTracker, "stream_reporting_coverage"),
        (RateTracker, "stream_execution_rate"),
        (VolumeTracker, "stream_daily_filing_volume"),
        (RestatementAlerts, "stream_restatement_alerts"),
    ],
)
def test_streaming_tables_are_independent_of_batching_and_restarts(
    spark, messy_dir, batches, folder, feed, job_type, definition
):
    for batch in batches:
        job = job_type(spark, folder)
        if hasattr(job, "start_from"):
            job.start_from(read_ledger(spark, messy_dir))
        feed(job, batch)
    assert_matches_sql(job.read(), build_sql_definition(definition), messy_dir)


@pytest.mark.parametrize(
    "job_type",
    [
        StoredLedger,
        MaterializedRanking,
        FilingHistory,
        CoverageTracker,
        RateTracker,
        VolumeTracker,
        RestatementAlerts,
    ],
)
def test_batch_write_size_is_independent_of_state_size_and_no_checkpoints_leak(
    spark, folder, feed, job_type
):
    def make_statement(code, paid):
        name = f"Town {code} paying {paid}"
        return [
            make_ledger_row(code, stage=COMMITTED, amount=4, entity=name),
            make_ledger_row(code, amount=paid, entity=name),
        ]

    def measure_rows_written(codes):
        existing_files = set(Path(folder).rglob("*.parquet"))
        feed(
            job,
            [
                row
                for code in codes
                for row in make_filing_rows(code, code % 5, make_statement(code, 3))
            ],
        )
        return sum(
            pq.read_metadata(path).num_rows
            for path in set(Path(folder).rglob("*.parquet")) - existing_files
        )

    job = job_type(spark, folder)
    ledger_df = create_ledger_df(
        spark, [row for code in range(1100) for row in make_statement(code, 1)]
    )
    for init_method in {"load", "start_from"} & set(dir(job)):
        getattr(job, init_method)(ledger_df)
    initial_checkpoints = set(os.listdir(spark.conf.get("spark.checkpoint.dir")))
    first_count, _, last_count = (
        measure_rows_written(codes)
        for codes in (range(100), range(100, 1000), range(1000, 1100))
    )
    assert 0 < last_count == first_count
    assert (
        set(os.listdir(spark.conf.get("spark.checkpoint.dir"))) == initial_checkpoints
    )


def test_stream_recovers_from_uncommitted_write_without_data_loss(
    spark, folder, feed, stop_before_commit
):
    def collect_rates(job):
        return sorted(
            collect_rows(
                job.read().select("function_code", "filing_id", "execution_pct")
            )
        )

    health_rows = [make_ledger_row(stage=COMMITTED, amount=4), make_ledger_row()]
    education_rows = [row | {"account": EDUCATION} for row in health_rows]
    feed(
        RateTracker(spark, folder), make_filing_rows(9, 1, health_rows + education_rows)
    )

    stop_before_commit()
    with pytest.raises(StreamingQueryException, match="stopped"):
        feed(
            RateTracker(spark, folder),
            make_filing_rows(2, 5, [*health_rows, make_ledger_row()]),
        )
    assert collect_rates(RateTracker(spark, folder)) == [
        ("10", 9, 25.0),
        ("12", 9, 25.0),
    ]
    assert collect_rates(feed(RateTracker(spark, folder))) == [("10", 2, 50.0)]


def test_late_arriving_version_is_inserted_into_history_in_order(spark, folder, feed):
    history = feed(
        FilingHistory(spark, folder),
        make_filing_rows(5, 1, [make_ledger_row()])
        + make_filing_rows(3, 9, [make_ledger_row(amount=None)]),
    )
    feed(
        history,
        make_filing_rows(
            2,
            9,
            [
                make_ledger_row(amount=2),
                make_ledger_row(amount=2),
                make_ledger_row(stage=COMMITTED),
            ],
        )
        * 2,
    )
    assert sorted(collect_rows(history.read())) == [
        (1, 2024, 1, 5, day_to_timestamp(1), day_to_timestamp(9), False, 1, 1),
        (1, 2024, 2, 2, day_to_timestamp(9), day_to_timestamp(9), False, 3, 4),
        (1, 2024, 3, 3, day_to_timestamp(9), None, True, 1, None),
    ]


def test_alert_is_retracted_when_remaining_filing_rows_arrive(spark, folder, feed):
    alerts = RestatementAlerts(spark, folder)
    alerts.start_from(create_ledger_df(spark, [make_ledger_row(amount=100)]))
    first_row, second_row = make_filing_rows(
        1, 0, [make_ledger_row(amount=60), make_ledger_row(amount=50)]
    )
    assert [row.change_pct for row in feed(alerts, [first_row]).read().collect()] == [
        -40
    ]
    assert feed(alerts, [second_row]).read().isEmpty()


def test_reference_year_advances_when_newer_year_becomes_complete(spark, folder, feed):
    tracker = CoverageTracker(spark, folder, ReportSettings(min_entities=2))
    tracker.start_from(
        create_ledger_df(
            spark, [make_ledger_row(1), make_ledger_row(2), make_ledger_row(1, 2025)]
        )
    )
    assert sorted(collect_rows(tracker.read())) == [
        (2024, 2, 0, True, True),
        (2025, 1, 0, False, False),
    ]
    feed(
        tracker,
        make_filing_rows(1, 0, [make_ledger_row(1, 2025), make_ledger_row(2, 2025)]),
    )
    assert sorted(collect_rows(tracker.read())) == [
        (2024, 2, 0, True, False),
        (2025, 2, 1, True, True),
    ]


@pytest.mark.parametrize("data", ["sample_dir", "messy_dir"])
def test_streaming_archive_ingest_matches_reference_implementation(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    expected = []
    for path, member in plain_ingest.unpack(
        read_table_files(data_dir, "archive_files")
    ).items():
        if rows := plain_ingest.ledger({path: member.content}):
            entities, *_, amounts, years, kinds = zip(*rows)
            non_null_amounts = [amount for amount in amounts if amount is not None]
            counts = len(rows), len(set(entities) - {None}), kinds.count("funcao")
            expected.append(
                (
                    years[0],
                    path[5:],
                    member.archive_path,
                    *counts,
                    sum(non_null_amounts) if non_null_amounts else None,
                )
            )
    assert_same_rows(
        collect_rows(queries.stream_archive_ingest(spark, data_dir)), expected
    )


@pytest.mark.parametrize("winners_first", [False, True])
def test_last_archive_by_path_takes_precedence_regardless_of_arrival_order(
    spark, tmp_path, folder, winners_first
):
    files = messy.archive_files()
    download_dir = tmp_path / "down loads"
    priority_files = {path: files[path] for path in ("2020/z last.zip", "2022/b.zip")}
    other_files = {
        path: content for path, content in files.items() if path not in priority_files
    }
    for batch in (
        [priority_files, other_files]
        if winners_first
        else [other_files, priority_files]
    ):
        watcher = ArchiveWatcher(spark, write_files(download_dir, batch), folder)
        run_available_now(watcher.stream(), job := ArchiveIngest(spark, folder), folder)

    expected = plain_ingest.ledger(plain_ingest.unpack_files(files))
    assert_same_rows(
        collect_rows(job.read().select(*CLASSIFIED_LEDGER.names)), expected
    )
    reasons = {row.reason for row in job.quarantine().collect()}
    assert reasons == {
        "unreadable_archive",
        "unusable_header",
        "broken_quoting",
        "surplus_fields",
    }


def test_partial_download_is_ingested_once_complete(spark, tmp_path, folder):
    archive_bytes = make_zip_archive(("a.csv", make_extract(make_extract_line())))
    download_dir = tmp_path / "downloads"
    watcher = ArchiveWatcher(
        spark, write_files(download_dir, {"2020/a.zip": archive_bytes[:40]}), folder
    )
    run_available_now(
        stream_df := watcher.stream(), job := ArchiveIngest(spark, folder), folder
    )
    assert (job.read().count(), job.quarantine().count()) == (0, 1)

    write_files(download_dir, {"2020/a.zip": archive_bytes})
    polling_query = watcher.keep_looking("1 second")
    deadline = time.monotonic() + 120
    while len(polling_query.recentProgress) < 2 and time.monotonic() < deadline:
        polling_query.awaitTermination(0.2)
    polling_query.stop()
    run_available_now(stream_df, job, folder)
    assert (job.read().count(), job.quarantine().count()) == (1, 0)


def test_retrying_failed_batch_after_another_batch_creates_no_duplicates(
    spark, folder, stop_before_commit
):
    def create_batch_df(path, *names):
        members = [
            (f"{name}.csv", make_extract(make_extract_line(f"{name} from {path}")))
            for name in names
        ]
        return spark.createDataFrame(
            to_arrow_table(
                messy.files_to_rows({path: make_zip_archive(*members)}), FILE_TREE
            )
        )

    job = ArchiveIngest(spark, folder)
    failed_batch_df = create_batch_df("2020/b.zip", "x", "z")
    job.apply(create_batch_df("2020/a.zip", "x", "y"))
    stop_before_commit()
    with pytest.raises(InterruptedError):
        job.apply(failed_batch_df)
    for batch_df in (
        create_batch_df("2020/c.zip", "w"),
        failed_batch_df,
        failed_batch_df,
    ):
        job.apply(batch_df)
    entity_names = sorted(row.entity for row in job.read().collect())
    assert entity_names == [
        "w from 2020/c.zip",
        "x from 2020/b.zip",
        "y from 2020/a.zip",
        "z from 2020/b.zip",
    ]
