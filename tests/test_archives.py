"""Tests for archive unpacking and audits, checked against a ``zipfile`` reference implementation."""

import hashlib
import os
import zipfile
from collections import Counter

import pytest
from pyspark import TaskContext

from erario.audits import deliveries
from erario.cli import main
from erario.errors import MissingInputError
from erario.plans import unpack
from erario.plans.chain import Pipeline
from erario.plans.unpack import unpack_archives
from erario.sources import archives, file_tree
from erario.sources.catalog import unique_table_name
from erario.sources.file_tree import read_tree
from erario.sources.storage import ManagedFolder
from erario.sources.tables import table_path
from erario.streaming.ingest import ArchiveIngest
from tests.support import messy, plain_ingest
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import (
    make_zip_archive,
    make_extract,
    read_files,
    make_extract_line,
    read_table_files,
    write_files,
)


@pytest.fixture(scope="module", params=["sample_dir", "messy_dir", "real folder"])
def downloads(request, tmp_path_factory):
    """Return the root path of the downloaded files and their contents, keyed by path."""
    if request.param == "real folder":
        files = messy.archive_files()
        return (
            write_files(tmp_path_factory.mktemp("downloads") / "with space", files),
            files,
        )
    data_dir = request.getfixturevalue(request.param)
    return table_path(data_dir, "archive_files"), read_table_files(
        data_dir, "archive_files"
    )


def test_unpack_writes_only_last_member_per_output_path(spark, downloads, tmp_path):
    root, files = downloads
    result = unpack_archives(spark, root, str(tmp_path / "deep" / "out put"))

    members = plain_ingest.unpack(files)
    assert read_files(tmp_path) == {
        f"deep/out put/{path}": member.content for path, member in members.items()
    }
    assert_same_rows(
        collect_rows(result.files),
        [
            (
                *path.split("/", 1),
                archive_path,
                len(content),
                hashlib.sha256(content).hexdigest(),
            )
            for path, (archive_path, content) in members.items()
        ],
    )
    unreadable_paths = [
        path
        for path in filter(plain_ingest.is_archive, files)
        if plain_ingest.entries(files[path]) is None
    ]
    assert sorted(row.file_path for row in result.rejected.collect()) == sorted(
        unreadable_paths
    )


def test_manifest_matches_reference(spark, downloads):
    root, files = downloads
    members, expected = plain_ingest.unpack(files), []
    for folder in {
        path.split("/")[0] for path in files if plain_ingest.is_archive(path)
    }:
        folder_archives = [
            files[path]
            for path in filter(plain_ingest.is_archive, files)
            if path.startswith(f"{folder}/")
        ]
        sizes = [
            len(member.content)
            for path, member in members.items()
            if path.startswith(f"{folder}/")
        ]
        unreadable_count = sum(
            plain_ingest.entries(data) is None for data in folder_archives
        )
        year = int(folder) if folder.isdigit() else None
        expected.append(
            (
                folder,
                year,
                len(folder_archives),
                unreadable_count,
                len(sizes),
                sum(sizes),
            )
        )
    assert_same_rows(
        collect_rows(deliveries.archive_manifest(read_tree(spark, root))), expected
    )


def test_integrity_audit_matches_reference(spark, downloads):
    root, files = downloads
    unpacked_counts = Counter(
        member.archive_path for member in plain_ingest.unpack(files).values()
    )

    def build_expected_row(path):
        if not plain_ingest.is_archive(path):
            return path, "ignored", None, None, None
        if (entries := plain_ingest.entries(files[path])) is None:
            return path, "unreadable", None, None, None
        names = [name for name, _ in entries]
        unsafe_count = sum(
            name.startswith("/") or ".." in name.split("/") for name in names
        )
        named_count = sum(
            bool(plain_ingest.sanitize_member_name(name)) for name in names
        )
        return (
            path,
            "ok" if names else "empty",
            len(names),
            unsafe_count,
            named_count - unpacked_counts[path],
        )

    assert_same_rows(
        collect_rows(deliveries.archive_integrity_audit(read_tree(spark, root))),
        map(build_expected_row, files),
    )


def test_rerun_overwrites_truncated_file(spark, tmp_path):
    root = write_files(
        tmp_path / "in", {"2020/a.zip": make_zip_archive(("a.csv", b"whole"))}
    )
    output = tmp_path / "out"
    write_files(output, {"2020/a.csv": b"wh"})
    unpack_archives(spark, root, str(output))
    assert read_files(output) == {"2020/a.csv": b"whole"}


def test_worker_crash_mid_write_leaves_no_partial_files(spark, tmp_path, monkeypatch):
    read_chunks = archives._chunks
    crash_marker_dir = write_files(tmp_path / "deaths", {})

    def crash_on_first_attempt(zip_file, entry):
        if TaskContext.get().attemptNumber() == 0:
            yield b"wh"
            os.mkdir(f"{crash_marker_dir}/{os.getpid()}")
            os._exit(1)
        yield from read_chunks(zip_file, entry)

    monkeypatch.setattr(archives, "_chunks", crash_on_first_attempt)
    root = write_files(
        tmp_path / "in", {"2020/a.zip": make_zip_archive(("a.csv", b"whole"))}
    )
    result = unpack_archives(spark, root, str(tmp_path / "work" / "out"))
    assert len(os.listdir(crash_marker_dir)) == result.files.count() == 1
    assert read_files(tmp_path / "work") == {"out/2020/a.csv": b"whole"}


def test_interrupted_job_leaves_no_staged_files_in_output(spark, tmp_path, monkeypatch):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    root = write_files(
        tmp_path / "in", {"2020/a.zip": make_zip_archive(("a.csv", b"whole"))}
    )
    output = tmp_path / "work" / "out"
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(unpack, "_promoted", raise_interrupt)
        patch.setattr(ManagedFolder, "remove", raise_interrupt)
        unpack_archives(spark, root, str(output))
    assert (
        list(read_files(output.parent).values()) == [b"whole"]
        and read_files(output) == {}
    )
    unpack_archives(spark, root, str(output))
    assert read_files(output) == {"2020/a.csv": b"whole"}


def test_commit_staged_file_is_idempotent_and_tolerates_unwritable_path(tmp_path):
    staged_uri = f"file:{write_files(tmp_path, {'draft': b'whole'})}/draft"
    assert not unpack._commit_staged_file(
        staged_uri, f"file:{tmp_path}/{'deep/' * 1000}a.csv"
    )
    assert all(
        unpack._commit_staged_file(staged_uri, f"file:{tmp_path}/2020/a.csv")
        for _ in range(2)
    )
    assert (tmp_path / "2020/a.csv").read_bytes() == b"whole"


def test_unpack_manifest_pipeline_and_streaming_agree_on_edge_case_file_names(
    spark, tmp_path
):
    overlong_name = "y" * 260 + ".csv"
    nested_path = ("z" * 200 + "/") * 16 + "a.txt"
    names = ["ok.csv", "x.csv", "x.csv/note.txt", overlong_name, nested_path]
    files = {
        f"2020/{name}.zip": make_zip_archive(
            (f"{name}.csv", make_extract(make_extract_line(name)))
        )
        for name in ("_b", ".c")
    } | {
        "2020/a.zip": make_zip_archive(
            *((name, make_extract(make_extract_line(name))) for name in names)
        ),
        "2020/empty.zip": b"",
        ".staging-1/a.zip": make_zip_archive(("a.txt", b"")),
    }
    root = write_files(tmp_path / "in", files)
    batch_output = tmp_path / "out"
    stream_output = str(tmp_path / "live")
    pipeline = Pipeline(spark, str(batch_output), unique_table_name())
    pipeline.unpack(root)
    pipeline.consolidate()
    pipeline.load()
    assert main(["watch", root, "--output", stream_output]) == 0

    expected_paths = {
        f"2020/{name}" for name in ("ok.csv", "x.csv", nested_path, "_b.csv", ".c.csv")
    } | {".staging-1/a.txt"}
    assert read_files(batch_output / "extracts").keys() == expected_paths
    manifest_df = deliveries.archive_manifest(read_tree(spark, root))
    assert dict(manifest_df.select("folder", "file_count").collect()) == {
        "2020": 5,
        ".staging-1": 1,
    }
    for ledger_df in (
        spark.table(pipeline.table),
        ArchiveIngest(spark, stream_output).read(),
    ):
        assert sorted(row.entity for row in ledger_df.collect()) == [
            ".c",
            "_b",
            "ok.csv",
            "x.csv",
        ]
    quarantine_dfs = (
        spark.read.parquet(str(batch_output / "quarantine/archives")),
        ArchiveIngest(spark, stream_output).quarantine(),
    )
    batch_rejects, stream_rejects = (
        {(row.file_path, row.reason, row.detail) for row in df.collect()}
        for df in quarantine_dfs
    )
    assert len(stream_rejects) == 2 and batch_rejects - stream_rejects == {
        ("2020/a.zip", "unwritable_name", "x.csv/note.txt")
    }


def test_large_archive_is_split_across_tasks_and_rejected_if_any_split_is_corrupt(
    spark, tmp_path, monkeypatch
):
    def tag_with_partition_id(chunks, _):
        return len(b"".join(chunks)), str(TaskContext.get().partitionId()), None

    monkeypatch.setattr(archives, "_inflate", tag_with_partition_id)
    valid_zip = make_zip_archive(
        *((f"{n}.csv", b"%05d" % n * 2000) for n in range(100)),
        compression=zipfile.ZIP_STORED,
    )
    corrupt_zip = valid_zip.replace(b"0007700077", b"?" * 10, 1)
    root = write_files(
        tmp_path, {"2020/sound.zip": valid_zip, "2020/damaged.zip": corrupt_zip}
    )
    entries = archives.list_entries(
        read_tree(spark, root), part_bytes=100_000
    ).collect()
    members = [row for row in entries if row.member_name]
    assert sorted((row.archive_path, row.entry_no) for row in members) == [
        ("2020/sound.zip", n) for n in range(100)
    ]
    assert len({row.sha256 for row in members}) > 1
    assert [row.archive_path for row in entries if row.error] == [
        "2020/damaged.zip"
    ] and len(entries) == 102


def test_archive_table_content_is_read_once_and_never_shuffled(
    spark, messy_dir, tmp_path, written_plans
):
    unpack_archives(
        spark, table_path(messy_dir, "archive_files"), str(tmp_path / "out")
    )
    (plan,) = (plan for plan in written_plans if "content#" in plan)
    assert "Exchange" not in plan


def test_large_folder_is_listed_lazily_in_batches(tmp_path, monkeypatch):
    monkeypatch.setattr(file_tree, "_LISTED_AT_ONCE", 10)
    root = write_files(tmp_path, {f"2020/{index}.zip": b"" for index in range(50)})
    listing = file_tree._expand_listing_entry(f"file:{root}", 1, "2020/", None, None)
    next(listing)
    write_files(tmp_path, {f"2020/{index}.zip": b"grown" for index in range(50)})
    assert Counter(size for *_, size in listing) == {0: 9, 5: 40}


def test_missing_root_raises_but_empty_root_succeeds(spark, tmp_path):
    with pytest.raises(MissingInputError):
        unpack_archives(spark, str(tmp_path / "absent"), str(tmp_path / "out"))
    result = unpack_archives(
        spark, write_files(tmp_path / "in", {}), str(tmp_path / "out")
    )
    assert result.files.isEmpty() and result.folders.isEmpty()
