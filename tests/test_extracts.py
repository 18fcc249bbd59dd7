"""Tests for raw extract consolidation and audits, checked against a pure-Python reference parser."""

import hashlib
import io
import re
from collections import defaultdict

import pytest

from erario.audits import deliveries
from erario.errors import MissingInputError
from erario.plans.consolidate import consolidate_extracts
from erario.sources import extracts
from erario.sources.file_tree import read_tree
from erario.sources.tables import table_path
from erario.sources.text_pieces import read_text_pieces
from erario.vocabulary import EXTRACT_HEADERS
from tests.support import messy, plain_ingest
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import (
    make_extract,
    make_extract_line,
    read_table_files,
    write_files,
)


@pytest.fixture(scope="module", params=["sample_dir", "messy_dir", "real folder"])
def delivery(request, tmp_path_factory):
    """Return the root path of the extract files and their contents, keyed by path."""
    if request.param == "real folder":
        files = messy.extract_files()
        return write_files(tmp_path_factory.mktemp("extracts"), files), files
    data_dir = request.getfixturevalue(request.param)
    return table_path(data_dir, "extract_files"), read_table_files(
        data_dir, "extract_files"
    )


def test_every_line_is_loaded_or_quarantined(spark, delivery, tmp_path):
    root, files = delivery
    result = consolidate_extracts(spark, root, str(tmp_path / "ledger"))
    assert_same_rows(collect_rows(result.ledger), plain_ingest.ledger(files))

    folders = {path.split("/")[0] for path in files if "/" in path}
    unusable_paths = [
        path
        for path in filter(plain_ingest.is_extract, files)
        if not plain_ingest.is_usable(files[path])
    ]
    assert_same_rows(
        collect_rows(result.rejected.select("file_path", "line_no", "reason")),
        [
            (line.file_path, line.line_no, *line.problems)
            for line in plain_ingest.lines(files)
            if not line.row
        ]
        + [(path, 4, "unusable_header") for path in unusable_paths]
        + [
            (folder, None, "folder_is_no_year")
            for folder in folders
            if not re.fullmatch("[0-9]{4}", folder)
        ],
    )


def test_first_only_reads_first_path_per_year_even_if_rejected(
    spark, delivery, tmp_path
):
    root, files = delivery
    first_path_by_year = {
        int(path[:4]): path
        for path in sorted(filter(plain_ingest.is_extract, files), reverse=True)
    }
    result = consolidate_extracts(
        spark, root, str(tmp_path / "ledger"), first_only=True
    )
    assert result.first_extracts == first_path_by_year
    assert_same_rows(
        collect_rows(result.ledger),
        plain_ingest.ledger(
            {path: files[path] for path in first_path_by_year.values()}
        ),
    )


def test_line_problems_include_file_path_and_line_number(spark, delivery):
    root, files = delivery
    expected = [
        (line.file_path, line.line_no, problem, raw_text, line.row is not None)
        for line in plain_ingest.lines(files)
        for problem, raw_text in line.problems.items()
    ]
    assert_same_rows(
        collect_rows(deliveries.extract_line_problems(read_tree(spark, root))), expected
    )


def test_layout_audit_matches_reference(spark, delivery):
    root, files = delivery
    expected_headers = list(EXTRACT_HEADERS.values())

    def build_expected_row(path):
        header_names = plain_ingest.header(files[path])
        first_line = plain_ingest.decode_lines(files[path])[0].strip(
            plain_ingest.WHITESPACE_CHARS
        )
        year = (
            int(first_line[-4:])
            if re.fullmatch("Exercício: [0-9]{4}", first_line)
            else None
        )
        positions = [
            header_names.index(name)
            for name in expected_headers
            if name in header_names
        ]
        missing_count = len(expected_headers) - len(positions)
        extra_count = sum(name not in expected_headers for name in header_names)
        is_usable = plain_ingest.is_usable(files[path])
        return (
            path,
            year,
            year == int(path[:4]),
            missing_count,
            extra_count,
            positions != sorted(positions),
            is_usable,
        )

    expected = map(build_expected_row, filter(plain_ingest.is_extract, files))
    assert_same_rows(
        collect_rows(deliveries.extract_layout_audit(read_tree(spark, root))), expected
    )


def test_duplicate_files_with_rows_reference_first_identical_file_in_same_year(
    spark, delivery
):
    root, files = delivery
    paths_by_year_and_digest = defaultdict(list)
    for path in sorted(filter(plain_ingest.is_extract, files)):
        paths_by_year_and_digest[
            path[:4], hashlib.sha256(files[path]).hexdigest()
        ].append(path)
    expected = [
        (path, paths[0], len(paths), digest, len(rows))
        for (_, digest), paths in paths_by_year_and_digest.items()
        for path in paths[1:]
        if (rows := plain_ingest.ledger({path: files[path]}))
    ]
    assert expected
    assert_same_rows(
        collect_rows(deliveries.duplicate_extract_files(read_tree(spark, root))),
        expected,
    )


def test_load_profile_matches_reference(spark, delivery):
    root, files = delivery
    rows_by_year = defaultdict(list)
    for line in plain_ingest.lines(files):
        if line.row:
            entity, *_, amount, year, _ = line.row
            rows_by_year[year].append((line.file_path, entity, amount))
    total_rows = sum(map(len, rows_by_year.values()))
    expected = [
        (
            year,
            len(set(paths)),
            len(paths),
            len(set(entities) - {None}),
            amounts.count(None),
            total_rows,
        )
        for year, (paths, entities, amounts) in (
            (year, zip(*rows)) for year, rows in sorted(rows_by_year.items())
        )
    ]
    assert collect_rows(deliveries.load_profile(read_tree(spark, root))) == expected


@pytest.mark.parametrize("piece_bytes", [1, 97])
@pytest.mark.parametrize("delivery", ["messy_dir", "real folder"], indirect=True)
def test_chunked_read_preserves_lines_and_line_numbers(spark, delivery, piece_bytes):
    root, _ = delivery
    tree = read_tree(spark, root).filter(
        "file_path IN ('2020/b.csv', '2021/utf8.csv', '2021/preamble_only.csv')"
    )
    chunks_df = read_text_pieces(tree, extracts.HEADER_LINE_NO, piece_bytes)
    for chunk in chunks_df.collect():
        records = io.BytesIO(chunk.content).readlines()[extracts.HEADER_LINE_NO :]
        assert sum(map(len, records[:-1])) < piece_bytes
    expected_df = extracts.extract_lines(extracts.read_extracts(tree))
    assert_same_rows(
        collect_rows(extracts.extract_lines(chunks_df)), collect_rows(expected_df)
    )


def test_year_folder_without_csv_is_skipped_with_warning(spark, tmp_path, caplog):
    root = write_files(
        tmp_path / "in",
        {
            "2020/a.csv": make_extract(
                make_extract_line("A"),
                make_extract_line("A"),
                make_extract_line("B"),
                year=1999,
            )
        },
    )
    (tmp_path / "in" / "2021").mkdir()
    result = consolidate_extracts(spark, root, str(tmp_path / "ledger"))
    assert "2021 holds no CSV" in caplog.text
    assert collect_rows(result.years) == [(2020, 3, 2, 3)]


def test_root_without_year_folders_raises(spark, tmp_path):
    with pytest.raises(MissingInputError):
        consolidate_extracts(
            spark,
            write_files(tmp_path / "a", {"drafts/a.csv": make_extract()}),
            str(tmp_path / "ledger"),
        )
    with pytest.raises(MissingInputError):
        deliveries.extract_discovery(
            read_tree(spark, write_files(tmp_path / "b", {"a.csv": make_extract()}))
        )
