"""Tests for CSV round trips, the catalog table and incremental batch appends."""

import csv
import random
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col

from erario.errors import MalformedInputError, MissingInputError
from erario.operators.ledger import classify_accounts
from erario.plans.load import load_ledger
from erario.sources import catalog, csv_files
from erario.sources.change_log import ChangeLog, get_latest_rows
from erario.sources.journal import Journal
from erario.sources.scratch import (
    RollingCheckpoint,
    create_scratch_folder,
    scratch_scope,
)
from erario.sources.task_io import resolve_filesystem
from erario.vocabulary import COMMITTED, PAID
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import HEALTH, read_files, create_ledger_df, make_ledger_row


def test_csv_export_round_trips_arbitrary_text_in_spark_and_python(spark, tmp_path):
    # Generate random names from all the characters that need special handling in CSV.
    rng, tokens = random.Random(10), [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "\0",
        "#",
        "é",
        "😀",
        "\ufeff",
        "null",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(3000)] + [
        "x" * 100_000
    ]
    rows = [
        make_ledger_row(
            code, entity=text, account_id=text, amount="-9999999999999999.99"
        )
        for code, text in enumerate(texts)
    ]
    ledger_df = classify_accounts(create_ledger_df(spark, rows))

    assert_same_rows(
        collect_rows(csv_files.write_ledger_csv(ledger_df, str(tmp_path))),
        collect_rows(ledger_df),
    )
    parsed_rows = []
    for path in tmp_path.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            parsed_rows += [
                (row["entity"], row["amount"]) for row in csv.DictReader(csv_file)
            ]
    assert_same_rows(parsed_rows, [(text, "-9999999999999999.99") for text in texts])


def test_load_overwrites_table_and_supports_parameterised_sql(spark, tmp_path):
    csv_path = str(tmp_path / "csv")
    parquet_path = str(tmp_path / "it's parquet")
    table = catalog.unique_table_name()
    query = f"SELECT sum(amount) FROM {table} WHERE year = :year AND stage = :stage"
    with pytest.raises(MissingInputError):
        catalog.query_ledger(spark, query, {"year": 2024, "stage": PAID}, table)
    with pytest.raises(MissingInputError):
        load_ledger(spark, csv_path, parquet_path, table)

    current_rows = [
        make_ledger_row(amount=5),
        make_ledger_row(2, amount=None),
        make_ledger_row(2, 2023, account="?"),
    ]
    for rows in ([make_ledger_row(year=1999)], current_rows):
        csv_files.write_ledger_csv(
            classify_accounts(create_ledger_df(spark, rows)), csv_path
        )
        summary_df = load_ledger(spark, csv_path, parquet_path, table)
    assert collect_rows(summary_df) == [
        (2023, 1, 1, 0, 1, 1, 3),
        (2024, 2, 2, 2, 1, 5, 3),
    ]
    assert collect_rows(
        catalog.query_ledger(spark, query, {"year": 2024, "stage": PAID}, table)
    ) == [(5,)]
    assert collect_rows(
        catalog.query_ledger(spark, query, {"year": 2024, "stage": "' OR ''='"}, table)
    ) == [(None,)]


def test_load_rejects_malformed_csv_without_writing_and_accepts_float_formatted_integers(
    spark, tmp_path
):
    path = tmp_path / "delivery.csv"
    output_dir = tmp_path / "out"
    table = catalog.unique_table_name()
    header = ",".join(csv_files.PORTUGUESE_HEADERS.values())
    line = "Town,9007199254740993.0,AA,10.0,,,,1.5,2020,outro"

    def load_csv_lines(*lines):
        path.write_bytes("\r\n".join(lines).encode("utf-8-sig"))
        load_ledger(spark, str(path), str(output_dir / "ledger"), table)

    load_csv_lines(header, line)
    files_before = read_files(output_dir)
    for lines in (
        [header, line, f"{line},surplus"],
        [header, line.replace("10.0", "10.5")],
        [header, "Town,1"],
        [""],
    ):
        with pytest.raises(MalformedInputError):
            load_csv_lines(*lines)
    assert read_files(output_dir) == files_before
    assert collect_rows(
        spark.table(table).select("entity_code", "population", "account_kind")
    ) == [(2**53 + 1, 10, "outro")]


def test_consolidated_csv_with_portuguese_headers_is_read_by_column_name(
    spark, tmp_path
):
    path = tmp_path / "consolidated.csv"
    path.write_text(
        "ano,Instituição,Cod.IBGE,UF,População,Coluna,Conta,Identificador da Conta,Valor,tipo_conta\n"
        f"2020,Town,7,AA,100,{COMMITTED},{HEALTH},id,12.5,funcao\n",
        encoding="utf-8",
    )
    expected = [
        (
            "Town",
            7,
            "AA",
            100,
            COMMITTED,
            HEALTH,
            "id",
            Decimal("12.50"),
            2020,
            "funcao",
        )
    ]
    assert collect_rows(csv_files.read_ledger_csv(spark, str(path))) == expected

    path.write_text("a,b\n1,2\n")
    with pytest.raises(ValueError, match="no consolidated ledger"):
        csv_files.read_ledger_csv(spark, str(path))


def test_scratch_folders_are_created_under_checkpoint_dir(spark):
    assert create_scratch_folder(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_resolve_filesystem_preserves_special_characters_in_paths():
    assert (
        resolve_filesystem("file:/data/a b/50%20 #1?.csv")[1]
        == "/data/a b/50%20 #1?.csv"
    )


def test_journal_rejects_conflicting_writes(spark, tmp_path):
    first_writer = Journal(spark, str(tmp_path))
    second_writer = Journal(spark, str(tmp_path))
    stale_entry = second_writer.latest()
    first_writer.add(first_writer.latest(), {"by": "first"})
    with pytest.raises(FileExistsError):
        second_writer.add(stale_entry, {"by": "second"})
    assert second_writer.latest() == (1, {"by": "first"})


def test_change_log_appends_atomically_and_resolves_latest_row_per_key(spark, tmp_path):
    def create_batch_df(*ids):
        return spark.createDataFrame(
            [(row_id % 10, row_id) for row_id in ids], "key int, id int"
        ).coalesce(1)

    log = ChangeLog(spark, str(tmp_path))
    with pytest.raises(MissingInputError):
        log.read()
    log.append(create_batch_df(11, 12))
    with pytest.raises(Exception, match="executor lost"):
        log.append(
            create_batch_df(2, 3).filter(
                assert_true(col("id") < 3, "executor lost").isNull()
            )
        )
    snapshot_df = ChangeLog(spark, str(tmp_path)).read()
    ChangeLog(spark, str(tmp_path)).append(create_batch_df(1))
    assert collect_rows(snapshot_df) == [(1, 11, 1), (2, 12, 1)]
    assert sorted(collect_rows(get_latest_rows(log.read(), ["key"]))) == [
        (1, 1),
        (2, 12),
    ]


def test_checkpoints_are_deleted_when_superseded_and_on_scope_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoint = RollingCheckpoint()
    paths_before = set(checkpoint_dir.iterdir())
    with scratch_scope():
        assert (
            checkpoint.store(checkpoint.store(spark.range(3)).filter("id > 0")).count()
            == 2
        )
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    assert set(checkpoint_dir.iterdir()) == paths_before
