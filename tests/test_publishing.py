"""Tests for report publishing, the resumable pipeline and the CLI."""

import gzip
from pathlib import Path

import pytest

from erario.cli import main
from erario.errors import MissingInputError, ReconciliationError
from erario.plans import chain, mart, publish, queries
from erario.plans.long_format import report_rows
from erario.schemas import BUDGET_FUNCTIONS, LEDGER, MUNICIPALITIES
from erario.settings import ReportSettings
from erario.sources.catalog import as_table, unique_table_name
from erario.sql_definitions import build_sql_definition
from erario.vocabulary import COMMITTED
from tests.support import plain_ingest
from tests.support.compare import assert_matches_sql, collect_rows
from tests.support.tables import (
    HEALTH,
    make_zip_archive,
    make_extract,
    create_ledger_df,
    make_ledger_row,
    make_extract_line,
    override_spark_conf,
    read_table_files,
    write_data_folder,
    write_files,
)


def read_report_lines(report_dir: Path) -> list[str]:
    """Return a report's header followed by the data lines of its part files, in filename order."""
    parts = [
        path.read_text(encoding="utf-8").splitlines()
        for path in sorted(report_dir.glob("*.csv"))
    ]
    return [parts[0][0], *(line for part in parts for line in part[1:])]


def downloads(root: Path, paid: str) -> str:
    extract = make_extract(
        make_extract_line(stage=COMMITTED, amount="200"),
        make_extract_line(amount=paid),
        make_extract_line() + ";surplus",
    )
    return write_files(
        root,
        {"2020/a.zip": make_zip_archive(("a.csv", extract)), "2020/broken.zip": b"?"},
    )


def test_reports_are_sorted_use_plain_decimals_and_overwrite_previous_output(
    spark, tmp_path
):
    rows = [
        make_ledger_row(code, stage=COMMITTED, amount=10**12) for code in range(1, 31)
    ]
    rows += [make_ledger_row(code, amount=code * 10**10) for code in range(1, 31)]
    with as_table(create_ledger_df(spark, rows)) as table:
        with override_spark_conf(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            assert publish.publish_reports(
                spark, table, str(tmp_path)
            ) == publish.PublishResult([2024], 2024)
        expected_ranking = [
            "entity,mean_execution_pct",
            *(f"Town {code},{code}.0" for code in range(30, 0, -1)),
        ]
        assert read_report_lines(tmp_path / "execution_ranking") == expected_ranking
        assert (
            read_report_lines(tmp_path / "focus_vs_mean")[1]
            == f"2024,{HEALTH},0.00,155000000000.00"
        )

        strict_settings = ReportSettings(min_entities=31)
        published = publish.publish_reports(
            spark, table, str(tmp_path), strict_settings, portuguese=True
        )
    assert published == publish.PublishResult([], None)
    assert read_report_lines(tmp_path / "per_capita_spending") == [
        "capital,funcao,populacao,total_pago,gasto_per_capita"
    ]
    assert report_rows(spark, str(tmp_path), portuguese=True).count() == 1 + 30 + 30 + 1


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir"])
def test_pipeline_reports_match_reference_implementation(
    spark, request, folder, tmp_path
):
    data_dir = request.getfixturevalue(folder)
    rows = plain_ingest.ledger(
        plain_ingest.unpack_files(read_table_files(data_dir, "archive_files"))
    )
    parsed_dir = write_data_folder(
        tmp_path, ledger=[dict(zip(LEDGER.names, row)) for row in rows]
    )
    reports_df = queries.archives_to_reports(spark, data_dir)
    assert_matches_sql(
        reports_df, build_sql_definition("publish_indicator_reports"), parsed_dir
    )


def test_pipeline_resumes_after_interruption_and_detects_new_downloads(
    spark, tmp_path, monkeypatch
):
    output_dir = tmp_path / "out"
    table = unique_table_name()
    input_dir = downloads(tmp_path / "in", "100")

    def interrupt_write(rows, parquet_path, table):
        write_files(Path(parquet_path), {"year=2020/half.parquet": b"PAR1"})
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(chain, "store_ledger", interrupt_write)
        chain.archives_to_reports(spark, input_dir, table, str(output_dir))
    with pytest.raises(MissingInputError, match="load step has not finished"):
        chain.Pipeline(spark, str(output_dir), table).analyse()

    consolidated_files = sorted((output_dir / chain.LEDGER_CSV).iterdir())
    reports_dir = Path(
        chain.archives_to_reports(spark, input_dir, table, str(output_dir))
    )
    assert sorted((output_dir / chain.LEDGER_CSV).iterdir()) == consolidated_files
    assert read_report_lines(reports_dir / "execution_ranking")[1:] == ["Town 1,50.0"]
    quarantine_dirs = (
        output_dir / chain.REJECTED_ARCHIVES,
        output_dir / chain.REJECTED_EXTRACTS,
    )
    reasons = [spark.read.parquet(str(path)).first().reason for path in quarantine_dirs]
    assert reasons == ["unreadable_archive", "surplus_fields"]

    restated_extract = make_extract(
        make_extract_line(stage=COMMITTED, amount="200"),
        make_extract_line(amount="150"),
    )
    new_input_dir = write_files(
        tmp_path / "later",
        {"2020/b.zip": make_zip_archive(("b.csv", restated_extract))},
    )
    chain.archives_to_reports(spark, new_input_dir, table, str(output_dir))
    assert read_report_lines(reports_dir / "execution_ranking")[1:] == ["Town 1,75.0"]
    assert spark.table(table).count() == 2


def test_cli_runs_pipeline_steps_individually(spark, tmp_path):
    output_args = ["--output", str(tmp_path / "out")]
    assert [
        main([step, *output_args])
        for step in ("consolidate", "load", "analyse", "charts")
    ] == [1, 1, 1, 1]

    assert main(["unpack", downloads(tmp_path / "in", "100"), *output_args]) == 0
    assert [
        main([step, *output_args]) for step in ("consolidate", "load", "charts")
    ] == [0, 0, 0]
    assert (
        main(
            [
                "load",
                "--csv",
                write_files(tmp_path / "bad", {"a.csv": b"no,ledger"}),
                *output_args,
            ]
        )
        == 1
    )
    spark.sql("DROP TABLE despesas")
    assert main(["export", *output_args]) == 0
    assert collect_rows(
        spark.sql(
            "SELECT sum(Valor) FROM despesas_fonte WHERE `Cod.IBGE` = 1 AND ano = 2020"
        )
    ) == [(300,)]
    assert (
        main(
            [
                "analyse",
                *output_args,
                "--min-entities",
                "1",
                "--focus",
                "Town",
                "--function-codes",
                "10",
            ]
        )
        == 0
    )
    assert read_report_lines(tmp_path / "out/reports/focus_vs_mean")[1:] == [
        f"2020,{HEALTH},100.00,100.00"
    ]
    assert read_report_lines(tmp_path / "out/reports/per_capita_spending")[1:] == [
        f"Town 1,{HEALTH},1000,100.00,0.10"
    ]

    query = "SELECT count(*) AS n FROM despesas WHERE year = :year"
    result_path = str(tmp_path / "answer")
    assert (
        main(
            ["sql", query, "--set", "year", "2020", "--save", result_path, *output_args]
        )
        == 0
    )
    assert collect_rows(spark.read.parquet(result_path)) == [(2,)]


def test_cli_lists_and_runs_named_queries(spark, sample_dir, capsys):
    assert main(["list"]) == main(["query", "reporting_coverage", sample_dir]) == 0
    stdout = capsys.readouterr().out
    assert "execution_rate: " in stdout and "|2019|26 " in stdout


def test_mart_facts_reconcile_to_function_total_and_join_to_dimensions(spark, tmp_path):
    amounts = {
        HEALTH: 10,
        "10.301 - Postos": 6,
        "10.302 - Hospitais": None,
        "FU10 - Demais Subfunções": 3,
        "?": 9,
    }
    rows = [
        make_ledger_row(None, account=account, amount=amount)
        for account, amount in amounts.items()
    ]
    functions_df = spark.createDataFrame([], BUDGET_FUNCTIONS)
    municipalities_df = spark.createDataFrame([(1, "One", "AA")], MUNICIPALITIES)
    with as_table(
        create_ledger_df(spark, [*rows, make_ledger_row(stage="Saldo")])
    ) as table:
        with pytest.raises(ReconciliationError, match="entity dimension has 2 rows"):
            mart.publish_mart(
                spark,
                table,
                municipalities_df.union(municipalities_df),
                functions_df,
                str(tmp_path),
            )
        published = mart.publish_mart(
            spark, table, municipalities_df, functions_df, str(tmp_path)
        )
    facts = published.described_facts().select("subfunction_code", "amount").collect()
    assert sorted(facts) == [("301", 6), ("302", 0), ("rest", 3), ("unallocated", 1)]
    assert dict(published.left_out.collect()) == {
        "no_function_code": 1,
        "unknown_stage": 1,
    }


def assert_gzipped_copy(gzip_dir: Path, uncompressed_dir: Path) -> None:
    decompressed = [
        gzip.decompress(path.read_bytes()) for path in sorted(gzip_dir.glob("*.csv.gz"))
    ]
    assert decompressed and decompressed == [
        path.read_bytes() for path in sorted(uncompressed_dir.glob("*.csv"))
    ]


def test_source_named_csv_is_gzipped_and_matches_uncompressed_output(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path,
        ledger=[make_ledger_row(entity=' São "X",\n'), make_ledger_row(2, amount=None)],
    )
    gzip_df = queries.publish_source_named_ledger(
        spark, data_dir, str(tmp_path / "packed")
    )
    uncompressed_df = queries.publish_source_named_ledger(
        spark, data_dir, str(tmp_path / "plain"), "none"
    )
    assert sorted(collect_rows(gzip_df)) == sorted(collect_rows(uncompressed_df))
    assert_gzipped_copy(tmp_path / "packed/csv", tmp_path / "plain/csv")


def test_ledger_export_is_gzipped_and_matches_uncompressed_output(
    spark, messy_dir, tmp_path
):
    gzip_df = queries.export_ledger_csv(spark, messy_dir, str(tmp_path / "packed"))
    queries.export_ledger_csv(spark, messy_dir, str(tmp_path / "plain"), "none")
    assert_matches_sql(gzip_df, build_sql_definition("export_ledger_csv"), messy_dir)
    assert_gzipped_copy(tmp_path / "packed", tmp_path / "plain")
