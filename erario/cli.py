"""Command-line interface for the four-step pipeline, individual steps, charts, SQL, the watcher and named queries."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from erario.errors import MalformedInputError, MissingInputError
from erario.plans.chain import Pipeline, archives_to_reports
from erario.registry import all_queries
from erario.running import log
from erario.session import build_session
from erario.settings import ReportSettings
from erario.sources.catalog import LEDGER_TABLE, query_ledger
from erario.sources.parquet import replace_parquet
from erario.streaming.feeds import ArchiveWatcher, start_stream
from erario.streaming.ingest import ArchiveIngest


def _add_settings_arguments(parser: argparse.ArgumentParser) -> None:
    for field in fields(ReportSettings):
        type_kwargs = (
            {"nargs": "+"}
            if isinstance(field.default, tuple)
            else {"type": type(field.default)}
        )
        help_text = f"{field.metadata['meaning']} (default: %(default)s)"
        parser.add_argument(
            f"--{field.name.replace('_', '-')}",
            default=field.default,
            help=help_text,
            **type_kwargs,
        )


def _settings(options: argparse.Namespace) -> ReportSettings:
    values = {
        field.name: type(field.default)(getattr(options, field.name))
        for field in fields(ReportSettings)
    }
    return ReportSettings(**values)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="erario", description="Budget-execution analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    run = commands.add_parser(
        "run", help="run the steps from archives to reports that are not up to date"
    )
    unpack = commands.add_parser("unpack", help="step 1: unpack the archives")
    consolidate = commands.add_parser(
        "consolidate", help="step 2: parse the extracts into one CSV"
    )
    load = commands.add_parser(
        "load", help="step 3: load the CSV into Parquet and the ledger table"
    )
    analyse = commands.add_parser("analyse", help="step 4: publish the six reports")
    charts = commands.add_parser("charts", help="publish the five chart datasets")
    export = commands.add_parser(
        "export", help="publish the ledger under the source's column names"
    )
    sql = commands.add_parser("sql", help="run SQL on the ledger table")
    watch = commands.add_parser("watch", help="keep a ledger current as archives land")
    query = commands.add_parser("query", help="run a named query on a data folder")
    commands.add_parser("list", help="list the named queries")

    for command in (run, unpack, watch):
        command.add_argument(
            "archive_root", help="the folder that holds <year>/<name>.zip"
        )
    for command in (
        run,
        unpack,
        consolidate,
        load,
        analyse,
        charts,
        export,
        sql,
        watch,
    ):
        command.add_argument(
            "--output", required=True, help="the folder that holds all results"
        )
        command.set_defaults(table=LEDGER_TABLE)
    for command in (run, load, analyse, charts, export, sql):
        command.add_argument(
            "--table", default=LEDGER_TABLE, help="the name of the ledger table"
        )
    for command in (run, consolidate):
        command.add_argument(
            "--first-only",
            action="store_true",
            help="read only the first extract of each year",
        )
    for command in (run, analyse):
        command.add_argument(
            "--portuguese", action="store_true", help="write Portuguese column headers"
        )
    for command in (run, analyse, charts):
        _add_settings_arguments(command)
    for command in (sql, query):
        command.add_argument(
            "--save",
            metavar="FOLDER",
            help="replace this folder with the whole result as Parquet",
        )
    consolidate.add_argument(
        "--extracts", help="a folder of <year>/<name>.csv to read in place of step 1's"
    )
    load.add_argument("--csv", help="a consolidated CSV to read in place of step 2's")
    export.add_argument(
        "--as-table",
        default=f"{LEDGER_TABLE}_fonte",
        help="the name of the exported table",
    )
    export.add_argument(
        "--compression",
        choices=("none", "gzip"),
        default="none",
        help="of the CSV files",
    )
    sql.add_argument("statement")
    sql.add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="bind :NAME",
    )
    watch.add_argument(
        "--interval",
        help="such as '5 minutes'; without it, stop once all archives are taken in",
    )
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument(
        "data_dir", help="the folder that holds ledger.parquet and the other tables"
    )
    query.add_argument(
        "--output",
        help="where a query that writes tables, quarantines or models keeps them",
    )
    return parser


def _save_or_show(result: DataFrame, save_path: str | None) -> None:
    if save_path:
        replace_parquet(result, save_path)
    else:
        result.show(truncate=False)


def _watch(
    spark: SparkSession, archive_root: str, output: str, interval: str | None
) -> None:
    watcher = ArchiveWatcher(spark, archive_root, output)
    ingest_query = start_stream(
        watcher.stream(), ArchiveIngest(spark, output), output, interval
    )
    if interval:
        watcher.keep_looking(interval)
        spark.streams.awaitAnyTermination()
    else:
        ingest_query.awaitTermination()


def _execute(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.command == "query":
        output_kwargs = {"output": options.output} if options.output else {}
        _save_or_show(
            all_queries()[options.name](spark, options.data_dir, **output_kwargs),
            options.save,
        )
        return
    pipeline = Pipeline(spark, options.output, options.table)
    match options.command:
        case "run":
            run_args = (_settings(options), options.first_only, options.portuguese)
            archives_to_reports(
                spark, options.archive_root, options.table, options.output, *run_args
            )
        case "unpack":
            pipeline.unpack(options.archive_root)
        case "consolidate":
            pipeline.consolidate(options.first_only, options.extracts)
        case "load":
            pipeline.load(options.csv)
        case "analyse":
            pipeline.analyse(_settings(options), options.portuguese)
        case "charts":
            pipeline.chart(_settings(options))
        case "export":
            pipeline.export(options.as_table, options.compression)
        case "sql":
            pipeline.attach()
            _save_or_show(
                query_ledger(
                    spark, options.statement, dict(options.set), options.table
                ),
                options.save,
            )
        case "watch":
            _watch(spark, options.archive_root, options.output, options.interval)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "query" and options.output:
        if "output" not in inspect.signature(all_queries()[options.name]).parameters:
            parser.error(f"{options.name} keeps nothing but its result; use --save")
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {query.__doc__}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        _execute(build_session(), options)
    except (MissingInputError, MalformedInputError, AnalysisException) as error:
        log.error("%s", error)
        return 1
    return 0
