"""Resumable four-step pipeline that writes to a single output folder."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.functions import concat, concat_ws, lit

from erario.errors import MalformedInputError, MissingInputError
from erario.plans.consolidate import consolidate_tree
from erario.plans.load import load_ledger, store_ledger
from erario.plans.publish import publish_charts, publish_reports
from erario.plans.source_named import publish_source_named
from erario.plans.unpack import unpack_tree
from erario.running import log, run_concurrently
from erario.settings import DEFAULTS, ReportSettings
from erario.sources.catalog import LEDGER_TABLE, attach_table
from erario.sources.extracts import select_ledger_rows
from erario.sources.file_tree import fingerprint, tree_from_listing, read_tree
from erario.sources.journal import Journal
from erario.sources.parquet import replace_parquet
from erario.sources.storage import Storage, join_path

# Subfolders of the output folder.
EXTRACTS = "extracts"
EXTRACT_LISTING = "extract_listing"
PARSED = "parsed"
LEDGER_CSV = "ledger_csv"
LEDGER_PARQUET = "ledger"
SOURCE_NAMED_CSV = "source_named/csv"
SOURCE_NAMED_PARQUET = "source_named/parquet"
REPORTS = "reports"
CHARTS = "charts"
REJECTED_ARCHIVES = "quarantine/archives"
REJECTED_EXTRACTS = "quarantine/extracts"
PROGRESS = "_progress"


@dataclass(frozen=True)
class Pipeline:
    """Orchestrates the unpack, consolidate, load and analyse steps, each of which can also run on its own.

    A step journals its start before writing and records its inputs on completion. Downstream steps
    accept only completed output, and a step is skipped only if it completed with the same inputs.
    A restart therefore reuses completed work, while a new download reruns every step.
    """

    spark: SparkSession
    output: str
    table: str = LEDGER_TABLE

    def path(self, folder: str) -> str:
        """Return the path of ``folder`` under the pipeline's output folder."""
        return join_path(self.output, folder)

    def unpack(self, archive_root: str) -> None:
        """Unpack the archives and write a listing of the extracted files."""
        tree = read_tree(self.spark, archive_root)

        def action() -> None:
            unpacked = unpack_tree(tree, self.path(EXTRACTS))
            files = unpacked.files.select(
                concat_ws("/", "folder", "member_name").alias("file_path"), "size_bytes"
            )
            folders = unpacked.folders.select(concat("folder", lit("/")), lit(0))
            run_concurrently(
                self.spark,
                [
                    lambda: replace_parquet(
                        files.union(folders), self.path(EXTRACT_LISTING)
                    ),
                    lambda: replace_parquet(
                        unpacked.rejected, self.path(REJECTED_ARCHIVES)
                    ),
                ],
            )

        self._run_step("unpack", fingerprint(tree), EXTRACTS, action)

    def consolidate(
        self, first_only: bool = False, extract_root: str | None = None
    ) -> None:
        """Consolidate the files listed by the unpack step, or those under ``extract_root`` if given.

        Using the listing excludes stale files from archives that have since been removed.
        """
        if extract_root:
            tree = read_tree(self.spark, extract_root)
            input_version = fingerprint(tree)
        else:
            input_version = self._finished_run("unpack")
            listing = self.spark.read.schema(
                "file_path string, size_bytes bigint"
            ).parquet(self.path(EXTRACT_LISTING))
            tree = tree_from_listing(listing, self.path(EXTRACTS))
        csv_path, quarantine_path, parsed_path = map(
            self.path, (LEDGER_CSV, REJECTED_EXTRACTS, PARSED)
        )
        self._run_step(
            "consolidate",
            [input_version, first_only],
            PARSED,
            lambda: consolidate_tree(
                tree, csv_path, quarantine_path, first_only, parsed_path
            ),
        )

    def load(self, csv_path: str | None = None) -> None:
        """Load the consolidated rows into Parquet and the catalog table. An external CSV is always reloaded."""

        def action() -> None:
            if csv_path:
                load_ledger(self.spark, csv_path, self.path(LEDGER_PARQUET), self.table)
            else:
                ledger = select_ledger_rows(self.spark.read.parquet(self.path(PARSED)))
                store_ledger(ledger, self.path(LEDGER_PARQUET), self.table)

        input_version = (
            uuid.uuid4().hex if csv_path else self._finished_run("consolidate")
        )
        if not self._run_step("load", [input_version], LEDGER_PARQUET, action):
            self.attach()

    def attach(self) -> None:
        """Register the loaded ledger as a table. Without a metastore, tables do not persist across sessions."""
        self._finished_run("load")
        attach_table(self.spark, self.table, self.path(LEDGER_PARQUET))

    def analyse(
        self, settings: ReportSettings = DEFAULTS, portuguese: bool = False
    ) -> None:
        """Publish the six reports."""

        def action() -> None:
            self.attach()
            publish_reports(
                self.spark, self.table, self.path(REPORTS), settings, portuguese
            )

        self._run_step(
            "analyse",
            [self._finished_run("load"), repr(settings), portuguese],
            REPORTS,
            action,
        )

    def chart(self, settings: ReportSettings = DEFAULTS) -> None:
        """Publish the five chart datasets."""
        self.attach()
        publish_charts(self.spark, self.table, self.path(CHARTS), settings)

    def export(self, table: str, compression: str = "none") -> None:
        """Export the ledger with the source column names to CSV, Parquet and a separate table."""
        self.attach()
        paths = self.path(SOURCE_NAMED_CSV), self.path(SOURCE_NAMED_PARQUET)
        publish_source_named(self.spark.table(self.table), *paths, table, compression)

    def _journal(self, step: str) -> Journal:
        return Journal(self.spark, join_path(self.output, PROGRESS, step))

    def _finished_run(self, step: str) -> int:
        """Return the journal entry number that versions the step's output, or raise if the step has not completed."""
        last_entry = self._journal(step).latest()
        if "finished_on" not in last_entry.content:
            raise MissingInputError(
                f"The {step} step has not finished in {self.output}. Run it first."
            )
        return last_entry.number

    def _run_step(
        self, step: str, inputs: list, folder: str, action: Callable[[], object]
    ) -> bool:
        """Run the action unless its output is up to date, and return whether it ran."""
        journal = self._journal(step)
        last_entry = journal.latest()
        if last_entry.content.get("finished_on") == inputs and Storage(
            self.spark
        ).exists(self.path(folder)):
            log.info("The %s step is up to date.", step)
            return False
        start_entry = journal.add(last_entry, {"started_on": inputs})
        try:
            action()
        except (MalformedInputError, MissingInputError):
            # Invalid input leaves the existing output intact, so restore the previous journal state.
            journal.add(start_entry, last_entry.content)
            raise
        journal.add(start_entry, {"finished_on": inputs})
        return True


def archives_to_reports(
    spark: SparkSession,
    archive_root: str,
    table: str,
    output: str,
    settings: ReportSettings = DEFAULTS,
    first_only: bool = False,
    portuguese: bool = False,
) -> str:
    """Run the four pipeline steps, skipping any that are up to date, and return the reports folder."""
    pipeline = Pipeline(spark, output, table)
    pipeline.unpack(archive_root)
    pipeline.consolidate(first_only)
    pipeline.load()
    pipeline.analyse(settings, portuguese)
    return pipeline.path(REPORTS)
