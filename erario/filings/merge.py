"""Merge late filings into the stored ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from erario.filings.restated import RestatedTable
from erario.filings.versions import LINEAGE_COLUMNS, filter_coded_lines
from erario.operators.ledger import classify_accounts
from erario.running import MergeJob
from erario.schemas import CLASSIFIED_LEDGER, LEDGER
from erario.sources.change_log import ChangeLog
from erario.sources.storage import join_path


class StoredLedger(MergeJob):
    """A ledger in which the latest filing replaces all rows for its entity and year."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._rows = RestatedTable(spark, join_path(folder, "ledger"))
        self._uncoded = ChangeLog(spark, join_path(folder, "quarantine"))

    def load(self, ledger: DataFrame) -> None:
        """Store a consolidated ledger as the starting point."""
        self._rows.load(classify_accounts(ledger.select(*LEDGER.names)))

    def absorb(self, lines: DataFrame) -> None:
        """Merge lines that have an entity code and quarantine the rest."""
        self._rows.merge(
            classify_accounts(
                filter_coded_lines(lines).select(*LEDGER.names, *LINEAGE_COLUMNS)
            )
        )
        self._uncoded.append(lines.filter(isnull("entity_code")))

    def compact_into(self, folder: str) -> "StoredLedger":
        """Return a compacted copy in a new folder, dropping replaced rows and superseded filings to speed up reads."""
        compacted = StoredLedger(self._spark, folder)
        self._rows.compact_into(compacted._rows)
        return compacted

    def read(self) -> DataFrame:
        """Return the current classified ledger, with ``filing_id`` set on rows from late filings."""
        return self._rows.read().select(*CLASSIFIED_LEDGER.names, "filing_id")

    def quarantine(self) -> DataFrame:
        """Return the quarantined lines, which have no entity code and cannot be assigned to a statement."""
        return self._uncoded.read().drop("batch").distinct()
