"""A merge-on-read table in which filed statements supersede loaded ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct

from erario.filings import versions
from erario.operators.balance import broadcast_if_small
from erario.operators.cells import STATEMENT_KEYS
from erario.sources.change_log import ChangeLog
from erario.sources.storage import join_path


class RestatedTable:
    """Base rows and filed lines, stored separately and merged on read.

    Even a few restatements touch every file of a large ledger, so merges are append-only:
    filed lines are appended, and superseded rows are filtered out at read time.

    Filed lines retain their filing and line number, so merges are idempotent and
    order-independent, and a filing may span several batches.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._loaded = ChangeLog(spark, join_path(folder, "loaded"))
        self._filed = ChangeLog(spark, join_path(folder, "filed"))

    def load(self, df: DataFrame) -> None:
        """Replace the base rows. Previously merged filings still apply."""
        self._loaded.append(df)

    def merge(self, lines: DataFrame) -> DataFrame:
        """Append filed lines and return them as stored.

        Lines must have an entity code, the base columns and ``LINEAGE_COLUMNS``.
        """
        self._loaded.require()
        return self._filed.append(lines)

    def compact_into(self, target: "RestatedTable") -> None:
        """Initialize the target table with the current rows, dropping superseded versions."""
        target.load(self.read().filter(isnull("filing_id")).drop("filing_id"))
        if self._filed.batch_count():
            target.merge(versions.get_current_lines(self._filed.read().drop("batch")))

    def all_versions(self) -> DataFrame:
        """Return all base and filed rows, including superseded ones. Requires at least one prior merge."""
        base_rows = self._loaded.last_batch()
        return base_rows.union(self._filed.read().select(*base_rows.columns))

    def read(self, statements: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally for the given statements only. ``filing_id`` is null for base rows."""

        def filter_statements(df: DataFrame) -> DataFrame:
            if statements is None:
                return df
            # A struct join key is null-safe, so a statement with no entity code also matches.
            requested_keys = statements.select(struct(*STATEMENT_KEYS).alias("wanted"))
            return df.join(
                requested_keys, struct(*STATEMENT_KEYS) == col("wanted"), "left_semi"
            )

        base_rows = filter_statements(self._loaded.last_batch()).withColumn(
            "filing_id", lit(None).cast("bigint")
        )
        if not self._filed.batch_count():
            return base_rows
        filed_lines = filter_statements(self._filed.read().drop("batch"))
        unchanged_rows = versions.exclude_restated(
            base_rows,
            broadcast_if_small(filed_lines.select(*STATEMENT_KEYS).distinct()),
        )
        return unchanged_rows.union(
            versions.get_current_lines(filed_lines).select(*base_rows.columns)
        )
