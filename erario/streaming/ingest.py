"""Incrementally ingest downloaded archives into a ledger table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    max_by,
    struct,
    substring_index,
)

from erario.functions.money import total
from erario.operators.balance import broadcast_if_small, join_summary
from erario.running import MergeJob
from erario.schemas import CLASSIFIED_LEDGER
from erario.sources import archives, extracts
from erario.sources.change_log import ChangeLog
from erario.sources.file_tree import top_folder
from erario.sources.scratch import materialize, create_scratch_folder
from erario.sources.storage import Storage, join_path
from erario.sources.text_pieces import read_text_pieces
from erario.vocabulary import FUNCTION

_ARCHIVE_BATCH_KEY = ["archive_path", "batch"]


def _get_latest_extracts(entries: DataFrame) -> DataFrame:
    """List the staged file of the last entry per archive and extract name, as ``<archive_path>/<member_name>``."""
    last_entry = max_by(
        struct("size_bytes", col("draft").alias("location")), "entry_no"
    )
    return (
        entries.filter(extracts.is_extract(concat_ws("/", "folder", "member_name")))
        .groupBy("archive_path", "member_name")
        .agg(
            concat_ws("/", "archive_path", "member_name").alias("file_path"),
            last_entry.alias("last"),
        )
        .select("archive_path", "member_name", "file_path", "last.*")
    )


class ArchiveIngest(MergeJob):
    """Parses incoming archives into a ledger, tagging each row with its source archive and member.

    Each batch appends its ledger rows, rejected rows and one claim (ownership marker) per archive and
    member in a single write, without reading stored data. Conflicts are resolved on read: the latest
    delivery of each archive is used, and a member name resolves to the greatest archive path containing it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._log = ChangeLog(spark, join_path(folder, "deliveries"))
        self._name_limit = Storage(spark).name_limit(folder)

    def absorb(self, file_tree: DataFrame) -> None:
        """Ingest a batch of downloaded files."""
        spark = file_tree.sparkSession
        entries = archives.list_entries(
            file_tree, Storage(spark).absolute(create_scratch_folder(spark, "members"))
        )
        members = materialize(_get_latest_extracts(entries))
        within_name_limit = archives.is_within_name_limit(
            col("member_name"), self._name_limit
        )
        lineage_columns = {
            "archive_path": substring_index("file_path", "/", 2),
            "member_name": substring_index("file_path", "/", -1),
        }
        lines = extracts.extract_lines(
            read_text_pieces(
                members.filter(within_name_limit), extracts.HEADER_LINE_NO
            ).withColumns(lineage_columns)
        )
        rejected = archives.unreadable_archives(entries).union(
            archives.unwritable_names(members.filter(~within_name_limit))
        )
        claims = entries.select(
            "archive_path", "member_name", lit(True).alias("is_claim")
        )
        self._log.append(
            extracts.parse_lines(lines, *lineage_columns)
            .unionByName(
                rejected.withColumn("archive_path", col("file_path")),
                allowMissingColumns=True,
            )
            .unionByName(claims, allowMissingColumns=True)
        )

    def read(self) -> DataFrame:
        """Return the current ledger, excluding rows from superseded members."""
        claims = (
            self._log.read()
            .filter("is_claim")
            .select(*_ARCHIVE_BATCH_KEY, "member_name")
        )
        claims_by_member = self._last_deliveries(claims).groupBy(
            top_folder("archive_path"), "member_name"
        )
        active_claims = claims_by_member.agg(
            F.max(struct(*_ARCHIVE_BATCH_KEY)).alias("holder")
        ).select("holder.*", "member_name")
        superseded_claims = broadcast_if_small(
            claims.dropna().join(active_claims, claims.columns, "left_anti")
        )
        ledger_rows = self._log.read().filter(isnull("is_claim") & isnull("reason"))
        current_rows = ledger_rows.join(superseded_claims, claims.columns, "left_anti")
        return current_rows.select(
            "archive_path", "member_name", *CLASSIFIED_LEDGER.names
        )

    def quarantine(self) -> DataFrame:
        """Return unreadable archives, unwritable names, rejected files and rejected lines, with reasons."""
        return extracts.select_rejected_rows(
            self._last_deliveries(self._log.read()), "archive_path"
        )

    def _last_deliveries(self, df: DataFrame) -> DataFrame:
        latest_batches = (
            self._log.read()
            .filter("is_claim")
            .groupBy("archive_path")
            .agg(F.max("batch").alias("batch"))
        )
        return join_summary(df, latest_batches, _ARCHIVE_BATCH_KEY, "left_semi")


def summarize_members(ledger: DataFrame) -> DataFrame:
    """Aggregate an ingested ledger into counts and a control total per year and archive member."""
    return ledger.groupBy("year", "member_name", "archive_path").agg(
        count("*").alias("row_count"),
        count_distinct("entity").alias("entity_count"),
        count_if(col("account_kind") == FUNCTION).alias("function_rows"),
        total().alias("amount_sum"),
    )
