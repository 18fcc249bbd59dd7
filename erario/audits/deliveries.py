"""Audits of the delivered source files, to be reviewed before relying on their contents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    regexp_extract,
    size,
    struct,
    when,
)

from erario.errors import MissingInputError
from erario.functions.text import strip
from erario.operators.balance import filter_by_ids, join_summary
from erario.sources import archives, extracts
from erario.sources.file_tree import file_digests
from erario.sources.scratch import materialize
from erario.sources.storage import Storage
from erario.vocabulary import EXTRACT_HEADERS, PREAMBLE_YEAR_LABEL


def archive_manifest(file_tree: DataFrame, output_root: str = ".") -> DataFrame:
    """List each folder's archives and the files that unpacking would create on the filesystem of ``output_root``."""
    entries = archives.list_entries(file_tree)
    members = archives.resolve_output_members(
        entries, Storage(file_tree.sparkSession).name_limit(output_root)
    )
    return archives.build_folder_manifest(entries, members.filter("is_writable"))


def archive_integrity_audit(file_tree: DataFrame) -> DataFrame:
    """Classify each download as ignored, unreadable, empty or ok, with total, unsafe and overwritten member counts."""
    entries = archives.list_entries(file_tree)
    retained_members = archives.deduplicate_members(entries).select(
        "archive_path", lit(True).alias("has_won")
    )
    count_exprs = {
        "member_count": count("entry_no"),
        "unsafe_members": count_if("is_unsafe"),
        "overwritten_members": count("member_name") - count("has_won"),
    }
    is_readable = count("error") == 0
    status = (
        when(~is_readable, "unreadable")
        .when(count_exprs["member_count"] == 0, "empty")
        .otherwise("ok")
    )
    archive_stats = (
        entries.unionByName(retained_members, allowMissingColumns=True)
        .groupBy(col("archive_path").alias("file_path"))
        .agg(
            status.alias("status"),
            *(
                when(is_readable, expr).alias(name)
                for name, expr in count_exprs.items()
            ),
        )
    )
    ignored_files = file_tree.filter(~archives.is_archive(col("file_path"))).select(
        "file_path", lit("ignored").alias("status")
    )
    return archive_stats.unionByName(ignored_files, allowMissingColumns=True)


def extract_discovery(file_tree: DataFrame) -> DataFrame:
    """Report whether each top-level folder can be loaded, and from which file. Raise if the root has no folders."""
    if file_tree.filter(col("file_path").contains("/")).isEmpty():
        raise MissingInputError(
            "The root of the extracts holds no folder. Unpack the archives first."
        )
    return extracts.discover_extracts(file_tree)


def duplicate_extract_files(file_tree: DataFrame) -> DataFrame:
    """Find byte-identical extracts within each year and count the duplicate rows that each copy adds.

    The file with the smallest path is the original. Copies that yield no ledger rows are harmless and are omitted.
    """
    path = col("file_path")
    dedup_keys = ["year", "sha256"]
    digests = materialize(file_digests(file_tree.filter(extracts.is_extract(path))))
    digests = digests.withColumn("year", extracts.folder_year(path))
    digest_groups = digests.groupBy(*dedup_keys).agg(
        F.min(path).alias("original_path"), count("*").alias("file_count")
    )
    identical_files = join_summary(
        digests, digest_groups.filter(col("file_count") > 1), dedup_keys
    )
    duplicates = materialize(identical_files.filter(path != col("original_path")))
    lines = extracts.extract_lines(
        extracts.read_extracts(
            filter_by_ids(file_tree, duplicates.select(path), "semi")
        )
    )
    row_counts = (
        lines.filter("is_loaded").groupBy(path).agg(count("*").alias("repeated_rows"))
    )
    return duplicates.join(row_counts, "file_path").select(
        path, "original_path", "file_count", "sha256", "repeated_rows"
    )


def extract_layout_audit(file_tree: DataFrame) -> DataFrame:
    """Compare each extract's preamble and header with the expected layout."""
    header = col("header")
    expected_header = lit(list(EXTRACT_HEADERS.values()))
    year = regexp_extract(
        strip("first_line"), rf"\A{PREAMBLE_YEAR_LABEL}([0-9]{{4}})\z", 1
    ).try_cast("int")
    return extracts.read_extract_headers(file_tree).select(
        "file_path",
        year.alias("preamble_year"),
        year.eqNullSafe(extracts.folder_year(col("file_path"))).alias("year_matches"),
        size(array_except(expected_header, header)).alias("missing_columns"),
        size(
            F.filter(header, lambda name: ~array_contains(expected_header, name))
        ).alias("extra_columns"),
        (
            array_intersect(header, expected_header)
            != array_intersect(expected_header, header)
        ).alias("reordered"),
        extracts.is_usable(header).alias("usable"),
    )


def extract_line_problems(file_tree: DataFrame) -> DataFrame:
    """List every malformed line and unparseable number in the usable extracts, with its file and line number."""

    def build_problem(condition: Column, name: Column, raw_text_col: str) -> Column:
        return when(
            condition,
            struct(name.alias("problem"), col(raw_text_col).alias("raw_text")),
        )

    defect = col("defect")
    is_loaded = col("is_loaded")
    problems = [build_problem(defect != extracts.UNUSABLE_HEADER, defect, "line")] + [
        build_problem(
            is_loaded & col(field).isNotNull() & parse(col(field)).isNull(),
            lit(f"bad_{field}"),
            field,
        )
        for field, parse in extracts.NUMBER_PARSERS.items()
    ]
    return (
        extracts.extract_lines(extracts.read_extracts(file_tree))
        .select(
            "file_path", "line_no", explode(array(*problems)).alias("found"), is_loaded
        )
        .filter(col("found").isNotNull())
        .select("file_path", "line_no", "found.*", is_loaded)
    )


def load_profile(file_tree: DataFrame) -> DataFrame:
    """Count the files, rows, entities and null amounts per year that consolidating the extracts would load."""
    ledger_rows = extracts.to_ledger_rows(
        extracts.extract_lines(extracts.read_extracts(file_tree)), "file_path"
    )
    statement_counts = ledger_rows.groupBy("year", "file_path", "entity").agg(
        count("*").alias("row_count"),
        count_if(col("amount").isNull()).alias("null_amounts"),
    )
    yearly_counts = statement_counts.groupBy("year").agg(
        count_distinct("file_path").alias("file_count"),
        F.sum("row_count").alias("row_count"),
        count_distinct("entity").alias("entity_count"),
        F.sum("null_amounts").alias("null_amounts"),
    )
    return yearly_counts.withColumn(
        "total_rows", F.sum("row_count").over(Window.partitionBy())
    ).orderBy("year")
