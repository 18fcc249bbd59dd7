"""Read ZIP archives at ``<folder>/<name>.zip``.

Each member is decompressed once, in the task that reads it, to validate it and optionally write it to
a staging folder. Name collisions are then resolved using only the entry metadata, so archive and
member contents are never shuffled.
"""

import hashlib
import lzma
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    forall,
    greatest,
    isnotnull,
    isnull,
    lit,
    nullif,
    octet_length,
    sequence,
    split,
    transform,
    when,
)

from erario.functions.numbers import parse_year
from erario.sources.file_tree import (
    flat_map_files,
    read_cost_bytes,
    repartition_by_bytes,
    top_folder,
)
from erario.sources.scratch import materialize
from erario.sources.task_io import open_source, resolve_filesystem

CHUNK_BYTES = 1024**2
# Split size for archives read from a filesystem. One task reads all members that start within a split.
PART_BYTES = 16 * 1024**2
_TYPICAL_COMPRESSION_RATIO = 8

# Exceptions that the ZIP reader raises for corrupt, encrypted or unsupported content.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
_ENTRIES_SCHEMA = "archive_path string, error string, entry_no int, name string, size_bytes long, sha256 string, draft string"


class _ArchiveReadError(Exception):
    """Raised when reading an archive fails, as opposed to writing a staged file."""


@contextmanager
def _wrap_read_errors() -> Iterator[None]:
    try:
        yield
    except _CORRUPT_ARCHIVE_ERRORS as error:
        raise _ArchiveReadError(f"{type(error).__name__}: {error}") from error


def is_archive(file_path: Column) -> Column:
    """Return whether the path is exactly one folder deep and ends in a lower-case ``.zip``."""
    return file_path.rlike(r"\A(?!\.\.?/)[^/]+/[^/]*\.zip\z")


def _chunks(archive: zipfile.ZipFile, entry: zipfile.ZipInfo) -> Iterator[bytes]:
    with _wrap_read_errors(), archive.open(entry) as stream:
        yield from iter(lambda: stream.read(CHUNK_BYTES), b"")


def _inflate(
    chunks: Iterator[bytes], staging: str | None
) -> tuple[int, str, str | None]:
    """Return a member's size, SHA-256 and staged file location, writing it to ``staging`` if given.

    Staged file names are unique, so task attempts cannot collide.
    """
    staged_file, sink = None, pa.MockOutputStream()
    if staging:
        fs, path = resolve_filesystem(staged_file := f"{staging}/{uuid.uuid4().hex}")
        sink = fs.open_output_stream(path, compression=None)
    digest, size_bytes = hashlib.sha256(), 0
    with sink:
        for chunk in chunks:
            digest.update(chunk)
            size_bytes += sink.write(chunk)
    return size_bytes, digest.hexdigest(), staged_file


def _read_part(
    staging: str | None,
    part_bytes: int,
    archive_path: str,
    source: bytes | str,
    part: int = 0,
    parts: int = 1,
) -> list[tuple]:
    """Return a status row for one archive split, followed by one row per file if all its checksums are valid."""
    file_rows, error = [], None
    try:
        with open_source(source) as stream:
            with _wrap_read_errors():
                archive = zipfile.ZipFile(stream)
            for entry_no, entry in enumerate(archive.infolist()):
                if entry.header_offset // part_bytes % parts == part:
                    file_metadata = _inflate(
                        _chunks(archive, entry), None if entry.is_dir() else staging
                    )
                    file_rows += (
                        []
                        if entry.is_dir()
                        else [
                            (
                                archive_path,
                                None,
                                entry_no,
                                entry.filename,
                                *file_metadata,
                            )
                        ]
                    )
    except _ArchiveReadError as read_error:
        # The ZIP reader cannot distinguish a storage failure from corruption. Re-reading the raw bytes
        # raises on a storage failure, so Spark retries the task instead of quarantining a valid archive.
        with open_source(source) as stream:
            hashlib.file_digest(stream, "sha256")
        file_rows, error = [], str(read_error)
    return [(archive_path, error, *[None] * 5), *file_rows]


def _split_into_parts(archives_df: DataFrame, part_bytes: int) -> DataFrame:
    """Return one ``(file_path, location, part, parts)`` row per archive split, repartitioned across tasks."""
    num_splits = greatest(ceil(col("size_bytes") / part_bytes), lit(1))
    splits_df = archives_df.select(
        "file_path",
        "location",
        explode(sequence(lit(0), num_splits - 1)).alias("part"),
        num_splits,
    )
    return repartition_by_bytes(
        splits_df,
        _TYPICAL_COMPRESSION_RATIO * archives_df.agg(read_cost_bytes()).first()[0],
        "file_path",
        "part",
    )


def _with_safe_names(entries: DataFrame) -> DataFrame:
    segments = split("name", "/")
    sanitized_name = array_join(
        F.filter(segments, lambda segment: ~segment.isin("", ".", "..")), "/"
    )
    return entries.withColumns(
        {
            "folder": top_folder("archive_path"),
            "member_name": nullif(sanitized_name, lit("")),
            "is_unsafe": col("name").startswith("/") | array_contains(segments, ".."),
        }
    ).drop("name")


def list_entries(
    tree: DataFrame, staging: str | None = None, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Validate the archives in a file tree and materialize a listing of their entries.

    Each archive has one status row with a null ``entry_no``, whose ``error`` is set if it is unreadable.
    Each file in a readable archive has its own row. ``member_name`` is the entry name without empty,
    ``.`` and ``..`` segments, which prevents path traversal; it is null if no segments remain.
    If ``staging`` is given, each file is also extracted there and ``draft`` holds its location.
    """
    archives_df = tree.filter(is_archive(col("file_path")))
    read_split = partial(_read_part, staging, part_bytes)
    if "content" in tree.columns:
        return materialize(
            _with_safe_names(
                flat_map_files(
                    archives_df.select("file_path", "content"),
                    read_split,
                    _ENTRIES_SCHEMA,
                )
            )
        )
    entries_df = materialize(
        flat_map_files(
            _split_into_parts(archives_df, part_bytes), read_split, _ENTRIES_SCHEMA
        )
    )
    status_df = (
        entries_df.filter(isnull("entry_no"))
        .groupBy("archive_path")
        .agg(F.min("error").alias("error"))
    )
    files_df = entries_df.filter(isnotnull("entry_no")).join(
        status_df.dropna(), "archive_path", "left_anti"
    )
    return materialize(
        _with_safe_names(files_df.unionByName(status_df, allowMissingColumns=True))
    )


def deduplicate_members(entries: DataFrame) -> DataFrame:
    """Deduplicate by folder and member name, keeping the last entry of the archive whose path sorts last."""
    last_entry = F.max(
        F.struct("archive_path", "entry_no", "size_bytes", "sha256", "draft")
    )
    grouped_entries = entries.filter(isnotnull("member_name")).groupBy(
        "folder", "member_name"
    )
    return grouped_entries.agg(last_entry.alias("won")).select(
        "folder", "member_name", "won.*"
    )


def is_within_name_limit(name: Column, name_limit: int | None) -> Column:
    """Return whether every path segment fits within the filesystem's byte limit, if it has one."""
    return (
        forall(split(name, "/"), lambda part: octet_length(part) <= name_limit)
        if name_limit
        else lit(True)
    )


def resolve_output_members(entries: DataFrame, name_limit: int | None) -> DataFrame:
    """Return the deduplicated members. ``is_writable`` is false if a parent path is a file or a segment is too long."""
    member_name = col("member_name")
    segments = split(member_name, "/")
    parent_paths = transform(
        segments,
        lambda _, depth: when(depth > 0, array_join(F.slice(segments, 1, depth), "/")),
    )
    nested_df = entries.filter(member_name.contains("/")).select(
        "folder", member_name, explode(parent_paths).alias("parent")
    )
    conflicts_df = nested_df.join(
        entries.select("folder", member_name.alias("parent")),
        ["folder", "parent"],
        "left_semi",
    )
    first_conflict_df = conflicts_df.groupBy("folder", member_name).agg(
        F.min("parent").alias("blocker")
    )
    members_df = deduplicate_members(entries).join(
        first_conflict_df, ["folder", "member_name"], "left"
    )
    return members_df.withColumn(
        "is_writable", isnull("blocker") & is_within_name_limit(member_name, name_limit)
    ).drop("blocker")


def unreadable_archives(entries: DataFrame) -> DataFrame:
    """Return a quarantine row for each unreadable archive."""
    return entries.filter(col("error").isNotNull()).select(
        col("archive_path").alias("file_path"),
        lit("unreadable_archive").alias("reason"),
        col("error").alias("detail"),
    )


def unwritable_names(members_df: DataFrame) -> DataFrame:
    """Format members that could not be written as quarantine rows."""
    return members_df.select(
        "archive_path", lit("unwritable_name"), "member_name"
    ).toDF("file_path", "reason", "detail")


def build_folder_manifest(entries: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return each folder's total and unreadable archive counts, and the count and total size of the given files."""
    archives_df = entries.filter(isnull("entry_no")).select("folder", "error")
    combined_df = archives_df.unionByName(
        files_df.select("folder", "size_bytes"), allowMissingColumns=True
    )
    return combined_df.groupBy("folder").agg(
        parse_year(col("folder")).alias("year"),
        count_if(isnull("size_bytes")).alias("archive_count"),
        count("error").alias("unreadable_count"),
        count("size_bytes").alias("file_count"),
        coalesce(F.sum("size_bytes"), lit(0)).alias("unpacked_bytes"),
    )
