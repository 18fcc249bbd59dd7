"""Represent a directory tree of input files as a DataFrame with one row per file.

A tree has a relative ``file_path`` and a ``modified_at`` timestamp, and comes in two forms:

* table-backed, with each file's bytes in ``content``, as written by crawlers and landing services;
* folder-backed, with ``location`` and ``size_bytes`` for files that tasks open directly.

Folder-backed trees avoid Spark's ``binaryFile`` source, because it silently skips empty files
and names that start with ``_`` or ``.``, and cannot read files larger than 2 GB.
The audits must be able to report empty downloads.
"""

import hashlib
import math
import os
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime
from functools import partial
from itertools import batched

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat,
    count,
    lit,
    sha2,
    substring_index,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from erario.schemas import FILE_TREE
from erario.sources.scratch import materialize
from erario.sources.storage import Storage
from erario.sources.task_io import (
    rows_to_batches,
    open_source,
    resolve_filesystem,
    iter_rows,
)

TASK_BYTES = 128 * 1024**2
MIN_TASK_BYTES = 1024**2

# Opening a file costs about as much as reading this many bytes.
OPEN_COST_BYTES = 16 * 1024

_LISTED_AT_ONCE = 1000


def top_folder(file_path: Column | str) -> Column:
    """Return the path segment before the first ``/``."""
    return substring_index(file_path, "/", 1)


def flat_map_files(
    files: DataFrame, func: Callable[..., Iterable[tuple]], columns: str
) -> DataFrame:
    """Call ``func`` on the executors with each row's values and return the yielded rows as a DataFrame."""
    schema = StructType.fromDDL(columns)
    arrow_schema = to_arrow_schema(schema)
    return files.mapInArrow(
        lambda batches: rows_to_batches(
            (row for values in iter_rows(batches) for row in func(*values)),
            arrow_schema,
        ),
        schema,
    )


def _list_children(location: str) -> Iterator[fs.FileInfo]:
    """Yield a folder's direct children. Local file systems are listed in batches, others in a single Arrow call."""
    filesystem, path = resolve_filesystem(location)
    if not isinstance(filesystem, fs.LocalFileSystem):
        yield from filesystem.get_file_info(fs.FileSelector(path))
        return
    with os.scandir(path) as entries:
        for batch in batched(entries, _LISTED_AT_ONCE):
            yield from filesystem.get_file_info([entry.path for entry in batch])


def _expand_listing_entry(
    root: str,
    levels: float,
    file_path: str,
    modified_at: datetime | None,
    size: int | None,
) -> Iterator[tuple]:
    """Expand a listing entry up to ``levels`` deep. Unexpanded folders have a null size; empty ones remain as ``name/``."""
    if size is not None or not levels:
        yield file_path, modified_at, size
        return
    is_empty = True
    for entry in _list_children(f"{root}/{file_path}"):
        is_empty = False
        if entry.is_file:
            yield file_path + entry.base_name, entry.mtime, entry.size
        elif entry.type == fs.FileType.Directory:
            yield from _expand_listing_entry(
                root, levels - 1, f"{file_path}{entry.base_name}/", entry.mtime, None
            )
    if is_empty and file_path:
        yield file_path, modified_at, 0


def read_cost_bytes() -> Column:
    """Return an aggregate expression for the estimated cost, in bytes, of reading a folder-backed tree."""
    return coalesce(F.sum(col("size_bytes") + OPEN_COST_BYTES), lit(0))


def repartition_by_bytes(files: DataFrame, total_bytes: int, *keys: str) -> DataFrame:
    """Repartition rows based on the total size of the files they refer to, which Spark cannot estimate."""
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    min_partitions = min(parallelism, math.ceil(total_bytes / MIN_TASK_BYTES))
    return files.repartition(
        max(min_partitions, math.ceil(total_bytes / TASK_BYTES), 1), *keys
    )


def tree_from_listing(listing: DataFrame, root: str) -> DataFrame:
    """Build a tree from a listing of ``file_path`` and ``size_bytes``, with paths relative to ``root``."""
    prefix = Storage(listing.sparkSession).absolute(root) + "/"
    return listing.withColumn("location", concat(lit(prefix), "file_path"))


def read_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read a tree from a table of files if ``root`` ends in ``.parquet``, otherwise from a folder.

    A folder is listed once, on the executors, so all downstream steps see the same files. Its first
    two levels of subfolders are distributed across tasks.
    """
    storage = Storage(spark)
    storage.require(root, "Check the path, or run the step that produces it.")
    if str(root).rstrip("/").endswith(".parquet"):
        return spark.read.schema(FILE_TREE).parquet(str(root))
    schema_ddl = "file_path string, modified_at timestamp, size_bytes bigint"
    location = storage.absolute(root)
    listing = flat_map_files(
        spark.range(1, numPartitions=1),
        lambda _: _expand_listing_entry(location, 1, "", None, None),
        schema_ddl,
    )
    for levels in (1, math.inf):
        repartitioned = listing.repartition(
            spark.sparkContext.defaultParallelism, "file_path"
        )
        listing = flat_map_files(
            repartitioned, partial(_expand_listing_entry, location, levels), schema_ddl
        )
    return tree_from_listing(materialize(listing), root)


def fingerprint(tree: DataFrame) -> list:
    """Return a row count and metadata hash for detecting added, removed or modified files. No content is read."""
    metadata_columns = [
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_modification_time",
    ]
    source_columns = (
        metadata_columns if "content" in tree.columns else ["location", "size_bytes"]
    )
    row_hash = xxhash64("file_path", "modified_at", *source_columns)
    return list(tree.agg(count("*"), bit_xor(row_hash)).first())


def repartition_files(tree: DataFrame) -> DataFrame:
    """Repartition a folder-backed tree by read cost. A table-backed tree is already split by size."""
    if "content" in tree.columns:
        return tree
    return repartition_by_bytes(
        tree, tree.agg(read_cost_bytes()).first()[0], "file_path"
    )


def file_digests(tree: DataFrame) -> DataFrame:
    """Return ``(file_path, sha256)`` for every file."""
    if "content" in tree.columns:
        return tree.select("file_path", sha2("content", 256).alias("sha256"))

    def hash_file(file_path: str, location: str) -> Iterator[tuple]:
        with open_source(location) as stream:
            yield file_path, hashlib.file_digest(stream, "sha256").hexdigest()

    return flat_map_files(
        repartition_files(tree).select("file_path", "location"),
        hash_file,
        "file_path string, sha256 string",
    )
