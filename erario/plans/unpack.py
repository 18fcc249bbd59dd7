"""Step 1: unpack the downloaded archives into a folder tree of extracts."""

import errno
import logging
import posixpath
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from erario.running import log_rows
from erario.sources import archives
from erario.sources.file_tree import flat_map_files, read_tree
from erario.sources.scratch import materialize
from erario.sources.storage import Storage
from erario.sources.task_io import resolve_filesystem

_FILE_FIELDS = dict(
    folder="string",
    member_name="string",
    archive_path="string",
    size_bytes="long",
    sha256="string",
)

# Error codes indicating that the filesystem rejected a path as invalid or conflicting.
_INVALID_PATH_ERRNOS = {
    errno.ENAMETOOLONG,
    errno.EILSEQ,
    errno.EINVAL,
    errno.ENOTDIR,
    errno.EISDIR,
    errno.EEXIST,
}


@dataclass(frozen=True)
class Unpacked:
    """Result of unpacking the archives.

    Attributes:
        files: Every extracted file, with its source archive, size and SHA-256.
        rejected: Unreadable archives and members with unwritable names, with the rejection reason.
        folders: Per-folder counts of archives found and files extracted.
    """

    files: DataFrame
    rejected: DataFrame
    folders: DataFrame


def _commit_staged_file(draft: str, target: str) -> bool:
    """Move a staged file to ``target`` unless an earlier attempt already did. Return False if the path is rejected."""
    (fs, staged_path), (_, target_path) = resolve_filesystem(draft), resolve_filesystem(
        target
    )
    try:
        if (
            fs.get_file_info(staged_path).is_file
            or not fs.get_file_info(target_path).is_file
        ):
            fs.create_dir(posixpath.dirname(target_path))
            fs.move(staged_path, target_path)
    except OSError as error:
        if error.errno in _INVALID_PATH_ERRNOS or "KeyTooLong" in str(error):
            return False
        raise
    return True


def _promoted(members_df: DataFrame, output: str) -> DataFrame:
    def commit_member(
        is_writable: bool,
        draft: str,
        folder: str,
        member_name: str,
        *other_fields: object,
    ) -> Iterator[tuple]:
        yield is_writable and _commit_staged_file(
            draft, f"{output}/{folder}/{member_name}"
        ), folder, member_name, *other_fields

    schema = ", ".join(["is_written boolean", *map(" ".join, _FILE_FIELDS.items())])
    return materialize(
        flat_map_files(
            members_df.select("is_writable", "draft", *_FILE_FIELDS),
            commit_member,
            schema,
        )
    )


def unpack_tree(tree: DataFrame, output_root: str) -> Unpacked:
    """Extract the archives in a file tree to ``<output_root>/<folder>/<member_name>``.

    Members are decompressed to a sibling staging folder, and only complete, deduplicated files are moved into the
    root, so even a killed job leaves no partial files there. Unreadable archives are skipped without failing the job.
    """
    storage = Storage(tree.sparkSession)
    staging = storage.new_folder_beside(output_root)
    try:
        entries_df = archives.list_entries(tree, staging.path)
        resolved_df = archives.resolve_output_members(
            entries_df, storage.name_limit(output_root)
        )
        members_df = _promoted(resolved_df, storage.absolute(output_root))
    finally:
        staging.remove()
    files_df = members_df.filter("is_written").select(*_FILE_FIELDS)
    rejected_df = archives.unreadable_archives(entries_df).union(
        archives.unwritable_names(members_df.filter("NOT is_written"))
    )
    result = Unpacked(
        files_df, rejected_df, archives.build_folder_manifest(entries_df, files_df)
    )
    log_rows("Not unpacked", result.rejected.groupBy("reason").count(), logging.WARNING)
    log_rows("Not unpacked", result.rejected.orderBy("file_path"))
    log_rows("Unpacked", result.folders.orderBy("folder"))
    return result


def unpack_archives(
    spark: SparkSession, archive_root: str, output_root: str
) -> Unpacked:
    """Unpack every ``<folder>/<name>.zip`` under ``archive_root``, which must exist but need not contain archives."""
    return unpack_tree(read_tree(spark, archive_root), output_root)
