"""File I/O for executor tasks, where Spark's Hadoop file systems are not accessible from Python."""

import io
import posixpath
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs

BATCH_BYTES = 16 * 1024 * 1024
BATCH_ROWS = 10_000

# Hadoop URI scheme -> Arrow equivalent, where the names differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Connecting to a remote store is slow, so each task reuses the connection for all its files.
_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to an Arrow file system and path."""
    scheme, _, rest = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    authority, _, path = rest.removeprefix("//").partition("/")
    base_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    if base_uri not in _filesystem_cache:
        _filesystem_cache[base_uri] = fs.FileSystem.from_uri(base_uri)
    filesystem, root = _filesystem_cache[base_uri]
    return filesystem, posixpath.join(root, path)


class _FileReader(io.BufferedReader):
    """Clamps end-relative seeks to the start of the file, since the ZIP reader seeks before it in very short archives."""

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        if whence == io.SEEK_END:
            offset = max(offset, -self.raw.size())
        return super().seek(offset, whence)


def open_source(source: bytes | str) -> BinaryIO:
    """Open a seekable binary stream from a file's content or its URI."""
    if isinstance(source, bytes):
        return io.BytesIO(source)
    filesystem, path = resolve_filesystem(source)
    return _FileReader(filesystem.open_input_file(path))


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield tuples from Arrow batches, converting one row at a time because a row may contain an entire file."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(value.as_py() for value in row)


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches bounded by both byte size and row count."""
    buffered_rows: list[tuple] = []
    buffered_bytes = 0
    for row in rows:
        buffered_rows.append(row)
        buffered_bytes += sum(
            memoryview(value).nbytes
            for value in row
            if isinstance(value, bytes | np.ndarray)
        )
        if buffered_bytes >= BATCH_BYTES or len(buffered_rows) >= BATCH_ROWS:
            yield pa.record_batch(list(zip(*buffered_rows)), schema=schema)
            buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield pa.record_batch(list(zip(*buffered_rows)), schema=schema)
