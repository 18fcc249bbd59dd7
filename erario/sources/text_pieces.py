"""Split text files into independently parsable pieces, so that a large file can be processed in parallel.

Each piece contains the first ``head_lines`` lines of its file, followed by a range of complete lines.
``lines_skipped`` counts the lines omitted in between, preserving the original line numbers. A small
file passes through unchanged as a single piece.
"""

import io
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    length,
    lit,
    sequence,
    substring_index,
)

from erario.sources.file_tree import (
    flat_map_files,
    read_cost_bytes,
    repartition_by_bytes,
    repartition_files,
)
from erario.sources.scratch import materialize
from erario.sources.task_io import open_source

PIECE_BYTES = 8 * 1024**2
PIECE_SCHEMA = "file_path string, piece_no bigint, lines_skipped bigint, content binary"


def _read_head(stream: BinaryIO, head_lines: int) -> bytes:
    return b"".join(stream.readline() for _ in range(head_lines))


def _read_whole_lines(stream: BinaryIO, size: int) -> bytes:
    """Read all lines that start within the next ``size`` bytes."""
    data = stream.read(max(size, 0))
    return data if not data or data.endswith(b"\n") else data + stream.readline()


def split_stream(
    stream: BinaryIO, head_lines: int, piece_bytes: int = PIECE_BYTES
) -> Iterator[tuple[int, int, bytes]]:
    """Split a stream without seeking, yielding ``(piece_no, lines_skipped, content)`` for each piece."""
    head = _read_head(stream, head_lines)
    piece_no = lines_skipped = 0
    while (body := _read_whole_lines(stream, piece_bytes)) or piece_no == 0:
        yield piece_no, lines_skipped, head + body
        piece_no += 1
        lines_skipped += body.count(b"\n")


def _as_first_pieces(files: DataFrame, source_column: str) -> DataFrame:
    zero = lit(0).cast("bigint")
    return files.select(
        "file_path", zero.alias("piece_no"), zero.alias("lines_skipped"), source_column
    )


def _table_pieces(tree: DataFrame, head_lines: int, piece_bytes: int) -> DataFrame:
    """Split a table-backed tree. Pieces of large files are always shuffled; small files only if needed for parallelism."""

    def split_file(file_path: str, content: bytes) -> Iterator[tuple]:
        return (
            (file_path, *piece)
            for piece in split_stream(io.BytesIO(content), head_lines, piece_bytes)
        )

    size = length("content")
    is_large = size > piece_bytes
    bytes_by_size_class = dict(tree.groupBy(is_large).agg(F.sum(size)).collect())
    small_bytes = bytes_by_size_class.get(False, 0)
    large_bytes = bytes_by_size_class.get(True, 0)

    pieces = _as_first_pieces(tree.filter(~is_large), "content")
    if small_bytes < piece_bytes * tree.sparkSession.sparkContext.defaultParallelism:
        # Input this small compresses into fewer splits than there are cores, so repartition it.
        pieces = repartition_by_bytes(pieces, small_bytes, "file_path")
    if large_bytes:
        large_file_pieces = flat_map_files(
            tree.filter(is_large).select("file_path", "content"),
            split_file,
            PIECE_SCHEMA,
        )
        pieces = pieces.unionByName(
            repartition_by_bytes(
                large_file_pieces, large_bytes, "file_path", "piece_no"
            )
        )
    return pieces


def _folder_pieces(tree: DataFrame, head_lines: int, piece_bytes: int) -> DataFrame:
    """Split a folder-backed tree into per-task byte ranges. Only large files are read twice, first to count lines."""

    def read_head_and_body(location: str, piece_no: int) -> tuple[bytes, bytes]:
        start = piece_no * piece_bytes
        with open_source(location) as stream:
            head = _read_head(stream, head_lines)
            if start > len(head):
                stream.seek(start - 1)
                stream.readline()
            return head, _read_whole_lines(stream, start + piece_bytes - stream.tell())

    def emit_line_count_for_next_piece(
        file_path: str, piece_no: int, location: str
    ) -> Iterator[tuple]:
        _, body = read_head_and_body(location, piece_no)
        yield file_path, piece_no + 1, body.count(b"\n"), location

    def read_piece(
        file_path: str, piece_no: int, lines_skipped: int, location: str
    ) -> Iterator[tuple]:
        yield file_path, piece_no, lines_skipped, b"".join(
            read_head_and_body(location, piece_no)
        )

    size = col("size_bytes")
    total_bytes, large_file_count = tree.agg(
        read_cost_bytes(), count_if(size > piece_bytes)
    ).first()
    pieces = _as_first_pieces(tree, "location")
    if large_file_count:
        non_final_piece_no = explode(sequence(lit(0), ceil(size / piece_bytes) - 2))
        pieces_to_count = tree.filter(size > piece_bytes).select(
            "file_path", non_final_piece_no.alias("piece_no"), "location"
        )
        next_pieces = flat_map_files(
            repartition_by_bytes(pieces_to_count, total_bytes, "file_path", "piece_no"),
            emit_line_count_for_next_piece,
            "file_path string, piece_no bigint, previous_lines bigint, location string",
        )
        line_offset = F.sum("previous_lines").over(
            Window.partitionBy("file_path").orderBy("piece_no")
        )
        pieces = pieces.unionByName(
            materialize(
                next_pieces.withColumn("lines_skipped", line_offset).drop(
                    "previous_lines"
                )
            )
        )
    return flat_map_files(
        repartition_by_bytes(pieces, total_bytes, "file_path", "piece_no"),
        read_piece,
        PIECE_SCHEMA,
    )


def read_text_pieces(
    tree: DataFrame, head_lines: int, piece_bytes: int = PIECE_BYTES
) -> DataFrame:
    """Read all files in a tree as pieces conforming to ``PIECE_SCHEMA``."""
    return (_table_pieces if "content" in tree.columns else _folder_pieces)(
        tree, head_lines, piece_bytes
    )


def read_file_heads(tree: DataFrame, head_lines: int) -> DataFrame:
    """Return ``(file_path, content)`` with at least the first ``head_lines`` lines of each file, including line endings."""
    if "content" in tree.columns:
        head = substring_index(col("content").cast("string"), "\n", head_lines + 1)
        return tree.select("file_path", head.cast("binary").alias("content"))

    def read_file_head(file_path: str, location: str) -> Iterator[tuple]:
        with open_source(location) as stream:
            yield file_path, _read_head(stream, head_lines)

    return flat_map_files(
        repartition_files(tree).select("file_path", "location"),
        read_file_head,
        "file_path string, content binary",
    )
