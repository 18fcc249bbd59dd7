"""Lossless serialization of equal-length int64 columns, for tables that are transferred as single binary values.

Hashes are incompressible, so wide-range columns store each distinct value once. Leading zero bytes are
dropped, and the remaining bytes are grouped by significance into byte planes before compression.
"""

import numpy as np
import pyarrow as pa
import zstandard

from erario.llm.batches import run_starts

_NARROW, _RUNS, _CODED = range(3)
_NARROW_RANGE = 1 << 24


def dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of appearance and each value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _encode_column(column: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Return ``(encoding, values, codes)`` using frame-of-reference, run-length or dictionary encoding."""
    if not len(column):
        return _NARROW, column, column
    min_value = column.min(keepdims=True)
    if int(column.max()) - int(min_value[0]) < _NARROW_RANGE:
        return _NARROW, min_value, column - min_value
    if (column[1:] >= column[:-1]).all():
        starts = run_starts(column)
        return (
            _RUNS,
            np.diff(column[starts], prepend=0),
            np.diff(starts, append=len(column)),
        )
    return _CODED, *dictionary_encode(column)


def _decode_column(encoding: int, values: np.ndarray, codes: np.ndarray) -> np.ndarray:
    if encoding == _NARROW:
        return values + codes
    return np.repeat(np.cumsum(values), codes) if encoding == _RUNS else values[codes]


def _split_byte_planes(values: np.ndarray) -> np.ndarray:
    """Return one row per byte position, least significant first, omitting all-zero high bytes."""
    values = np.ascontiguousarray(values, "<i8")
    width = (int(values.view("<u8").max(initial=0)).bit_length() + 7) // 8
    return values.view(np.uint8).reshape(-1, 8).T[:width]


def pack(*columns: np.ndarray) -> bytes:
    """Encode the columns and compress them into a single Zstandard frame."""
    header, planes = [len(columns)], []
    for encoding, values, codes in map(_encode_column, columns):
        values = _split_byte_planes(values)
        codes = _split_byte_planes(codes)
        header += [encoding, *values.shape, *codes.shape]
        planes += [*values, *codes]
    stream = zstandard.ZstdCompressor(1).compressobj(
        8 * len(header) + sum(map(len, planes))
    )
    blocks = [
        stream.compress(part.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for part in (np.array(header, "<i8"), *planes)
    ]
    return b"".join([*blocks, stream.flush()])


def unpack(packed: bytes) -> np.ndarray:
    """Decode the output of ``pack`` into an array with one row per column."""
    stream = pa.BufferReader(zstandard.decompress(packed))

    def read(count: int, dtype: str) -> np.ndarray:
        return np.frombuffer(
            stream.read_buffer(count * np.dtype(dtype).itemsize), dtype
        )

    def read_planes(width: int, length: int) -> np.ndarray:
        value_bytes = np.zeros((length, 8), np.uint8)
        for byte_index, plane in enumerate(
            read(width * length, "u1").reshape(width, length)
        ):
            value_bytes[:, byte_index] = plane
        return value_bytes.view("<i8")[:, 0]

    header = read(5 * int(read(1, "<i8")[0]), "<i8").reshape(-1, 5).tolist()
    return np.stack(
        [
            _decode_column(encoding, read_planes(*dims[:2]), read_planes(*dims[2:]))
            for encoding, *dims in header
        ]
    )
