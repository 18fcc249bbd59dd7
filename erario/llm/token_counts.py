"""Count tokens with a finite-state transducer, processing long texts in parallel chunks.

A chunk boundary can fall anywhere, even inside a word, so the transducer's entry state is unknown.
Each chunk is therefore reduced to a state map, which gives the token count and exit state for every
entry state. State maps compose associatively, and a prefix scan over them gives the exact count.
"""

import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnull,
    octet_length,
    sha2,
    unhex,
    xxhash64,
)

from erario.llm.batches import (
    Batches,
    map_rows,
    lengths_to_offsets,
    cache_per_worker,
    split_words,
    iter_text_slices,
)
from erario.llm.columns import select_id_and_text
from erario.llm.transducer import START, CountingTransducer, require_supported
from erario.operators.balance import repartition_full
from erario.sources.task_io import iter_rows

CHUNK_CHARS = 1 << 15

# Captures the head (before the first whitespace), the body (through the last whitespace) and the tail.
_AROUND_WHITE_SPACE = re.compile(r"(\S*+)(.*\s)(\S*)", re.ASCII | re.DOTALL)

_CHUNK_METADATA_FIELDS = {
    "key": pa.binary(),
    "chunk": pa.int32(),
    "doc_id": pa.int64(),
    "n_bytes": pa.int64(),
    "specials": pa.int64(),
}
_CHUNKS_SCHEMA = pa.schema({**_CHUNK_METADATA_FIELDS, "text": pa.string()})
_STATE_MAPS_SCHEMA = pa.schema(
    {
        **_CHUNK_METADATA_FIELDS,
        "head": pa.string(),
        "emitted": pa.int64(),
        "exit": pa.string(),
    }
)
_COUNTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_bytes": pa.int64(), "n_tokens": pa.int64()}
)


class StateMap(NamedTuple):
    """A chunk's transition function, from entry state to token count and exit state.

    Whitespace resets the transducer to its start state, so the entry state only affects ``head``, the
    text before the first whitespace. The rest of the chunk emits a fixed number of tokens and ends in
    a fixed state, ``exit``. Without whitespace, ``head`` is the whole chunk and ``exit`` is ``None``.
    """

    head: str
    emitted: int = 0
    exit: str | None = None


def build_state_maps(
    transducer: CountingTransducer, chunks: list[str]
) -> list[StateMap]:
    """Build a state map per chunk. Whole words share a start state, so each distinct word is processed once."""
    matches = [_AROUND_WHITE_SPACE.fullmatch(chunk) for chunk in chunks]
    words = split_words(
        pa.array([match[2] if match else "" for match in matches], pa.string())
    )
    tokens_per_word = [
        transducer.finish(START, word)
        for word in words.distinct.to_numpy(zero_copy_only=False)
    ]
    tokens_per_chunk = np.diff(
        lengths_to_offsets(np.array(tokens_per_word, np.int64)[words.codes])[
            words.offsets
        ]
    )
    state_maps = []
    for chunk, match, body_tokens in zip(chunks, matches, tokens_per_chunk.tolist()):
        exit_state, tail_tokens = (
            transducer.run(START, match[3]) if match else (None, 0)
        )
        state_maps.append(
            StateMap(
                match[1] if match else chunk, body_tokens + tail_tokens, exit_state
            )
        )
    return state_maps


def compose(
    transducer: CountingTransducer, first: StateMap, second: StateMap
) -> StateMap:
    """Compose the state maps of two consecutive chunks."""
    if first.exit is None:
        return second._replace(head=first.head + second.head)
    if second.exit is None:
        exit_state, emitted = transducer.run(first.exit, second.head)
        return StateMap(first.head, first.emitted + emitted, exit_state)
    boundary_tokens = transducer.finish(first.exit, second.head)
    return StateMap(
        first.head, first.emitted + boundary_tokens + second.emitted, second.exit
    )


def prefix_scan[T](items: list[T], combine: Callable[[T, T], T]) -> list[T]:
    """Compute an inclusive prefix scan by recursively combining adjacent pairs. ``combine`` must be associative."""
    if len(items) < 2:
        return items
    pair_prefixes = prefix_scan(list(map(combine, items[::2], items[1::2])), combine)
    prefixes = items.copy()
    prefixes[1::2], prefixes[2::2] = pair_prefixes, map(
        combine, pair_prefixes, items[2::2]
    )
    return prefixes


def _count_total_tokens(
    transducer: CountingTransducer, state_maps: list[StateMap]
) -> int:
    """Count a text's tokens from its state maps, treating it as padded with whitespace on both sides."""
    padding = StateMap("", 0, START)
    return prefix_scan([padding, *state_maps, padding], partial(compose, transducer))[
        -1
    ].emitted


def _count_single_chunk_texts(
    transducer: CountingTransducer, batches: Batches
) -> Iterator[tuple]:
    for batch in iter_text_slices(batches):
        texts, special_counts = zip(*map(transducer.prepare, batch["text"].to_pylist()))
        counts = [
            n_special + _count_total_tokens(transducer, [state_map])
            for n_special, state_map in zip(
                special_counts, build_state_maps(transducer, texts)
            )
        ]
        yield from zip(
            batch["doc_id"].to_pylist(), batch["n_bytes"].to_pylist(), counts
        )


def _split_into_chunks(
    transducer: CountingTransducer, batches: Batches, size: int
) -> Iterator[tuple]:
    for doc_id, n_bytes, raw_text, key in iter_rows(batches):
        text, n_special = transducer.prepare(raw_text)
        for chunk_index, start in enumerate(range(0, len(text), size)):
            yield key, chunk_index, doc_id, n_bytes, n_special, text[
                start : start + size
            ].encode()


def _map_chunks(transducer: CountingTransducer, batches: Batches) -> Iterator[tuple]:
    for batch in iter_text_slices(batches):
        state_maps = build_state_maps(transducer, batch["text"].to_pylist())
        for metadata, state_map in zip(
            iter_rows([batch.select(list(_CHUNK_METADATA_FIELDS))]), state_maps
        ):
            yield *metadata, *state_map


def _scan_maps(transducer: CountingTransducer, batches: Batches) -> Iterator[tuple]:
    """Yield a token count per source row. Duplicate rows share a key, so their chunks appear once per copy."""
    for _, rows in groupby(iter_rows(batches), key=lambda row: row[0]):
        state_maps, n_chunk_rows = {}, 0
        for _, chunk_index, doc_id, n_bytes, n_special, *map_fields in rows:
            state_maps[chunk_index] = StateMap(*map_fields)
            n_chunk_rows += 1
        n_tokens = n_special + _count_total_tokens(
            transducer, list(state_maps.values())
        )
        for _ in range(n_chunk_rows // len(state_maps)):
            yield doc_id, n_bytes, n_tokens


def count_tokens(
    docs: DataFrame, tokenizer_path: Path, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` per row, matching ``tokenizers`` with ``add_special_tokens=False``.

    Single-chunk texts are counted without a shuffle; only longer texts are distributed across tasks.
    Null text is treated as empty and has zero tokens. Duplicate rows and null ids are preserved, extra
    columns are ignored, and empty input produces an empty result.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    require_supported(definition)
    get_transducer = cache_per_worker(docs.sparkSession, CountingTransducer, definition)

    def apply_step(
        df: DataFrame, func: Callable[..., Iterator[tuple]], schema: pa.Schema
    ) -> DataFrame:
        return map_rows(df, lambda batches: func(get_transducer(), batches), schema)

    texts = select_id_and_text(docs).select(
        "doc_id", octet_length("text").alias("n_bytes"), "text"
    )
    is_long = col("n_bytes") > chunk_chars
    row_hash = unhex(sha2(concat_ws(":", isnull("doc_id"), "doc_id", "text"), 256))
    chunks = apply_step(
        texts.filter(is_long).withColumn("key", row_hash),
        partial(_split_into_chunks, size=chunk_chars),
        _CHUNKS_SCHEMA,
    )
    state_maps = apply_step(
        repartition_full(chunks.withColumn("lot", xxhash64("key", "chunk")), "lot"),
        _map_chunks,
        _STATE_MAPS_SCHEMA,
    )
    long_text_counts = apply_step(
        state_maps.repartition("key").sortWithinPartitions("key", "chunk"),
        _scan_maps,
        _COUNTS_SCHEMA,
    )
    return apply_step(
        texts.filter(~is_long), _count_single_chunk_texts, _COUNTS_SCHEMA
    ).unionByName(long_text_counts)
