"""Document fingerprints as Merkle trees: document, sections, paragraphs and sentences.

Each parent node hashes its children's digests, and the sentences cover every character. Equal roots
therefore mean equal texts, and two versions are compared by traversing only the subtrees that differ.

A paragraph is a line plus its trailing line breaks. A section ends at a blank line or, since many texts
have none, after a paragraph whose digest is a multiple of eight. Boundaries are thus content-defined,
and an insertion changes only the section that contains it. Long sentences also use content-defined
chunking, so edits can be located in transcripts, code and scripts without punctuation or spaces.
"""

import re
from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from functools import lru_cache
from hashlib import blake2b
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, struct
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from erario.llm.batches import Batches, map_batches, iter_text_slices
from erario.llm.columns import select_id_and_text, text_or_empty

LEVELS = ("document", "section", "paragraph", "sentence")

_PARAGRAPH_PATTERN = re.compile(r"[^\n]+[\r\n]*|[\r\n]+")
_SENTENCE_PATTERN = re.compile(r"[^.!?。]+[.!?。]*\s*|[.!?。]+\s*")
_MEAN_SECTION_PARAGRAPHS = 8
_LONG_SENTENCE_CHARS = 200
_HASH_WINDOW_CHARS = 6
_MEAN_CHUNK_CHARS = 32
# An odd multiplier with well-distributed bits: 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B9)
_DIGEST_BYTES = 16
# Keep slices small: trees are Python objects that use many times more memory than their text.
_SLICE_BYTES = 1 << 20

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_NODE_TYPE = pa.struct(
    {
        "level": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "digest": pa.binary(),
    }
)
_TREE_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "fingerprint": pa.string(), "nodes": pa.list_(_NODE_TYPE)}
)
_COMPARISON_TYPE = pa.struct(
    {
        "fingerprint": pa.string(),
        "likeness": pa.float64(),
        "removed": _SPANS_TYPE,
        "added": _SPANS_TYPE,
    }
)
_COMPARISON_SCHEMA = pa.schema(
    {"fingerprint": pa.string(), "comparisons": pa.list_(_COMPARISON_TYPE)}
)


class _Node(NamedTuple):
    digest: bytes
    start: int
    end: int
    children: Sequence["_Node"]


def _parent(children: Sequence[_Node]) -> _Node:
    hasher = blake2b(
        b"".join([child.digest for child in children]),
        digest_size=_DIGEST_BYTES,
        person=b"branch",
    )
    start, end = (children[0].start, children[-1].end) if children else (0, 0)
    return _Node(hasher.digest(), start, end, children)


def _find_chunk_boundaries(sentence: str) -> list[int]:
    """Return the end offsets of windows whose rolling hash is below the threshold.

    When matching windows overlap, as in a run of dashes, only the first is kept.
    """
    code_points = np.frombuffer(sentence.encode("utf-32-le"), np.uint32)
    hashes = np.zeros(len(code_points) - _HASH_WINDOW_CHARS, np.uint32)
    for offset in range(_HASH_WINDOW_CHARS):
        hashes = (
            hashes + code_points[offset : offset + len(hashes)]
        ) * _HASH_MULTIPLIER
    ends = np.flatnonzero(hashes < 2**32 // _MEAN_CHUNK_CHARS) + _HASH_WINDOW_CHARS
    return [
        end
        for prev_end, end in pairwise([0, *ends.tolist()])
        if end - prev_end >= _HASH_WINDOW_CHARS
    ]


def _split_sentences(paragraph: str) -> Iterator[str]:
    for sentence in _SENTENCE_PATTERN.findall(paragraph):
        if len(sentence) <= _LONG_SENTENCE_CHARS:
            yield sentence
        else:
            yield from (
                sentence[start:end]
                for start, end in pairwise(
                    [0, *_find_chunk_boundaries(sentence), len(sentence)]
                )
            )


def _build_merkle_tree(text: str) -> _Node:
    sections, paragraphs, position = [], [], 0
    for paragraph in _PARAGRAPH_PATTERN.findall(text):
        sentences = []
        for sentence in _split_sentences(paragraph):
            digest = blake2b(sentence.encode(), digest_size=_DIGEST_BYTES).digest()
            sentences.append(
                _Node(digest, position, position := position + len(sentence), ())
            )
        paragraphs.append(_parent(sentences))
        is_boundary = (
            paragraph.count("\n") > 1
            or paragraphs[-1].digest[0] % _MEAN_SECTION_PARAGRAPHS == 0
        )
        if is_boundary or position == len(text):
            sections.append(_parent(paragraphs))
            paragraphs = []
    return _parent(sections)


def _drop_matching_nodes(
    left: list[_Node], right: list[_Node]
) -> tuple[list[_Node], list[_Node]]:
    """Match nodes one-to-one by digest, earliest first, and return the unmatched nodes of each side."""
    starts_by_digest: dict[bytes, deque[int]] = defaultdict(deque)
    shared_digests = {node.digest for node in left}.intersection(
        [node.digest for node in right]
    )
    if not shared_digests:
        return left, right
    for node in right:
        if node.digest in shared_digests:
            starts_by_digest[node.digest].append(node.start)
    unmatched_left, matched_starts = [], set()
    for node in left:
        if candidate_starts := starts_by_digest.get(node.digest):
            matched_starts.add(candidate_starts.popleft())
        else:
            unmatched_left.append(node)
    return unmatched_left, [node for node in right if node.start not in matched_starts]


def _children(nodes: list[_Node]) -> list[_Node]:
    return [child for node in nodes for child in node.children]


def _merge_spans(nodes: list[_Node]) -> list[tuple[int, int]]:
    """Return the spans covered by the nodes in text order, merging adjacent spans."""
    starts = {node.start for node in nodes}
    ends = {node.end for node in nodes}
    return list(zip(sorted(starts - ends), sorted(ends - starts)))


def _compare(base: _Node, other: _Node) -> tuple:
    left, right = _drop_matching_nodes([base], [other])
    for _ in LEVELS[1:]:
        left, right = _drop_matching_nodes(_children(left), _children(right))
    removed = _merge_spans(left)
    added = _merge_spans(right)
    changed_chars = sum(end - start for start, end in removed + added)
    return (
        other.digest.hex(),
        1 - changed_chars / (base.end + other.end or 1),
        removed,
        added,
    )


def _flatten_tree(root: _Node) -> list[tuple]:
    rows, nodes = [], [root]
    for level in LEVELS:
        rows += [(level, node.start, node.end, node.digest) for node in nodes]
        nodes = _children(nodes)
    return rows


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, fingerprint, nodes)`` for each row, including duplicates and null ids.

    The fingerprint is the hex-encoded root digest. ``nodes`` lists the whole tree in level order as
    ``(level, start, end, digest)``, with offsets in code points. Null text is treated as empty, extra
    columns are ignored, and empty input returns an empty result.
    """

    def build_trees(batches: Batches) -> Batches:
        for batch in iter_text_slices(batches, _SLICE_BYTES):
            roots = [_build_merkle_tree(text) for text in batch["text"].to_pylist()]
            columns = [
                batch["doc_id"],
                [root.digest.hex() for root in roots],
                [_flatten_tree(root) for root in roots],
            ]
            yield pa.record_batch(columns, schema=_TREE_SCHEMA)

    return map_batches(
        select_id_and_text(docs), build_trees, from_arrow_schema(_TREE_SCHEMA)
    )


def compare_versions(
    df: DataFrame, version_cols: Sequence[str], keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Diff ``text`` against each of ``version_cols``, returning ``keys``, ``fingerprint`` and ``comparisons``.

    Each comparison holds one version's ``fingerprint``, the spans ``removed`` from ``text`` and ``added``
    in that version, and a ``likeness`` score: the fraction of characters in both texts covered by
    matching nodes. Moving a sentence changes the root but not the score. Null text is treated as empty,
    and two empty texts score 1. Returns one row per input row, without a shuffle.
    """

    def compare_batches(batches: Batches) -> Batches:
        # Cache trees: in a version history, one row's compared version is the next row's base text.
        get_tree = lru_cache(len(version_cols) + 1)(_build_merkle_tree)
        for batch in iter_text_slices(batches, _SLICE_BYTES):
            fingerprints, comparisons = [], []
            for text, versions in zip(batch["text"], batch["others"]):
                base = get_tree(text.as_py())
                fingerprints.append(base.digest.hex())
                comparisons.append(
                    [_compare(base, get_tree(version)) for version in versions.as_py()]
                )
            yield pa.record_batch(
                [fingerprints, comparisons], schema=_COMPARISON_SCHEMA
            ).append_column("key", batch["key"])

    texts = df.select(
        struct(*keys).alias("key"),
        text_or_empty().alias("text"),
        array(*map(text_or_empty, version_cols)).alias("others"),
    )
    schema = StructType([*from_arrow_schema(_COMPARISON_SCHEMA), texts.schema["key"]])
    return map_batches(texts, compare_batches, schema).select(
        "key.*", *_COMPARISON_SCHEMA.names
    )
