"""Tests for sequence packing: token preservation, capacity limits and packing efficiency."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from erario.llm import packing, queries
from erario.llm.length_patterns import non_negative_least_squares, plan_layouts
from erario.llm.tables import tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    create_corpus_df,
    generate_text,
    read_docs,
)
from tests.support.compare import assert_same_rows, collect_rows


def reference_chunks(docs, encode, capacity):
    for doc in docs:
        token_ids = np.array([*encode(doc.text), 0], "<u4")
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            yield doc.doc_id, chunk_index, start, len(
                token_ids[start:][:capacity]
            ), token_ids[start:][:capacity].tobytes()


def validate_and_count_sequences(placements, capacity):
    """Assert that sequences have no gaps and fit within the capacity, then return the sequence count."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


def test_non_negative_least_squares_satisfies_kkt_conditions():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(30, 40))
    target = rng.normal(size=30)
    solution = non_negative_least_squares(matrix, target)
    gradient = matrix.T @ (target - matrix @ solution)
    assert (
        solution.min() == 0
        and gradient.max() < 1e-7
        and np.abs(gradient[solution > 0]).max() < 1e-7
    )


@pytest.mark.parametrize("capacity", [1, 7, 300, 2048])
@pytest.mark.parametrize("most_repeats", [1, 10**12])
def test_plan_layouts_assigns_one_slot_per_chunk(capacity, most_repeats):
    rng = random.Random(capacity)
    histogram = {
        rng.randint(1, capacity): rng.randint(1, most_repeats) for _ in range(150)
    }
    slot_counts = Counter()
    for layout in plan_layouts(histogram, capacity):
        assert 0 <= layout.room == capacity - sum(layout.lengths.elements())
        slot_counts.update(
            {length: count * layout.repeats for length, count in layout.lengths.items()}
        )
    assert slot_counts == histogram


def test_plan_layouts_finds_optimum_missed_by_greedy_longest_first():
    assert (
        sum(layout.repeats for layout in plan_layouts({40: 600, 30: 1200}, 100)) == 600
    )


def test_edge_case_documents_round_trip_through_packing(spark, encode):
    docs = [
        *EDGE_CASE_DOCS,
        Doc(1, "a ~ b~ <|endoftext|>c"),
        *(Doc(n, generate_text(n, n)) for n in range(2, 40)),
    ]
    packed_df = packing.pack_pieces(
        packing.tokenize_pieces(create_corpus_df(spark, docs), tokenizer_file(), 32), 32
    )
    actual, placements = [], []
    for sequence_id, token_bytes, chunks in packing.assemble_sequences(
        packed_df
    ).collect():
        for offset, length, doc_id, chunk_index in chunks:
            actual.append(
                (
                    doc_id,
                    chunk_index,
                    chunk_index * 32,
                    length,
                    bytes(token_bytes[4 * offset : 4 * (offset + length)]),
                )
            )
            placements.append((sequence_id, offset, length))
    assert_same_rows(actual, reference_chunks(docs, encode, 32))
    assert (
        validate_and_count_sequences(placements, 32)
        <= sum(length for *_, length in placements) / 32 + 3
    )


def test_whitespace_preserving_tokenizer_encodes_full_text(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    docs = EDGE_CASE_DOCS[:7]
    tokenizer = Tokenizer.from_file(str(path))
    expected = reference_chunks(
        docs,
        lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids,
        2048,
    )
    assert_same_rows(
        collect_rows(packing.tokenize_pieces(create_corpus_df(spark, docs), path)),
        expected,
    )


def test_sample_corpus_packs_within_one_sequence_of_lower_bound(
    spark, sample_dir, encode
):
    rows = collect_rows(queries.packed_pieces(spark, sample_dir))
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in reference_chunks(read_docs(sample_dir), encode, 2048)
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    min_sequences = math.ceil(sum(row[3] for row in rows) / 2048)
    assert (
        validate_and_count_sequences([(*row[5:], row[3]) for row in rows], 2048)
        <= min_sequences + 1
    )


def test_packing_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert packing.pack_pieces(
        packing.tokenize_pieces(create_corpus_df(spark, []), tokenizer_file())
    ).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack_pieces(
            create_corpus_df(spark, [(0,), (5,), (None,), (9,)], "length int"), 8
        )
