"""Tests for the signature-tree join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from erario.llm import jaccard_join, queries, signature_tree
from erario.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from erario.llm.signature_tree import Member, compute_signature, find_spanning_edges
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    create_corpus_df,
    split_lowercase_words,
    generate_text,
    read_docs,
)
from tests.support.brute_force import roots_by_search
from tests.support.compare import assert_same_rows, collect_rows


def reference_components(docs, shingle_size, threshold_pct):
    shingle_sets = []
    for doc in docs:
        words = split_lowercase_words(doc.text)
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    edges = [
        (left.doc_id, right.doc_id)
        for (left, a), (right, b) in combinations(zip(docs, shingle_sets), 2)
        if a
        and None not in (left.doc_id, right.doc_id)
        and 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b))
        if 100 * (overlap := len(a & b)) >= threshold_pct * (len(a) + len(b) - overlap)
    ]
    roots = roots_by_search(edges)
    return [
        (doc.doc_id, len(shingles), roots.get(doc.doc_id, doc.doc_id))
        for doc, shingles in zip(docs, shingle_sets)
    ]


def generate_near_duplicates():
    """Generate chains and dense clusters of edited copies with similarities above and below any threshold."""
    rng, texts = random.Random(4), []
    for seed, length in enumerate([1, 3, 4, 6, 12, 20, 34, 66, 66, 130, 400]):
        variants = [generate_text(seed, length).split()]
        for _ in range(60):
            words = list(rng.choice(variants[-3:] if seed % 2 else variants[:3]))
            for _ in range(rng.randint(0, 1 + length // 40)):
                pos = rng.choice([len(words), rng.randint(0, len(words))])
                words[pos : pos + rng.randint(0, 1)] = rng.choices(
                    ["KA", "lo", f"new{pos}"], k=rng.randint(0, 2)
                )
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return list(map(Doc, range(len(texts)), texts))


def member(group, tokens):
    tokens = np.unique(tokens)
    return Member(group, len(tokens), compute_signature(tokens), tokens.tobytes())


@pytest.mark.parametrize(
    "settings",
    [
        JoinSettings(3, 90),
        JoinSettings(5, 80, shard_members=4),
        JoinSettings(1, 50, shard_shingles=900),
    ],
)
def test_components_match_brute_force(spark, settings):
    docs = [*EDGE_CASE_DOCS, *generate_near_duplicates()]
    expected = reference_components(docs, settings.shingle_words, settings.percent)
    assert_same_rows(
        collect_rows(cluster_near_duplicates(create_corpus_df(spark, docs), settings)),
        expected,
    )


def test_sample_corpus_components_match_brute_force(spark, sample_dir):
    expected = reference_components(read_docs(sample_dir), 3, 90)
    assert_same_rows(
        collect_rows(queries.similar_documents(spark, sample_dir)), expected
    )


def test_similarity_threshold_is_inclusive():
    members = [member(1, range(10)), member(2, range(9)), member(3, range(2, 10))]
    assert [sorted(edge) for edge in find_spanning_edges([members], 90)] == [[1, 2]]


def test_skips_exact_check_for_dissimilar_and_already_connected_pairs(monkeypatch):
    rng = np.random.default_rng(5)
    overlap_calls = []
    original_overlap = signature_tree._overlap
    monkeypatch.setattr(
        signature_tree,
        "_overlap",
        lambda *args: overlap_calls.append(1) or original_overlap(*args),
    )
    shared_tokens = rng.integers(2**62, size=200)
    near_duplicates = [
        member(group, [*shared_tokens, *rng.integers(2**62, size=3)])
        for group in range(100)
    ]
    dissimilar = [
        member(group, rng.integers(2**62, size=203)) for group in range(100, 200)
    ]
    assert (
        len(list(find_spanning_edges([near_duplicates + dissimilar], 90)))
        == len(overlap_calls)
        == 99
    )


def test_connects_large_cluster_with_few_visits_per_document(spark, monkeypatch):
    visit_counts = []
    original_walk = jaccard_join._walk
    text = generate_text(1, 100)
    monkeypatch.setattr(
        jaccard_join,
        "_walk",
        lambda cells, *args: visit_counts.append(cells.count())
        or original_walk(cells, *args),
    )
    near_duplicates = [Doc(doc_id, f"{text} copy{doc_id}") for doc_id in range(2000)]
    prefix = text.split()[:-14]
    below_threshold = [
        Doc(n, " ".join([*prefix, *(f"{n}-{i}" for i in range(14))]))
        for n in range(2000, 3000)
    ]
    components = cluster_near_duplicates(
        create_corpus_df(spark, near_duplicates + below_threshold),
        JoinSettings(shard_members=16),
    )
    assert dict(components.groupBy("component_id").count().collect()) == {
        0: 2000
    } | dict.fromkeys(range(2000, 3000), 1)
    # Two traversals of the initial shards, then one pass with three visits per unmatched document.
    # Comparing all shard pairs would take 188 visits per document.
    assert sum(visit_counts) <= 5 * 3000


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(1, 200)
    docs = create_corpus_df(
        spark,
        [
            *EDGE_CASE_DOCS,
            Doc(7, text + " more"),
            Doc(5, text.upper()),
            Doc(9, text),
            Doc(9, text),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        [row[:5] for row in collect_rows(deduplicated)],
        [*EDGE_CASE_DOCS[:-1], Doc(5, text.upper())],
    )


def test_empty_input_returns_no_components(spark):
    assert cluster_near_duplicates(create_corpus_df(spark, [])).isEmpty()
