"""Tests for source mixing: per-source targets and Pareto sampling."""

from collections import Counter

import pytest

from erario.llm import queries
from erario.llm.mixing import MixSettings, SourceMix, repeating_weights, source_targets
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    create_corpus_df,
    read_docs,
    split_words,
)
from tests.support.compare import assert_same_rows, collect_rows

WEIGHTS = repeating_weights(1, 2, 3)


def assert_near_targets(allocation, docs):
    """Assert that each source has the expected target and misses it by at most half its largest sampling unit."""
    source_sizes = Counter()
    sampled_sizes = Counter()
    unit_sizes = Counter()
    for doc in docs:
        source_sizes[doc.source] += len(split_words(doc.text))
        unit_sizes[doc] += len(split_words(doc.text))
    targets = source_targets(source_sizes, WEIGHTS(list(source_sizes)), MixSettings())
    docs_by_id = {doc.doc_id: doc for doc in docs}
    assert len(allocation) == len(docs)
    for row in allocation:
        doc = docs_by_id[row.doc_id]
        assert row[1:4] == (
            len(split_words(doc.text)),
            source_sizes[doc.source],
            float(targets[doc.source]),
        )
        assert 0 <= row.copies <= 3 and row.taken == row.copies * row.size
        sampled_sizes[doc.source] += row.taken
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(size for doc, size in unit_sizes.items() if doc.source == source) / 2
        )


def test_source_targets_redistribute_shortfall_from_small_sources():
    sizes = {None: 800, "a": 0, "B": 10, "b": 90, "c": 100}
    assert WEIGHTS(list(sizes)) == {"B": 1, "a": 2, "b": 3, "c": 1, None: 2}
    targets = source_targets(sizes, WEIGHTS(list(sizes)), MixSettings())
    assert targets == pytest.approx(
        {"B": 30, "a": 0, "b": 270, "c": 700 / 3, None: 1400 / 3}
    )
    assert source_targets(sizes, {"B": 1}, MixSettings()) == dict.fromkeys(sizes, 0) | {
        "B": 30
    }


def test_mix_handles_edge_cases_and_is_independent_of_partitioning(spark):
    docs = [
        *EDGE_CASE_DOCS,
        *(
            Doc(n, "w " * (n % 70), source=[None, "hot", "hot", "～"][n % 4])
            for n in range(900)
        ),
    ]
    mix = SourceMix(create_corpus_df(spark, docs), WEIGHTS)
    allocation = mix.allocation().collect()
    assert_near_targets(allocation, docs)
    assert_same_rows(
        collect_rows(
            SourceMix(
                create_corpus_df(spark, docs[::-1]).repartition(5), WEIGHTS
            ).allocation()
        ),
        allocation,
    )
    copies = {row.doc_id: row.copies for row in allocation}
    assert mix.documents().columns == create_corpus_df(spark, []).columns
    assert_same_rows(
        [row[:5] for row in collect_rows(mix.documents())],
        [d for d in docs for _ in range(copies[d.doc_id])],
    )


@pytest.mark.parametrize(("exponent", "chances"), [(1, [0.1, 0.4, 1]), (0, [0.87] * 3)])
def test_inclusion_probability_scales_with_size_and_is_capped_at_one(
    spark, exponent, chances
):
    docs = [Doc(n, "w " * [1, 4, 20][n % 3]) for n in range(6000)]
    settings = MixSettings(
        total_share=(0.1 + 0.4 * 4 + 20) / 25, size_exponent=exponent
    )
    allocation_df = SourceMix(
        create_corpus_df(spark, docs), {"web": 1}, settings
    ).allocation()
    means = [
        mean
        for _, mean in sorted(allocation_df.groupBy("size").avg("copies").collect())
    ]
    assert means == pytest.approx(chances, abs=0.03)


def test_empty_input_returns_empty_mix(spark):
    mix = SourceMix(create_corpus_df(spark, []), WEIGHTS)
    assert mix.allocation().isEmpty() and mix.documents().isEmpty()


def test_sample_corpus_mix_is_near_source_targets(spark, sample_dir):
    assert_near_targets(
        queries.source_mix(spark, sample_dir).collect(), read_docs(sample_dir)
    )
