"""Tests for the Pitman-Yor language model: Gibbs sampling, token counts and held-out fit."""

import math
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
import xxhash
from pyspark.errors import AnalysisException

from erario.errors import MissingInputError
from erario.llm import queries, seating
from erario.llm.language_model import LanguageModel, SamplerSettings, fit_language_model
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    create_corpus_df,
    split_lowercase_words,
    generate_text,
    read_docs,
)
from tests.support.compare import assert_same_rows, collect_rows

FAST_SAMPLER_SETTINGS = SamplerSettings(burn_in=0, samples=2)


def reference_base_scores(train_docs, docs):
    counts = Counter(
        token
        for doc in train_docs
        for token in [*split_lowercase_words(doc.text), None]
    )
    total = counts.total()
    smoothed_total = counts.total() + len(counts) + 1
    doc_token_counts = [
        (
            doc.doc_id,
            [counts[token] for token in [*split_lowercase_words(doc.text), None]],
        )
        for doc in docs
    ]
    return [
        (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
            sum(math.log10((count + 1) / smoothed_total) for count in token_counts),
        )
        for doc_id, token_counts in doc_token_counts
    ]


def find_hash_prefix_collision():
    """Return two synthetic words whose hashes share the same upper 32 bits."""
    seen = {}
    for word in map("w{}".format, range(1_000_000)):
        if (
            other := seen.setdefault(
                xxhash.xxh3_64_intdigest(word.encode()) >> 32, word
            )
        ) != word:
            return other, word


def test_sampled_table_counts_match_exact_distribution():
    discount, new_table_weight, seatings = 0.6, 1.3, [((), 1.0)]
    for _ in range(6):
        new_table_seatings = [
            ((*sizes, 1), weight * new_table_weight) for sizes, weight in seatings
        ]
        seatings = new_table_seatings + [
            ((*sizes[:i], size + 1, *sizes[i + 1 :]), weight * (size - discount))
            for sizes, weight in seatings
            for i, size in enumerate(sizes)
        ]
    exact = np.bincount(
        [len(sizes) for sizes, _ in seatings], [weight for _, weight in seatings]
    )
    samples = seating.sample_tables(
        np.full(100_000, 6),
        np.full(100_000, new_table_weight),
        discount,
        np.random.default_rng(0),
    )
    assert np.bincount(samples) / len(samples) == pytest.approx(
        exact / exact.sum(), abs=0.005
    )


@pytest.mark.parametrize("pull", [1e-9, 0.5, 20, 150, 2000, 1e7])
def test_approximate_table_sampling_matches_exact_sampling_at_threshold(pull):
    exact, approximate = (
        seating.sample_tables(
            np.full(5000, customers), np.full(5000, pull), 0.8, np.random.default_rng(1)
        )
        for customers in (256, 257)
    )
    assert approximate.mean() == pytest.approx(exact.mean(), rel=0.03, abs=0.1)
    assert approximate.std() == pytest.approx(exact.std(), rel=0.1, abs=0.05)


def test_sample_strength_recovers_simulated_parameter():
    rng = np.random.default_rng(2)
    tables = np.zeros(500, int)
    for num_customers in range(400):
        tables += rng.random(500) < (30 + 0.5 * tables) / (30 + num_customers)
    assert seating.sample_strength(
        np.full(500, 400), tables, 0.5, rng
    ) == pytest.approx(30, rel=0.15)


@pytest.fixture(scope="module")
def model(spark):
    train_texts = ["a b"] * 9 + ["a", "", "b b"]
    return fit_language_model(
        create_corpus_df(spark, map(Doc, range(len(train_texts)), train_texts)),
        FAST_SAMPLER_SETTINGS,
    )


def test_save_preserves_scores_and_rejects_overwrite(spark, model, tmp_path):
    docs_df = create_corpus_df(spark, [Doc(1, "a b b unknown a"), Doc(2, None)])
    path = str(tmp_path / "model")
    model.save(path)
    with pytest.raises(AnalysisException, match="already exists"):
        model.save(path)
    assert_same_rows(
        collect_rows(LanguageModel.load(spark, path).score(docs_df)),
        collect_rows(model.score(docs_df)),
    )


def test_load_rejects_missing_or_partially_saved_model(spark, tmp_path):
    with pytest.raises(MissingInputError, match="does not exist"):
        LanguageModel.load(spark, str(tmp_path))
    (tmp_path / "summary").mkdir()
    with pytest.raises(MissingInputError, match="not saved to the end"):
        LanguageModel.load(spark, str(tmp_path))


def test_text_probabilities_sum_to_one_and_depend_on_word_order(spark, model):
    words = ["a", "b", "unknown"]
    texts = ["", *words, *(f"{first} {second}" for first in words for second in words)]
    scores = dict(
        model.score(create_corpus_df(spark, map(Doc, range(len(texts)), texts)))
        .select("doc_id", "score")
        .collect()
    )
    probs = np.array([10 ** scores[doc_id] for doc_id in range(len(texts))])
    one_word_probs = probs[1:4]
    two_word_probs = probs[4:].reshape(3, 3)
    # In a bigram model, appending a word multiplies a text's probability by a factor determined by the preceding word.
    non_empty_probs = one_word_probs @ np.linalg.inv(
        np.eye(3) - two_word_probs / one_word_probs[:, None]
    )
    assert probs[0] + non_empty_probs.sum() == pytest.approx(1)
    assert two_word_probs[0, 1] > 2 * two_word_probs[1, 0]


def test_contexts_with_colliding_hash_prefixes_do_not_share_counts(spark):
    train_word, colliding_word = find_hash_prefix_collision()
    model = fit_language_model(
        create_corpus_df(spark, [Doc(n, f"{train_word} next") for n in range(50)]),
        FAST_SAMPLER_SETTINGS,
    )
    docs_df = create_corpus_df(
        spark, [Doc(1, f"{colliding_word} next"), Doc(2, "unknown next")]
    )
    scores = dict(model.score(docs_df).select("doc_id", "score").collect())
    assert scores[1] == pytest.approx(scores[2])


def test_scores_match_reference_when_bigrams_are_unique(spark):
    # No bigram repeats, so each context has one possible seating. The tiny discount makes the parent's seating negligible.
    settings = SamplerSettings(discount=1e-12, burn_in=1, samples=2)
    train_docs = [Doc(n, f"first{n} hub{n % 7} last{n}") for n in range(3000)]
    unseen_docs = [
        Doc(-n, f"last{n} first{n} hub1 {generate_text(n, 5)} hub2 " + "new " * 50)
        for n in range(1, 99)
    ]
    docs = train_docs + unseen_docs
    model = fit_language_model(create_corpus_df(spark, train_docs), settings)

    def get_bigrams(doc):
        return pairwise([None, *split_lowercase_words(doc.text), None])

    bigram_counts = Counter(bigram for doc in train_docs for bigram in get_bigrams(doc))
    context_counts, word_counts = map(Counter, zip(*bigram_counts))
    strengths = np.array([sample.strength for sample in model._summary.samples])

    def log_probability(context, word):
        parent_prob = (word_counts[word] + 1 / (len(word_counts) + 1)) / (
            1 + len(bigram_counts)
        )
        return math.log10(
            np.mean(
                (bigram_counts[context, word] + strengths * parent_prob)
                / (strengths + context_counts[context])
            )
        )

    expected = {
        doc.doc_id: sum(log_probability(*bigram) for bigram in get_bigrams(doc))
        for doc in docs
    }
    assert dict(
        model.score(create_corpus_df(spark, docs)).select("doc_id", "score").collect()
    ) == pytest.approx(expected)


def test_counts_are_exact_for_edge_cases_and_skewed_words(spark):
    docs = [
        *EDGE_CASE_DOCS,
        *(Doc(n, f"The the {n} THE " * 300) for n in range(100)),
        Doc(100, "never seen the"),
    ]
    rows = collect_rows(
        fit_language_model(
            create_corpus_df(spark, docs[:-1]), FAST_SAMPLER_SETTINGS
        ).score(create_corpus_df(spark, docs))
    )
    assert_same_rows([row[:5] for row in rows], reference_base_scores(docs[:-1], docs))
    assert all(-math.inf < row[5] < 0 for row in rows)


def test_fit_and_score_handle_empty_input(spark):
    model = fit_language_model(create_corpus_df(spark, []), FAST_SAMPLER_SETTINGS)
    assert collect_rows(
        model.score(create_corpus_df(spark, [Doc(1, "two words")]))
    ) == [(1, 3, 0, 0, 0.0, 0.0, 1.0)]
    assert model.score(create_corpus_df(spark, [])).isEmpty()


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    docs = read_docs(sample_dir)
    scored = queries.language_model_scores(spark, sample_dir).collect()
    train_docs = [doc for doc in docs if zlib.crc32(str(doc.doc_id).encode()) % 7 != 2]
    assert_same_rows(
        [(row[0], *row[2:6]) for row in scored], reference_base_scores(train_docs, docs)
    )
    held_out = [row for row in scored if row.held_out]
    assert len(held_out) == len(docs) - len(train_docs)
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
