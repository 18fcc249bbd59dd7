"""Test quality metrics against a reference implementation and filter decisions against labelled documents."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from erario.llm import quality, queries
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    create_corpus_df,
    generate_text,
    read_docs,
    split_words,
)
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.support.tables import read_table_rows

OTHER_SYLLABLES = "ба ве ги до жу зы ке ло"


def reference_quality_metrics(doc):
    words = split_words(doc.text)
    lines = [line for line in (doc.text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    symbol_count = len(re.findall("[#*$%&|<>]", doc.text or ""))
    failed = len(words) < 10 or 100 * repeated_word_count > 20 * len(words)
    return (
        doc.doc_id,
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        failed,
    )


@pytest.fixture(scope="module")
def references(spark):
    docs = [Doc(n, generate_text(n, 300)) for n in range(30)] + [
        Doc(n, generate_text(n, 300, OTHER_SYLLABLES), "xx") for n in range(9)
    ]
    return quality.fit_references(
        create_corpus_df(spark, [*docs, *EDGE_CASE_DOCS, Doc(0, "no label", None)])
    )


def test_edge_case_metrics_match_reference(spark, references):
    texts = [
        "a a a a a",
        "a a a a a a",
        "a b c d e x a b c d e f b c d e f",
        "ab c d e f a bc d e f",
    ]
    texts.append("x\n\n\nx\nx\r\n \n \n<#>")
    docs = [*EDGE_CASE_DOCS, *map(Doc, range(9), texts)]
    assessed_df = quality.assess_quality(create_corpus_df(spark, docs), references)
    assert_same_rows(
        [row[:7] for row in collect_rows(assessed_df)],
        map(reference_quality_metrics, docs),
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(assessed_df))


def test_repetition_counts_are_exact_when_ngrams_differ_by_one_word(spark):
    rng = random.Random(0)
    texts = [
        "a b x c d a b y c d",
        *(" ".join(rng.choices("abc", k=size)) for size in range(120)),
    ]
    docs = [Doc(doc_id, text) for doc_id, text in enumerate(texts)]
    assessed_df = quality.assess_quality(create_corpus_df(spark, docs), [])
    assert_same_rows(
        [row[:7] for row in collect_rows(assessed_df)],
        map(reference_quality_metrics, docs),
    )


def test_common_words_are_short_alphabetic_tokens_with_relative_frequencies(spark):
    docs_df = create_corpus_df(
        spark,
        [
            Doc(1, "ö ö ö 12 12 12 12 of, of, of, sixsix sixsix"),
            Doc(2, "sevense " * 6 + "zz zz"),
        ],
    )
    (reference,) = quality.fit_references(docs_df, common_words=2)
    assert dict(zip(reference.common_words, reference.word_shares)) == {
        "sixsix": 2 / 20,
        "ö": 3 / 20,
    }


def test_each_rule_rejects_its_defect_regardless_of_language_label(spark, references):
    # Start from clean text and corrupt it in several ways.
    clean_text = generate_text(100, 600)
    cases = [
        (clean_text, None, "en"),
        (generate_text(101, 600, OTHER_SYLLABLES), None, "xx"),
        (generate_text(102, 12).upper(), None, "en"),
        (generate_text(103, 9), "too_short", "en"),
        (clean_text + clean_text[:900], "repetitive", "en"),
        (clean_text.replace(" ", " ### "), "odd_characters", "en"),
        (
            " ".join(word for word in clean_text.split() if len(word) > 4),
            "odd_words",
            "en",
        ),
    ]
    docs_df = create_corpus_df(
        spark, [Doc(doc_id, text, None) for doc_id, (text, *_) in enumerate(cases)]
    )
    assessed_rows = (
        quality.assess_quality(docs_df, references).orderBy("doc_id").collect()
    )
    assert [row.reason for row in assessed_rows] == [reason for _, reason, _ in cases]
    assert [row.nearest_lang for row in assessed_rows[:2]] == [
        lang for *_, lang in cases[:2]
    ]
    assert (
        collect_rows(quality.filter_by_quality(docs_df, references))
        == collect_rows(docs_df)[:3]
    )


def test_jensen_shannon_distance_ranges_from_zero_to_one(spark):
    distributions = [[1.0, 0.0], [0.5, 0.5], [0.0, 1.0]]
    distances_df = spark.range(1).select(
        *[
            quality.jensen_shannon_distance(lit([1.0, 0.0]), lit(q))
            for q in distributions
        ]
    )
    assert list(distances_df.first()) == pytest.approx([0, 0.557923, 1], abs=1e-6)


def test_only_base_rules_apply_without_references(spark):
    assert quality.fit_references(create_corpus_df(spark, [])) == []
    assert quality.assess_quality(create_corpus_df(spark, []), []).isEmpty()
    docs_df = create_corpus_df(
        spark, [Doc(1, generate_text(1, 99).upper()), Doc(2, None)]
    )
    assert [row.doc_id for row in quality.filter_by_quality(docs_df, []).collect()] == [
        1
    ]


def test_corpus_without_labels_or_common_words_passes_against_own_reference(spark):
    docs_df = create_corpus_df(spark, [Doc(1, " ".join(map(str, range(99))), None)])
    assert (
        quality.filter_by_quality(docs_df, quality.fit_references(docs_df)).count() == 1
    )


def test_sample_corpus_filter_decisions_match_labels(spark, sample_dir):
    assessed_rows = queries.quality_verdicts(spark, sample_dir).collect()
    assert_same_rows(
        [row[:7] for row in assessed_rows],
        map(reference_quality_metrics, read_docs(sample_dir)),
    )
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample_dir, "labels")
    }
    high_quality_kept = [
        row.kept
        for row in assessed_rows
        if labels.get(row.doc_id) == 1 and not row.base_failed
    ]
    low_quality_kept = [
        row.kept for row in assessed_rows if labels.get(row.doc_id) == 0
    ]
    assert sum(high_quality_kept) >= 0.99 * len(high_quality_kept) and sum(
        low_quality_kept
    ) <= 0.1 * len(low_quality_kept)
