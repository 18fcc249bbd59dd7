"""Tests for rank-order n-gram profiles: agreement with a Python reference and accuracy on held-out documents."""

import re
from collections import Counter

from erario.llm import language_id, queries
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    create_corpus_df,
    generate_text,
    read_docs,
)
from tests.support.compare import assert_same_rows, collect_rows

SYLLABLES = {"aa": "ka lo mi nu pe", "bb": "ka lö schm ur ng", "cc": "ба ве ги до жу"}


def reference_profile(text, size):
    padded_words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    counts = Counter(
        word[i : i + n]
        for word in padded_words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def test_predicts_language_with_smallest_out_of_place_distance(spark, monkeypatch):
    monkeypatch.setattr(language_id, "_STEP", 50)
    training_docs = [
        Doc(0, generate_text(1, 400, syllables), lang)
        for lang, syllables in SYLLABLES.items()
    ]
    expected_profiles = {
        doc.lang: reference_profile(doc.text, 60) for doc in training_docs
    }
    docs = [
        Doc(n, generate_text(n, n + 1, list(SYLLABLES.values())[n % 3]).title())
        for n in range(45)
    ]

    def predict(doc):
        doc_profile = reference_profile(doc.text, 40)
        distance, lang = min(
            (
                sum(
                    (
                        abs(lang_profile.index(ngram) - rank)
                        if ngram in lang_profile
                        else 60
                    )
                    for rank, ngram in enumerate(doc_profile)
                ),
                lang,
            )
            for lang, lang_profile in expected_profiles.items()
        )
        return doc.doc_id, lang, 1 - distance / (60 * len(doc_profile))

    profiles = language_id.fit_profiles(
        create_corpus_df(
            spark, [*training_docs, Doc(1, "no label", None), Doc(2, None, "dd")]
        ),
        60,
    )
    assert_same_rows(
        collect_rows(
            language_id.identify_languages(create_corpus_df(spark, docs), profiles, 40)
        ),
        map(predict, docs),
    )


def test_texts_without_letters_are_undetermined_and_ties_break_alphabetically(spark):
    profiles = language_id.fit_profiles(
        create_corpus_df(
            spark,
            [Doc(1, generate_text(1, 50), "zz"), Doc(1, generate_text(1, 50), "aa")],
        )
    )
    rows = collect_rows(
        language_id.identify_languages(
            create_corpus_df(spark, EDGE_CASE_DOCS), profiles
        )
    )
    expected = [
        (doc.doc_id, "und" if doc.doc_id in (-5, -4, -3, -1) else "aa")
        for doc in EDGE_CASE_DOCS
    ]
    assert_same_rows([row[:2] for row in rows], expected)
    assert all(0 <= score <= 1 for *_, score in rows)


def test_fit_and_predict_handle_empty_input(spark):
    profiles = language_id.fit_profiles(create_corpus_df(spark, []))
    assert collect_rows(
        language_id.identify_languages(
            create_corpus_df(spark, [Doc(1, "text")]), profiles
        )
    ) == [(1, "und", 0.0)]
    assert language_id.identify_languages(
        create_corpus_df(spark, []), profiles
    ).isEmpty()


def test_held_out_accuracy_is_at_least_98_percent(spark, sample_dir):
    labels = {doc.doc_id: doc.lang for doc in read_docs(sample_dir)}
    held_out = (
        queries.predicted_languages(spark, sample_dir).filter("held_out").collect()
    )
    assert (
        sum(row.lang_pred == labels[row.doc_id] for row in held_out)
        >= 0.98 * len(held_out)
        > 200
    )
