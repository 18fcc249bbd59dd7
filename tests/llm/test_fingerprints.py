"""Tests that Merkle fingerprints distinguish texts and locate edits."""

import random

import pytest

from erario.llm.fingerprints import LEVELS, compare_versions, fingerprint_documents
from tests.llm.corpus import EDGE_CASE_DOCS, Doc, create_corpus_df, generate_text

VERSIONS_SCHEMA = "doc_id long, text string, revised string"


def test_root_hashes_match_iff_texts_match_and_each_level_covers_text(spark):
    rng = random.Random(9)
    texts = [
        "".join(rng.choices("a.! \n\r😀", k=rng.randint(0, 6))) for _ in range(2000)
    ]
    docs = [*EDGE_CASE_DOCS, *map(Doc, range(2000), texts)]
    text_by_id = {doc.doc_id: doc.text or "" for doc in docs}
    rows = fingerprint_documents(create_corpus_df(spark, docs)).collect()

    pairs = {(text_by_id[row.doc_id], row.fingerprint) for row in rows}
    assert len(rows) == len(docs)
    assert (
        len(pairs)
        == len(set(text_by_id.values()))
        == len({row.fingerprint for row in rows})
    )
    for doc_id, _, nodes in rows:
        for level in LEVELS:
            assert (
                "".join(
                    text_by_id[doc_id][n.start : n.end]
                    for n in nodes
                    if n.level == level
                )
                == text_by_id[doc_id]
            )


def test_inserting_paragraph_preserves_other_section_digests(spark):
    text = generate_text(1, 5000)
    rows = fingerprint_documents(
        create_corpus_df(spark, [Doc(1, text), Doc(2, "A new first line.\n" + text)])
    ).collect()
    before, after = (
        {node.digest for node in row.nodes if node.level == "section"}
        for row in sorted(rows)
    )
    assert len(before) > 10 and len(before - after) <= 1


@pytest.mark.parametrize(
    ("text", "revised", "likeness", "removed", "added"),
    [
        (
            "Óne. Two. Three.\nFour.",
            "Óne. 2. Three.\nFour.",
            34 / 42,
            [(5, 10)],
            [(5, 8)],
        ),
        ("A.\nA.\nA.\n", "A.\n", 0.5, [(3, 9)], []),
        ("A.\nB.\n", "B.\nA.\n", 1, [], []),
        (None, "", 1, [], []),
        ("gone", None, 0, [(0, 4)], []),
    ],
)
def test_compare_versions_reports_similarity_and_edited_spans(
    spark, text, revised, likeness, removed, added
):
    row = compare_versions(
        create_corpus_df(spark, [(None, text, revised)], VERSIONS_SCHEMA), ["revised"]
    ).first()
    (comparison,) = row.comparisons
    assert (comparison.likeness, comparison.removed, comparison.added) == (
        pytest.approx(likeness),
        removed,
        added,
    )
    assert (comparison.fingerprint == row.fingerprint) == (
        (text or "") == (revised or "")
    )


@pytest.mark.parametrize("alphabet", ["abcdefgh ", "中文没有空格和标点😀"])
def test_locates_insertion_in_text_without_punctuation(spark, alphabet):
    text = "".join(random.Random(3).choices(alphabet, k=20_000))
    revised = f"{text[:7000]}inserted{text[7000:]}"
    (comparison,) = (
        compare_versions(
            create_corpus_df(spark, [(1, text, revised)], VERSIONS_SCHEMA), ["revised"]
        )
        .first()
        .comparisons
    )
    ((start, end),) = comparison.added
    assert start <= 7000 and 7008 <= end < start + 400
    assert 0.98 < comparison.likeness < 1


def test_empty_input_returns_no_fingerprints(spark):
    assert fingerprint_documents(create_corpus_df(spark, [])).isEmpty()
    assert compare_versions(
        create_corpus_df(spark, [], VERSIONS_SCHEMA), ["revised"]
    ).isEmpty()
