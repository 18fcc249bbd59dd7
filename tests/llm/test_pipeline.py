"""End-to-end tests for the document-to-sequence pipeline, using a corpus with injected defects."""

from collections import Counter
from pathlib import Path

import numpy as np

import corpus_pipeline
from erario.sources.tables import table_path
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    create_corpus_df,
    generate_text,
    split_words,
)

# Fake credential for testing.
SECRET = 'token = "made-up-credential"'


def run_pipeline(spark, docs, data_dir):
    create_corpus_df(spark, docs).write.parquet(table_path(str(data_dir), "documents"))
    return corpus_pipeline.run(spark, str(data_dir)).collect()


def test_pipeline_applies_all_stages(spark, tmp_path, encode):
    clean_docs = [
        Doc(n, generate_text(n, 300), source="a" if n < 30 else "b") for n in range(40)
    ]
    doc_with_secret = Doc(40, f"{generate_text(40, 297)} {SECRET}", source="b")
    near_duplicate = Doc(41, clean_docs[35].text + "one more", source="b")
    exact_duplicate = clean_docs[36]._replace(doc_id=42)
    uppercase_doc = Doc(43, generate_text(43, 300).upper(), source="b")
    chunks = run_pipeline(
        spark,
        [
            *clean_docs,
            clean_docs[37],
            doc_with_secret,
            near_duplicate,
            exact_duplicate,
            uppercase_doc,
            *EDGE_CASE_DOCS[:7],
        ],
        tmp_path,
    )

    expected_texts = {doc.doc_id: doc.text for doc in clean_docs} | {
        40: doc_with_secret.text.replace("made-up-credential", "[REDACTED]")
    }
    for chunk in chunks:
        assert np.frombuffer(chunk.ids, "<u4").tolist() == [
            *encode(expected_texts[chunk.doc_id]),
            0,
        ]
        assert chunk.offset + chunk.length <= 2048
    copies = Counter(chunk.doc_id for chunk in chunks)
    assert {copies[doc_id] for doc_id in range(30, 41)} == {2, 3}
    source_a_word_count = sum(
        copies[doc.doc_id] * len(split_words(doc.text)) for doc in clean_docs[:30]
    )
    assert abs(source_a_word_count - 41 * 300 / 3) <= 150


def test_empty_corpus_returns_no_sequences_and_retains_only_final_checkpoint(
    spark, tmp_path
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.iterdir())
    assert run_pipeline(spark, [], tmp_path) == []
    assert len(set(checkpoint_dir.iterdir()) - existing_checkpoints) == 1
