"""Test the transducer's token counts against the tokenizer library."""

import random
from itertools import accumulate
from operator import add

import pytest

from erario.llm import queries, transducer
from erario.llm.tables import tokenizer_file
from erario.llm.token_counts import count_tokens, prefix_scan
from tests.llm.corpus import EDGE_CASE_DOCS, Doc, create_corpus_df, read_docs
from tests.support.compare import assert_same_rows, collect_rows

FRAGMENTS = [
    *"'stremvld!.17 \n\xa0\x1c İΣßé́각😀中²",
    "'re",
    "'LL",
    "the",
    "international",
    "isation",
    "....",
    "<|endoftext|>",
    "<|STARTOFTEXT|>",
    "</w>",
]


def generate_edge_case_texts(count):
    rng = random.Random(7)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 20))) for _ in range(count)]


def test_transducer_counts_match_tokenizer_when_state_table_overflows(
    encode, monkeypatch
):
    monkeypatch.setattr(transducer, "_MAX_STATES", 500)
    token_counter = transducer.CountingTransducer(
        tokenizer_file().read_text(encoding="utf-8")
    )
    rng = random.Random(8)
    code_points = [*range(0xD800), *range(0xE000, 0x20000)]
    unicode_texts = [
        "".join(map(chr, rng.choices(code_points[start : start + 64], k=9)))
        for start in range(0, len(code_points), 32)
    ]
    for text in generate_edge_case_texts(10_000) + unicode_texts:
        prepared_text, special_token_count = token_counter.prepare(text)
        assert special_token_count + token_counter.finish(
            transducer.START, prepared_text
        ) == len(encode(text)), text


@pytest.mark.parametrize("length", range(10))
def test_prefix_scan_returns_all_prefixes(length):
    letters = list("abcdefghi"[:length])
    assert prefix_scan(letters, add) == list(accumulate(letters))


def test_token_counts_are_independent_of_chunk_boundaries(spark, encode):
    docs = [*EDGE_CASE_DOCS, *map(Doc, range(400), generate_edge_case_texts(400))]
    expected = [
        (doc.doc_id, len((doc.text or "").encode()), len(encode(doc.text)))
        for doc in docs
    ]
    assert_same_rows(
        collect_rows(
            count_tokens(create_corpus_df(spark, docs), tokenizer_file(), chunk_chars=7)
        ),
        expected,
    )


def test_sample_corpus_counts_match_tokenizer(spark, sample_dir, encode):
    counts = [
        (doc.doc_id, len(doc.text.encode()), len(encode(doc.text)))
        for doc in read_docs(sample_dir)
    ]
    expected = [(*row, row[2] > 2048) for row in counts]
    assert_same_rows(
        collect_rows(queries.document_token_counts(spark, sample_dir)), expected
    )


def test_count_tokens_handles_empty_input_and_rejects_unsupported_tokenizers(spark):
    assert count_tokens(create_corpus_df(spark, []), tokenizer_file()).isEmpty()
    with pytest.raises(ValueError, match="word ends"):
        count_tokens(create_corpus_df(spark, []), tokenizer_file("byte_bpe_50k.json"))
