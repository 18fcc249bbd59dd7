"""Test secret scanning against a Python regex reference. All credentials in this file are fake."""

import hashlib
import random
import re

import pytest

from erario.llm import queries, secret_scan
from erario.llm.secret_scan import BASE_RULES, DEFAULT_RULES, Rule, SecretLedger
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCS,
    Doc,
    create_corpus_df,
    read_docs,
)
from tests.support.compare import assert_same_rows, collect_rows

HEX = "0123456789abcdef" * 2
FRAGMENTS = [
    "token",
    "API_KEY",
    "Password",
    "ſecret",
    "=",
    ": ",
    " = ",
    '"',
    "'",
    " ",
    "\n",
    "😀",
    "short",
    "longenough",
    HEX,
    HEX[:31],
    "AKIA",
    "EXAMPLE12345",
    "ghp_" + "x" * 30,
    "Bearer " + "y" * 20,
    "db://user:made-up@host",
    "eyJmadeupxx.yyyyyyyyyy.zzzzzzzzzz",
    "-----BEGIN PRIVATE KEY-----\nmade+up\n-----END PRIVATE KEY-----",
]


def reference_findings(text, rules=DEFAULT_RULES, whole=("assign",)):
    findings = [
        (
            match.start(0 if rule.kind in whole else rule.group),
            rule_index,
            rule.kind,
            match.end(rule.group),
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [
        {"kind": kind, "start": start, "end": end}
        for start, _, kind, end in sorted(findings)
    ]


def generate_secret_dense_docs():
    rng = random.Random(3)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 14))) for _ in range(600)]
    return [
        *EDGE_CASE_DOCS,
        *map(Doc, range(700), texts + texts[:99] + [f"é token={HEX} " * 20_000]),
    ]


def test_scan_findings_match_reference_for_every_row(spark):
    docs = generate_secret_dense_docs()
    expected = [(doc.doc_id, reference_findings(doc.text)) for doc in docs]
    assert {span["kind"] for _, spans in expected for span in spans} == {
        rule.kind for rule in DEFAULT_RULES
    }
    assert_same_rows(
        collect_rows(SecretLedger(spark).scan(create_corpus_df(spark, docs))), expected
    )


def test_redact_replaces_only_secrets_and_preserves_other_columns(spark):
    def redact_text(text):
        characters = list(text or "")
        for span in reference_findings(text, whole=()):
            characters[span["start"] : span["end"]] = "￿" * (
                span["end"] - span["start"]
            )
        return text and re.sub("￿+", "[REDACTED]", "".join(characters))

    docs = generate_secret_dense_docs()
    expected = [
        (
            *doc._replace(text=redact_text(doc.text)),
            *["extra"] * len(CONFLICTING_COLUMNS),
        )
        for doc in docs
    ]
    assert_same_rows(
        collect_rows(SecretLedger(spark).redact(create_corpus_df(spark, docs))),
        expected,
    )


def test_incremental_scan_processes_only_new_blob_and_rule_version_pairs(
    spark, tmp_path
):
    path = str(tmp_path / "ledger")
    schema = "path string, revision int, text string"
    history = [
        ("a", 1, "token=token = abcdefghij"),
        ("a", 2, f"x {HEX}"),
        ("copy", 1, f"x {HEX}"),
    ]

    def scan(versions, rules):
        findings_df = SecretLedger(spark, path, rules).scan(
            create_corpus_df(spark, versions, schema), ["path", "revision"]
        )
        kinds = [
            [span.kind for span in row.findings]
            for row in sorted(findings_df.collect())
        ]
        return kinds, spark.read.parquet(path).filter("start IS NULL").count()

    assert scan(history, BASE_RULES) == ([[], ["hex"], ["hex"]], 2 * 3)
    history += [("moved", 1, f"x {HEX}"), ("new", 1, "secret: 12345678")]
    assert scan(history, BASE_RULES) == (
        [[], ["hex"], ["hex"], ["hex"], ["assign"]],
        3 * 3,
    )
    stricter_rules = [*BASE_RULES[:2], Rule("hex", "[0-9a-f]{40,}")]
    assert scan(history, stricter_rules) == ([[], [], [], [], ["assign"]], 3 * 3 + 3)


@pytest.mark.parametrize("limit", [1, 0])
def test_incremental_update_uses_semi_join_when_new_keys_fit_broadcast_limit(
    spark, monkeypatch, written_plans, limit
):
    monkeypatch.setattr(secret_scan, "MAX_BROADCAST_KEYS", limit)
    ledger = SecretLedger(spark, rules=BASE_RULES)
    existing_docs = [Doc(doc_id, f"text {doc_id}") for doc_id in range(20)]
    ledger.update(create_corpus_df(spark, existing_docs))
    ledger.update(create_corpus_df(spark, [*existing_docs, Doc(20, HEX), Doc(21, HEX)]))
    assert ("LeftSemi" in written_plans[-1]) == bool(limit)
    assert ledger.entries().count() == 21 * len(BASE_RULES) + 1


def test_empty_input_returns_no_findings(spark):
    assert SecretLedger(spark).scan(create_corpus_df(spark, [])).isEmpty()


def test_sample_corpus_report_matches_reference_counts_and_spans(spark, sample_dir):
    def build_expected_row(doc):
        base_findings, all_findings = (
            reference_findings(doc.text, rules) for rules in (BASE_RULES, DEFAULT_RULES)
        )
        serialized_spans = [
            ",".join("{kind}:{start}:{end}".format(**span) for span in spans)
            for spans in (base_findings, all_findings)
        ]
        counts = [
            sum(span["kind"] == rule.kind for span in base_findings)
            for rule in BASE_RULES
        ]
        return (
            doc.doc_id,
            *counts,
            hashlib.sha256(serialized_spans[0].encode()).hexdigest(),
            serialized_spans[1],
        )

    assert_same_rows(
        collect_rows(queries.secret_findings(spark, sample_dir)),
        map(build_expected_row, read_docs(sample_dir)),
    )


def test_assignment_span_includes_name_but_length_check_and_redaction_use_value(spark):
    texts = [
        f'😀 Token = "{HEX}"',
        "password = 1234567",
        "api_key:AKIAEXAMPLE12345 AKIAEXAMPLE1234",
    ]
    docs_df = create_corpus_df(spark, [*map(Doc, range(3), texts)])
    ledger = SecretLedger(spark)
    findings = {
        row.doc_id: [*map(tuple, row.findings)]
        for row in ledger.scan(docs_df).collect()
    }
    assert findings == {
        0: [("assign", 2, 43), ("hex", 11, 43)],
        1: [],
        2: [("assign", 0, 24), ("access", 8, 24)],
    }
    redacted = [row.text for row in ledger.redact(docs_df).orderBy("doc_id").collect()]
    assert redacted == [
        '😀 Token = "[REDACTED]"',
        texts[1],
        "api_key:[REDACTED] AKIAEXAMPLE1234",
    ]
