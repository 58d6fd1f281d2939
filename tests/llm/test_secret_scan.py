"""Tests for secret detection and redaction.

Strong findings must match the reference regexes, and weak findings are reported only near a
complementary match. All credentials in this module are fake test values.
"""

import random
import re
from hashlib import sha256

from reelmart.llm.queries import secret_findings
from reelmart.llm.secret_scan import redact_secrets, scan_secrets
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    create_documents_with_edge_cases,
)

ACCESS = "AKIA" + "MADEUP00" * 2
HEX = "0123abcd" * 3
KEY = "MadeUp+Key" * 4
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_KINDS = ["assign", "access", "hex"]


def find_strong_spans(text):
    matches = [
        *(
            ("assign", m)
            for m in re.finditer(ASSIGNMENT_PATTERN, text)
            if len(m[2]) >= 6
        ),
        *(("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20),
        *(("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24),
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def assert_strong_spans(docs, texts):
    findings = collect_by_doc_id(scan_secrets(docs), "spans")
    strong_spans = {
        i: [span[:3] for span in spans if span.strong]
        for i, (spans,) in findings.items()
    }
    assert strong_spans == {
        doc_id: find_strong_spans(text or "") for doc_id, text in texts.items()
    }


def test_edge_cases_are_scanned_and_redacted(spark):
    texts = {
        **EDGE_CASE_TEXTS,
        7: f"token={HEX}",
        9: f"{EDGE_CASE_TEXTS[9]} é {ACCESS} " + f"{HEX} " * 3000,
    }
    docs = create_documents_with_edge_cases(spark, texts)
    assert_strong_spans(docs, texts)
    redacted_df = redact_secrets(docs)
    assert redacted_df.columns == docs.columns
    expected_redactions = {
        7: "[REDACTED]",
        9: f"{EDGE_CASE_TEXTS[9]} é " + "[REDACTED] " * 3001,
    }
    assert collect_by_doc_id(redacted_df, "text", *CONFLICTING_COLUMN_NAMES) == {
        doc_id: (text, *CONFLICTING_COLUMN_NAMES)
        for doc_id, text in (texts | expected_redactions).items()
    }


def test_empty_input(odd_docs):
    assert scan_secrets(odd_docs.limit(0)).collect() == []
    assert redact_secrets(odd_docs.limit(0)).collect() == []


def test_adjacent_overlapping_and_partial_matches(spark):
    fragments = [*"= :\"'\né\U0001f600\u212a", "token", "API_KEY", "toKen=", "abc"]
    fragments += ["AKIA", "Z" * 15, HEX[1:], ACCESS]
    rng = random.Random(0)
    texts = {n: "".join(rng.choices(fragments, k=40)) for n in range(400)}
    assert_strong_spans(create_documents_df(spark, texts), texts)


def test_weak_findings_require_nearby_complementary_match(spark):
    cases = {
        "user=ann": [],
        f"a checksum {KEY}": [],
        "user=ann at https://db.example": [],
        f"pwd=abc {KEY}": [],
        "user=ann\npwd=abc": ["user=ann", "pwd=abc"],
        f"{KEY} belongs to {ACCESS}": [KEY, ACCESS],
        "é host: db.example token=abc": ["host: db.example", "token=abc"],
        "user=ann\n\npwd=abc": [],
        "[one]\nuser=ann\n[two]\npwd=abc\n192.0.2.1:5432": [
            "pwd=abc",
            "192.0.2.1:5432",
        ],
        f"user=ann{' ' * 200}pwd=abc": ["user=ann", "pwd=abc"],
        f"user=ann{' ' * 201}pwd=abc": [],
        "user=ann\n\npassword=abcdef": ["password=abcdef"],
        "see mysql://ann:abc@db.example/x": ["mysql://ann:abc@db.example/x", "ann:abc"],
        "redis://:abc@db.example": ["redis://:abc@db.example", ":abc"],
        "ssh://ann@db.example:22 and https://db.example:8080/@ann": [],
        "Authorization: Bearer abc": [],
        "Authorization: Basic YQ==\nHost: example": [
            "Authorization: Basic YQ==",
            "Host: example",
        ],
    }
    findings = collect_by_doc_id(
        scan_secrets(create_documents_df(spark, list(cases))), "spans"
    )
    assert {
        t: [t[s.start : s.end] for s in findings[n][0]] for n, t in enumerate(cases)
    } == cases


def test_overlapping_findings_are_redacted_once(spark):
    docs = create_documents_df(
        spark, [f"漢 secret: '{HEX}' and \U0001f600 {ACCESS}.", "nothing here"]
    )
    assert collect_by_doc_id(redact_secrets(docs, "*"), "text") == {
        0: ("漢 *' and \U0001f600 *.",),
        1: ("nothing here",),
    }


def test_full_table_matches_reference(spark, source_dir, source_texts):
    def summarize_spans(spans):
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        kinds = [kind for kind, _, _ in spans]
        return (
            *map(kinds.count, SECRET_KINDS),
            sha256(serialized.encode()).hexdigest(),
            serialized,
        )

    columns = "n_assign", "n_access", "n_hex", "base_sha256", "spans"
    actual = collect_by_doc_id(secret_findings(spark, source_dir), *columns)
    assert actual == {
        doc_id: summarize_spans(find_strong_spans(text))
        for doc_id, text in source_texts.items()
    }
