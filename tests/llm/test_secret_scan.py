"""Tests for secret detection, classification and redaction. All credentials in this file are fake."""

import re

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    generate_text,
    read_sample_rows,
    sha256,
    stored,
    with_conflicting_columns,
)
from tests.support import sample_data_dir, values
from yieldmart.llm.queries import secret_report
from yieldmart.llm.secret_scan import PLACEHOLDER, redact_secrets, scan_secrets

HEX = "0123456789abcdef"
FAKE_ACCESS_KEY = "AKIAMADEUPFORTESTS"
FAKE_PREFIXED_TOKEN = "ghp_madeUpForTheTests0000"
REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]
COLUMNS = ("doc_id", "n_assign", "n_access", "n_hex", "base_sha256")


def reference_report(doc_id, text):
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = [sum(span[1] == rule_index for span in spans) for rule_index in range(3)]
    return (
        doc_id,
        *counts,
        sha256(",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)),
    )


def test_report_matches_reference_scan(spark):
    expected = [
        reference_report(row["doc_id"], row["text"]) for row in read_sample_rows()
    ]
    assert values(secret_report(spark, sample_data_dir("sf0.01")), *COLUMNS) == expected


def test_report_matches_reference_on_edge_case_and_long_texts(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        f'😀𝒳 PassWord\' : "{HEX}" 😀 {FAKE_ACCESS_KEY} {FAKE_ACCESS_KEY[:-1]} {HEX[:-1]}',
        f"token=short secret=token=abcdef apikey={'x' * 11} api_key={'x' * 12} toKen={'y' * 12}",
        f"token: secret = {'z' * 20}",
        f"{generate_text(1, 200_000)} {HEX}",
        "f" * 300_000,
        f"{HEX} " * 5_000,
    ]
    report = secret_report(spark, stored(documents(spark, texts), tmp_path))
    assert values(report, *COLUMNS) == [
        reference_report(*row) for row in enumerate(texts)
    ]


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    texts = [
        f"😀 Token = '{HEX}'",
        f"{HEX}apikey={FAKE_ACCESS_KEY}",
        f"Bearer {'x' * 20}",
    ]
    report = secret_report(spark, stored(documents(spark, texts), tmp_path))
    base_spans = ["assign:2:27,hex:11:27", "hex:0:17,assign:16:41,access:23:41"]
    expected = [
        *[(spans, sha256(spans)) for spans in base_spans],
        ("bearer:7:27", sha256("")),
    ]
    assert values(report, "spans", "base_sha256") == sorted(expected)


def test_examples_are_classified_by_distinct_owners_not_occurrences(spark):
    examples = [
        (doc_id, f"{FAKE_ACCESS_KEY} {FAKE_PREFIXED_TOKEN}", f"owner{doc_id % 3}")
        for doc_id in range(5)
    ]
    leaks = [
        (doc_id, f"{HEX} {FAKE_PREFIXED_TOKEN}1", "owner0") for doc_id in range(5, 50)
    ]
    secrets_by_doc = {
        row.doc_id: row.secrets
        for row in scan_secrets(documents(spark, examples + leaks)).collect()
    }

    def summarize_secrets(doc_id):
        return [
            (span.kind, span.owners, span.repositories, span.is_example)
            for span in secrets_by_doc[doc_id]
        ]

    assert summarize_secrets(0) == [("access", 3, 5, True)]
    assert summarize_secrets(5) == [("hex", 1, 45, False), ("prefixed", 1, 45, False)]
    redacted = redact_secrets(documents(spark, examples + leaks), keep_examples=True)
    assert set(values(redacted, "text")) == {
        f"{FAKE_ACCESS_KEY} {FAKE_PREFIXED_TOKEN}",
        "[REDACTED] [REDACTED]",
    }


def test_redaction_merges_overlaps_and_preserves_other_data(spark):
    rows = [
        (None, f"😀 token={HEX}XY é https://me:madeup-pw@host {FAKE_ACCESS_KEY}")
    ] * 2 + [(1, None), (1, "clean")]
    docs = with_conflicting_columns(documents(spark, rows), "secrets")
    redacted = redact_secrets(docs)
    assert redacted.columns == docs.columns and preserves_conflicting_columns(
        redacted.collect()
    )
    expected = "😀 token=[REDACTED] é https://me:[REDACTED]@host [REDACTED]"
    assert values(redacted, "text") == ["clean", expected, expected, None]


def test_scan_counts_null_owner_and_repository_once_and_handles_empty_input(spark):
    scanned = scan_secrets(
        with_conflicting_columns(documents(spark, [(None, HEX)] * 3), "secrets")
    ).collect()
    assert [
        (row.secrets[0].owners, row.secrets[0].repositories) for row in scanned
    ] == [(1, 1)] * 3
    assert scan_secrets(documents(spark, [])).isEmpty()


def test_redacts_long_checksum_list_with_multibyte_characters(spark):
    names = [f"fïle😀{index} " for index in range(60_000)]
    docs = documents(spark, ["\n".join(name + sha256(name) for name in names)])
    assert redact_secrets(docs).first().text.split("\n") == [
        name + PLACEHOLDER for name in names
    ]
