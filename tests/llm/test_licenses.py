"""Tests for license notice detection and SPDX tag and expression parsing."""

import random
import re

import pytest

from payweave.llm.license_expressions import to_postfix
from payweave.llm.licenses import BASE_PHRASES, scan_licenses
from payweave.llm.queries import license_findings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    read_sample_rows,
    write_documents,
)
from tests.support import assert_rows

FRAGMENTS = [
    "CC",
    "by",
    "MIT",
    "License",
    "apache",
    "gnu general public",
    "submit",
    "é",
    "nc",
    "2",
]


def brute_force_license_scan(doc_id, text) -> tuple:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    matches = [
        (pos, label)
        for phrase, label in BASE_PHRASES.items()
        for pos in range(len(tokens))
        if tokens[pos : pos + len(phrase.split())] == phrase.split()
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    first = min(starts, default=None)
    last = max(starts, default=None)
    return doc_id, len(tokens), len(matches), first, last, labels


def test_base_phrase_findings_match_brute_force(spark, sample_dir, tmp_path):
    rng = random.Random(0)
    separators = [" ", "-", ",\n ", "_", "\xa0", ""]
    parts = [fragment + separator for fragment in FRAGMENTS for separator in separators]
    texts = ("".join(rng.choices(parts, k=50)) for _ in range(300))
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        *read_sample_rows(sample_dir),
        (7, "cc by " * 20_000),
    ]
    findings_df = license_findings(
        spark, write_documents(tmp_path, rows, "labels", "score")
    )
    assert_rows(
        findings_df.select(findings_df.columns[:6]),
        [brute_force_license_scan(*row) for row in rows],
    )
    for row in findings_df.collect():
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 <= row.score <= 1 and bool(row.score) == bool(row.labels)


@pytest.mark.parametrize(
    ("text", "postfix"),
    [
        ("A OR B AND C", "a b c AND OR"),
        ("(A or B) and C", "a b OR c AND"),
        ("A AND B WITH x OR C", "a b x WITH AND c OR"),
        ("A OR B OR C */", "a b OR c OR"),
        ("GPL-2.0+. More prose", "gpl-2.0+"),
        ("(" * 5000 + "A" + ")" * 5000, "a"),
        *(
            (text, None)
            for text in ("", "A OR", "(A", "AND A", "()", "A WITH (x)", "(A) WITH x")
        ),
        ("A WITH x WITH y", None),
    ],
    ids=lambda value: str(value)[:24],
)
def test_to_postfix_respects_precedence_and_rejects_invalid_expressions(text, postfix):
    assert to_postfix(text) == (postfix and postfix.split())


def test_spdx_tags_are_evaluated_and_override_notices(spark):
    tag = "é // SPDX-License-Identifier:"
    cases = [
        (f"{tag} MIT OR GPL-3.0-only", ["gpl", "mit"], "permissive"),
        (
            f"{tag} MIT AND (GPL OR CC-BY-NC-4.0)",
            ["cc-by", "cc-by-nc", "gpl", "mit"],
            "copyleft",
        ),
        (f"{tag} GPL-2.0 WITH Classpath-exception-2.0", ["gpl"], "weak_copyleft"),
        (
            f"{tag} ISC\nAND the GNU General Public License",
            ["gpl", "isc"],
            "permissive",
        ),
        (f"{tag} MIT {tag} LicenseRef-own", ["mit", "other"], "unknown"),
        (f"{tag} (MIT", [], "unknown"),
        ("Licensed under CC BY-NC 4.0.", ["cc-by", "cc-by-nc"], "restricted"),
        ("No notice here.", [], None),
    ]
    docs = documents(spark, [(None, text) for text, _, _ in cases])
    assert_rows(scan_licenses(docs).select("text", "labels", "terms"), cases)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert license_findings(spark, write_documents(tmp_path, [])).collect() == []
