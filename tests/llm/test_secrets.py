"""Tests for secret scanning with a trigram index. All credentials are fake test data."""

import hashlib
import random
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from payweave.llm.queries import secret_spans
from payweave.llm.secrets import DEFAULT_RULES, Rule, find_secrets, redact_secrets
from payweave.llm.trigrams import (
    MATCH_ALL,
    find_matching_documents,
    build_trigram_postings,
    build_trigram_query,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    read_sample_rows,
    with_conflicting_columns,
    write_documents,
)
from tests.support import assert_rows, to_sorted_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]
FRAGMENTS = [
    *(
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "passwd",
        "secret",
        "to\N{KELVIN SIGN}en",
    ),
    *(
        "=",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "\n",
        "😀",
        "İ",
        "AKIA",
        "EXAMPLE",
        "0123abcd",
        "x" * 6,
    ),
]
PATTERNS = [
    *(
        "abc|de+f",
        "(?i)aB?c[de]f",
        "x(ab){2,}c",
        "ab(c|d.)ef",
        "[^a]bcd",
        "(abc)?d",
        r"\babc\b",
    ),
    *(
        "a{4}b",
        "abc(?=d)de",
        "ab(cd|)e*?f",
        "aé[a-b]cd",
        "(abc|bcd)(de|ef){0,2}",
        "(ab.c)?abc",
    ),
]


def brute_force_secret_scan(doc_id, text) -> tuple:
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(BASE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(span for _, _, span in spans)
    counts = [sum(span[1] == rule_index for span in spans) for rule_index in range(3)]
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def satisfied(query, text: str) -> bool:
    term_matches = (
        t in text.lower() if isinstance(t, str) else satisfied(t, text)
        for t in query.terms
    )
    return all(term_matches) if query.needs_all else any(term_matches)


def test_spans_match_brute_force_regex_scan(spark, sample_dir, tmp_path):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(600)]
    texts += ["token=token= abcdefghijklmnop", "0123456789abcdef " * 5000]
    # The keyword crosses an index block boundary.
    texts += [
        "é" * 500 + " " * padding + "secret=ABCDEFGHIJKL" for padding in range(17, 27)
    ]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        *read_sample_rows(sample_dir),
        (None, "token=ABCDEFGHIJKL"),
    ]
    expected = [brute_force_secret_scan(*row) for row in rows]
    assert all(
        sum(row[column_index] for row in expected) > 3 for column_index in (1, 2, 3)
    )
    assert_rows(
        secret_spans(spark, write_documents(tmp_path, rows, "spans", "secrets")),
        expected,
    )


def test_assignment_span_includes_key_and_precedes_nested_spans(spark):
    docs = documents(
        spark, [(1, "😀 token = '0123456789abcdef'"), (2, "password = 'short'")]
    )
    findings = find_secrets(docs).orderBy("doc_id").collect()
    assert [row.secrets for row in findings] == [
        [(2, 27, "assign"), (11, 27, "hex")],
        [],
    ]


@settings(deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(
    st.data(),
    st.sampled_from([*PATTERNS, *(rule.pattern for rule in DEFAULT_RULES[1:])]),
)
def test_trigram_query_has_no_false_negatives(data, pattern):
    text = data.draw(st.from_regex(re.compile(pattern, re.ASCII)))
    assert satisfied(build_trigram_query(pattern), text)


def test_only_rules_without_required_trigrams_need_full_scan():
    assert [
        r.kind for r in DEFAULT_RULES if build_trigram_query(r.pattern) == MATCH_ALL
    ] == ["hex"]
    assert build_trigram_query("AKIA[A-Z]+").trigrams() == {"aki", "kia"}


def test_candidates_from_persisted_index_are_verified(spark, tmp_path):
    docs = documents(spark, [(1, "key-12"), (2, "KEY ey-"), (3, "key"), (4, "nothing")])
    build_trigram_postings(docs).write.parquet(str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    rule = Rule("key", r"key-\d+")
    assert (
        find_matching_documents(
            index_df, {"key": build_trigram_query(rule.pattern)}
        ).count()
        == 2
    )
    findings_df = find_secrets(docs, [rule], index_df).selectExpr(
        "doc_id", "inline(secrets)"
    )
    assert_rows(findings_df, [(1, 0, 6, "key")])


def test_handles_more_trigrams_than_fit_in_one_bitmask(spark):
    rng = random.Random(1)
    names = ["".join(rng.choices("ghijklmnopqrstuvwxyz", k=30)) for _ in range(4)]
    docs = documents(spark, list(enumerate(names)))
    findings_df = find_secrets(docs, [Rule(name, name) for name in names]).select(
        "text", "secrets.kind"
    )
    assert_rows(findings_df, [(name, [name]) for name in names])


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    cases = {
        '😀 token = "0123456789abcdefXY" 0123456789abcdef': '😀 token = "[REDACTED]" [REDACTED]',
        "é 0123456789abcdef" * 20_000: "é [REDACTED]" * 20_000,
        "ghp_"
        + "Z" * 36
        + " ftp://me:hunter2@host": "[REDACTED] ftp://me:[REDACTED]@host",
        "-----BEGIN PRIVATE KEY-----\nQUJD\n-----END PRIVATE KEY-----.": "[REDACTED].",
        "eyJx.eyJy.z": "[REDACTED]",
    }

    def make_docs(texts):
        docs = documents(spark, [*EDGE_CASE_ROWS, *enumerate(texts)]).drop("n_chars")
        return with_conflicting_columns(docs, "secrets", "row", "a.b")

    redacted_df = redact_secrets(make_docs(cases))
    assert redacted_df.columns == make_docs(cases).columns
    assert_rows(redacted_df, to_sorted_rows(make_docs(cases.values())))


def test_handles_empty_input_and_plan_has_no_python_udfs(spark, tmp_path, capsys):
    result_df = secret_spans(spark, write_documents(tmp_path, []))
    assert result_df.collect() == []
    result_df.explain()
    assert not re.search("Python|Arrow", capsys.readouterr().out)
