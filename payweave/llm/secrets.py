"""Find and redact credentials, using a trigram index to prefilter the documents for each rule."""

import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_contains,
    array_join,
    array_prepend,
    col,
    flatten,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from payweave.llm.documents import text_or_empty, unique_column_name
from payweave.llm.trigrams import (
    MATCH_ALL,
    find_matching_documents,
    posting_key,
    build_trigram_postings,
    build_trigram_query,
)
from payweave.storage.scratch import materialize


class Rule(NamedTuple):
    """A regex rule that detects one kind of secret.

    The pattern must behave the same in Java and Python and never match the empty string. Matches
    are leftmost and non-overlapping. The secret is capture group ``group``, which must end where
    the match ends, and is reported only if it has at least ``min_length`` characters. The reported
    span covers the secret, or the entire match if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
        whole_match=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]{1,31}-----)?",
    ),
    Rule("repository_token", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule(
        "web_token",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+",
    ),
    Rule("url_login", r"://[^\s:/@]{1,64}:([^\s:/@]{4,128})(?=@)", group=1),
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Add a ``secrets`` array with the ``start``, ``end`` and ``kind`` of every match.

    Matches are sorted by start, then rule order. Offsets are zero-based code points, and ends are
    exclusive. Null and empty texts have no secrets. Each row is verified against its own text, so
    null and duplicate ids are safe. Empty input returns an empty result. ``postings`` is an
    optional precomputed trigram index, which must have been built from the same documents.
    """
    queries = {rule.kind: build_trigram_query(rule.pattern) for rule in rules}
    if not rules or len(queries) < len(rules):
        raise ValueError("there must be rules, and each needs a kind of its own")
    indexed_queries = {
        kind: query for kind, query in queries.items() if query != MATCH_ALL
    }
    key_col = unique_column_name(docs, "doc_key")
    kinds_col = unique_column_name(docs, "satisfied")
    if indexed_queries:
        postings = build_trigram_postings(docs) if postings is None else postings
        # Materialize the candidates so Spark knows their size and can broadcast them if small.
        candidates = materialize(
            find_matching_documents(postings, indexed_queries)
        ).toDF(key_col, kinds_col)
        docs = docs.withColumn(key_col, posting_key()).join(candidates, key_col, "left")

    spans_by_rule = []
    for rule_index, rule in enumerate(rules):
        spans = _find_verified_spans(rule, rule_index)
        if rule.kind in indexed_queries:
            spans = when(array_contains(kinds_col, rule.kind), spans)
        spans_by_rule.append(spans)
    sorted_spans = sort_array(flatten(array_compact(F.array(*spans_by_rule))))
    secrets = transform(sorted_spans, lambda span: span.dropFields("order"))
    return docs.withColumn("secrets", secrets).drop(key_col, kinds_col)


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace the secrets in ``text`` with ``placeholder``, keeping all rows and columns.

    Overlapping secrets share one placeholder. Null texts and texts without secrets are unchanged.
    The part of a match before the secret, such as the variable name in an assignment, is preserved.
    """
    rules = [rule._replace(whole_match=False) for rule in rules]
    packed_df = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )
    characters = split("text", "")
    secrets = col("secrets")
    redacted = _bind_once(
        characters, lambda chars: _redact_spans(chars, secrets, placeholder)
    )
    text = when(size(secrets) > 0, redacted).otherwise(col("text"))
    redacted_row = col("row").withField("text", text).alias("row")
    return find_secrets(packed_df, rules).select(redacted_row).select("row.*")


def _find_verified_spans(rule: Rule, rule_index: int) -> Column:
    """Return a rule's spans, or null if nothing matches.

    Offsets are computed as prefix sums of the match and gap lengths.
    """
    text = text_or_empty()
    pattern = lit(rule.pattern)

    def span_length(match: Column, secret: Column) -> Column:
        span_text = match if rule.whole_match else secret
        return when(F.length(secret) >= rule.min_length, F.length(span_text))

    def build_span(end: Column, length: Column) -> Column:
        fields = struct(
            (end - length).alias("start"),
            lit(rule_index).alias("order"),
            end.alias("end"),
            lit(rule.kind).alias("kind"),
        )
        return when(length.isNotNull(), fields)

    def matches_to_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        end_deltas = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        secrets = (
            regexp_extract_all(text, pattern, rule.group) if rule.group else matches
        )
        lengths = zip_with(matches, secrets, span_length)
        spans = zip_with(_prefix_scan(end_deltas, operator.add), lengths, build_span)
        return when(size(matches) > 0, array_compact(spans))

    return _bind_once(regexp_extract_all(text, pattern, 0), matches_to_spans)


def _redact_spans(characters: Column, spans: Column, placeholder: str) -> Column:
    def slice_text(start: Column, end: Column) -> Column:
        return when(
            start <= end, array_join(F.slice(characters, start + 1, end - start), "")
        )

    gap_starts = array_prepend(_prefix_scan(spans["end"], greatest), 0)
    gap_ends = array_append(spans["start"], size(characters))
    return array_join(zip_with(gap_starts, gap_ends, slice_text), placeholder)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan by stride doubling; array appends would be quadratic."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(x, acc[i - stride])).otherwise(x),
        )

    def scan(array: Column) -> Column:
        exponents = sequence(lit(0), log2(size(array) + 1).cast("int"))
        return aggregate(exponents, array.cast("array<int>"), scan_step)

    return _bind_once(values, scan)


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(F.array(value), lambda bound: body(bound))[0]
