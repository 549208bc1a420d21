"""A trigram inverted index, and Boolean queries that use it to prefilter a regex search.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Texts and patterns are
lowercased, so one index supports both case-sensitive and case-insensitive patterns.
"""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from re import _parser as regex_syntax
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    expr,
    lit,
    lower,
    size,
    when,
    xxhash64,
)

from payweave.llm.documents import text_or_empty

# Subpatterns that can match more strings than this are not expanded into exact strings.
_MAX_EXACT_STRINGS = 12
_BLOCK_BYTES = 1024


class Query(NamedTuple):
    """An AND or OR of terms, where each term is a trigram or a nested query."""

    needs_all: bool
    terms: frozenset["Query | str"]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        trigram_sets = (
            {term} if isinstance(term, str) else term.trigrams() for term in self.terms
        )
        return set().union(*trigram_sets)

    def condition(self, has_trigram: Mapping[str, Column]) -> Column:
        """Convert the query to a predicate, given a presence predicate for each trigram."""
        predicates = (
            has_trigram[term] if isinstance(term, str) else term.condition(has_trigram)
            for term in self.terms
        )
        return reduce(operator.and_ if self.needs_all else operator.or_, predicates)


MATCH_ALL = Query(True, frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build a query that every matching text satisfies; ``MATCH_ALL`` if no trigram is required."""
    return _analyse(regex_syntax.parse(pattern))[1]


def posting_key() -> Column:
    """Return a document's hash key in the index. Collisions can only add candidates."""
    return xxhash64("doc_id", text_or_empty())


def build_trigram_postings(docs: DataFrame) -> DataFrame:
    """Build the inverted index, with one row per distinct byte ``trigram`` and ``doc_key``.

    Write it to storage to reuse it across searches. When it is queried directly, the search filter
    is pushed down below the shuffle, so only the required posting lists are built.
    """
    lowercased = docs.select(
        posting_key().alias("doc_key"),
        lower(text_or_empty()).cast("binary").alias("bytes"),
    )
    # Split into blocks that overlap by two bytes, to keep position arrays short for long texts.
    blocks = _explode_byte_windows(lowercased, _BLOCK_BYTES + 2, _BLOCK_BYTES)
    trigrams = _explode_byte_windows(blocks, 3, 1).withColumnRenamed("bytes", "trigram")
    return trigrams.select("trigram", "doc_key").distinct()


def find_matching_documents(
    postings: DataFrame, queries: Mapping[str, Query]
) -> DataFrame:
    """Return each ``doc_key`` that matches a query, with the matching query names in ``satisfied``.

    All posting lists are intersected in a single aggregation by document, using one bit per
    trigram, so a frequent trigram's posting list is never collected in one task.
    """
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    trigram = col("trigram").cast("string")
    bit_index = (array_position(lit(query_trigrams), trigram) - 1).cast("int")
    matched_postings = postings.filter(trigram.isin(query_trigrams)).select(
        "doc_key", bit_index.alias("place")
    )
    masks = [
        expr(
            f"bit_or(IF(place DIV 64 = {mask_index}, shiftleft(1L, place % 64), 0)) AS mask{mask_index}"
        )
        for mask_index in range((len(query_trigrams) + 63) // 64)
    ]
    has_trigram = {
        term: expr(f"bit_get(mask{index // 64}, {index % 64}) = 1")
        for index, term in enumerate(query_trigrams)
    }
    satisfied_names = (
        when(query.condition(has_trigram), name) for name, query in queries.items()
    )
    return (
        matched_postings.groupBy("doc_key")
        .agg(*masks)
        .select("doc_key", array_compact(array(*satisfied_names)).alias("satisfied"))
        .filter(size("satisfied") > 0)
    )


def _explode_byte_windows(df: DataFrame, width: int, step: int) -> DataFrame:
    starts_expr = (
        f"explode(IF(length(bytes) < 3, NULL, sequence(1, length(bytes) - 2, {step})))"
    )
    return df.selectExpr("doc_key", "bytes", f"{starts_expr} AS start").selectExpr(
        "doc_key", f"substring(bytes, start, {width}) AS bytes"
    )


def _analyse(parsed_pattern: Iterable[tuple]) -> tuple[set[str] | None, Query]:
    """Return the exact strings a parsed pattern matches (None if too many) and its query."""
    required, exact_strings, is_exact = [], {""}, True
    for opcode, argument in parsed_pattern:
        item_strings, query = _analyse_item(opcode.name, argument)
        if (
            item_strings is not None
            and len(exact_strings) * len(item_strings) <= _MAX_EXACT_STRINGS
        ):
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in item_strings
            }
        else:
            required += [_query_for_strings(exact_strings), query]
            exact_strings, is_exact = item_strings or {""}, False
    return exact_strings if is_exact else None, _all_of(
        [*required, _query_for_strings(exact_strings)]
    )


def _analyse_item(opcode: str, argument) -> tuple[set[str] | None, Query]:
    if opcode == "LITERAL":
        return _analyse_item("RANGE", (argument, argument))
    if opcode == "RANGE" and argument[1] < 128:
        return {
            chr(code).lower() for code in range(argument[0], argument[1] + 1)
        }, MATCH_ALL
    if opcode == "IN":
        return _analyse_alternation(
            [_analyse_item(item.name, value) for item, value in argument]
        )
    if opcode == "BRANCH":
        return _analyse_alternation([_analyse(branch) for branch in argument[1]])
    if opcode == "SUBPATTERN":
        return _analyse(argument[-1])
    if opcode in ("AT", "ASSERT", "ASSERT_NOT"):
        return {""}, MATCH_ALL
    if opcode in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"):
        min_repeats, max_repeats, body = argument
        if (min_repeats, max_repeats) == (0, 1):
            return _analyse_alternation([({""}, MATCH_ALL), _analyse(body)])
        exact_strings, query = _analyse(list(body) * min(min_repeats, 3))
        return exact_strings if min_repeats == max_repeats <= 3 else None, query
    return None, MATCH_ALL


def _analyse_alternation(
    branches: list[tuple[set[str] | None, Query]],
) -> tuple[set[str] | None, Query]:
    exact_sets, queries = zip(*branches)
    return None if None in exact_sets else set().union(*exact_sets), _any_of(queries)


def _query_for_strings(strings: set[str]) -> Query:
    return _any_of(
        Query(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in strings
    )


def _all_of(queries: Iterable[Query]) -> Query:
    return Query(
        True, frozenset().union(*(q.terms if q.needs_all else {q} for q in queries))
    )


def _any_of(queries: Iterable[Query]) -> Query:
    alternatives = frozenset(queries)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return (
        next(iter(alternatives))
        if len(alternatives) == 1
        else Query(False, alternatives)
    )
