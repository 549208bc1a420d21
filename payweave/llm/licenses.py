"""Detect license notices and SPDX tags with a single Aho-Corasick pass over each text's words."""

import re
from collections.abc import Iterator, Mapping

import ahocorasick
from pyspark.sql import DataFrame

from payweave.llm.batches import with_row_columns
from payweave.llm.documents import text_bytes
from payweave.llm.license_expressions import (
    LicenseTerms,
    evaluate,
    extract_license_ids,
    to_postfix,
)

# Maps lowercase notice phrases to license labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
DEFAULT_PHRASES = BASE_PHRASES | {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "isc license": "isc",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc0 1 0": "cc0",
    "released into the public domain": "unlicense",
}
# Maps labels to license terms. Identifiers resolve to a label by longest prefix match.
LABEL_TERMS = {
    **dict.fromkeys(
        ("apache", "bsd", "cc-by", "cc0", "isc", "mit", "unlicense"),
        LicenseTerms.PERMISSIVE,
    ),
    **dict.fromkeys(("epl", "lgpl", "mpl"), LicenseTerms.WEAK_COPYLEFT),
    **dict.fromkeys(("agpl", "cc-by-sa", "gpl"), LicenseTerms.COPYLEFT),
    **dict.fromkeys(("cc-by-nc", "cc-by-nd"), LicenseTerms.RESTRICTED),
}

_SPDX_TAG = "spdx license identifier"
_SPDX_VALUE_PATTERN = re.compile(rb"[ \t]*:?([^\r\n]*)")
# Probability that a text is licensed, given a single match of each type.
_NOTICE_CONFIDENCE, _TAG_CONFIDENCE = 0.7, 0.95
# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_SCAN_SCHEMA = """n_words long, notices array<struct<phrase: string, label: string, word: long>>,
             expressions array<string>, labels array<string>, terms string, score double"""


def scan_licenses(
    docs_df: DataFrame, phrases: Mapping[str, str] = DEFAULT_PHRASES
) -> DataFrame:
    """Scan each document's full text and add license detection columns, without a shuffle.

    - ``n_words``: the word count;
    - ``notices``: every phrase match, including overlapping ones, with the index of its first word;
    - ``expressions``: the value of each SPDX tag in postfix order, null if malformed;
    - ``labels``: the distinct, sorted license labels from notices and tags;
    - ``terms``: the most restrictive terms of the tags or, if there are no tags, of the notices;
    - ``score``: the confidence, from 0 to 1, that the text declares a license.

    Texts with no matches, including null and empty ones, get empty arrays, null terms and score 0.
    Rows are processed independently, so ids, duplicates and empty input need no special handling.
    """
    phrase_by_pattern = {
        _join_with_padding(
            phrase.encode().translate(_NORMALIZATION_TABLE).split()
        ): phrase
        for phrase in phrases
    }
    automaton = ahocorasick.Automaton()
    for pattern, phrase in (phrase_by_pattern | {f" {_SPDX_TAG} ": _SPDX_TAG}).items():
        automaton.add_word(
            pattern, (phrase, phrases.get(phrase), pattern.count(" ") - 1)
        )
    automaton.make_automaton()
    return with_row_columns(
        docs_df, text_bytes(), lambda text: _scan(text, automaton), _SCAN_SCHEMA
    )


def _scan(text: bytes, automaton: ahocorasick.Automaton) -> tuple:
    normalized = text.translate(_NORMALIZATION_TABLE)
    words = normalized.split()
    matches = list(_find_phrase_matches(_join_with_padding(words), automaton))
    notices = sorted(
        (match for match in matches if match[0] != _SPDX_TAG),
        key=lambda match: match[2],
    )
    tag_word_indices = [
        word_index for phrase, _, word_index in matches if phrase == _SPDX_TAG
    ]
    tags = [
        to_postfix(value)
        for value in _extract_tag_values(text, normalized, tag_word_indices)
    ]

    notice_labels = {label for _, label, _ in notices}
    tag_labels = {
        _get_license_label(license_id)
        for postfix in tags
        if postfix
        for license_id in extract_license_ids(postfix)
    }
    tag_terms = [
        evaluate(postfix, _get_license_terms) if postfix else LicenseTerms.UNKNOWN
        for postfix in tags
    ]
    terms = max(tag_terms or map(_get_license_terms, notice_labels), default=None)
    no_license_prob = (1 - _NOTICE_CONFIDENCE) ** len(notices) * (
        1 - _TAG_CONFIDENCE
    ) ** len(tags)
    expressions = [postfix and " ".join(postfix) for postfix in tags]
    labels = sorted(notice_labels | tag_labels)
    return (
        len(words),
        notices,
        expressions,
        labels,
        terms and terms.name.lower(),
        1 - no_license_prob,
    )


def _join_with_padding(words: list[bytes]) -> str:
    """Join words with spaces and pad both ends, so that patterns match only whole words."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _find_phrase_matches(
    padded_text: str, automaton: ahocorasick.Automaton
) -> Iterator[tuple[str, str, int]]:
    prev_end = word_count = 0
    for end, (phrase, label, phrase_length) in automaton.iter(padded_text):
        word_count += padded_text.count(" ", prev_end, end)
        prev_end = end
        yield phrase, label, word_count - phrase_length


def _extract_tag_values(
    text: bytes, normalized: bytes, tag_word_indices: list[int]
) -> Iterator[str]:
    """Yield the value of each SPDX tag, up to the end of the line or the next tag."""
    word_spans = (
        [match.span() for match in re.finditer(rb"[^ ]+", normalized)]
        if tag_word_indices
        else []
    )
    end_offsets = [word_spans[word_index][0] for word_index in tag_word_indices[1:]] + [
        len(text)
    ]
    for word_index, end_offset in zip(tag_word_indices, end_offsets):
        value_start = word_spans[word_index + _SPDX_TAG.count(" ")][1]
        yield _SPDX_VALUE_PATTERN.match(text, value_start, end_offset)[1].decode(
            errors="replace"
        )


def _get_license_label(identifier: str) -> str:
    matching_labels = (
        label for label in LABEL_TERMS if f"{identifier}-".startswith(f"{label}-")
    )
    return max(matching_labels, key=len, default="other")


def _get_license_terms(identifier: str) -> LicenseTerms:
    return LABEL_TERMS.get(_get_license_label(identifier), LicenseTerms.UNKNOWN)
