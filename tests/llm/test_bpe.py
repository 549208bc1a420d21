"""Tests for byte-level BPE, using the tokenizers library as the reference implementation."""

import hashlib
import random
import string

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from payweave.llm import bpe
from payweave.llm.queries import token_round_trip
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    write_documents,
)
from tests.support import assert_rows

TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2003\u3000'.<|>0a漢😀é",
    *("  ", "\n\n", "'s", "'ll", "'RE", "the", "aaa", "<|endoftext|>", "<|endof"),
]


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return bpe.Vocabulary()


def encode_to_lists(vocabulary, texts) -> list[list[int]]:
    ids, offsets = vocabulary.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=4
    )
)
def test_edge_case_encoding_matches_reference(vocabulary, library_ids, texts):
    assert encode_to_lists(vocabulary, texts) == list(map(library_ids, texts))


def test_common_character_tokenization_matches_reference(vocabulary, library_ids):
    code_points = [
        *range(0x800),
        *range(0x1680, 0x1700),
        *range(0x2000, 0x2070),
        *range(0x3000, 0x3100),
    ]
    texts = [f"a{c}'s {c}{c}1\n\n{c}." for c in map(chr, code_points)]
    assert encode_to_lists(vocabulary, texts) == list(map(library_ids, texts))


@pytest.mark.parametrize(
    "alphabet", [string.ascii_letters, string.digits, "acgt", "=-*#", "漢字éя"]
)
def test_long_word_encoding_matches_reference(vocabulary, library_ids, alphabet):
    word = "".join(random.Random(0).choices(alphabet, k=50_000))
    assert encode_to_lists(vocabulary, [word]) == [library_ids(word)]


def test_full_cache_does_not_affect_encoding(library_ids, monkeypatch):
    monkeypatch.setattr(bpe, "_CACHE_BYTES", 1000)
    vocabulary = bpe.Vocabulary()
    for seed in range(3):
        assert encode_to_lists(vocabulary, [generate_text(200, seed)]) == [
            library_ids(generate_text(200, seed))
        ]


def test_documents_table_round_trips(spark, sample_dir, library_ids, tmp_path):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    rows = [
        *EDGE_CASE_ROWS,
        (12, generate_text(3000, 1).replace(" ", "")),
        *read_sample_rows(sample_dir),
    ]
    expected = [
        (
            doc_id,
            len(ids := library_ids(text)),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(text or ""),
        )
        for doc_id, text in rows
    ]
    data_dir = write_documents(tmp_path, rows, "ids", "decoded")
    assert_rows(token_round_trip(spark, data_dir), expected)


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, library_ids):
    partial_char_id = library_ids("😀")[0]
    id_arrays_sql = f"array(NULL, array(), array(64, NULL, -1, 999999, 65), array({partial_char_id}, 64))"
    decoded = bpe.decode(spark.sql(f"SELECT explode({id_arrays_sql}) AS ids"))
    assert [row.decoded for row in decoded.collect()] == ["", "", "ab", "\ufffda"]


def test_preserves_extra_columns_and_handles_empty_input(spark, tmp_path):
    row = bpe.encode(
        with_conflicting_columns(documents(spark, [(1, "a")]), "_result", "a.b")
    ).first()
    assert (row["_result"], row["a.b"], row.ids) == ("_result", "a.b", [64])
    assert token_round_trip(spark, write_documents(tmp_path, [])).collect() == []


def test_rejects_non_byte_level_vocabulary(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary(f"{tokenizer_dir}/word_bpe_49k.json")
