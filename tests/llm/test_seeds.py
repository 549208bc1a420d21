"""Tests for word hashing and the document frequency of seeds (word n-grams)."""

import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from payweave.llm import word_hashes
from payweave.llm.seeds import (
    WORD_HASH_DTYPE,
    find_repeated_seeds_by_block,
    locate_repeated_seeds,
    sort_hashes,
)
from payweave.llm.word_hashes import hash_words


def reference_word_hashes(texts: list[bytes]) -> list[bytes]:
    return [
        np.fromiter(map(crc32, text.lower().split()), WORD_HASH_DTYPE).tobytes()
        for text in texts
    ]


@settings(deadline=None)
@given(st.lists(st.binary(max_size=80), max_size=6))
def test_word_hashes_match_crc32_of_lowercased_words(texts):
    assert hash_words(
        pa.array(texts, pa.binary())
    ).to_pylist() == reference_word_hashes(texts)


def test_hashes_arbitrary_bytes_and_word_lengths_in_sliced_batch():
    rng = random.Random(0)
    # These bytes are synthetic test data and are not valid UTF-8.
    texts = [
        b" ".join(rng.randbytes(size) for size in range(n % 70)) for n in range(600)
    ]
    texts += [rng.randbytes(300_000), b"X" * 200_000, b" \t\n\v\f\r", b""]
    assert hash_words(pa.array(texts)[9:]).to_pylist() == reference_word_hashes(
        texts[9:]
    )


def test_avoids_per_word_crc32_calls_for_typical_text(monkeypatch):
    calls = []
    texts = [b"Some ordinary words, uncharacteristically many " * 1000]
    monkeypatch.setattr(
        word_hashes, "crc32", lambda data: calls.append(data) or crc32(data)
    )
    assert hash_words(pa.array(texts)).to_pylist() == reference_word_hashes(texts)
    assert len(calls) < 100


@settings(deadline=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(-5, 5)))
def test_hashes_sort_stably_even_when_only_low_bits_differ(values):
    order, hashes = sort_hashes(np.array(values, np.int64))
    assert order.tolist() == sorted(range(len(values)), key=values.__getitem__)
    assert hashes.tolist() == sorted(values)


def test_repeated_seeds_match_brute_force(spark):
    rng = random.Random(0)
    text_ids_by_seed = defaultdict(set)
    texts = {
        n: rng.choices(range(5), k=rng.randrange(40))
        for n in rng.sample(range(999), 60)
    }
    for text_id, text in texts.items():
        for pos in range(len(text) - 3):
            text_ids_by_seed[tuple(text[pos : pos + 4])].add(text_id)
    rows = sorted(
        (
            (n % 3, n, np.array(text, WORD_HASH_DTYPE).tobytes())
            for n, text in texts.items()
        ),
        key=lambda row: row[0],
    )
    texts_df = spark.createDataFrame(rows, "block long, number long, words binary")
    seed_dfs = (
        find_repeated_seeds_by_block(texts_df, 4, buckets, 7)
        for buckets in (range(3), range(3, 7))
    )
    tables = texts_df.toArrow(), pa.concat_tables([df.toArrow() for df in seed_dfs])
    for block in range(3):
        block_texts, block_seeds = (
            table.filter(pc.field("block") == block) for table in tables
        )
        expected = [
            (row_index, pos, len(matching_ids), min(matching_ids))
            for row_index, text_id in enumerate(block_texts["number"].to_pylist())
            for pos in range(len(texts[text_id]) - 3)
            if len(
                matching_ids := text_ids_by_seed[tuple(texts[text_id][pos : pos + 4])]
            )
            > 1
        ]
        assert (
            expected
            and list(zip(*locate_repeated_seeds(block_texts, block_seeds, 4)))
            == expected
        )
