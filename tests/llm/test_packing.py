"""Tests for sequence packing with the configuration linear program."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from payweave.llm.configurations import (
    pack_best_fit_decreasing,
    plan_sequences,
    solve_relaxation,
)
from payweave.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from payweave.llm.queries import packed_pieces
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    write_documents,
)


@settings(max_examples=25, deadline=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 10**12), max_size=8))
def test_plan_packs_each_piece_exactly_once(histogram):
    packed_counts = Counter()
    for configuration, count in plan_sequences(histogram, 24).items():
        assert sum(configuration) <= 24 and count > 0
        for length in configuration:
            packed_counts[length] += count
    assert packed_counts == histogram


def test_plan_is_near_optimal_when_best_fit_is_suboptimal():
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    assert sum(pack_best_fit_decreasing(histogram, 100, {}).values()) == 11_000
    assert sum(solve_relaxation(histogram, 100).values()) == pytest.approx(
        9000, rel=0.002
    )
    assert sum(plan_sequences(histogram, 100).values()) <= 9005


@pytest.mark.parametrize("scale", [1, 10**6])
def test_plan_is_near_lower_bound_for_typical_lengths(scale):
    rng = random.Random(0)
    lengths = Counter(
        int(rng.lognormvariate(6.5, 0.9)) % 1024 + 1 for _ in range(20_000)
    )
    histogram = {length: count * scale for length, count in lengths.items()}
    lower_bound = sum(length * count for length, count in histogram.items()) / 1024
    assert sum(plan_sequences(histogram, 1024).values()) <= 1.001 * lower_bound


def test_documents_are_split_and_packed_contiguously(
    spark, sample_dir, library_ids, tmp_path
):
    boundary_rows = [
        (size, "a" + " a" * (size - 2)) for size in (1023, 1024, 1025, 2048, 2049)
    ]
    rows = [*EDGE_CASE_ROWS, *boundary_rows, *read_sample_rows(sample_dir)]
    expected = Counter()
    for doc_id, text in rows:
        token_ids = np.array([*library_ids(text), 2], "<u4")
        ends = list(range(len(token_ids), 0, -1024))[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected[
                doc_id,
                piece,
                start,
                end - start,
                zlib.crc32(token_ids[start:end].tobytes()),
            ] += 1

    packed_rows = packed_pieces(
        spark, write_documents(tmp_path, rows, "length", "offset")
    ).collect()
    assert Counter(row[:5] for row in packed_rows) == expected
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 1024
    assert len(sequence_lengths) <= sum(
        pack_best_fit_decreasing(
            Counter(row.length for row in packed_rows), 1024, {}
        ).values()
    )


def test_assembled_sequences_contain_assigned_pieces(spark, tokenizer_dir):
    docs = documents(spark, [(n, generate_text(n, n)) for n in range(30)])
    packed_df = pack_pieces(
        with_conflicting_columns(split_into_pieces(docs, 32, 2), "_rank", "_run"), 32
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.tokens[4 * piece.offset :].startswith(piece.tokens)
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id
        assert piece["_rank"] == "_rank"


def test_handles_empty_input_and_rejects_oversized_piece(
    spark, tokenizer_dir, tmp_path
):
    assert packed_pieces(spark, write_documents(tmp_path, [])).collect() == []
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), 8)
