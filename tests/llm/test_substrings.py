"""Tests for substring deduplication by collinear chaining."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from payweave.llm import chaining, substrings
from payweave.llm.chaining import (
    GAP_COST,
    Anchor,
    align_chain,
    chain_scores,
    build_collinear_chains,
    find_anchors,
)
from payweave.llm.queries import repeated_passages
from payweave.llm.substrings import find_repeated_passages, remove_repeated_passages
from payweave.storage.scratch import materialize_with_count
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    words,
    write_documents,
)
from tests.support import assert_rows

ANCHORS = st.lists(
    st.builds(Anchor, *[st.integers(0, 60)] * 2, st.integers(1, 9)), max_size=14
)
PASSAGE, MOSAIC = words(150, 100), words(60, 101)
EDITED_PASSAGE = [
    *PASSAGE[:30],
    "other",
    *PASSAGE[31:70],
    "two",
    "more",
    *PASSAGE[70:110],
    *PASSAGE[111:],
]
PASSAGE_VARIANTS = {
    1: PASSAGE,
    2: [word.upper() for word in PASSAGE],
    3: EDITED_PASSAGE,
    4: PASSAGE[20:69],
    5: PASSAGE[20:70],
    6: PASSAGE[90:] + words(40, 102) + PASSAGE[:60],
    7: PASSAGE[:60] + words(30, 103) + PASSAGE[90:],
    8: words(70, 104) * 2,
    9: PASSAGE[50:99] + ["then"] + PASSAGE[50:100] + ["again"] + PASSAGE[50:100],
    # Every seed in MOSAIC first occurs in a fragment one word below the minimum passage length.
    **{10 + start: MOSAIC[start : start + 49] for start in range(12)},
    30: MOSAIC,
    31: MOSAIC,
}


def pad_passage(doc_id: int, body: list[str]) -> str:
    delimited = [f"<{doc_id}", *body, f"{doc_id}>"]
    return " ".join([*words(20, doc_id), *delimited, *words(20, 50 + doc_id)])


def changed(passage: list[str], positions) -> list[str]:
    return [f"changed{n}" if n in positions else word for n, word in enumerate(passage)]


def find_passages_by_doc(spark, bodies: dict[int, list[str]]) -> dict[int, list[tuple]]:
    docs_df = documents(
        spark, [(n, pad_passage(n, body)) for n, body in bodies.items()]
    )
    return {
        row.doc_id: row.passages for row in find_repeated_passages(docs_df).collect()
    }


@pytest.fixture(scope="module")
def planted(spark):
    docs_df = documents(
        spark, [(n, pad_passage(n, body)) for n, body in PASSAGE_VARIANTS.items()]
    )
    return {row.doc_id: row for row in find_repeated_passages(docs_df).collect()}


@pytest.mark.parametrize(
    ("doc_id", "passages"),
    [
        pytest.param(1, [], id="the first occurrence stays"),
        pytest.param(2, [(21, 150, 1, 0)], id="case does not matter"),
        pytest.param(3, [(21, 151, 1, 4)], id="edits are bridged"),
        pytest.param(4, [], id="49 words are too few"),
        pytest.param(5, [(21, 50, 1, 0)], id="50 words are enough"),
        pytest.param(6, [(21, 60, 1, 0), (121, 60, 1, 0)], id="swapped parts"),
        pytest.param(
            7, [(21, 60, 1, 0), (111, 60, 1, 0)], id="own words between parts stay"
        ),
        pytest.param(8, [], id="a repeat within one document stays"),
        pytest.param(9, [(71, 50, 1, 0), (122, 50, 1, 0)], id="echoes of a fragment"),
        pytest.param(31, [(21, 60, 30, 0)], id="earlier fragments hide nothing"),
    ],
)
def test_detects_injected_passages(planted, doc_id, passages):
    assert planted[doc_id].passages == passages
    assert planted[doc_id].removed_words == sum(passage[1] for passage in passages)


def test_removes_only_the_repeated_passage(planted):
    assert planted[3].deduped_text == pad_passage(3, [])
    assert planted[7].deduped_text == pad_passage(7, words(30, 103))
    assert planted[30].deduped_text == pad_passage(30, MOSAIC)


def test_removes_all_exact_repeats_and_preserves_unrelated_text(
    spark, sample_dir, tmp_path
):
    rng = random.Random(0)
    lines = [generate_text(length, 300 + length) for length in (1, 7, 16, 24, 33)]
    synthetic_rows = [
        (5000 + n, "\n".join(rng.choices(lines, k=n % 12))) for n in range(150)
    ]
    rows = read_sample_rows(sample_dir) + synthetic_rows
    result_df = repeated_passages(spark, write_documents(tmp_path, rows))
    results_by_doc = {row.doc_id: row for row in result_df.collect()}
    long_windows = {}
    short_windows = {}
    num_docs_with_repeats = 0
    for doc_id, text in sorted(rows):
        tokens, row = text.encode().lower().split(), results_by_doc[doc_id]

        def find_repeated_positions(windows: dict, width: int) -> set[int]:
            starts = range(len(tokens) - width + 1)
            first_doc_ids = (
                windows.setdefault(hash(tuple(tokens[n : n + width])), doc_id)
                for n in starts
            )
            return {
                n + k
                for n, first_id in enumerate(first_doc_ids)
                if first_id < doc_id
                for k in range(width)
            }

        removed = {
            start + n for start, length, _, _ in row.passages for n in range(length)
        }
        long_matches = find_repeated_positions(long_windows, 50)
        short_matches = find_repeated_positions(short_windows, 4)
        assert long_matches <= removed and len(removed & short_matches) >= 0.7 * len(
            removed
        )
        assert (
            len(row.text.encode().split())
            == len(tokens) - len(removed)
            == len(tokens) - row.removed_words
        )
        assert removed or row.text == text
        num_docs_with_repeats += bool(long_matches)
    assert num_docs_with_repeats > 50


def test_handles_edge_case_rows_and_high_frequency_passage(spark):
    shared_rows = [(100 + n, f"own{n} {generate_text(55, 200)}") for n in range(300)]
    duplicate_rows = [
        (20, "la " * 3000),
        (21, generate_text(80, 5)),
        (None, generate_text(60_000, 9)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS + shared_rows + duplicate_rows),
        "passages",
        "row",
        "_key",
    )
    deduped_df = remove_repeated_passages(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [
        *EDGE_CASE_ROWS,
        shared_rows[0],
        *((100 + n, f"own{n} ") for n in range(1, 300)),
    ]
    assert_rows(
        deduped_df.select("doc_id", "text", "row"), [(*row, "row") for row in expected]
    )


def test_detects_near_duplicate_whose_seeds_occur_earlier_in_document(spark):
    actual = find_passages_by_doc(
        spark, {1: PASSAGE, 2: [*PASSAGE, "then", *EDITED_PASSAGE]}
    )
    assert actual == {1: [], 2: [(21, 150, 1, 0), (172, 151, 1, 4)]}


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 2), max_size=25)] * 2, st.integers(1, 4))
def test_find_anchors_returns_all_maximal_exact_matches(target, source, seed_words):
    expected = []
    for i, j in np.ndindex(len(target), len(source)):
        length = [*(a == b for a, b in zip(target[i:], source[j:])), False].index(False)
        if length >= seed_words and not (i and j and target[i - 1] == source[j - 1]):
            expected.append((i, j, length))
    anchors = find_anchors(
        np.array(target, np.uint32), np.array(source, np.uint32), seed_words
    )
    assert sorted(anchors) == expected


def test_detects_passages_with_evenly_spaced_edits_down_to_min_identity(spark):
    bodies, expected = {}, {}
    for n, (length, step) in enumerate(
        [(155, 12), (62, 21), (54, 5), (199, 5), (99, 4)]
    ):
        bodies[n], expected[n] = words(length, 400 + n), []
        bodies[10 + n] = changed(bodies[n], range(step - 1, length, step))
        expected[10 + n] = [(21, length, n, length // step)] if step >= 5 else []
    assert find_passages_by_doc(spark, bodies) == expected


def test_alignment_extends_across_entire_near_duplicate(spark):
    original = words(500, 410)
    near_duplicate = changed(original, [*range(9, 200, 10), *range(300, 500, 10)])
    assert find_passages_by_doc(spark, {1: original, 2: near_duplicate})[2] == [
        (21, 500, 1, 40)
    ]
    assert list(
        align_chain(near_duplicate, original, [Anchor(200, 200, 100)], 0.8)
    ) == [(0, 500, 40)]


def test_earlier_fragments_do_not_mask_near_duplicates(spark):
    bodies = {n: PASSAGE_VARIANTS[n] for n in [*range(10, 22), 30]}
    bodies[31] = changed(MOSAIC, [30])
    bodies[32] = [*MOSAIC[:20], "more", *MOSAIC[20:40], *MOSAIC[42:]]
    actual = find_passages_by_doc(spark, bodies)
    assert (actual[30], actual[31], actual[32]) == (
        [],
        [(21, 60, 30, 1)],
        [(21, 59, 30, 3)],
    )


def test_materialized_rows_for_single_word_runs_are_bounded_by_window_count(
    spark, monkeypatch
):
    row_counts = []

    def materialize_spy(df):
        materialized_df, row_count = materialize_with_count(df)
        row_counts.append(row_count)
        return materialized_df

    monkeypatch.setattr(substrings, "materialize", materialize_spy)
    actual = find_passages_by_doc(spark, {n: ["la"] * 200 for n in range(20)})
    assert actual == {n: [(21, 200, 0, 0)] if n else [] for n in range(20)}
    assert max(row_counts) <= 2 * 20 * 200


def test_duplicates_avoid_per_seed_rows_and_block_size_does_not_affect_results(
    spark, monkeypatch, planted
):
    row_counts = []

    def materialize_spy(df):
        materialized_df, row_count = materialize_with_count(df)
        row_counts.append(row_count)
        return materialized_df

    monkeypatch.setattr(substrings, "materialize", materialize_spy)
    monkeypatch.setattr(substrings, "_BLOCK_BYTES", 20_000, raising=False)
    long_passage = [f"word{n}" for n in range(30_000)]
    expected = {n: row.passages for n, row in planted.items()} | {
        40: [],
        41: [(21, 30_000, 40, 0)],
    }
    assert (
        find_passages_by_doc(
            spark, PASSAGE_VARIANTS | {40: long_passage, 41: long_passage}
        )
        == expected
    )
    assert max(row_counts) < 3000


def test_skips_extension_search_for_runs_flanked_by_unrelated_words(monkeypatch):
    calls = []
    original_search = chaining._furthest_points
    monkeypatch.setattr(
        chaining,
        "_furthest_points",
        lambda *args: calls.append(args) or original_search(*args),
    )
    target, source = (
        [*range(n, n + 30), *[0] * 60, *range(n + 30, n + 60)] for n in (100, 200)
    )
    for shift in range(50):
        anchor = Anchor(30, 30 + shift, 60 - shift)
        assert list(align_chain(target, source, [anchor], 0.8)) == [(30, 90 - shift, 0)]
    assert not calls


def test_skips_chaining_for_runs_flanked_by_unrelated_words(monkeypatch):
    monkeypatch.setattr(
        chaining, "chain_scores", lambda anchors: pytest.fail("chained")
    )
    for length, expected in [(45, []), (60, [(30, 90, 0)])]:
        target = np.array([*range(100, 130), *[0] * 60, *range(130, 160)], np.uint32)
        source = np.array(
            [*range(200, 230), *[0] * length, *range(230, 260)], np.uint32
        )
        assert substrings._align_to_source(target, source, None, 50, 0.8) == expected


def test_spanning_anchor_is_aligned_without_chaining(monkeypatch):
    monkeypatch.setattr(
        chaining, "chain_scores", lambda anchors: pytest.fail("chained")
    )
    passage = [*range(10, 40), *range(10, 20), *range(40, 70)]
    target = np.array([100, 101, *passage, 102, 7, 8, 103], np.uint32)
    source = np.array([200, *passage, 202, 7, 8, 203], np.uint32)
    assert substrings._align_to_source(target, source, None, 50, 0.8) == [(2, 72, 0)]
    assert substrings._align_to_source(target, source, [5, 9], 50, 0.8) == [(2, 72, 0)]


def test_seed_pair_enumeration_and_run_endpoint_pairing_return_same_anchors(
    monkeypatch,
):
    rng = np.random.default_rng(0)
    monkeypatch.setattr(chaining, "_FEW_PAIRS_PER_SEED", 0)
    for _ in range(200):
        target, source = (rng.integers(0, 3, rng.integers(60), np.uint32) for _ in "ab")
        seed_words, results = int(rng.integers(1, 5)), []
        for pair_threshold in (-1, 10**6):
            monkeypatch.setattr(chaining, "_FEW_PAIRS", pair_threshold)
            results.append(find_anchors(target, source, seed_words))
        assert results[0] == results[1]


def test_hash_collisions_do_not_mask_true_matches():
    target = np.arange(100, dtype=np.uint32)
    source = np.arange(20, 120, dtype=np.uint32)
    runs = np.array([Anchor(0, 0, 100), Anchor(20, 0, 80), Anchor(30, 10, 60)]).T
    assert chaining._drop_contained_runs(target, source, runs) == [(20, 100, 0)]
    assert chaining._find_spanning_anchor(target, source, runs, 50) == []


@pytest.mark.parametrize("width", [23, 50, 200, 300])
def test_word_bitsets_set_a_new_bit_per_occurrence(width):
    rng = np.random.default_rng(0)
    vocabulary = rng.integers(0, 2**32, 500, np.uint32)
    windows = np.array(
        [rng.choice(vocabulary[:size], width) for size in (1, 1, 2, 9, 500)]
    )
    for window, bits in zip(windows.tolist(), substrings._build_word_bitsets(windows)):
        positions = (
            word + window[:n].count(word) * (word >> 16 | 1)
            for n, word in enumerate(window)
        )
        assert set(np.flatnonzero(np.unpackbits(bits.view(np.uint8)))) == {
            n % 256 for n in positions
        }


@pytest.mark.parametrize("min_identity", [0.5, 0.75, 0.8, 0.9])
def test_long_alignments_match_exhaustive_chain_alignment(min_identity):
    rng = random.Random(0)
    seed_words = substrings._compute_seed_length(23, min_identity)

    def generate_tokens(filler: int) -> np.ndarray:
        patterns = [[0] * 40, [1] * 40, [2, 3] * 20, [*range(10, 50)]]
        parts = [
            rng.choice(patterns)[: rng.randrange(40)] + [filler] * rng.randrange(12)
            for _ in "abc"
        ]
        return np.array(sum(parts, []), np.uint32)

    def drop_contained(alignments) -> list:
        return substrings._drop_contained_passages(
            substrings._Passage(a, b - a, 0, n) for a, b, n in alignments
        )

    for _ in range(150):
        target, source, expected = generate_tokens(98), generate_tokens(99), []
        source = rng.choice([target, *[source] * 9])
        low, high = rng.choice([(0, len(target)), sorted(rng.sample(range(120), 2))])
        anchors = find_anchors(target[low:high], source, seed_words)
        for chain in build_collinear_chains(
            [a._replace(target=a.target + low) for a in anchors], 46
        ):
            if not any(
                a <= chain[0].target and chain[-1].target_end <= b
                for a, b, _ in expected
            ):
                spans = align_chain(target.data, source.data, chain, min_identity)
                expected += [span for span in spans if span.end - span.start >= 23]
        actual = chaining.find_long_alignments(
            target, source, (low, high), seed_words, 23, min_identity
        )
        assert drop_contained(actual) == drop_contained(expected)


@pytest.mark.parametrize("min_identity", [0.3, 0.5, 0.75, 0.8, 0.9])
def test_alignment_extension_matches_exhaustive_search(min_identity):
    rng = random.Random(0)
    edit_cost = 1 / (1 - min_identity) - 1e-9
    for _ in range(1500):
        vocab_size = rng.choice([3, 10, 200])
        suffix = rng.choices(range(vocab_size), k=rng.randrange(50))
        target, source = (
            rng.choices(range(vocab_size), k=rng.randrange(14)) + suffix for _ in "ab"
        )
        points = chaining._furthest_points(target, source, edit_cost)
        edits, length, _ = max(
            points, key=lambda point: point[1] - edit_cost * point[0]
        )
        assert chaining._extend_alignment(target, source, edit_cost) == (length, edits)


def test_hot_seed_does_not_cause_quadratic_window_join(spark, monkeypatch):
    row_counts = []
    dataframe_cls = type(spark.range(0))
    original_join = dataframe_cls.join

    def join_spy(*args):
        joined_df = original_join(*args)
        if {"bits0", "source_bits0"} <= set(joined_df.columns):
            row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(dataframe_cls, "join", join_spy)
    bodies = {n: ["la"] * 45 + words(30, 500 + n) + ["la"] * 45 for n in range(40)}
    assert find_passages_by_doc(spark, bodies) == {n: [] for n in range(40)}
    assert row_counts and max(row_counts) <= 2 * 40 * 90


def test_contexts_are_materialized_per_pass_without_changing_results(
    spark, monkeypatch
):
    row_counts = []

    def materialize_spy(df):
        materialized_df, row_count = materialize_with_count(df)
        if "source_bits0" in df.columns:
            row_counts.append(row_count)
        return materialized_df

    monkeypatch.setattr(substrings, "materialize", materialize_spy)
    monkeypatch.setattr(substrings, "_BLOCK_BYTES", 20_000)
    monkeypatch.setattr(substrings, "_LEAST_PASS_ROWS", 8000, raising=False)
    # Every seed in these lines repeats, but unique words between the lines keep each match short.
    lines = [[f"line{line}word{n}" for n in range(30)] for line in range(100)]
    bodies = {n: PASSAGE_VARIANTS[n] for n in [*range(10, 22), 30, 31]}
    for n in (40, 41):
        parts = ([*line, *(f"own{n}{line[0]}{k}" for k in range(20))] for line in lines)
        bodies[n] = [word for part in parts for word in part]
    assert find_passages_by_doc(spark, bodies) == {n: [] for n in bodies} | {
        31: [(21, 60, 30, 0)]
    }
    assert 0 < max(row_counts) <= 8000


def test_detects_every_occurrence_of_identical_windows_in_document(spark):
    bodies = {n: PASSAGE_VARIANTS[n] for n in [*range(10, 22), 30]}
    bodies[31] = [*MOSAIC, *words(120, 420), *MOSAIC]
    assert find_passages_by_doc(spark, bodies)[31] == [
        (21, 60, 30, 0),
        (201, 60, 30, 0),
    ]


def test_preserves_texts_shorter_than_seed_length(spark):
    rows = [(1, "two words"), (2, "two words"), (3, ""), (4, None)]
    assert_rows(
        remove_repeated_passages(documents(spark, rows)).select("doc_id", "text"), rows
    )


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert (
        repeated_passages(spark, write_documents(tmp_path, [], "passages")).collect()
        == []
    )


@settings(deadline=None)
@given(ANCHORS)
def test_chain_scores_match_exhaustive_predecessor_search(anchors):
    anchors, best_scores = sorted(anchors), []
    for anchor in anchors:
        predecessor_scores = [
            score
            - GAP_COST * (anchor.target - a.target_end + anchor.source - a.source_end)
            for a, score in zip(anchors, best_scores)
            if a.target_end <= anchor.target and a.source_end <= anchor.source
        ]
        best_scores.append(anchor.length + max([0, *predecessor_scores]))
    assert [score for score, _ in chain_scores(anchors)] == pytest.approx(best_scores)


@settings(deadline=None)
@given(ANCHORS)
def test_chains_are_ordered_and_use_every_anchor_once(anchors):
    chains = list(build_collinear_chains(anchors, max_gap=10))
    assert sorted(anchor for chain in chains for anchor in chain) == sorted(anchors)
    for chain in chains:
        for a, b in zip(chain, chain[1:]):
            assert (
                0 <= b.target - a.target_end <= 10
                and 0 <= b.source - a.source_end <= 10
            )


@pytest.mark.parametrize("seed", range(20))
def test_alignments_meet_min_identity_and_report_exact_edit_count(seed):
    rng = random.Random(seed)
    source = list(range(300))
    target = [
        word if word in range(100, 112) or rng.random() > 0.12 else -1
        for word in source
    ]
    (alignment,) = align_chain(target, source, [Anchor(100, 100, 12)], 0.8, reach=100)
    assert alignment.edits == target[alignment.start : alignment.end].count(-1)
    assert (
        0.2 * (alignment.end - alignment.start) >= alignment.edits
        and alignment.end - alignment.start > 50
    )
