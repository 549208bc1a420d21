"""Tests for embedding near-deduplication with rotated binary codes."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from payweave.llm.embeddings import (
    binary_code,
    error_bounds,
    estimate_cosines,
    find_near_duplicate_vectors,
    dequantize,
    rotate,
    rounded_levels,
)
from payweave.llm.queries import embedding_duplicates
from tests.llm.corpus import connected_component_labels, with_conflicting_columns
from tests.support import assert_rows

COLUMN_TYPES = {
    "vec_id": pa.int64(),
    "embedding": pa.list_(pa.float64()),
    "label": pa.int32(),
}


def create_vectors_df(spark, rows):
    records = [dict(zip(COLUMN_TYPES, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(COLUMN_TYPES)))


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_duplicate_groups(
    vectors: np.ndarray, labels: np.ndarray
) -> list[tuple]:
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    groups = connected_component_labels(len(vectors), np.argwhere(adjacency).tolist())
    return [
        (vec_id, int(adjacency[vec_id].sum()) - 1, group, vec_id == group)
        for vec_id, group in enumerate(groups)
    ]


def test_sample_duplicates_match_brute_force(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    expected = brute_force_duplicate_groups(
        np.array(table["embedding"].to_pylist()), table["label"].to_numpy()
    )
    assert_rows(embedding_duplicates(spark, sample_dir), expected)


def test_finds_all_pairs_near_threshold_and_in_cluster_spanning_tiles(spark):
    rng = np.random.default_rng(0)
    centroids = normalize_rows(rng.normal(size=(60, 48)))[
        [0] * 300 + list(range(60)) * 10
    ]
    vectors = centroids + rng.normal(size=centroids.shape) * (0.02 / 48) ** 0.5
    vectors = np.vstack([vectors, vectors[:40], 3 * vectors[-40:]])
    labels = (np.arange(len(vectors)) % 7 == 0).astype(int)
    df = create_vectors_df(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    )
    assert_rows(
        find_near_duplicate_vectors(df, block_rows=100),
        brute_force_duplicate_groups(vectors, labels),
    )


def make_pairs_at_threshold(dim: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(1)
    vectors = normalize_rows(rng.normal(size=(2000, dim)))
    noise = rng.normal(size=(2000, dim))
    orthogonal = normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return rotate(vectors), rotate(0.98 * vectors + (1 - 0.98**2) ** 0.5 * orthogonal)


def encode_rows(encode, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    codes, scales = zip(*map(encode, vectors))
    return np.frombuffer(b"".join(codes), np.uint8).reshape(len(vectors), -1), np.array(
        scales
    )


def test_cosine_estimates_are_unbiased_and_error_bounds_prune_dissimilar_pairs():
    vectors, queries = make_pairs_at_threshold(64)
    codes, factors = encode_rows(binary_code, vectors)
    estimates = estimate_cosines(codes, factors, queries)
    is_candidate = estimates >= 0.98 - error_bounds(factors, 64, 0.98)[:, None]
    assert estimates.diagonal().mean() == pytest.approx(0.98, abs=0.002)
    assert np.array_equal(is_candidate, np.eye(2000, dtype=bool))


@pytest.mark.parametrize("length", [3, 63, 64, 384])
def test_query_quantization_is_unbiased_and_preserves_recall(length):
    vectors, queries = make_pairs_at_threshold(length)
    codes, factors = encode_rows(binary_code, vectors)
    levels, steps = encode_rows(rounded_levels, queries)
    dequantized = dequantize(levels, steps, length)
    assert (abs(dequantized - queries) <= steps[:, None] / 2 + 1e-12).all()

    estimates = estimate_cosines(codes, factors, dequantized)
    is_candidate = (
        estimates >= 0.98 - error_bounds(factors, length, 0.98, steps.max())[:, None]
    )
    assert estimates.diagonal().mean() == pytest.approx(0.98, abs=0.02 / length**0.5)
    assert is_candidate.diagonal().all()
    assert length == 3 or is_candidate.sum() < 2010


def test_single_precision_vectors_are_compared_in_double_precision(spark):
    angles = np.arccos(0.98) + np.linspace(-1e-7, 1e-7, 20)
    vectors = (
        np.stack([np.cos(angles), np.sin(angles)], axis=1)
        .astype(np.float32)
        .astype(float)
    )
    vectors = np.vstack([vectors, [[1.0, 0.0]] * 20])
    labels = np.arange(40) % 20
    df = create_vectors_df(spark, zip(range(40), vectors.tolist(), labels.tolist()))
    float32_df = df.withColumn("embedding", df.embedding.cast("array<float>"))
    expected = brute_force_duplicate_groups(vectors, labels)
    assert {n_links for _, n_links, _, _ in expected} == {0, 1}
    assert_rows(find_near_duplicate_vectors(float32_df), expected)


def test_leaves_invalid_vectors_unmatched_and_handles_null_and_duplicate_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    unmatched_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)
    ]
    unmatched_rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0, 0.0], 1),
    ]
    duplicate_rows = [
        (30, [1e300, 0.0], 1),
        (30, [1e300, 0.0], 1),
        (None, [1e-300, 1e-302], 1),
    ]
    df = create_vectors_df(
        spark, [*unmatched_rows, *duplicate_rows, (40, [2.0], 1), (41, [3.0], 1)]
    )
    assert_rows(
        find_near_duplicate_vectors(with_conflicting_columns(df, "node", "kept")),
        [
            *((vec_id, 0, vec_id, True) for vec_id, _, _ in unmatched_rows),
            *[(30, 2, 30, True), (30, 2, 30, True), (None, 2, 30, False)],
            *[(40, 1, 40, True), (41, 1, 40, False)],
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(create_vectors_df(spark, [])).collect() == []
