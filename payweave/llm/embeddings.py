"""Near-duplicate detection for embeddings, using 1-bit quantization to filter candidate pairs.

Each unit vector is randomly rotated and quantized to the signs of its components, with the cosine
between the vector and its code stored as a correction factor. The dot product of a code with
another vector, divided by that factor, is an unbiased cosine estimate with a known error bound (Gao
and Long, "RaBitQ", 2024). Only pairs whose upper bound reaches the threshold are verified exactly.

To avoid quadratic work per label, random-hyperplane locality-sensitive hashing (LSH) restricts
comparisons to vectors that share a bucket in at least one hash table. The numbers of bits and
tables are derived from the label's size, so the bound on the miss probability is size-independent.

The hash tables hold no full-precision vectors: the other operand of each dot product uses unbiased,
dithered 4-bit quantization. A full vector is sent only to the buckets where it is part of a
candidate pair.
"""

import math
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    expr,
    first,
    posexplode,
    sha2,
    size,
    struct,
    substring,
    to_json,
    unhex,
    when,
)

from payweave.llm.batches import with_row_columns
from payweave.llm.tiles import compare_in_tiles, reduce_to_star_links
from payweave.operators.graph import connected_components
from payweave.operators.joins import join_lookup
from payweave.storage.scratch import materialize, release_materialized

_RANDOM_SEED = 20240521
# Width of the confidence bound, in standard errors of the estimate.
_CONFIDENCE_Z_SCORE = 5.0
_EXACT_PAIR_BATCH_SIZE = 4096
_MAX_QUANTIZATION_LEVEL = 15


def find_near_duplicate_vectors(
    vectors_df: DataFrame,
    min_cosine: float = 0.98,
    miss_probability: float = 1e-5,
    block_rows: int = 1024,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Vectors with the same label and dimension are linked if their double-precision cosine similarity
    is at least ``min_cosine``. A pair exactly at the threshold is missed with ``miss_probability``,
    more similar pairs far less often. Rows are never linked if the label is null or the vector is
    null, empty, zero or has null or non-finite components. Duplicate rows count as separate
    vectors. ``component_id`` is the minimum id in the connected component; a row with a null id is
    never ``kept``. Empty input returns an empty result, and other columns are ignored.
    """
    if not (0 < min_cosine < 1 and 0 < miss_probability < 1):
        raise ValueError(
            "the cosine and the miss chance must lie strictly between 0 and 1"
        )
    typed_df = vectors_df.select("vec_id", "label", "embedding")
    if dict(typed_df.dtypes)["embedding"] != "array<float>":
        typed_df = typed_df.withColumn(
            "embedding", col("embedding").cast("array<double>")
        )
    content_hash = unhex(sha2(to_json(struct("label", "embedding")), 256))
    keyed_df = typed_df.withColumn(
        "node", when(_is_valid_vector(), substring(content_hash, 1, 16))
    )
    # Collapse exact duplicates into a single node.
    nodes_df = materialize(
        keyed_df.filter("node IS NOT NULL")
        .groupBy("node")
        .agg(
            count("*").alias("copies"),
            F.min("vec_id").alias("least_id"),
            first(struct("label", size("embedding").alias("length"))).alias("space"),
            first("embedding").alias("embedding"),
        )
    )
    quantized_df = materialize(
        _with_quantized_codes(nodes_df, min_cosine, miss_probability, block_rows)
    )
    release_materialized(nodes_df)
    edges_df = _find_similarity_links(quantized_df, min_cosine, block_rows)

    link_counts_df = edges_df.groupBy(col("src").alias("node")).agg(
        F.sum("links").alias("links")
    )
    linked_df = link_counts_df.join(
        connected_components(edges_df.select("src", "dst")), "node"
    )
    members_df = join_lookup(quantized_df, linked_df, ["node"]).selectExpr(
        "node",
        "least_id",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(component, node) AS component",
    )
    component_ids_df = members_df.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    return (
        join_lookup(
            keyed_df, join_lookup(members_df, component_ids_df, ["component"]), ["node"]
        )
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "bigint(coalesce(component_id, vec_id)) AS component_id",
        )
        .withColumn("kept", expr("(vec_id = component_id) IS TRUE"))
    )


def rotate(unit_vectors: np.ndarray) -> np.ndarray:
    """Rotate one or more vectors with the random matrix shared by all codes of their dimension."""
    return unit_vectors @ _random_rotation_matrix(unit_vectors.shape[-1])


def binary_code(rotated: np.ndarray) -> tuple[bytes, float]:
    """Return a rotated unit vector's packed sign bits and its cosine similarity to that code."""
    return np.packbits(rotated > 0).tobytes(), np.abs(rotated).sum() / math.sqrt(
        len(rotated)
    )


def rounded_levels(rotated: np.ndarray) -> tuple[bytes, float]:
    """Quantize a vector to 4 bits per component and return the packed levels and step size."""
    step = 2 * np.abs(rotated).max() / _MAX_QUANTIZATION_LEVEL
    levels = (
        rotated / step + _MAX_QUANTIZATION_LEVEL / 2 + _random_dither(len(rotated))
    ).astype(np.uint8)
    packed = levels[::2] << 4
    packed[: len(levels) // 2] |= levels[1::2]
    return packed.tobytes(), step


def dequantize(packed: np.ndarray, steps: np.ndarray, length: int) -> np.ndarray:
    """Decode 4-bit vectors. Subtracting the dither leaves errors uniform within half a step."""
    levels = np.stack([packed >> 4, packed & _MAX_QUANTIZATION_LEVEL], axis=2).reshape(
        len(packed), -1
    )
    return (
        levels[:, :length] - _MAX_QUANTIZATION_LEVEL / 2 - _random_dither(length) + 0.5
    ) * steps[:, None]


def estimate_cosines(
    codes: np.ndarray, factors: np.ndarray, rotated: np.ndarray
) -> np.ndarray:
    """Return unbiased cosine estimates between codes (rows) and rotated vectors (columns)."""
    length = rotated.shape[1]
    signs = np.unpackbits(codes, axis=1, count=length) * 2.0 - 1
    scaled = signs / (factors[:, None] * math.sqrt(length))
    return scaled.astype(np.float32) @ rotated.astype(np.float32).T


def error_bounds(
    factors: np.ndarray, length: int, min_cosine: float, step: float = 0.0
) -> np.ndarray:
    """Bound the underestimation error for pairs whose true cosine is at least ``min_cosine``.

    Only the component of the other vector that is orthogonal to the encoded one contributes error,
    and it is small for such pairs. Quantizing the other vector with ``step`` adds independent
    error, and a small margin accounts for the estimates being single precision.
    """
    code_variance = (
        np.maximum(1 - factors**2, 0) * (1 - min_cosine**2) / max(length - 1, 1)
    )
    return np.sqrt(code_variance + step**2 / 12) / factors * _CONFIDENCE_Z_SCORE + 1e-4


def _is_valid_vector() -> Column:
    all_finite = "forall(embedding, x -> (abs(x) < double('inf')) IS TRUE)"
    return expr(
        f"label IS NOT NULL AND {all_finite} AND exists(embedding, x -> x <> 0)"
    )


def _with_quantized_codes(
    nodes_df: DataFrame, min_cosine: float, miss_probability: float, block_rows: int
) -> DataFrame:
    """Add each node's binary code, 4-bit levels, and LSH hash per table (``cells``)."""
    bit_collision_prob = 1 - math.acos(min_cosine) / math.pi

    def encode_node(node: dict) -> tuple[bytes, float, bytes, float, list[int]]:
        unit_vector = _l2_normalize(np.array([node["embedding"]]))[0]
        bits = max(1, math.ceil(math.log2(2 * node["count"] / block_rows)))
        tables = math.ceil(
            math.log(miss_probability) / math.log1p(-(bit_collision_prob**bits))
        )
        hash_bits = (
            _random_hyperplanes(len(unit_vector), tables, bits) @ unit_vector > 0
        )
        rotated = rotate(unit_vector)
        hashes = hash_bits @ (1 << np.arange(bits))
        return *binary_code(rotated), *rounded_levels(rotated), hashes.tolist()

    with_counts_df = join_lookup(
        nodes_df, materialize(nodes_df.groupBy("space").count()), ["space"]
    )
    schema = "code binary, factor float, levels binary, step float, cells array<long>"
    return with_row_columns(
        with_counts_df, struct("embedding", "count"), encode_node, schema
    )


def _find_similarity_links(
    quantized_df: DataFrame, min_cosine: float, block_rows: int
) -> DataFrame:
    """Find candidates in each bucket using quantized codes, then verify them with full vectors."""
    screen, verify = (
        partial(tile_fn, min_cosine=min_cosine)
        for tile_fn in (_screen_tile, _verify_tile)
    )
    screened_df = compare_in_tiles(
        _explode_hash_tables(quantized_df), screen, "node binary, table int", block_rows
    )
    candidate_tables_df = materialize(
        screened_df.groupBy("node").agg(collect_set("table").alias("tables"))
    )
    candidates_df = materialize(quantized_df.join(candidate_tables_df, "node"))
    candidate_buckets_df = (
        _explode_hash_tables(candidates_df, "tables", "copies", "embedding")
        .filter(array_contains("tables", col("table")))
        .drop("tables")
    )
    schema = "src binary, dst binary, links long"
    edges_df = materialize(
        compare_in_tiles(candidate_buckets_df, verify, schema, block_rows)
    )
    release_materialized(candidates_df)
    return edges_df


def _explode_hash_tables(quantized_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per node and hash table, with its codes and earlier tables' ``cells``."""
    return quantized_df.select("*", posexplode("cells").alias("table", "cell")).select(
        to_json(struct("space", "table", "cell")).alias("bucket"),
        F.slice("cells", 1, col("table")).alias("cells"),
        *(
            "table",
            "space.length",
            "node",
            "code",
            "factor",
            "levels",
            "step",
            *extra_cols,
        ),
    )


def _find_candidate_pairs(
    block: pa.Table, other: pa.Table | None, min_cosine: float
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return a tile's rows and the row indices of pairs whose upper bound reaches the threshold."""
    tile = block if other is None else pa.concat_tables([block, other])
    probes = block if other is None else other
    length = tile["length"][0].as_py()
    factors = block["factor"].to_numpy()
    steps = probes["step"].to_numpy()
    rotated = dequantize(_binary_to_matrix(probes["levels"]), steps, length)

    estimates = estimate_cosines(_binary_to_matrix(block["code"]), factors, rotated)
    thresholds = min_cosine - error_bounds(factors, length, min_cosine, steps.max())
    left, right = np.nonzero(estimates >= thresholds[:, None])
    right += len(tile) - len(probes)
    left, right = left[left < right], right[left < right]
    # Deduplicate across hash tables: count a pair only in the first table where it collides.
    for table_hashes in _lists_to_matrix(tile["cells"]).T:
        no_collision = table_hashes[left] != table_hashes[right]
        left = left[no_collision]
        right = right[no_collision]
    return tile, left, right


def _screen_tile(
    block: pa.Table, other: pa.Table | None, min_cosine: float
) -> pa.Table:
    """Return the nodes in a tile that belong to a candidate pair and need exact verification."""
    tile, left, right = _find_candidate_pairs(block, other, min_cosine)
    is_candidate = np.bincount(np.append(left, right), minlength=len(tile)) > 0
    return tile.select(["node", "table"]).filter(is_candidate)


def _verify_tile(
    block: pa.Table, other: pa.Table | None, min_cosine: float
) -> pa.Table:
    """Verify a tile's candidates and return each linked node with its local root and link count."""
    tile, left, right = _find_candidate_pairs(block, other, min_cosine)
    unit_vectors = _l2_normalize(_lists_to_matrix(tile["embedding"]).astype(float))
    is_match = np.zeros(len(left), bool)
    for start in range(0, len(left), _EXACT_PAIR_BATCH_SIZE):
        batch = slice(start, start + _EXACT_PAIR_BATCH_SIZE)
        is_match[batch] = (
            np.einsum("ij,ij->i", unit_vectors[left[batch]], unit_vectors[right[batch]])
            >= min_cosine
        )
    left, right = left[is_match], right[is_match]

    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(
        np.append(left, right), copies[np.append(right, left)], len(tile)
    )
    root_indices = np.arange(len(tile))
    leaves, roots = reduce_to_star_links(left, right)
    root_indices[leaves] = roots
    columns = [
        tile["node"],
        tile["node"].take(root_indices),
        link_counts.astype(np.int64),
    ]
    return pa.table(columns, ["src", "dst", "links"]).filter(link_counts > 0)


def _lists_to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _binary_to_matrix(values: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_pylist()), np.uint8).reshape(
        len(values), -1
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize rows to unit length, rescaling first to avoid overflow or underflow in the norm."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@lru_cache(maxsize=4)
def _random_rotation_matrix(length: int) -> np.ndarray:
    q, r = np.linalg.qr(
        np.random.default_rng(_RANDOM_SEED).normal(size=(length, length))
    )
    return q * np.sign(np.diag(r))


@lru_cache(maxsize=32)
def _random_hyperplanes(length: int, tables: int, bits: int) -> np.ndarray:
    return np.random.default_rng(_RANDOM_SEED + 1).normal(size=(tables, bits, length))


@lru_cache(maxsize=4)
def _random_dither(length: int) -> np.ndarray:
    return np.random.default_rng(_RANDOM_SEED + 2).random(length)
