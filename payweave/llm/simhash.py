"""Detect near-duplicate documents with SimHash, pruning candidates by the pigeonring principle.

The 64 bits are split into ``m`` segments arranged in a ring. If two fingerprints differ in at
most ``d`` bits, some segment starts a chain whose first ``l`` segments differ in at most
``l * d / m`` bits, for every ``l`` (Qin and Xiao, "Pigeonring", 2018). With ``m = d + 1`` the first
segment is equal and the second differs in at most one bit. These two conditions define the bucket
key; longer chains prune the candidate pairs in a bucket before the full Hamming distance is
computed. The pruning has no false negatives.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    pmod,
    posexplode,
    struct,
    to_json,
    xxhash64,
)

from payweave.llm.batches import with_row_columns
from payweave.llm.documents import document_key, text_bytes, unique_column_name
from payweave.llm.tiles import compare_in_tiles, reduce_to_star_links
from payweave.operators.graph import connected_components
from payweave.operators.joins import join_lookup
from payweave.storage.scratch import materialize, materialize_with_count

_HASH_SEED = 42
# The second segment is split into this many parts; one differing bit leaves all but one equal.
_SEGMENT_PARTS = 4
_BYTE_TO_BITS = (
    np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], 1, bitorder="little") * 1.0
)


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text shorter than
    ``shingle_words`` forms a single shingle, and a text without words returns zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[n:] for n in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    byte_bins = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 8 * 256, 256)
    bit_counts = (
        np.bincount(byte_bins.ravel(), minlength=8 * 256).reshape(8, 256)
        @ _BYTE_TO_BITS
    )
    return int(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8")[0]
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_rows: int = 4096,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and the group's ``first_key`` per row.

    A group is a connected component of the graph linking fingerprints within ``max_distance`` bits.
    Its ``component_id`` is its minimum id, or null if all of its ids are null. Null texts and texts
    without words have fingerprint zero and are linked like any other. Duplicate rows are preserved,
    and empty input returns an empty result.
    """
    fingerprinted_docs = with_row_columns(
        docs.select("doc_id", "text"),
        text_bytes(),
        lambda text: (fingerprint(text, shingle_words),),
        "fingerprint long",
    )
    fingerprints = materialize(
        fingerprinted_docs.select(document_key().alias("key"), "fingerprint")
    )
    # Deduplicate by fingerprint so that any number of copies becomes a single graph node.
    nodes, node_count = materialize_with_count(
        fingerprints.groupBy(col("fingerprint").alias("node")).agg(
            F.min("key").alias("key")
        )
    )
    links = materialize(find_hamming_links(nodes, node_count, max_distance, block_rows))
    component = coalesce("component", "node")
    members = join_lookup(nodes, connected_components(links), ["node"])
    members = members.withColumn("component", component)
    first_keys = members.groupBy("component").agg(F.min("key").alias("first_key"))
    groups = join_lookup(members, first_keys, ["component"])
    lookup = groups.selectExpr("node AS fingerprint", "first_key")
    return join_lookup(fingerprints, lookup, ["fingerprint"]).selectExpr(
        "key.doc_id", "fingerprint", "first_key.doc_id AS component_id", "first_key"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row with the minimum id from each group, preserving the input columns."""
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "place")
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    first_keys = groups.filter("doc_id <=> component_id").select(
        col("first_key").alias(key_col)
    )
    tiebreaker = to_json(struct("*").withField("text", lit("")))
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
    return (
        docs.select("*", document_key().alias(key_col), tiebreaker.alias(rank_col))
        .withColumn(rank_col, row_number)
        .filter(col(rank_col) == 1)
        # A semi join would be pushed below the window and shuffle the texts a second time.
        .join(first_keys.distinct(), key_col)
        .drop(key_col, rank_col)
    )


def find_hamming_links(
    nodes: DataFrame, node_count: int, max_distance: int, block_rows: int
) -> DataFrame:
    """Return links (``src``, ``dst``) connecting all distinct ``node`` values that lie within
    Hamming distance ``max_distance``, directly or transitively.
    """
    if not 0 <= max_distance < 64 // _SEGMENT_PARTS:
        raise ValueError(
            f"the distance must lie between 0 and {64 // _SEGMENT_PARTS - 1}"
        )
    segments = np.array_split(np.arange(64), max_distance + 1)
    probes = [
        (start, _build_bitmask(first) | _build_bitmask(np.setdiff1d(second, part)))
        for start, (first, second) in enumerate(
            zip(segments, segments[1:] + segments[:1])
        )
        for part in np.array_split(second, _SEGMENT_PARTS)
    ]
    starts, key_masks = np.array(probes).T
    segment_masks = np.array([_build_bitmask(segment) for segment in segments]).view(
        np.uint64
    )

    def compare_blocks(block: pa.Table, other_block: pa.Table | None) -> pa.Table:
        tile = block if other_block is None else pa.concat_tables([block, other_block])
        fingerprints = tile["node"].to_numpy()
        probe_ids = tile["probe"].to_numpy()
        links = [np.empty((2, 0), np.int64)]
        for pairs in _pairs_with_equal_keys(
            probe_ids, fingerprints & key_masks[probe_ids]
        ):
            if other_block is not None:
                pairs = pairs[:, (pairs[0] < len(block)) != (pairs[1] < len(block))]
            diff_bits = (fingerprints[pairs[0]] ^ fingerprints[pairs[1]]).view(
                np.uint64
            )
            candidates = filter_viable_chains(
                diff_bits, starts[probe_ids[pairs[0]]], segment_masks, max_distance
            )
            matches = candidates[
                np.bitwise_count(diff_bits[candidates]) <= max_distance
            ]
            links.append(fingerprints[pairs[:, matches]])
        return pa.table(list(reduce_to_star_links(*np.hstack(links))), ["src", "dst"])

    # Most keys are rare, so hash many into each bucket to amortize the per-call overhead.
    bucket_count = 2 * node_count * len(probes) // block_rows + 1
    probes_df = nodes.select(
        "node", posexplode(lit(key_masks.tolist())).alias("probe", "mask")
    )
    bucket = pmod(xxhash64("probe", expr("node & mask")), lit(bucket_count))
    bucketed_df = probes_df.select(bucket.alias("bucket"), "node", "probe")
    return compare_in_tiles(
        bucketed_df, compare_blocks, "src long, dst long", block_rows
    )


def filter_viable_chains(
    diff_bits: np.ndarray,
    starts: np.ndarray,
    segment_masks: np.ndarray,
    max_distance: int,
) -> np.ndarray:
    """Return indices of pairs meeting the pigeonring bound at each length below the full ring."""
    num_segments = len(segment_masks)
    candidates = np.arange(len(diff_bits))
    distances = np.zeros(len(diff_bits), np.int64)
    for length in range(1, num_segments):
        segment_mask = segment_masks[(starts[candidates] + length - 1) % num_segments]
        distances += np.bitwise_count(diff_bits[candidates] & segment_mask)
        within_bound = distances * num_segments <= length * max_distance
        candidates = candidates[within_bound]
        distances = distances[within_bound]
    return candidates


def _pairs_with_equal_keys(
    probes: np.ndarray, keys: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield index pairs of rows with equal probe and key, in batches no larger than the input."""
    order = np.lexsort((keys, probes))
    probes, keys = probes[order], keys[order]
    idx = np.arange(len(order))
    for offset in range(1, len(order)):
        idx = idx[idx + offset < len(order)]
        idx = idx[
            (keys[idx] == keys[idx + offset]) & (probes[idx] == probes[idx + offset])
        ]
        if not len(idx):
            return
        yield order[np.stack([idx, idx + offset])]


def _build_bitmask(bit_positions: np.ndarray) -> np.int64:
    return np.bitwise_or.reduce(np.int64(1) << bit_positions)
