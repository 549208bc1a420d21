"""Pairwise comparison of the rows in each bucket, split into tasks of bounded size."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from payweave.llm.batches import configure_workers
from payweave.operators.joins import join_lookup
from payweave.storage.scratch import materialize


def compare_in_tiles(
    df: DataFrame,
    compare: Callable[[pa.Table, pa.Table | None], pa.Table],
    schema: str,
    rows_per_block: int,
) -> DataFrame:
    """Return the combined output of ``compare``, covering each row pair in a ``bucket`` once.

    A bucket larger than ``rows_per_block`` is hash-partitioned into blocks of about that size by
    ``node``, which must be unique within the bucket. ``compare(block, None)`` handles pairs within
    a block and ``compare(block, other)`` handles pairs across two blocks. This spreads a skewed
    bucket over many tasks without materializing the pairs as rows.
    """

    def compare_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        _, low_block, high_block = (part.as_py() for part in key)
        if low_block == high_block:
            return compare(tile, None)
        in_low_block = tile["block"].to_numpy() == low_block
        return compare(tile.filter(in_low_block), tile.filter(~in_low_block))

    configure_workers(df.sparkSession)
    block_counts = df.groupBy("bucket").agg(
        ceil(count("*") / rows_per_block).alias("blocks")
    )
    n_blocks = coalesce("blocks", lit(1))
    return (
        join_lookup(df, materialize(block_counts.filter("blocks > 1")), ["bucket"])
        .withColumn("block", pmod(xxhash64("bucket", "node"), n_blocks))
        .withColumn("partner", explode(sequence(lit(0), n_blocks - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .drop("blocks", "partner")
        .groupBy("bucket", "low", "high")
        .applyInArrow(compare_tile, schema)
    )


def reduce_to_star_links(
    src_nodes: np.ndarray, dst_nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Link each non-root node to its component's root, preserving the connected components."""
    nodes, node_indices = np.unique(
        np.stack([src_nodes, dst_nodes]), return_inverse=True
    )
    left, right = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_root := root[root], root):
            root = next_root
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    leaves = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[leaves], nodes[root[leaves]]
