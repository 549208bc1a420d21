"""Assign rows to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child is scored as ``ln(u) / weight``, where ``u`` is a hash of the row's key
and the child's path, and the highest score is selected (the straw buckets of Weil et al., "CRUSH",
2006). A child is selected with probability proportional to its weight, and its score is independent
of its siblings. When weights change, rows therefore move only into or out of the changed subtrees.
"""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    expr,
    lit,
    log,
    shiftrightunsigned,
    struct,
    substring_index,
    transform,
    xxhash64,
)

from payweave.llm.documents import unique_column_name
from payweave.llm.numbering import with_group_row_number

_FRACTION_BITS = 52


class Shard(NamedTuple):
    """A leaf of the tree. The weight of a rack or region is the sum of its shards' weights."""

    region: int
    rack: int
    number: int
    weight: float = 1.0


def build_uniform_tree(
    num_shards: int, racks_per_region: int = 2, shards_per_rack: int = 2
) -> list[Shard]:
    """Build equally weighted shards 0 to ``num_shards - 1``, filling racks and regions in order.

    Adding a shard moves rows only into that shard's region. If it starts a new region, as the 17th
    does by default, rows move only to the new shard.
    """
    racks = (number // shards_per_rack for number in range(num_shards))
    return [
        Shard(rack // racks_per_region, rack, number)
        for number, rack in enumerate(racks)
    ]


def with_shard(
    df: DataFrame, tree: Sequence[Shard], key_col: str = "doc_id", name: str = "shard"
) -> DataFrame:
    """Add each row's shard number, which depends only on its key and the tree. Needs no shuffle.

    Rows with equal keys share a shard, as do all rows with a null key. A shard with zero weight
    receives no rows.
    """
    active_shards = [shard for shard in tree if shard.weight > 0]
    if not active_shards or len({shard.number for shard in tree}) < len(tree):
        raise ValueError(
            "the tree needs distinct shard numbers and some positive weight"
        )
    node_col = unique_column_name(df, "node")
    df = df.withColumn(node_col, lit(""))
    for depth in (1, 2, 3):
        df = df.withColumn(
            node_col,
            _select_rendezvous_child(
                _build_children_map(active_shards, depth)[col(node_col)], col(key_col)
            ),
        )
    return df.withColumn(name, substring_index(node_col, "/", -1).cast("int")).drop(
        node_col
    )


def assign_shards(
    df: DataFrame, tree: Sequence[Shard], key_col: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based row number within the shard.

    Slots are ordered by key hash, giving each shard a reproducible pseudorandom order. Rows with
    equal or null keys get adjacent slots in unspecified order. Empty input returns an empty result.
    """
    order_by = [xxhash64(key_col), col(key_col)]
    return with_group_row_number(
        with_shard(df, tree, key_col), "shard", order_by, "slot"
    )


def write_shards(
    df: DataFrame, tree: Sequence[Shard], path: str, key_col: str = "doc_id"
) -> None:
    """Write the rows and their slots to a new Parquet directory, partitioned by shard."""
    assign_shards(df, tree, key_col).write.partitionBy("shard").parquet(path)


def _build_children_map(tree: Sequence[Shard], depth: int) -> Column:
    """Build a literal map from each node at ``depth - 1`` to its children's paths and weights."""
    weights: dict[str, dict[str, float]] = defaultdict(lambda: defaultdict(float))
    for shard in tree:
        path_parts = [str(part) for part in shard[:depth]]
        weights["/".join(path_parts[:-1])]["/".join(path_parts)] += shard.weight
    entries = []
    for parent, children in weights.items():
        items = (
            f"named_struct('path', '{path}', 'weight', {w}D)"
            for path, w in children.items()
        )
        entries.append(f"'{parent}', array({', '.join(items)})")
    return expr(f"map({', '.join(entries)})")


def _select_rendezvous_child(children: Column, key: Column) -> Column:
    def score_child(child: Column) -> Column:
        hashed = xxhash64(key.cast("string"), child["path"])
        uniform = (
            shiftrightunsigned(hashed, 64 - _FRACTION_BITS) + 0.5
        ) / 2.0**_FRACTION_BITS
        score = log(uniform) / child["weight"]
        return struct(score.alias("straw"), child["path"].alias("path"))

    return array_max(transform(children, score_child))["path"]
