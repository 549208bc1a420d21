"""Tests for sharding with a weighted hash tree."""

import zlib
from collections import Counter, defaultdict

import pytest

from payweave.llm.queries import document_shards
from payweave.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_tree,
    with_shard,
    write_shards,
)
from payweave.session import settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    with_conflicting_columns,
    write_documents,
)
from tests.support import assert_rows, to_sorted_rows

NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def shards(spark, tree, num_rows=40_000) -> list[int]:
    return with_shard(spark.range(num_rows), tree, "id").toArrow()["shard"].to_pylist()


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_row_counts_are_proportional_to_weights(spark):
    tree = [Shard(0, 0, 0, 1), Shard(0, 0, 1, 3), Shard(0, 1, 2, 2), Shard(1, 2, 3, 4)]
    counts = Counter(shards(spark, [*tree, Shard(1, 2, 4, 0)]))
    assert counts == pytest.approx({s.number: 4000 * s.weight for s in tree}, rel=0.05)


def test_adding_shard_moves_rows_only_to_new_shard(spark):
    pairs = zip(
        shards(spark, build_uniform_tree(16)), shards(spark, build_uniform_tree(17))
    )
    moved_to = Counter(after for before, after in pairs if before != after)
    assert moved_to == pytest.approx({16: 40_000 / 17}, rel=0.1)


def test_increasing_shard_weight_moves_rows_only_to_enclosing_subtrees(spark):
    tree = build_uniform_tree(16)
    reweighted_tree = [
        shard._replace(weight=3) if shard.number == 5 else shard for shard in tree
    ]
    pairs = zip(shards(spark, tree), shards(spark, reweighted_tree))
    moves = {(before, after) for before, after in pairs if before != after}
    assert moves
    for before, after in moves:
        level = next(
            depth for depth in range(3) if tree[before][depth] != tree[after][depth]
        )
        assert tree[after][level] == tree[5][level]


def test_slots_do_not_depend_on_partitioning(spark):
    with settings(spark, NO_PARTITION_COALESCING):
        multi_partition_df = assign_shards(
            spark.range(3000, numPartitions=7), build_uniform_tree(3), "id"
        )
    assert_contiguous_slots(multi_partition_df.collect())
    assert_rows(
        multi_partition_df,
        to_sorted_rows(
            assign_shards(spark.range(0, 3000, 1, 1), build_uniform_tree(3), "id")
        ),
    )


def test_slot_assignment_splits_skewed_key_across_tasks(spark):
    skewed_df = spark.range(8000, numPartitions=16).selectExpr(
        "IF(id % 2 = 0, NULL, id) AS doc_id"
    )
    with settings(spark, NO_PARTITION_COALESCING):
        sharded_df = assign_shards(skewed_df, build_uniform_tree(4))
    assert_contiguous_slots(sharded_df.collect())
    assert (
        max(spark.read.parquet(file).count() for file in sharded_df.inputFiles()) < 2000
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    rows = document_shards(
        spark, write_documents(tmp_path, EDGE_CASE_ROWS, "shard", "size")
    ).collect()
    assert_contiguous_slots(rows)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS]
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "key") for doc_id, data in encoded
    ]
    assert Counter(row[:4] for row in rows) == Counter(expected)
    assert len({(row.doc_id, row.shard) for row in rows}) == len(dict(EDGE_CASE_ROWS))
    assert all(row.grown_shard in (row.shard, 16) for row in rows)

    extra_columns = ("_node", "_file", "_metadata", "a.b")
    sharded_df = assign_shards(
        with_conflicting_columns(documents(spark, [(1, "x")]), "slot", *extra_columns),
        build_uniform_tree(2),
    )
    assert [sharded_df.first()[name] for name in ("slot", *extra_columns)] == [
        0,
        *extra_columns,
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert document_shards(spark, write_documents(tmp_path, [])).collect() == []


def test_write_shards_preserves_all_documents(spark, tmp_path):
    write_shards(
        documents(spark, EDGE_CASE_ROWS), build_uniform_tree(2), str(tmp_path / "out")
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "out")).select("doc_id", "text"),
        EDGE_CASE_ROWS,
    )
    assert len(list(tmp_path.glob("out/shard=*"))) == 2


def test_rejects_tree_with_zero_total_weight(spark):
    with pytest.raises(ValueError, match="positive weight"):
        with_shard(spark.range(1), [Shard(0, 0, 0, 0)], "id")
