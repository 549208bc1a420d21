"""Tests for table storage and scratch space."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from payweave.concurrency import run_concurrently
from payweave.operators.lookups import highest_risk
from payweave.storage import files, tables
from payweave.storage.scratch import (
    materialize,
    release_materialized,
    scratch_scope,
    get_checkpoint_dir,
)
from payweave.storage.tables import AppendTable, UpsertTable, VersionedTable
from tests.support import assert_rows, make_df, list_data_files

SCHEMA = "key string, value int"


def get_local_path(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path)


def test_append_is_idempotent_per_commit_number(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "odd, [name]"), SCHEMA)
    assert_rows(table.read(), [])
    for commit_number, value in [(0, 1), (1, 2), (1, 3)]:
        table.append(make_df(spark, SCHEMA, [("a", value)]), commit_number)
    assert_rows(table.read(), [("a", 1), ("a", 2)])
    assert_rows(table.read(before=1), [("a", 1)])


def test_write_without_success_marker_is_ignored_and_can_be_retried(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    table.publish(make_df(spark, SCHEMA, [("a", 1)]))
    uncommitted_dir = tmp_path / f"commit={2:019d}-00000000"
    make_df(spark, SCHEMA, [("a", 9)]).write.parquet(str(uncommitted_dir))
    (uncommitted_dir / "_SUCCESS").unlink()
    assert_rows(table.read(), [("a", 1)])

    assert table.publish(make_df(spark, SCHEMA, [("a", 2)])) == 2
    assert_rows(table.read(), [("a", 2)])
    assert_rows(table.read(1), [("a", 1)])


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    table.publish(spark.range(1))
    with pytest.raises(PySparkException, match="broken"):
        table.publish(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('broken')) AS id")
        )
    assert_rows(table.read(), [(0,)])


@pytest.mark.parametrize("compact_every", [2, 100])
def test_upserts_and_deletes(spark, tmp_path, compact_every):
    table = UpsertTable(
        spark, str(tmp_path), SCHEMA, ["key"], compact_every=compact_every
    )

    def to_df(*rows):
        return make_df(spark, SCHEMA, rows)

    table.upsert(to_df(("a", 1), ("b", 1), ("c", 1), (None, 1)))
    initial_files = list_data_files(tmp_path)
    table.upsert(to_df(("a", None), (None, 2)))
    table.upsert(to_df(("a", 9)), number=1)
    table.upsert(to_df(("c", 3), ("d", 3)), remove=to_df(("b", 0), ("c", 0)))
    table.remove(to_df(("d", 0)))
    assert_rows(table.read(), [("a", None), ("c", 3), (None, 2)])
    assert_rows(table.read(1), [("a", None), ("b", 1), ("c", 1), (None, 2)])
    assert initial_files < list_data_files(tmp_path)


def test_custom_merge_function_overrides_last_write_wins(spark, tmp_path):
    schema = "account_id string, risk_flag int"
    table = UpsertTable(
        spark, str(tmp_path), schema, ["account_id"], highest_risk, compact_every=2
    )
    for flag in (1, 2, 0, 1):
        table.upsert(make_df(spark, schema, [("A", flag)]))
    assert_rows(table.read(), [("A", 2)])


def test_failed_check_prevents_commit(spark, tmp_path):
    def reject_write(written_df):
        raise ValueError(f"{written_df.count()} rows")

    table = UpsertTable(spark, str(tmp_path), "id bigint", ["id"])
    with pytest.raises(ValueError, match="2 rows"):
        table.upsert(spark.range(2), check=reject_write)
    assert table.last_number() == -1


def test_compaction_replaces_old_commits_and_recovers_from_crash(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "WRITES_PER_FOLD", 2)
    table = AppendTable(
        spark, str(tmp_path), SCHEMA, ["key"], tables.sorted_by("value")
    )
    failing_table = AppendTable(
        spark,
        str(tmp_path),
        SCHEMA,
        ["key"],
        lambda df: df.filter("raise_error('broken')"),
    )
    commit_numbers = range(253, 260)
    for commit_number in commit_numbers:
        batch_df = make_df(spark, SCHEMA, [("a", commit_number)])
        if commit_number == 255:
            with pytest.raises(PySparkException, match="broken"):
                failing_table.append(batch_df, commit_number)
        table.append(batch_df, commit_number)
    table.append(make_df(spark, SCHEMA, [("again", 0)]), 253)
    assert_rows(
        table.read().select("value"),
        [(commit_number,) for commit_number in commit_numbers],
    )
    assert_rows(table.read(before=256).select("value"), [(253,), (254,), (255,)])
    assert len(table.read().inputFiles()) == 3
    with pytest.raises(ValueError, match="already folded"):
        table.append(batch_df, 7)


def test_table_open_cost_stays_bounded_after_thousands_of_commits(
    spark, tmp_path, monkeypatch
):
    def count_marker_checks(num_commits: int) -> int:
        """Simulate ``num_commits`` empty appends and count the marker checks to open the table."""
        for level, stride in [("", 1), ("_fold1", 16), ("_fold2", 256)]:
            for commit_number in range(stride - 1, num_commits, stride):
                group_start = commit_number - commit_number % (256 * stride)
                group_dir = f"shelf={group_start:019d}" if group_start else ""
                commit_dir = (
                    tmp_path
                    / str(num_commits)
                    / level
                    / group_dir
                    / f"commit={commit_number:019d}-0"
                )
                commit_dir.mkdir(parents=True)
                (commit_dir / "_SUCCESS").touch()
        exists_calls, original_exists = [], files.exists
        with monkeypatch.context() as patch:
            patch.setattr(
                files,
                "exists",
                lambda *args: exists_calls.append(args) or original_exists(*args),
            )
            table = AppendTable(spark, str(tmp_path / str(num_commits)), SCHEMA)
            assert table.read().isEmpty() and table.next_number() == num_commits
        return len(exists_calls)

    assert count_marker_checks(3000) <= 2 * count_marker_checks(30)


def test_release_materialized_deletes_files(spark):
    materialized_df = materialize(spark.range(3))
    data_file = get_local_path(materialized_df)
    release_materialized(materialized_df)
    assert not data_file.exists()


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    assert checkpoint_dir in get_local_path(materialize(spark.range(3))).parents


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_file,) = run_concurrently(
            spark, lambda: get_local_path(materialize(spark.range(3)))
        )
        assert scoped_file.exists()
    assert not scoped_file.exists()
    assert unscoped_df.count() == 3
