"""Build SCD Type 2 account history from daily snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from payweave.feeds import ACCOUNTS
from payweave.functions.times import timestamp_ntz_literal
from payweave.operators.history import (
    merge_adjacent_periods,
    detect_snapshot_changes,
    build_snapshot_periods,
)
from payweave.operators.unseen import find_new_rows
from payweave.sources.tables import TABLE_SCHEMAS, RawTables
from payweave.storage.scratch import materialize, new_scratch_path
from payweave.storage.tables import AppendTable, UpsertTable, sorted_by

_SCHEMA = f"{ACCOUNTS.schema}, valid_from timestamp_ntz, valid_to timestamp_ntz"


class AccountHistory:
    """A persisted SCD Type 2 table of account opening dates and their validity periods."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(
            spark, path, _SCHEMA, keys=["account_id", "valid_from"]
        )
        self._applied = AppendTable(
            spark,
            f"{path}/snapshots",
            TABLE_SCHEMAS["account_snapshots"],
            compact=sorted_by("snapshot_at"),
        )

    def read(self) -> DataFrame:
        """Return all validity periods. Current periods have a null ``valid_to``."""
        return self._table.read()

    def merge(self, snapshots: DataFrame) -> None:
        """Merge new snapshot rows, including those that arrive late or across several batches.

        The history is recomputed from the earliest snapshot with new rows, and only changed
        periods are written.
        """
        if self._applied.last_number() >= 0:
            snapshots = find_new_rows(
                snapshots, self._applied.read(), "snapshot_at", "line_no"
            )
        if not snapshots.isEmpty():
            self._applied.append(snapshots)
        last_merged = self._table.last_number()
        latest_commit = self._applied.last_number()
        if latest_commit == last_merged:
            return

        since = timestamp_ntz_literal(
            self._applied.read_range(last_merged, latest_commit)
            .agg(F.min("snapshot_at"))
            .first()[0]
        )
        existing = self.read().filter(isnull("valid_to") | (col("valid_to") >= since))
        truncated = existing.filter(col("valid_from") < since).withColumn(
            "valid_to", since
        )
        recomputed = build_snapshot_periods(
            self._applied.read().filter(col("snapshot_at") >= since)
        )
        periods = materialize(merge_adjacent_periods(truncated.unionByName(recomputed)))
        self._table.upsert(
            periods.subtract(existing), latest_commit, remove=existing.subtract(periods)
        )


def account_history(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge new snapshots into the account history and return it for point-in-time lookups."""
    history = AccountHistory(
        spark, store_dir or new_scratch_path(spark, "account-history")
    )
    history.merge(RawTables(spark, tables_dir).account_snapshots)
    return history.read()


def account_snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return account additions, removals and opening date changes per snapshot after the first."""
    snapshots = RawTables(spark, tables_dir).account_snapshots
    first_snapshot_at = snapshots.agg(F.min("snapshot_at")).scalar()
    return detect_snapshot_changes(snapshots).filter(
        col("snapshot_at") > first_snapshot_at
    )
