"""Validate each account snapshot before it replaces the account table.

A truncated file would remove the opening dates of all its missing accounts from the unified table.
Such a snapshot is quarantined, and the account table keeps the last valid snapshot.
"""

import logging
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    col,
    collect_set,
    explode,
    flatten,
    inline,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from payweave.concurrency import run_concurrently
from payweave.feeds import ACCOUNTS, TIMESTAMP_TYPE
from payweave.functions.times import timestamp_ntz_literal
from payweave.operators.enrich import attach_parties
from payweave.operators.joins import join_lookup, union_all, filter_not_null
from payweave.operators.lookups import deduplicate_accounts
from payweave.operators.unseen import find_new_rows
from payweave.sources.tables import TABLE_SCHEMAS, RawTables
from payweave.storage.scratch import materialize, new_scratch_path
from payweave.storage.tables import UpsertTable, VersionedTable

logger = logging.getLogger(__name__)

_VALIDATION_RESULTS_TYPE = (
    f"array<struct<snapshot_at: {TIMESTAMP_TYPE}, baseline_at: {TIMESTAMP_TYPE}, account_count: bigint, "
    "added_count: bigint, lost_count: bigint, published: boolean>>"
)


class SnapshotValidationResult(NamedTuple):
    """The result of comparing a snapshot with its baseline, the previous published snapshot."""

    snapshot_at: datetime
    baseline_at: datetime | None
    account_count: int
    added_count: int
    lost_count: int
    published: bool


class SnapshotValidator:
    """Publishes the latest valid snapshot to ``accounts`` and rejected ones to ``quarantine``."""

    def __init__(self, spark: SparkSession, path: str, max_lost_percent: int = 10):
        self.spark = spark
        self.max_lost_percent = max_lost_percent
        self.accounts = VersionedTable(
            spark,
            f"{path}/accounts",
            f"snapshot_at {TIMESTAMP_TYPE}, {ACCOUNTS.schema}",
        )
        self.quarantine = UpsertTable(
            spark,
            f"{path}/quarantine",
            TABLE_SCHEMAS["account_snapshots"],
            ["snapshot_at", "line_no"],
        )

    def check(self, snapshots: DataFrame, payments: DataFrame) -> DataFrame:
        """Validate snapshots in time order, update both tables, and return one row per snapshot.

        All input snapshots are revalidated, so one that has been completed since an earlier run is
        released from quarantine. If they are all newer than the stored accounts, the stored
        accounts are the initial baseline.
        """
        snapshot_times = sorted(
            row[0] for row in snapshots.select("snapshot_at").distinct().collect()
        )
        stored = self.accounts.read()
        stored_at = stored.agg(F.max("snapshot_at")).first()[0]
        baseline_at = (
            stored_at
            if stored_at and snapshot_times and stored_at < snapshot_times[0]
            else None
        )
        memberships = materialize(
            filter_not_null(
                union_all([snapshots, stored]) if baseline_at else snapshots,
                "account_id",
            )
            .groupBy("account_id")
            .agg(sort_array(collect_set("snapshot_at")).alias("listed"))
        )
        results = self._judge(
            materialize(memberships.groupBy("listed").count()),
            snapshot_times,
            baseline_at,
        )
        report = self.spark.range(1).select(inline(_results_to_literal(results)))
        run_concurrently(
            self.spark,
            lambda: self._publish(snapshots, results, stored_at),
            lambda: self._hold_back(snapshots, report),
        )
        affected_counts = _count_affected_payments(payments, memberships, results)
        return join_lookup(report, affected_counts, ["snapshot_at"]).select(
            *SnapshotValidationResult._fields[:-1],
            zeroifnull("count").alias("exposed_payments"),
            "published",
        )

    def _judge(
        self,
        membership_counts: DataFrame,
        snapshot_times: Sequence[datetime],
        baseline_at: datetime | None,
    ) -> list[SnapshotValidationResult]:
        """Validate snapshots sequentially, since each baseline depends on the previous result.

        Each iteration reads only the pre-aggregated account counts per set of snapshots.
        """
        results = []
        for snapshot_at in snapshot_times:
            in_snapshot, in_baseline = (
                array_contains("listed", _time(ts)) for ts in (snapshot_at, baseline_at)
            )
            account_count, baseline_count, shared_count = membership_counts.agg(
                *(
                    zeroifnull(F.sum(when(c, col("count"))))
                    for c in (in_snapshot, in_baseline, in_snapshot & in_baseline)
                )
            ).first()
            lost_count = baseline_count - shared_count
            is_valid = 100 * lost_count <= self.max_lost_percent * baseline_count
            results.append(
                SnapshotValidationResult(
                    snapshot_at,
                    baseline_at,
                    account_count,
                    account_count - shared_count,
                    lost_count,
                    is_valid,
                )
            )
            if is_valid:
                baseline_at = snapshot_at
            else:
                logger.warning(
                    "Snapshot %s lacks %d of %d accounts",
                    snapshot_at,
                    lost_count,
                    baseline_count,
                )
        return results

    def _publish(
        self,
        snapshots: DataFrame,
        results: Sequence[SnapshotValidationResult],
        stored_at: datetime | None,
    ) -> None:
        valid_times = [result.snapshot_at for result in results if result.published]
        if not valid_times or stored_at and stored_at > results[-1].snapshot_at:
            return
        latest_snapshot = snapshots.filter(
            col("snapshot_at") == timestamp_ntz_literal(valid_times[-1])
        )
        accounts = deduplicate_accounts(
            filter_not_null(latest_snapshot, "account_id"), within=["snapshot_at"]
        )
        if not accounts.subtract(self.accounts.read()).isEmpty():
            self.accounts.publish(accounts)

    def _hold_back(self, snapshots: DataFrame, report: DataFrame) -> None:
        quarantined = self.quarantine.read()
        join_keys = ["snapshot_at"]
        rejected = join_lookup(
            snapshots,
            report.filter("NOT published").select(join_keys),
            join_keys,
            "semi",
        )
        new_rows = find_new_rows(rejected, quarantined, "snapshot_at", "line_no")
        released = join_lookup(
            quarantined, report.filter("published").select(join_keys), join_keys, "semi"
        )
        if not new_rows.unionByName(released).isEmpty():
            self.quarantine.upsert(new_rows, remove=released)


def account_snapshot_gate(
    spark: SparkSession,
    tables_dir: str,
    store_dir: str | None = None,
    max_lost_percent: int = 10,
) -> DataFrame:
    """Quarantine snapshots that are missing too many accounts, and count the affected payments."""
    tables = RawTables(spark, tables_dir)
    validator = SnapshotValidator(
        spark, store_dir or new_scratch_path(spark, "gate"), max_lost_percent
    )
    return validator.check(tables.account_snapshots, tables.payments)


def _count_affected_payments(
    payments: DataFrame,
    memberships: DataFrame,
    results: Sequence[SnapshotValidationResult],
) -> DataFrame:
    """Count the payments received before each snapshot whose payer or payee it dropped."""

    def is_lost(result: Column) -> Column:
        in_baseline = array_contains("listed", result["baseline_at"])
        return in_baseline & ~array_contains("listed", result["snapshot_at"])

    lost_at = F.filter(_results_to_literal(results), is_lost)["snapshot_at"].alias(
        "lost_at"
    )
    lost_accounts = materialize(
        memberships.select("account_id", lost_at).filter("size(lost_at) > 0")
    )
    party_lost_at = array_distinct(
        flatten(array_compact(array("src_lost_at", "dest_lost_at")))
    )
    return (
        attach_parties(payments, lost_accounts)
        .select("received_at", explode(party_lost_at).alias("snapshot_at"))
        .filter("received_at < snapshot_at")
        .groupBy("snapshot_at")
        .count()
    )


def _results_to_literal(results: Sequence[SnapshotValidationResult]) -> Column:
    structs = (
        struct(*map(_time, result[:2]), *map(lit, result[2:])) for result in results
    )
    return array(*structs).cast(_VALIDATION_RESULTS_TYPE)


def _time(value: datetime | None) -> Column:
    return timestamp_ntz_literal(value) if value else lit(None).cast(TIMESTAMP_TYPE)
