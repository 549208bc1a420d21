"""The gold unified table, partitioned by payment date and incrementally refreshed in place."""

from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
    unix_date,
    when,
)

from payweave.concurrency import run_concurrently
from payweave.feeds import UNIFIED_SCHEMA
from payweave.functions.measures import row_count
from payweave.functions.times import timestamp_ntz_literal
from payweave.operators.differences import LookupVersion, mark_differences
from payweave.operators.enrich import (
    attach_context,
    build_party_context,
    select_unified_columns,
)
from payweave.operators.joins import (
    join_lookup,
    join_sparse,
    prefilter_by_keys,
    split_by_keys,
    union_all,
)
from payweave.operators.lookups import (
    LABEL_SCHEMA,
    PARTY_SCHEMA,
    highest_risk,
    deduplicate_accounts,
    latest_labels,
    get_latest_snapshot,
)
from payweave.operators.unseen import find_new_rows
from payweave.session import get_parquet_codec, settings
from payweave.sources.tables import RawTables
from payweave.storage.files import escape_glob, exists
from payweave.storage.scratch import materialize, materialize_observed, new_scratch_path
from payweave.storage.tables import AppendTable, VersionedTable

INITIAL_BUILD_TIME = datetime(2025, 6, 30, 20)

_REPORT_SCHEMA = (
    "attempt bigint, refreshed_at timestamp_ntz, payment_date date, "
    "inserted bigint, updated bigint, unchanged bigint, rewritten boolean"
)
# Keep input splits small: a partitioned write sorts each task's rows, and stored rows are much
# larger once decompressed.
_REWRITE_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}


class GoldTable:
    """The unified table as plain Parquet under ``<path>/unified``, partitioned by payment date.

    A refresh compares payments, accounts and labels with the state stored by the previous refresh
    to find the partitions to rewrite. It records that plan, overwrites those partitions, and then
    records its completion. Only new and changed payments are re-enriched; the rest of a partition
    is copied without a shuffle. If a refresh is interrupted, the next one rebuilds the planned
    partitions from the raw tables. Each attempt gets its own number, so a retry picks up data that
    has arrived in the meantime.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.data_path = f"{path}/unified"
        self._parties = VersionedTable(spark, f"{path}/parties", PARTY_SCHEMA)
        self._labels = VersionedTable(spark, f"{path}/labels", LABEL_SCHEMA)
        self._plans = AppendTable(spark, f"{path}/planned_refreshes", _REPORT_SCHEMA)
        self._finished = AppendTable(
            spark, f"{path}/finished_refreshes", _REPORT_SCHEMA
        )
        self._inserted = AppendTable(
            spark,
            f"{path}/inserted",
            "attempt bigint, payment_date date, arrival_seq bigint",
        )

    def read(self) -> DataFrame:
        """Read the stored rows, including ``arrival_seq`` and ``payment_date``."""
        schema = f"arrival_seq bigint, {UNIFIED_SCHEMA}, payment_date date"
        return self.spark.read.schema(schema).parquet(escape_glob(self.data_path))

    def refresh(self, tables: RawTables, as_of: datetime) -> DataFrame:
        """Refresh the table with data received before ``as_of`` and return a report per date."""
        finished_df = self._finished.read()
        last_refreshed_at, already_refreshed = finished_df.agg(
            F.max("refreshed_at"),
            bool_or(col("refreshed_at") == timestamp_ntz_literal(as_of)),
        ).first()
        if not already_refreshed:
            if last_refreshed_at and last_refreshed_at > as_of:
                raise ValueError(
                    f"the table was already refreshed at {last_refreshed_at}"
                )
            last_finished = self._finished.last_number()
            attempt = max(self._parties.next_number(), self._labels.next_number())
            payments_df = tables.payments.filter(
                col("received_at") < timestamp_ntz_literal(as_of)
            )
            payments_df = payments_df.withColumn("payment_date", to_date("timestamp"))
            self._store_context(tables, as_of, attempt)
            audit_cols = {
                "attempt": lit(attempt).cast("bigint"),
                "refreshed_at": timestamp_ntz_literal(as_of),
            }
            new_df = self._new_payments(payments_df, last_refreshed_at).withColumn(
                "attempt", audit_cols["attempt"]
            )
            self._inserted.append(new_df, attempt)
            changes_df = self._mark_changes(payments_df, last_finished, attempt)
            self._plans.append(
                _build_refresh_plan(changes_df).withColumns(audit_cols), attempt
            )
            self._rewrite_planned_dates(payments_df, changes_df, last_finished, attempt)
            self._finished.append(self._plans.read_commit(attempt), attempt)
        return (
            self._finished.read()
            .filter(col("refreshed_at") == timestamp_ntz_literal(as_of))
            .drop("attempt")
        )

    def _store_context(self, tables: RawTables, as_of: datetime, attempt: int) -> None:
        is_received = col("received_at") < timestamp_ntz_literal(as_of)
        snapshots_df = tables.account_snapshots.filter(
            col("snapshot_at") < timestamp_ntz_literal(as_of)
        )
        risk_df = highest_risk(tables.risk_batches.filter(is_received))
        parties_df = build_party_context(
            deduplicate_accounts(get_latest_snapshot(snapshots_df)), risk_df
        )
        labels_df = latest_labels(tables.fraud_reports.filter(is_received))
        run_concurrently(
            self.spark,
            lambda: self._parties.publish(parties_df, attempt),
            lambda: self._labels.publish(labels_df, attempt),
        )

    def _context(self, attempt: int) -> LookupVersion:
        return LookupVersion(self._parties.read(attempt), self._labels.read(attempt))

    def _new_payments(
        self, payments_df: DataFrame, last_refreshed_at: datetime | None
    ) -> DataFrame:
        """Return the payments that no finished refresh has inserted, regardless of ``received_at``.

        Rows received before the last refresh are normally all stored, which one pass verifies.
        """
        key = "arrival_seq"
        if last_refreshed_at is None:
            return payments_df.select("payment_date", key)
        finished_attempts_df = self._finished.read().select("attempt").distinct()
        stored_df = join_lookup(
            self._inserted.read(), finished_attempts_df, ["attempt"], "semi"
        )
        # Wrap the date in a struct so that null dates still match as a join key.
        columns = struct("payment_date").alias("day"), key
        stored_df = stored_df.select(*columns)
        is_recent = col("received_at") >= timestamp_ntz_literal(last_refreshed_at)
        backdated_df = find_new_rows(
            payments_df.filter(~is_recent).select(*columns), stored_df, "day", key
        )
        recent_df, metrics = materialize_observed(
            payments_df.filter(is_recent).select(*columns), F.min(key).alias("lowest")
        )
        existing_df = stored_df.filter(col(key) >= lit(metrics["lowest"]))
        new_recent_df = join_lookup(recent_df, existing_df, ["day", key], "anti")
        return union_all([backdated_df, new_recent_df]).select("day.payment_date", key)

    def _mark_changes(
        self, payments_df: DataFrame, last_finished: int, attempt: int
    ) -> DataFrame:
        """Count payments by date, ``is_new`` and ``differs`` (whether their lookup values changed).

        After the initial build, each new or changed payment gets its own row, by ``arrival_seq``.
        """
        if last_finished < 0:
            counts_df = payments_df.groupBy("payment_date").count()
            return counts_df.withColumns({"is_new": lit(True), "differs": lit(False)})
        key = "arrival_seq"
        new_df = self._inserted.read_commit(attempt).select(key, "attempt")
        diff_df = mark_differences(
            payments_df, self._context(last_finished), self._context(attempt)
        )
        return materialize(
            join_sparse(
                diff_df, {key: new_df}, lambda df: join_lookup(df, new_df, [key])
            )
            .withColumn("is_new", isnotnull("attempt"))
            .withColumn(
                "differs", expr("opening_differs OR risk_differs OR label_differs")
            )
            .withColumn(key, when(expr("is_new OR differs"), col(key)))
            .groupBy("payment_date", "is_new", "differs", key)
            .count()
        )

    def _rewrite_planned_dates(
        self,
        payments_df: DataFrame,
        changes_df: DataFrame,
        last_finished: int,
        attempt: int,
    ) -> None:
        plan_df = self._plans.read_range(last_finished, attempt).filter("rewritten")
        counts_df = plan_df.selectExpr(
            "unix_date(payment_date)", "inserted + updated + unchanged"
        )
        rows_per_day = dict(counts_df.collect())
        is_planned = _payment_date_in(rows_per_day)

        def enrich(df: DataFrame) -> DataFrame:
            df = attach_context(df, *self._context(attempt))
            df = select_unified_columns(df, "payment_date", "arrival_seq")
            return df.hint("rebalance", "payment_date")

        if self._is_intact(last_finished, attempt):
            if not rows_per_day:
                return
            # Both sides use the same filter. A false positive (an unchanged payment) is re-enriched
            # to an identical row, which is cheaper than fetching that row from the table.
            key = "arrival_seq"
            changed_keys_df = changes_df.filter("is_new OR differs").select(key)
            candidates_df = materialize(
                prefilter_by_keys(payments_df.filter(is_planned), changed_keys_df, key)
            )
            _, unchanged_df = split_by_keys(
                self.read().filter(is_planned), {key: changed_keys_df}
            )
            rows_written = self._overwrite(
                enrich(candidates_df).unionByName(unchanged_df)
            )
            # A count mismatch means that stored or raw rows were lost since the last refresh.
            if rows_written == sum(rows_per_day.values()):
                return
        self._overwrite(
            enrich(payments_df if last_finished < 0 else payments_df.filter(is_planned))
        )

    def _overwrite(self, df: DataFrame) -> int:
        """Overwrite the date partitions present in ``df`` and return the number of rows written."""
        observation = Observation()
        writer = df.observe(observation, row_count().alias("rows")).write
        with settings(self.spark, _REWRITE_SETTINGS):
            codec = get_parquet_codec(self.spark)
            writer = writer.options(partitionOverwriteMode="dynamic", compression=codec)
            writer.parquet(self.data_path, mode="overwrite", partitionBy="payment_date")
        return observation.get["rows"]

    def _is_intact(self, last_finished: int, attempt: int) -> bool:
        """Return whether the table exists and no unfinished refresh could have written to it."""
        is_finished = (
            last_finished >= 0 and self._plans.last_number(attempt - 1) == last_finished
        )
        return is_finished and exists(self.spark, self.data_path)


def _payment_date_in(epoch_days: Collection[int | None]) -> Column:
    """Build a ``payment_date`` filter for the given epoch days that allows partition pruning."""
    is_listed = unix_date("payment_date").isin(
        [day for day in epoch_days if day is not None]
    )
    return is_listed | isnull("payment_date") if None in epoch_days else is_listed


def _build_refresh_plan(changes_df: DataFrame) -> DataFrame:
    counts_df = changes_df.groupBy("payment_date").agg(
        expr("sum(IF(is_new, count, 0)) AS inserted"),
        expr("sum(IF(NOT is_new AND differs, count, 0)) AS updated"),
        expr("sum(IF(NOT is_new AND NOT differs, count, 0)) AS unchanged"),
    )
    return counts_df.withColumn("rewritten", expr("inserted + updated > 0"))


def daily_gold_refresh(
    spark: SparkSession,
    tables_dir: str,
    store_dir: str | None = None,
    built_at: datetime = INITIAL_BUILD_TIME,
    days: int = 2,
) -> DataFrame:
    """Build the gold table, refresh it daily, and report what each refresh changed."""
    tables = RawTables(spark, tables_dir)
    gold_table = GoldTable(spark, store_dir or new_scratch_path(spark, "gold"))
    reports = [
        gold_table.refresh(tables, built_at + timedelta(days=day))
        for day in range(days + 1)
    ]
    return union_all(reports).filter(
        col("refreshed_at") > timestamp_ntz_literal(built_at)
    )
