"""Persisted state for each feed: logs, current accounts, highest risk flags and latest labels."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from payweave.feeds import FRAUD
from payweave.functions.times import timestamp_ntz_literal
from payweave.operators.joins import union_all
from payweave.operators.lookups import (
    FLAG_SCHEMA,
    LABEL_SCHEMA,
    highest_risk,
    latest_labels,
    filter_reports_as_of,
)
from payweave.sources.tables import TABLE_SCHEMAS
from payweave.storage.tables import AppendTable, UpsertTable, VersionedTable, sorted_by
from payweave.streaming.job import StreamJob


class PaymentLog(StreamJob):
    """Append every incoming payment row to a log, unchanged and exactly once."""

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        schema: str = TABLE_SCHEMAS["payments"],
    ):
        super().__init__(spark, state_dir)
        self.log = AppendTable(
            spark, f"{state_dir}/log", schema, compact=sorted_by("timestamp")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.log.append(batch, batch_id)

    def result(self) -> DataFrame:
        return self.log.read()


class CurrentAccounts(StreamJob):
    """Maintain the latest account snapshot, dropping accounts found only in earlier snapshots.

    Snapshots may arrive out of order, and a snapshot may span several micro-batches.
    """

    inputs = ("account_snapshots",)

    def __init__(self, spark: SparkSession, state_dir: str):
        super().__init__(spark, state_dir)
        schema = TABLE_SCHEMAS["account_snapshots"]
        self._accounts = VersionedTable(spark, f"{state_dir}/accounts", schema)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        stored_accounts = self._accounts.read(batch_id - 1)
        latest_snapshot_at = batch.agg(F.max("snapshot_at")).first()[0]
        stored_row = stored_accounts.select("snapshot_at").first()
        if latest_snapshot_at is None or (
            stored_row and stored_row.snapshot_at > latest_snapshot_at
        ):
            return
        accounts = (
            stored_accounts.unionByName(batch.select(stored_accounts.columns))
            .filter(col("snapshot_at") == timestamp_ntz_literal(latest_snapshot_at))
            .groupBy("account_id", "snapshot_at")
            .agg(
                max_by("opening_date", "line_no").alias("opening_date"),
                F.max("line_no").alias("line_no"),
            )
        )
        self._accounts.publish(accounts, batch_id)

    def add(self, snapshots: DataFrame) -> None:
        """Apply snapshot rows from a non-streaming source."""
        self.apply(snapshots, self._accounts.next_number())

    def replace(self, snapshot: DataFrame) -> None:
        """Overwrite the state with a full snapshot (one row per account), even if it is older."""
        self._accounts.publish(snapshot)

    def taken_at(self) -> datetime:
        """Return the current snapshot's timestamp, or ``datetime.min`` if there are no accounts."""
        stored_row = self._accounts.read().select("snapshot_at").first()
        return stored_row.snapshot_at if stored_row else datetime.min

    def result(self) -> DataFrame:
        return self._accounts.read().select("account_id", "opening_date", "snapshot_at")


class RiskState(StreamJob):
    """Track the highest risk flag received for each account. Flags never decrease or expire."""

    inputs = ("risk_batches",)

    def __init__(self, spark: SparkSession, state_dir: str):
        super().__init__(spark, state_dir)
        self._flags = UpsertTable(
            spark, f"{state_dir}/flags", FLAG_SCHEMA, ["account_id"], merge=highest_risk
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._flags.upsert(highest_risk(batch), batch_id)

    def has_deliveries(self) -> bool:
        """Return whether any batch has been committed, even an empty one."""
        return self._flags.last_number() >= 0

    def result(self) -> DataFrame:
        return self._flags.read()


class LabelState(StreamJob):
    """Keep each payment's latest fraud report by report date, regardless of arrival order."""

    inputs = ("fraud_reports",)

    def __init__(self, spark: SparkSession, state_dir: str):
        super().__init__(spark, state_dir)
        self._labels = UpsertTable(
            spark,
            f"{state_dir}/labels",
            LABEL_SCHEMA,
            ["payment_id"],
            merge=latest_labels,
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._labels.upsert(latest_labels(batch), batch_id)

    def result(self) -> DataFrame:
        return self._labels.read()


class DueLabelState(StreamJob):
    """Serve point-in-time labels that take effect on their report date.

    Filtering the stream would drop future-dated reports, and ``LabelState`` lets a future-dated
    report overwrite the one in effect. This job stores all reports and applies the cutoff on read.
    """

    inputs = ("fraud_reports",)

    def __init__(self, spark: SparkSession, state_dir: str):
        super().__init__(spark, state_dir)
        self._reports = AppendTable(
            spark,
            f"{state_dir}/reports",
            FRAUD.schema,
            compact=sorted_by("fraud_reported_date"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._reports.append(batch.select(*FRAUD.columns), batch_id)

    def result(self, as_of: datetime | None = None) -> DataFrame:
        """Return the labels in effect at ``as_of``, using all reports if it is omitted."""
        return latest_labels(filter_reports_as_of(self._reports.read(), as_of))

    def polls(self, as_of_times: Sequence[datetime]) -> DataFrame:
        """Return the union of the label snapshots at the given times, with an ``as_of`` column."""
        return union_all(
            self.result(as_of).select(timestamp_ntz_literal(as_of).alias("as_of"), "*")
            for as_of in as_of_times
        )
