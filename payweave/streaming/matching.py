"""Stateful deduplication and stream-stream joins over unbounded history.

Keyed state is held in Spark's RocksDB state store, which is disk-backed and accessed by key, so
the cost of a micro-batch does not depend on the length of the history. There is no watermark:
state never expires and late rows are never dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, greatest, least, lit, pmod, sequence

from payweave.feeds import FRAUD, PAYMENTS
from payweave.functions.measures import row_count
from payweave.operators.joins import join_lookup, union_all, filter_not_null
from payweave.sources.tables import column_names
from payweave.storage.scratch import materialize
from payweave.storage.tables import AppendTable, sorted_by
from payweave.streaming.job import StreamJob

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# Duplicates of a payment are salted across this many join keys; its reports are replicated to each.
_NUM_SHARDS = 8
_NOTICE_PAYMENT_SCHEMA = (
    "arrival_seq bigint, payment_id string, src_account_id string, dest_account_id string, "
    "amount double"
)


class _StatefulStreamJob(StreamJob):
    """A job with one state store per partition; ``state_partitions=0`` uses one per core."""

    def __init__(self, spark: SparkSession, state_dir: str, state_partitions: int):
        super().__init__(spark, state_dir)
        self._partitions = state_partitions or spark.sparkContext.defaultParallelism

    def state_settings(self) -> dict[str, str]:
        return {
            "spark.sql.shuffle.partitions": str(self._partitions),
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        }

    def _evaluated(self, batch_df: DataFrame) -> DataFrame:
        """Materialize the micro-batch exactly once; even a replay must run to advance the state."""
        return materialize(batch_df, self.spark)


class PaymentDeduplicator(_StatefulStreamJob):
    """Deduplicate payments by ID, keeping the first arrival. Rows with a null ID are all kept.

    Within a micro-batch the lowest ``arrival_seq`` is kept; a stored payment is never replaced.
    """

    def __init__(self, spark: SparkSession, state_dir: str, state_partitions: int = 0):
        super().__init__(spark, state_dir, state_partitions)
        schema = f"arrival_seq bigint, {PAYMENTS.schema}"
        self._payments = AppendTable(
            spark, f"{state_dir}/payments", schema, compact=sorted_by("timestamp")
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Union the input with one row per payment ID holding its cumulative ``deliveries`` count."""
        delivery_counts_df = stream_df.groupBy("payment_id").agg(
            row_count().alias("deliveries")
        )
        return union_all(
            [stream_df.select("arrival_seq", *PAYMENTS.columns), delivery_counts_df]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = self._evaluated(batch_df)
        incoming_df = batch_df.filter("deliveries IS NULL").drop("deliveries")
        # Duplicate IDs are rare, so joining this lookup usually avoids shuffling the wide rows.
        duplicate_ids_df = (
            batch_df.groupBy("payment_id")
            .agg(
                F.max("deliveries").alias("deliveries"),
                F.min("arrival_seq").alias("first_seq"),
                expr("max(deliveries) > count(arrival_seq) AS is_stored"),
            )
            .filter("deliveries > 1")
        )
        is_duplicate = expr("is_stored OR arrival_seq > first_seq")
        deduplicated_df = join_lookup(
            incoming_df,
            duplicate_ids_df,
            ["payment_id"],
            "anti",
            condition=is_duplicate,
        )
        self._payments.append(deduplicated_df, batch_id)

    def result(self) -> DataFrame:
        return self._payments.read()


class FraudReportMatcher(_StatefulStreamJob):
    """Emit a notice for each matching payment row and fraud report once both have arrived.

    Micro-batches must arrive in ``received_at`` order. Reports are deduplicated, so a redelivered
    report does not produce a second notice.
    """

    inputs = ("payments", "fraud_reports")
    output_mode = "append"

    def __init__(self, spark: SparkSession, state_dir: str, state_partitions: int = 0):
        super().__init__(spark, state_dir, state_partitions)
        self._notices = AppendTable(
            spark,
            f"{state_dir}/notices",
            f"{_NOTICE_PAYMENT_SCHEMA}, fraud_type string, fraud_reported_date timestamp_ntz, "
            "matched_at timestamp_ntz",
        )

    def transform(self, payments_df: DataFrame, reports_df: DataFrame) -> DataFrame:
        """Union the new matches with the batch's reports, which have a null ``arrival_seq``."""
        reports_df = reports_df.withColumnRenamed("received_at", "reported_at")
        reports_df = filter_not_null(reports_df, "payment_id")
        all_salts = explode(sequence(lit(0), lit(_NUM_SHARDS - 1)))
        salted_reports_df = reports_df.dropDuplicates(list(FRAUD.columns)).withColumn(
            "lane", all_salts
        )
        salt = pmod(F.hash("arrival_seq"), lit(_NUM_SHARDS)).alias("lane")
        salted_payments_df = payments_df.select(
            *column_names(_NOTICE_PAYMENT_SCHEMA), "received_at", salt
        )
        return union_all(
            [
                salted_payments_df.join(salted_reports_df, ["payment_id", "lane"]).drop(
                    "lane"
                ),
                reports_df,
            ]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = self._evaluated(batch_df)
        report_keys = list(FRAUD.columns)
        # dropDuplicates keeps an arbitrary duplicate within a batch, but the earliest is required.
        earliest_reports_df = (
            batch_df.filter("arrival_seq IS NULL")
            .groupBy(report_keys)
            .agg(F.min("reported_at").alias("earliest"))
        )
        matches_df = batch_df.filter("arrival_seq IS NOT NULL")
        notices_df = join_lookup(
            matches_df, earliest_reports_df, report_keys, match_nulls=True
        ).withColumn(
            "matched_at", greatest("received_at", least("reported_at", "earliest"))
        )
        self._notices.append(
            notices_df.drop("received_at", "reported_at", "earliest"), batch_id
        )

    def result(self) -> DataFrame:
        return self._notices.read()
