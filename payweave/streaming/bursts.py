"""Detect bursts of payments from a single payer, a sign of account takeover."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lag, least, when

from payweave.functions.measures import row_count, total
from payweave.functions.times import timestamp_ntz_literal, period_start
from payweave.operators.joins import join_lookup, filter_not_null
from payweave.storage.scratch import materialize_observed
from payweave.storage.tables import AppendTable, UpsertTable, sorted_by
from payweave.streaming.job import StreamJob

GAP_MINUTES = 30
MIN_PAYMENTS = 3

_GAP = timedelta(minutes=GAP_MINUTES)
_PAYER_KEYS = ["src_account_id"]


def find_bursts(payments_df: DataFrame) -> DataFrame:
    """Find each payer's sessions of at least three payments, with gaps of less than 30 minutes.

    Payments in the same half-hour bucket always share a session. They are pre-aggregated to one
    row, so the sessionization window processes at most 48 rows per payer per day.
    """
    bucketed_df = payments_df.withColumn("slot", period_start("timestamp", GAP_MINUTES))
    payer_window = Window.partitionBy(_PAYER_KEYS).orderBy("slot")
    continues_session = col("first") < lag("last").over(payer_window) + _GAP
    burst_buckets_df = (
        bucketed_df.groupBy(*_PAYER_KEYS, "slot")
        .agg(
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
            row_count().alias("rows"),
        )
        .withColumn("starts_at", when(continues_session, None).otherwise(col("first")))
        .withColumn("first_timestamp", F.max("starts_at").over(payer_window))
        .withColumn(
            "size",
            F.sum("rows").over(Window.partitionBy(*_PAYER_KEYS, "first_timestamp")),
        )
        .filter(col("size") >= MIN_PAYMENTS)
        .select(*_PAYER_KEYS, "slot", "first_timestamp")
    )
    return (
        join_lookup(bucketed_df, burst_buckets_df, [*_PAYER_KEYS, "slot"], "inner")
        .groupBy(*_PAYER_KEYS, "first_timestamp")
        .agg(
            F.max("timestamp").alias("last_timestamp"),
            row_count().alias("payment_count"),
            count_distinct("dest_account_id").alias("payee_count"),
            total(col("amount")).alias("amount_sum"),
        )
    )


class PayerBursts(StreamJob):
    """Track bursts across all payments so far. A late payment may extend or merge bursts.

    Each batch recomputes only its own payers, starting from the earliest time it can affect.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        super().__init__(spark, state_dir)
        self._payments = AppendTable(
            spark,
            f"{state_dir}/payments",
            "src_account_id string, dest_account_id string, amount double, timestamp timestamp_ntz",
            compact=sorted_by("timestamp"),
        )
        self._bursts = UpsertTable(
            spark,
            f"{state_dir}/bursts",
            "src_account_id string, first_timestamp timestamp_ntz, last_timestamp timestamp_ntz, "
            "payment_count bigint, payee_count bigint, amount_sum double",
            keys=[*_PAYER_KEYS, "first_timestamp"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        payments_df = stream_df.select(
            *_PAYER_KEYS, "dest_account_id", "amount", "timestamp"
        )
        return filter_not_null(payments_df, *_PAYER_KEYS, "timestamp")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._payments.append(batch_df, batch_id)
        existing_bursts_df = self._bursts.read()
        start_times_df, metrics = materialize_observed(
            _compute_recompute_start_times(
                self._payments.read_commit(batch_id), existing_bursts_df
            ),
            F.min("horizon").alias("horizon"),
        )
        if metrics["horizon"] is None:
            return

        def filter_affected(df: DataFrame, time_col: str) -> DataFrame:
            # The literal lower bound lets the scan skip old files using their statistics.
            recent_df = df.filter(
                col(time_col) >= timestamp_ntz_literal(metrics["horizon"])
            )
            return join_lookup(
                recent_df,
                start_times_df,
                _PAYER_KEYS,
                "semi",
                col(time_col) >= col("horizon"),
            )

        bursts_df = find_bursts(
            filter_affected(self._payments.read(before=batch_id + 1), "timestamp")
        )
        self._bursts.upsert(
            bursts_df,
            batch_id,
            remove=filter_affected(existing_bursts_df, "first_timestamp"),
        )

    def result(self) -> DataFrame:
        return self._bursts.read()


def _compute_recompute_start_times(
    batch_df: DataFrame, existing_bursts_df: DataFrame
) -> DataFrame:
    """Return, for each payer in a batch, the earliest time at which its bursts may have changed.

    A new payment may extend an existing burst, whose start is known, or a session that was too
    short to be stored, which must then lie within a few session gaps of the payment.
    """
    lookback = _GAP * (MIN_PAYMENTS - 1)
    lookback_df = batch_df.groupBy(_PAYER_KEYS).agg(
        (F.min("timestamp") - lookback).alias("near")
    )
    is_within_burst = col("near").between(col("first_timestamp"), col("last_timestamp"))
    return join_lookup(
        lookback_df, existing_bursts_df, _PAYER_KEYS, condition=is_within_burst
    ).select(*_PAYER_KEYS, least("near", "first_timestamp").alias("horizon"))
