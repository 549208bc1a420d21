"""Monitoring metrics for the payment stream."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, when

from payweave.functions.measures import row_count, total
from payweave.functions.times import period_start
from payweave.operators.joins import filter_not_null
from payweave.operators.running import running, running_sum
from payweave.plans.defaults import FRESHNESS_SLA, FRESHNESS_MINUTES
from payweave.storage.tables import UpsertTable, VersionedTable
from payweave.streaming.job import StreamJob

# State stays small: one group per chunk or 15-minute window, regardless of payment volume.
_STATE_PARTITIONS = "4"


class _StreamingAggregateJob(StreamJob):
    """A streaming aggregation that upserts updated groups into a table after each micro-batch."""

    def __init__(self, spark: SparkSession, state_dir: str, schema: str, key: str):
        super().__init__(spark, state_dir)
        self._groups = UpsertTable(spark, f"{state_dir}/groups", schema, [key])

    def state_settings(self) -> dict[str, str]:
        # Spark creates one state store per shuffle partition.
        return {"spark.sql.shuffle.partitions": _STATE_PARTITIONS}

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id <= self._groups.last_number():
            # The batch is already committed, but it must still run to advance Spark's state.
            batch.write.format("noop").mode("append").save()
        else:
            self._groups.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self._groups.read()


class IngestProgress(_StreamingAggregateJob):
    """The size of each payment chunk, with running totals of payments and chunks."""

    def __init__(self, spark: SparkSession, state_dir: str):
        super().__init__(
            spark, state_dir, "chunk_id bigint, chunk_rows bigint", "chunk_id"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.groupBy("chunk_id").agg(row_count().alias("chunk_rows"))

    def result(self) -> DataFrame:
        chunks = super().result().withColumn("total_chunks", lit(1))
        return running(
            chunks,
            [],
            ["chunk_id"],
            total_rows=running_sum("chunk_rows"),
            total_chunks=running_sum("total_chunks"),
        ).select("chunk_id", "chunk_rows", "total_rows", "total_chunks")


class WindowVolume(_StreamingAggregateJob):
    """Aggregate payments into 15-minute event-time windows. Late payments update their window."""

    def __init__(self, spark: SparkSession, state_dir: str):
        schema = "window_start timestamp_ntz, payment_count bigint, amount_sum double, late_count bigint"
        super().__init__(spark, state_dir, schema, "window_start")

    def transform(self, stream: DataFrame) -> DataFrame:
        is_late = col("received_at") > col("timestamp") + FRESHNESS_SLA
        return (
            filter_not_null(stream, "timestamp")
            .groupBy(period_start("timestamp", FRESHNESS_MINUTES).alias("window_start"))
            .agg(
                row_count().alias("payment_count"),
                total(col("amount")).alias("amount_sum"),
                count_if(is_late).alias("late_count"),
            )
        )


class HeavyHitterPayees(StreamJob):
    """Find payees that receive a large share of all payments, using a fixed number of counters.

    The state is a Misra-Gries summary, merged with each batch as in Agarwal et al., "Mergeable
    Summaries" (2012). Counts are never overestimated, and are underestimated by less than
    ``1 / counters`` of the total. The result includes every payee with a share of at least
    ``min_share``, and none with a share of ``min_share - 1 / counters`` or less.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        min_share: float = 0.005,
        counters: int = 2000,
    ):
        super().__init__(spark, state_dir)
        self.min_share = min_share
        self.counters = counters
        schema = "dest_account_id string, estimated_count bigint, total_rows bigint"
        self._summary = VersionedTable(spark, f"{state_dir}/summary", schema)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        previous_summary = self._summary.read(batch_id - 1)
        increments = filter_not_null(batch, "dest_account_id").selectExpr(
            "dest_account_id", "1L AS estimated_count"
        )
        previous_row = previous_summary.select("total_rows").first()
        total_rows = increments.count() + (
            previous_row.total_rows if previous_row else 0
        )
        top_payees = (
            increments.unionByName(previous_summary.drop("total_rows"))
            .groupBy("dest_account_id")
            .agg(F.sum("estimated_count").alias("count"))
            .orderBy(desc("count"), "dest_account_id")
            .limit(self.counters + 1)
        )
        global_window = Window.partitionBy()
        exceeds_capacity = row_count().over(global_window) > self.counters
        decrement = when(
            exceeds_capacity, F.min("count").over(global_window)
        ).otherwise(0)
        summary = top_payees.select(
            "dest_account_id",
            (col("count") - decrement).alias("estimated_count"),
            lit(total_rows).cast("bigint").alias("total_rows"),
        )
        self._summary.publish(summary, batch_id)

    def result(self) -> DataFrame:
        threshold = col("total_rows") * (self.min_share - 1 / self.counters)
        return self._summary.read().filter(col("estimated_count") > threshold)
