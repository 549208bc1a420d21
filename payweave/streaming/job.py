"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from payweave.session import settings
from payweave.storage.scratch import scratch_scope

BatchLoader = Callable[[DataFrame], DataFrame]

# A query copies the session config when it starts, so queries must not start concurrently.
_START_LOCK = Lock()


class StreamJob(ABC):
    """A job that incrementally applies a stream to tables under ``state_dir``.

    Spark replays an interrupted micro-batch with the same batch ID. To stay idempotent, every job
    uses the batch ID as its commit number and reads only earlier commits.
    """

    # The raw tables the job consumes, in the same order as the streams passed to ``start``.
    inputs = ("payments",)
    output_mode = "update"

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations ahead of ``apply``; a no-op by default."""
        return stream_df

    def state_settings(self) -> dict[str, str]:
        """Return Spark state store settings, which cannot change after the job's first start."""
        return {}

    def start(
        self,
        *streams: DataFrame,
        every: str | None = None,
        load: BatchLoader | None = None,
    ) -> StreamingQuery:
        """Start the query, triggering at the interval ``every``, such as ``"15 minutes"``.

        Without an interval, the query processes all available input and stops. For a stream that
        only lists files, ``load`` converts each micro-batch into the job's input rows.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.apply(load(batch_df) if load else batch_df, batch_id)

        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.state_dir}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        with _START_LOCK, settings(self.spark, self.state_settings()):
            return writer.start()

    def catch_up(self, *streams: DataFrame, load: BatchLoader | None = None) -> None:
        """Process all input that has arrived since the last run, then stop."""
        query = self.start(*streams, load=load)
        try:
            query.awaitTermination()
        finally:
            query.stop()
