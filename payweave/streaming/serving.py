"""Enrich and score payments as they arrive. The output is append-only.

Lookups are point-in-time, based on each payment's arrival time rather than processing time, so a
backlog or a replay produces the same rows as an on-time run.

Risk flags and fraud reports are aggregated incrementally from new files only. Each micro-batch
looks up its keys in the aggregated tables without shuffling those tables.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, lit, when

from payweave.concurrency import run_concurrently
from payweave.feeds import PAYMENTS, UNIFIED_SCHEMA
from payweave.functions.times import MICROSECOND, timestamp_ntz_literal, period_start
from payweave.operators.enrich import attach_labels, select_unified_columns
from payweave.operators.history import (
    attach_labels_received_before,
    attach_parties_as_of,
    first_flag_arrivals,
    first_report_arrivals,
    build_timeline_for_payments,
)
from payweave.operators.lookups import get_reported_payment_labels
from payweave.plans.defaults import FRESHNESS_SLA, FRESHNESS_MINUTES
from payweave.plans.labels.training_set import is_mature
from payweave.plans.models.fraud_score import context_features
from payweave.plans.models.logistic import LogisticModel, ModelStore, fit_logistic
from payweave.sources.seen_files import reduce_table_incrementally
from payweave.sources.tables import RawTables
from payweave.storage.tables import AppendTable
from payweave.streaming.job import StreamJob

MODEL_CUTOFFS = tuple(datetime(2025, month, 1) for month in (4, 5, 6))


class ServingBatches(StreamJob):
    """Serve unified rows in 15-minute batches, enriched with the data known at each batch's end.

    The account, risk and report tables in ``tables_dir`` are reloaded for every micro-batch.
    Start the job with ``every="15 minutes"``, which Spark aligns to wall-clock quarter hours.
    """

    def __init__(self, spark: SparkSession, state_dir: str, tables_dir: str):
        super().__init__(spark, state_dir)
        self.tables_dir = tables_dir
        schema = f"batch_end timestamp_ntz, arrival_seq bigint, {UNIFIED_SCHEMA}"
        self._served = AppendTable(spark, f"{state_dir}/served", schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        batch_end = period_start("received_at", FRESHNESS_MINUTES) + FRESHNESS_SLA
        return stream.select(
            batch_end.alias("batch_end"), "arrival_seq", *PAYMENTS.columns
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        tables = RawTables(self.spark, self.tables_dir)
        as_of = col("batch_end") - MICROSECOND
        labelled, timeline = run_concurrently(
            self.spark,
            partial(self._with_labels, batch, tables),
            partial(_build_batch_timeline, batch, as_of, tables, self.state_dir),
        )
        enriched = attach_parties_as_of(labelled, timeline, as_of)
        self._served.append(
            select_unified_columns(enriched, "batch_end", "arrival_seq"), batch_id
        )

    def result(self) -> DataFrame:
        return self._served.read()

    def _with_labels(self, batch: DataFrame, tables: RawTables) -> DataFrame:
        path = f"{self.state_dir}/reports"
        reports = reduce_table_incrementally(
            tables, "fraud_reports", first_report_arrivals, path
        )
        return attach_labels_received_before(batch, reports, "batch_end")


class FraudScoring(StreamJob):
    """Score each payment for fraud with the model for the latest cutoff at or before its arrival.

    Scoring inputs are logged and later models are trained on that log, which prevents
    training-serving skew. A model is trained when the stream first reaches its cutoff, so
    micro-batches must be in ``received_at`` order. Payments received before the first cutoff get
    a null score.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        tables_dir: str,
        cutoffs: Sequence[datetime] = MODEL_CUTOFFS,
    ):
        super().__init__(spark, state_dir)
        self.tables_dir = tables_dir
        self.cutoffs = sorted(cutoffs, reverse=True)
        self.models = ModelStore(spark, f"{state_dir}/models")
        self._context = AppendTable(
            spark,
            f"{state_dir}/context",
            "arrival_seq bigint, payment_id string, amount double, timestamp timestamp_ntz, "
            "received_at timestamp_ntz, model_cutoff timestamp_ntz, "
            "src_opening_date timestamp_ntz, dest_opening_date timestamp_ntz, "
            "src_risk_flag int, dest_risk_flag int",
        )
        schema = "arrival_seq bigint, model_cutoff timestamp_ntz, score double"
        self._scores = AppendTable(spark, f"{state_dir}/scores", schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        eligible_cutoffs = [
            when(
                col("received_at") >= timestamp_ntz_literal(cutoff),
                timestamp_ntz_literal(cutoff),
            )
            for cutoff in self.cutoffs
        ]
        payments = stream.drop("payment_reference", "chunk_id")
        return payments.withColumn("model_cutoff", coalesce(*eligible_cutoffs))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        tables = RawTables(self.spark, self.tables_dir)
        received_at = col("received_at")
        timeline = _build_batch_timeline(batch, received_at, tables, self.state_dir)
        enriched = attach_parties_as_of(batch, timeline, received_at)
        self._context.append(
            enriched.drop("src_account_id", "dest_account_id"), batch_id
        )

        payments = self._context.read_commit(batch_id)
        batch_cutoffs = payments.agg(collect_set("model_cutoff")).first()[0]
        models = run_concurrently(
            self.spark,
            *(partial(self._model, tables, cutoff) for cutoff in batch_cutoffs),
        )
        scores = [
            when(
                col("model_cutoff") == timestamp_ntz_literal(cutoff),
                model.probability(),
            )
            for cutoff, model in zip(batch_cutoffs, models)
        ]
        score = coalesce(*scores, lit(None).cast("double")).alias("score")
        self._scores.append(
            payments.select("arrival_seq", "model_cutoff", score), batch_id
        )

    def result(self) -> DataFrame:
        return self._scores.read()

    def _model(self, tables: RawTables, cutoff: datetime) -> LogisticModel:
        """Load the model for a cutoff, or train and save it if it does not exist."""
        model = self.models.load(cutoff)
        if model is None:
            received_before_cutoff = col("received_at") < timestamp_ntz_literal(cutoff)
            payments = self._context.read().filter(
                received_before_cutoff & is_mature(cutoff)
            )
            labels = get_reported_payment_labels(
                tables.fraud_reports.filter(received_before_cutoff)
            )
            model = fit_logistic(attach_labels(payments, labels), context_features())
            self.models.save(cutoff, model)
        return model


def _build_batch_timeline(
    batch: DataFrame, at: Column, tables: RawTables, state_dir: str
) -> DataFrame:
    flags = reduce_table_incrementally(
        tables, "risk_batches", first_flag_arrivals, f"{state_dir}/flags"
    )
    return build_timeline_for_payments(batch, at, tables.account_snapshots, flags)
