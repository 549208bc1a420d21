"""Build the unified table from deliveries and update it incrementally as new ones arrive."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from payweave.concurrency import run_concurrently
from payweave.feeds import CONTEXT_SCHEMA, FRAUD, PAYMENTS, RISK, Feed
from payweave.operators.differences import LookupVersion, affected_payments
from payweave.operators.enrich import (
    attach_context,
    build_party_context,
    select_unified_columns,
)
from payweave.operators.lookups import LABEL_SCHEMA, PARTY_SCHEMA, highest_risk
from payweave.plans.consolidation.batch_run import LOOKUP_SIZE_METRICS, ConsolidationRun
from payweave.plans.consolidation.summary import summary_metrics
from payweave.plans.defaults import PREVIEW_ROWS
from payweave.sinks.csv_export import export_unless_empty
from payweave.sources.csv_feeds import STANDARD_DIALECT, CsvDialect
from payweave.sources.deliveries import UNDATED_DELIVERY_TIME, DataFolder, date_in
from payweave.sources.seen_files import ProcessedFileLog
from payweave.storage.scratch import new_scratch_path, scratch_scope
from payweave.storage.tables import UpsertTable, VersionedTable
from payweave.streaming.job import StreamJob
from payweave.streaming.state import (
    CurrentAccounts,
    DueLabelState,
    PaymentLog,
    RiskState,
)

logger = logging.getLogger(__name__)

_LOG_SCHEMA = f"arrival_seq bigint, {PAYMENTS.schema}"


class IncrementalConsolidation:
    """Maintain the state of the four feeds and publish versions of the unified table from it.

    Feeds are ingested independently and in any order. Each version is the full payment log enriched
    with the state at that time, so late labels, raised flags and new snapshots restate old payments.
    Only new and restated rows are written. A feed that has not arrived leaves its columns
    at their defaults. The first column of ``log_schema`` must uniquely identify a payment row.
    """

    def __init__(
        self, spark: SparkSession, state_dir: str, log_schema: str = _LOG_SCHEMA
    ):
        self.state_dir = state_dir
        self.spark = spark
        self.payments = PaymentLog(spark, f"{state_dir}/payments", log_schema)
        self.accounts = CurrentAccounts(spark, f"{state_dir}/accounts")
        self.risk = RiskState(spark, f"{state_dir}/risk")
        self.labels = DueLabelState(spark, f"{state_dir}/labels")
        self._jobs = (self.payments, self.accounts, self.risk, self.labels)
        self.versions = UpsertTable(
            spark,
            f"{state_dir}/unified",
            f"{log_schema}, {CONTEXT_SCHEMA}",
            log_schema.split()[:1],
        )

    def catch_up(
        self,
        payments: DataFrame | None = None,
        snapshots: DataFrame | None = None,
        risk_batches: DataFrame | None = None,
        reports: DataFrame | None = None,
    ) -> None:
        """Ingest new data from the given streams concurrently."""
        job_streams = zip(self._jobs, (payments, snapshots, risk_batches, reports))
        run_concurrently(
            self.spark,
            *(partial(job.catch_up, df) for job, df in job_streams if df is not None),
        )

    def publish(self, as_of: datetime | None = None) -> int:
        """Atomically write the next version of the unified table and return its number.

        If ``as_of`` is given, only labels due by then are applied. If no row would differ from the
        latest version, nothing is written and that version's number is returned.
        """
        last_version = self.versions.last_number()
        payment_log = self.payments.log
        latest_offset = payment_log.last_number()
        accounts_df, risk_df, labels_df = self.lookups(as_of)
        current_lookups = LookupVersion(
            build_party_context(accounts_df, risk_df), labels_df
        )
        with scratch_scope(self.spark):
            if last_version < 0:
                stored_lookups = self._store_inputs(1, current_lookups, latest_offset)
                self.versions.upsert(
                    attach_context(
                        payment_log.read(before=latest_offset + 1), *stored_lookups
                    ),
                    1,
                )
                return 1

            *previous_lookups, offset_df = (
                table.read() for table in self._inputs_of(last_version)
            )
            published_offset = offset_df.first().id
            find_affected = partial(
                affected_payments,
                payment_log.read(before=published_offset + 1),
                LookupVersion(*previous_lookups),
            )
            if (
                latest_offset == published_offset
                and find_affected(current_lookups).isEmpty()
            ):
                return last_version
            stored_lookups = self._store_inputs(
                last_version + 1, current_lookups, latest_offset
            )
            payments_df = find_affected(stored_lookups).unionByName(
                payment_log.read_range(published_offset, latest_offset)
            )
            self.versions.upsert(
                attach_context(payments_df, *stored_lookups), last_version + 1
            )
            return last_version + 1

    def lookups(self, as_of: datetime | None = None) -> list[DataFrame]:
        """Return the current accounts and risk flags, and the labels due at ``as_of``."""
        accounts_df = self.accounts.result().drop("snapshot_at")
        return [accounts_df, self._risk_flags(), self.labels.result(as_of)]

    def _store_inputs(
        self, version: int, lookups: LookupVersion, offset: int
    ) -> LookupVersion:
        parties_table, labels_table, offset_table = self._inputs_of(version)
        run_concurrently(
            self.spark,
            partial(parties_table.publish, lookups.parties),
            partial(labels_table.publish, lookups.labels),
            partial(offset_table.publish, self.spark.range(offset, offset + 1, 1, 1)),
        )
        return LookupVersion(parties_table.read(), labels_table.read())

    def _inputs_of(self, version: int) -> list[VersionedTable]:
        """Return a version's input tables. After retries, the last attempt is the successful one."""
        schemas = {
            "parties": PARTY_SCHEMA,
            "labels": LABEL_SCHEMA,
            "log_position": "id bigint",
        }
        return [
            VersionedTable(
                self.spark, f"{self.state_dir}/inputs/{version}/{name}", schema
            )
            for name, schema in schemas.items()
        ]

    def _risk_flags(self) -> DataFrame:
        return self.risk.result()


class FolderConsolidation(IncrementalConsolidation):
    """Incrementally consolidate the files delivered to one data folder."""

    def __init__(self, folder: DataFolder, state_dir: str):
        super().__init__(folder.spark, state_dir, folder.schema(PAYMENTS))
        self.folder = folder
        self._files = ProcessedFileLog(folder.spark, f"{state_dir}/files")

    def take_in(self) -> None:
        """Ingest the files delivered since the last run."""

        def ingest_feed(job: StreamJob, feed: Feed) -> None:
            job.catch_up(
                self.folder.arrivals(feed), load=partial(self.folder.load, feed)
            )

        run_concurrently(
            self.spark,
            self._vet_and_take_snapshots,
            partial(ingest_feed, self.payments, PAYMENTS),
            partial(ingest_feed, self.risk, RISK),
            partial(ingest_feed, self.labels, FRAUD),
        )

    def _vet_and_take_snapshots(self) -> None:
        with scratch_scope(self.spark):
            for changed_files in self._files.changes(
                self.folder.path, self.folder.PATTERN
            ):
                self._take_snapshots(self.folder.vet(changed_files))

    def _take_snapshots(self, paths: list[str]) -> None:
        """Apply the account snapshots in ``paths``, which are listed in arrival order.

        Dated snapshots take precedence by date. An undated one supersedes all earlier arrivals and
        is superseded by any later one. A CSV snapshot with the same date as the current snapshot
        replaces it.
        """
        is_csv = {path: not path.endswith(".parquet") for path in paths}
        undated_paths = [
            path
            for path in paths
            if is_csv[path] and date_in(path) == UNDATED_DELIVERY_TIME
        ]
        if undated_paths:
            self.accounts.replace(self.folder.csv_snapshot(undated_paths[-1]))
            paths = paths[paths.index(undated_paths[-1]) + 1 :]
        if parquet_paths := [path for path in paths if not is_csv[path]]:
            self.accounts.add(self.folder.parquet_snapshots(parquet_paths))
        latest_csv = max(filter(is_csv.get, reversed(paths)), key=date_in, default=None)
        if latest_csv and date_in(latest_csv) >= self.accounts.taken_at():
            self.accounts.replace(self.folder.csv_snapshot(latest_csv))
        elif latest_csv:
            logger.warning(
                "%s is older than the current snapshot and is left out", latest_csv
            )

    def _risk_flags(self) -> DataFrame:
        # The main risk file is not stored in state, so it no longer applies once a batch arrives.
        main_risk_df = (
            None if self.risk.has_deliveries() else self.folder.main_risk_file()
        )
        return (
            self.risk.result() if main_risk_df is None else highest_risk(main_risk_df)
        )


def run_streaming_consolidation(
    spark: SparkSession,
    data_dir: str,
    output: str,
    as_of: datetime | None = None,
    state_dir: str | None = None,
    ordered: bool = False,
    dialect: CsvDialect = STANDARD_DIALECT,
) -> ConsolidationRun:
    """Ingest a data folder's new deliveries, then publish and export the unified table.

    Only labels due at ``as_of`` (default: now) are applied. With a ``state_dir``, the next run
    resumes where this one stopped. See ``sources.deliveries.DataFolder`` for the folder layout.
    """
    folder = DataFolder(spark, data_dir, dialect)
    consolidation = FolderConsolidation(
        folder, state_dir or new_scratch_path(spark, "state")
    )
    consolidation.take_in()
    cutoff = as_of or datetime.now()
    unified_df = consolidation.versions.read(consolidation.publish(cutoff))
    metrics, _, *lookup_counts = run_concurrently(
        spark,
        lambda: unified_df.agg(*summary_metrics()).first().asDict(),
        lambda: export_unless_empty(
            unified_df, output, order="line_no" if ordered else None
        ),
        *(df.count for df in consolidation.lookups(cutoff)),
    )
    summary = metrics | dict(zip(LOOKUP_SIZE_METRICS, lookup_counts))
    logger.info("Consolidated %s: %s", data_dir, summary)
    preview_df = unified_df.orderBy("line_no").limit(PREVIEW_ROWS)
    return ConsolidationRun(
        select_unified_columns(unified_df), select_unified_columns(preview_df), summary
    )
