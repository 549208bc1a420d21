"""Monitor the senders' folders, accept or reject each landed file, and maintain per-feed state."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    last,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from payweave.concurrency import run_concurrently
from payweave.feeds import (
    ACCOUNTS,
    FEEDS,
    FRAUD,
    PAYMENTS,
    RISK,
    Feed,
    parse_feed_settings,
)
from payweave.functions.measures import row_count
from payweave.operators.joins import join_lookup, prefilter_by_keys, union_all
from payweave.operators.lookups import (
    FLAG_SCHEMA,
    LABEL_SCHEMA,
    highest_risk,
    deduplicate_accounts,
    latest_labels,
)
from payweave.reporting import ReportStore
from payweave.sources.landing import (
    NOT_BLANK_SQL,
    select_accepted_lines,
    accepted_schema,
    parse_headers,
    parse_lines,
)
from payweave.sources.tables import TABLE_SCHEMAS, RawTables
from payweave.storage.scratch import materialize, materialize_with_count, scratch_scope
from payweave.storage.tables import AppendTable, UpsertTable, sorted_by
from payweave.streaming.job import StreamJob

logger = logging.getLogger(__name__)

_SENDER_KEYS = ["folder", "feed"]
_ARRIVAL_ORDER = ["received_at", "file_id"]
_LEDGER_SCHEMA = (
    "file_id bigint, folder string, feed string, accepted boolean, row_count bigint, "
    "latest_time timestamp_ntz, state_rows bigint, reason string, batch bigint, "
    "received_at timestamp_ntz"
)


class FileIngestion(StreamJob):
    """Ingest landed files, recording each in a ledger with the sender's resulting feed state size.

    A file is accepted only if it has the required columns and every line is valid; otherwise it is
    rejected with a reason and leaves the state unchanged. Per folder, payments are appended, an
    account file replaces the account table, flags keep their maximum and labels keep their latest
    report. Files are processed in ``received_at`` and ``file_id`` order, at most ``batch_size`` at
    a time. ``time_formats`` holds ``FEED=PATTERN`` entries for feeds that allow non-ISO timestamps.

    A file's lines must be in ``tables_dir`` before its ``landing_files`` row arrives. Late lines
    are not ingested, and trigger a warning on every start.
    """

    inputs = ("landing_files",)

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        tables_dir: str,
        batch_size: int = 1000,
        time_formats: Sequence[str] = ("payments=dd/MM/yyyy HH:mm:ss",),
    ):
        super().__init__(spark, state_dir)
        self.tables_dir = tables_dir
        self.batch_size = batch_size
        self.time_formats = parse_feed_settings(time_formats)

        def create_state_table(
            name: str, schema: str, key: str, merge=None
        ) -> UpsertTable:
            path = f"{state_dir}/{name}"
            merge = merge and partial(merge, within=["folder"])
            return UpsertTable(
                spark, path, f"folder string, {schema}", ["folder", key], merge
            )

        self.payments = AppendTable(
            spark,
            f"{state_dir}/payments",
            f"{accepted_schema(PAYMENTS)}, folder string",
            compact=sorted_by("timestamp"),
        )
        self.accounts = create_state_table("accounts", ACCOUNTS.schema, "account_id")
        self.flags = create_state_table(
            "flags", FLAG_SCHEMA, "account_id", highest_risk
        )
        self.labels = create_state_table(
            "labels", LABEL_SCHEMA, "payment_id", latest_labels
        )
        self._planned = AppendTable(
            spark, f"{state_dir}/planned", TABLE_SCHEMAS["landing_files"]
        )
        self._ledger = AppendTable(spark, f"{state_dir}/ledger", _LEDGER_SCHEMA)

    def start(self, *streams: DataFrame, **options) -> StreamingQuery:
        if self._ledger.last_number() >= 0 and not self.grown_files().isEmpty():
            report_store = ReportStore(self.spark, self.state_dir)
            report = report_store.publish("grown_files", self.grown_files())
            report_store.warn(
                "Files that gained lines after they were judged", "grown_files", report
            )
        return super().start(*streams, **options)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(col("feed").isin([feed.name for feed in FEEDS]))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Ingest files in numbered commits, recording each file list first so it can be retried."""
        if self._planned.last_number() > self._ledger.last_number():
            self._take(self._planned.last_number())
        file_count = self.batch_size
        while file_count == self.batch_size:
            pending_df = join_lookup(
                batch_df, self._planned.read(), ["file_id"], "anti"
            )
            files_df, file_count = materialize_with_count(
                pending_df.orderBy(_ARRIVAL_ORDER).limit(self.batch_size)
            )
            if file_count:
                self._take(self._planned.append(files_df))

    def result(self) -> DataFrame:
        return self._ledger.read().drop("reason", "batch", "received_at")

    def refusals(self) -> DataFrame:
        """Return every rejected file with its ``reason``."""
        return (
            self._ledger.read()
            .filter("NOT accepted")
            .select("file_id", *_SENDER_KEYS, "reason")
        )

    def grown_files(self) -> DataFrame:
        """Return processed files that now have more lines than their recorded ``row_count``."""
        lines_df = RawTables(self.spark, self.tables_dir).landing_lines.filter(
            NOT_BLANK_SQL
        )
        line_counts_df = lines_df.groupBy("file_id").agg(row_count().alias("lines_now"))
        return (
            self.result()
            .join(line_counts_df, "file_id")
            .filter("lines_now > row_count")
        )

    def _take(self, commit_number: int) -> None:
        files_df = self._planned.read_commit(commit_number)
        file_ids = [row.file_id for row in files_df.select("file_id").collect()]
        lines_df = RawTables(self.spark, self.tables_dir).landing_lines.filter(
            col("file_id").isin(file_ids)
        )
        with scratch_scope(self.spark):
            parsed_df = materialize(
                parse_lines(files_df, lines_df, time_formats=self.time_formats)
            )
            validation_df = materialize(_judge(files_df, parsed_df))
            for file in validation_df.filter("NOT accepted").collect():
                logger.warning(
                    "Refused file %s of %s: %s", file.file_id, file.folder, file.reason
                )
            accepted_df = validation_df.filter("accepted")

            def get_feed_rows(
                feed: Feed, selected_files_df: DataFrame = accepted_df
            ) -> DataFrame:
                file_metadata_df = selected_files_df.select("folder", *_ARRIVAL_ORDER)
                return join_lookup(
                    select_accepted_lines(parsed_df, feed),
                    file_metadata_df,
                    ["file_id"],
                    "inner",
                )

            latest_snapshots_df = (
                accepted_df.filter(col("feed") == ACCOUNTS.name)
                .groupBy("folder")
                .agg(F.max(struct(*_ARRIVAL_ORDER)).alias("last"))
                .select("folder", "last.*")
            )
            accounts_df = deduplicate_accounts(
                get_feed_rows(ACCOUNTS, latest_snapshots_df), ["folder"], "line_id"
            )
            superseded_df = join_lookup(
                self.accounts.read(commit_number - 1),
                latest_snapshots_df,
                ["folder"],
                "semi",
            )
            new_key_dfs = [
                get_feed_rows(PAYMENTS).select("file_id"),
                get_feed_rows(ACCOUNTS)
                .select("file_id", "account_id")
                .distinct()
                .select("file_id"),
                _find_new_key_files(
                    get_feed_rows(RISK),
                    self.flags.read(commit_number - 1),
                    "account_id",
                ),
                _find_new_key_files(
                    get_feed_rows(FRAUD),
                    self.labels.read(commit_number - 1),
                    "payment_id",
                ),
            ]
            new_key_counts_df, *_ = run_concurrently(
                self.spark,
                partial(materialize, union_all(new_key_dfs).groupBy("file_id").count()),
                partial(
                    self.payments.append,
                    get_feed_rows(PAYMENTS).drop("received_at"),
                    commit_number,
                ),
                partial(
                    self.accounts.upsert,
                    accounts_df,
                    commit_number,
                    remove=superseded_df,
                ),
                partial(
                    self.flags.upsert,
                    highest_risk(get_feed_rows(RISK), ["folder"]),
                    commit_number,
                ),
                partial(
                    self.labels.upsert,
                    latest_labels(get_feed_rows(FRAUD), ["folder"]),
                    commit_number,
                ),
            )
            entries_df = _with_state_sizes(
                validation_df,
                new_key_counts_df,
                self._ledger.read(before=commit_number),
            )
            self._ledger.append(
                entries_df.withColumn("batch", lit(commit_number).cast("bigint")),
                commit_number,
            )


def _judge(files_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Validate each file, returning its row count and its latest timestamp or rejection reason."""
    reason_stats_df = parsed_df.groupBy("file_id", "reason").agg(
        row_count().alias("row_count"),
        F.min("line_id").alias("line_id"),
        F.max(coalesce("timestamp", "opening_date", "fraud_reported_date")).alias(
            "time"
        ),
    )
    file_stats_df = reason_stats_df.groupBy("file_id").agg(
        F.sum("row_count").alias("row_count"),
        F.max("time").alias("time"),
        expr("min(IF(reason IS NULL, NULL, struct(line_id, reason))) AS fault"),
    )
    reason_sql = """IF(array_size(missing) > 0, concat('missing columns: ', array_join(missing, ', ')),
                   concat(fault.reason, ' in line ', fault.line_id))"""
    return (
        join_lookup(parse_headers(files_df), file_stats_df, ["file_id"])
        .withColumn("reason", expr(reason_sql))
        .selectExpr(
            *_ARRIVAL_ORDER,
            *_SENDER_KEYS,
            "reason",
            "reason IS NULL AS accepted",
            "coalesce(row_count, 0) AS row_count",
            "IF(reason IS NULL, time, NULL) AS latest_time",
        )
    )


def _find_new_key_files(
    incoming_df: DataFrame, state_df: DataFrame, key: str
) -> DataFrame:
    """For each key that is new to its folder, return the ``file_id`` where it first appears."""
    first_seen_df = incoming_df.groupBy("folder", key).agg(
        F.min(struct(*_ARRIVAL_ORDER)).alias("first")
    )
    existing_df = prefilter_by_keys(state_df, incoming_df, key)
    new_keys_df = join_lookup(
        first_seen_df, existing_df, ["folder", key], "anti", match_nulls=True
    )
    return new_keys_df.select("first.file_id")


def _with_state_sizes(
    validation_df: DataFrame, new_key_counts_df: DataFrame, ledger_df: DataFrame
) -> DataFrame:
    """Add ``state_rows``, computed from each file's ``count`` of new keys and the existing ledger."""
    previous_sizes_df = ledger_df.groupBy(_SENDER_KEYS).agg(
        max_by("state_rows", struct("batch", *_ARRIVAL_ORDER)).alias("before")
    )
    sender_window = Window.partitionBy(_SENDER_KEYS).orderBy(_ARRIVAL_ORDER)
    new_key_count = zeroifnull("count")
    previous_size = zeroifnull("before")
    snapshot_size = last(when(col("accepted"), new_key_count), ignorenulls=True).over(
        sender_window
    )
    state_size = when(
        col("feed") == ACCOUNTS.name, coalesce(snapshot_size, previous_size)
    ).otherwise(previous_size + F.sum(new_key_count).over(sender_window))
    joined_df = join_lookup(
        join_lookup(validation_df, new_key_counts_df, ["file_id"]),
        previous_sizes_df,
        _SENDER_KEYS,
    )
    return joined_df.withColumn("state_rows", state_size).drop("count", "before")
