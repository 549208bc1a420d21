"""Batch pipeline that reads the four CSV feeds from a directory and exports the unified table."""

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from payweave.concurrency import run_concurrently
from payweave.feeds import ACCOUNTS, FRAUD, PAYMENTS, RISK, Feed
from payweave.operators.enrich import consolidate, select_unified_columns
from payweave.operators.lookups import (
    highest_risk,
    deduplicate_accounts,
    latest_labels,
    filter_reports_as_of,
)
from payweave.plans.consolidation.summary import summary_metrics
from payweave.plans.defaults import PREVIEW_ROWS
from payweave.reporting import ReportStore
from payweave.sinks.csv_export import require_replaceable, write_unified_csv
from payweave.sources.csv_feeds import (
    STANDARD_DIALECT,
    CsvDialect,
    resolve_feed_path,
    read_csv_feed,
)
from payweave.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_observed,
)

logger = logging.getLogger(__name__)

# Metric names for the row counts of the three lookup tables in the run summary.
LOOKUP_SIZE_METRICS = ("accounts", "risk_accounts", "reported_payments")


@dataclass(frozen=True)
class ConsolidationRun:
    """The result of a run: the unified table, a preview of its first rows, and summary metrics."""

    table: DataFrame
    preview: DataFrame
    summary: dict[str, Any]


def run_batch_consolidation(
    spark: SparkSession,
    data_dir: str,
    output: str,
    as_of: datetime | None = None,
    ordered: bool = False,
    dialect: CsvDialect = STANDARD_DIALECT,
    report_dir: str | None = None,
) -> ConsolidationRun:
    """Consolidate the four CSV feeds in ``data_dir`` and export the result to ``output``.

    All fraud reports are used unless ``as_of`` sets a cutoff. ``ordered`` preserves the payments'
    file order in the export, which requires a sort. The table is fully materialized before
    ``output`` is modified, so a missing feed, a missing column or malformed input fails the run
    and leaves the previous export intact.

    Invalid risk flags and the counts per risk flag and fraud type are written to ``report_dir``,
    which defaults to ``<output>_reports``.
    """
    require_replaceable(spark, output)
    report_store = ReportStore(spark, report_dir or f"{output.rstrip('/')}_reports")

    def read_feed(feed: Feed) -> DataFrame:
        return read_csv_feed(
            spark, feed, [resolve_feed_path(spark, data_dir, feed)], dialect
        )

    def load_risk_lookup() -> tuple[DataFrame, int]:
        risk_df = materialize(read_feed(RISK).drop("line_no"))
        report_store.warn_of_invalid_flags(risk_df)
        return materialize_with_count(highest_risk(risk_df))

    payments_df, *lookup_results = run_concurrently(
        spark,
        lambda: materialize(read_feed(PAYMENTS)),
        lambda: materialize_with_count(deduplicate_accounts(read_feed(ACCOUNTS))),
        load_risk_lookup,
        lambda: materialize_with_count(
            latest_labels(filter_reports_as_of(read_feed(FRAUD), as_of))
        ),
    )
    lookups, lookup_sizes = zip(*lookup_results)
    _, flags_df, labels_df = lookups
    enriched_df = consolidate(
        payments_df if ordered else payments_df.drop("line_no"), *lookups
    )
    (unified_df, metrics), *_ = run_concurrently(
        spark,
        partial(materialize_observed, enriched_df, *summary_metrics()),
        partial(
            report_store.publish,
            "accounts_per_risk_flag",
            flags_df.groupBy("risk_flag").count(),
        ),
        partial(
            report_store.publish,
            "payments_per_fraud_type",
            labels_df.groupBy("fraud_type").count(),
        ),
    )
    write_unified_csv(unified_df, output, order="line_no" if ordered else None)

    summary = metrics | dict(zip(LOOKUP_SIZE_METRICS, lookup_sizes))
    logger.info("Exported the unified table to %s: %s", output, summary)
    head_df = consolidate(payments_df.orderBy("line_no").limit(PREVIEW_ROWS), *lookups)
    preview_df = select_unified_columns(head_df.orderBy("line_no"))
    return ConsolidationRun(select_unified_columns(unified_df), preview_df, summary)
