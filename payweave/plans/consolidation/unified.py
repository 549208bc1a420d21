"""The unified table: every delivered payment enriched with account, risk and fraud data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import lit, row_number

from payweave.operators.differences import LookupVersion, mark_differences
from payweave.operators.enrich import (
    consolidate,
    build_party_context,
    select_unified_columns,
)
from payweave.operators.joins import union_all
from payweave.operators.lookups import (
    highest_risk,
    deduplicate_accounts,
    latest_labels,
    get_latest_snapshot,
    filter_reports_as_of,
)
from payweave.plans.defaults import LABEL_CUTOFF, PREVIEW_ROWS
from payweave.sources.tables import RawTables


def build_batch_lookups(tables: RawTables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Build the batch account, risk and label lookups from the main files and all fraud reports."""
    return (
        deduplicate_accounts(tables.accounts),
        highest_risk(tables.risk_feed),
        latest_labels(tables.fraud_reports),
    )


def build_enriched_payments(tables: RawTables) -> DataFrame:
    """Enrich the payments table with the batch lookups."""
    return consolidate(tables.payments, *build_batch_lookups(tables))


def unified_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the 13-column unified table, with one row per delivered payment."""
    return select_unified_columns(build_enriched_payments(RawTables(spark, tables_dir)))


def unified_preview(
    spark: SparkSession, tables_dir: str, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first rows of the unified table in arrival order."""
    tables = RawTables(spark, tables_dir)
    head_df = tables.payments.orderBy("arrival_seq").limit(rows)
    head_df = head_df.withColumn(
        "position", row_number().over(Window.orderBy("arrival_seq"))
    )
    preview_df = consolidate(head_df, *build_batch_lookups(tables))
    return select_unified_columns(preview_df, "position").orderBy("position")


def absent_feed_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the unified table with each lookup feed missing in turn, and with all three missing."""
    tables = RawTables(spark, tables_dir)
    accounts_df, risk_df, labels_df = build_batch_lookups(tables)
    scenarios = {
        "accounts": (None, risk_df, labels_df),
        "risk": (accounts_df, None, labels_df),
        "fraud": (accounts_df, risk_df, None),
        "all": (None, None, None),
    }
    combined_df = union_all(
        consolidate(tables.payments, *lookups, allow_absent=True).withColumn(
            "absent_feed", lit(absent_feed)
        )
        for absent_feed, lookups in scenarios.items()
    )
    return select_unified_columns(combined_df, "absent_feed", "arrival_seq")


def batch_stream_reconciliation(
    spark: SparkSession, tables_dir: str, cutoff: datetime = LABEL_CUTOFF
) -> DataFrame:
    """Return the payments that differ between batch and streaming, flagging which fields differ.

    The batch run reads the main files and all fraud reports. The streaming run reads the latest
    account snapshot, the risk batches and the fraud reports as of ``cutoff``.
    """
    tables = RawTables(spark, tables_dir)
    accounts_df, risk_df, labels_df = build_batch_lookups(tables)
    batch_lookups = LookupVersion(build_party_context(accounts_df, risk_df), labels_df)
    latest_accounts_df = deduplicate_accounts(
        get_latest_snapshot(tables.account_snapshots)
    )
    stream_lookups = LookupVersion(
        build_party_context(latest_accounts_df, highest_risk(tables.risk_batches)),
        latest_labels(filter_reports_as_of(tables.fraud_reports, cutoff)),
    )
    return (
        mark_differences(tables.payments, batch_lookups, stream_lookups)
        .filter("opening_differs OR risk_differs OR label_differs")
        .select(
            "arrival_seq",
            "payment_id",
            "opening_differs",
            "risk_differs",
            "label_differs",
        )
    )
