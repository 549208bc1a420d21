"""Deduplicate the account, risk and fraud feeds to one row per key.

Deduplication uses aggregations, so a key with millions of duplicates is partially aggregated before
the shuffle. Keys are compared exactly, and null keys form one group. ``within`` lists additional
grouping columns, such as a row's source file.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from payweave.feeds import ACCOUNTS, FRAUD
from payweave.functions.measures import row_count
from payweave.functions.parsing import parse_risk_flag, repair_risk_flag
from payweave.functions.times import timestamp_ntz_literal

# Output schemas of ``highest_risk``, ``latest_labels`` and ``enrich.build_party_context``.
FLAG_SCHEMA = "account_id string, risk_flag int"
LABEL_SCHEMA = f"{FRAUD.schema}, fraud_flag boolean"
PARTY_SCHEMA = f"{ACCOUNTS.schema}, risk_flag int"


def deduplicate_accounts(
    accounts: DataFrame, within: Sequence[str] = (), order: str = "line_no"
) -> DataFrame:
    """Keep the opening date from each account's last row in file order, even if older or null."""
    return accounts.groupBy(*within, "account_id").agg(
        max_by("opening_date", order).alias("opening_date")
    )


def get_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the rows of the most recently received account snapshot."""
    latest_snapshot_at = snapshots.agg(F.max("snapshot_at")).scalar()
    return snapshots.filter(col("snapshot_at") == latest_snapshot_at)


def highest_risk(risk: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return each account's highest flag. Flags are repaired first, so an invalid 9 ranks below 1."""
    return risk.groupBy(*within, "account_id").agg(
        F.max(repair_risk_flag(col("risk_flag"))).alias("risk_flag")
    )


def count_invalid_flags(risk: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the ``row_count`` for each invalid raw flag value, which repair would set to 0."""
    return (
        risk.groupBy(*within, "risk_flag")
        .agg(row_count().alias("row_count"))
        .filter(parse_risk_flag(col("risk_flag")).isNull())
    )


def report_sort_key() -> Column:
    """Return a struct that orders reports by date and then type, with nulls first.

    The report with the highest sort key takes precedence. Breaking ties by type makes the result
    independent of arrival order.
    """
    return struct("fraud_reported_date", "fraud_type")


def tag_as_fraud(reports: DataFrame) -> DataFrame:
    """Set ``fraud_flag`` to true on every report, regardless of its type."""
    return reports.withColumn("fraud_flag", lit(True))


def latest_labels(reports: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Label each reported payment with the type and date of its latest report by report date."""
    latest = reports.groupBy(*within, "payment_id").agg(
        F.max(report_sort_key()).alias("report")
    )
    return tag_as_fraud(
        latest.select(
            *within, "payment_id", "report.fraud_type", "report.fraud_reported_date"
        )
    )


def get_reported_payment_labels(reports: DataFrame) -> DataFrame:
    """Label reported payments with ``fraud_flag`` only, which is cheaper than ``latest_labels``."""
    return tag_as_fraud(reports.select("payment_id").distinct())


def get_first_report_dates(reports: DataFrame) -> DataFrame:
    """Return ``first_reported_at`` for each payment that has a dated report."""
    return (
        reports.filter("fraud_reported_date IS NOT NULL")
        .groupBy("payment_id")
        .agg(F.min("fraud_reported_date").alias("first_reported_at"))
    )


def filter_reports_as_of(reports: DataFrame, as_of: datetime | None) -> DataFrame:
    """Keep reports dated at or before ``as_of``. If it is ``None``, keep all, even undated ones.

    Apply this before ``latest_labels``, so that a report dated after the cutoff does not supersede
    an earlier one.
    """
    if as_of is None:
        return reports
    return reports.filter(col("fraud_reported_date") <= timestamp_ntz_literal(as_of))
