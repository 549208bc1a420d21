"""Individual consolidation steps as standalone jobs, for tracing the lineage of output values."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from payweave.feeds import FRAUD, PAYMENTS, UNIFIED_COLUMNS
from payweave.functions.parsing import repair_risk_flag
from payweave.operators.enrich import attach_labels, attach_parties, attach_party
from payweave.operators.joins import union_all
from payweave.operators.lookups import (
    highest_risk,
    deduplicate_accounts,
    latest_labels,
    get_reported_payment_labels,
    filter_reports_as_of,
    tag_as_fraud,
)
from payweave.plans.consolidation.unified import build_enriched_payments
from payweave.plans.defaults import LABEL_CUTOFF
from payweave.sources.tables import RawTables


def required_payment_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Select only the required payment columns, failing if any is missing."""
    return RawTables(spark, tables_dir).payments.select(*PAYMENTS.columns)


def sanitize_risk_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every row of the main risk file with its raw and sanitized flag."""
    raw_flag = col("risk_flag")
    return RawTables(spark, tables_dir).risk_feed.select(
        "account_id",
        raw_flag.alias("sent_flag"),
        repair_risk_flag(raw_flag).alias("risk_flag"),
    )


def union_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union the main risk file with the risk batches; main file rows have no batch or timestamp."""
    tables = RawTables(spark, tables_dir)
    return union_all([tables.risk_feed, tables.risk_batches])


def tag_fraud_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag every fraud report as fraud, regardless of its type."""
    return tag_as_fraud(
        RawTables(spark, tables_dir).fraud_reports.select(*FRAUD.columns)
    )


def labels_as_of(
    spark: SparkSession, tables_dir: str, cutoff: datetime = LABEL_CUTOFF
) -> DataFrame:
    """Return the fraud reports as of ``cutoff``."""
    return filter_reports_as_of(tag_fraud_flag(spark, tables_dir), cutoff)


def dedup_accounts_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the account lookup, keeping each account's last row in file order."""
    return deduplicate_accounts(RawTables(spark, tables_dir).accounts)


def dedup_risk_highest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the risk lookup, keeping each account's highest sanitized flag."""
    return highest_risk(RawTables(spark, tables_dir).risk_feed)


def dedup_fraud_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the label lookup, keeping each reported payment's latest report."""
    return latest_labels(RawTables(spark, tables_dir).fraud_reports)


def join_src_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join the payer's account opening date onto each payment."""
    return attach_party(
        _payments(spark, tables_dir), dedup_accounts_last(spark, tables_dir), "src"
    )


def join_dest_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join the payee's account opening date onto each payment."""
    accounts_df = dedup_accounts_last(spark, tables_dir)
    return attach_party(_payments(spark, tables_dir), accounts_df, "dest")


def join_src_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join the payer's risk flag onto each payment, even if the account file omits the payer."""
    return attach_party(
        _payments(spark, tables_dir), dedup_risk_highest(spark, tables_dir), "src"
    )


def join_dest_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join the payee's risk flag onto each payment, even if the account file omits the payee."""
    return attach_party(
        _payments(spark, tables_dir), dedup_risk_highest(spark, tables_dir), "dest"
    )


def join_fraud_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join the fraud label onto each payment, dropping reports with no matching payment."""
    return attach_labels(
        _payments(spark, tables_dir), dedup_fraud_latest(spark, tables_dir)
    )


def default_risk_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each payment's two risk flags and whether each was defaulted due to no risk row."""
    risk_df = dedup_risk_highest(spark, tables_dir).withColumn("listed", lit(True))
    return attach_parties(_payments(spark, tables_dir), risk_df).selectExpr(
        "arrival_seq",
        "src_risk_flag",
        "src_listed IS NULL AS src_defaulted",
        "dest_risk_flag",
        "dest_listed IS NULL AS dest_defaulted",
    )


def default_fraud_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each payment's fraud flag, which defaults to false if there is no matching report."""
    tables = RawTables(spark, tables_dir)
    payment_ids_df = tables.payments.select("arrival_seq", "payment_id")
    return attach_labels(
        payment_ids_df, get_reported_payment_labels(tables.fraud_reports)
    )


def project_unified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Select the 13 columns of the unified table in schema order."""
    return build_enriched_payments(RawTables(spark, tables_dir)).select(
        *UNIFIED_COLUMNS
    )


def _payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RawTables(spark, tables_dir).payments.select(
        "arrival_seq", *PAYMENTS.columns
    )
