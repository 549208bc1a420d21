"""Summary metrics for the unified table. Counts are of payment rows, including redeliveries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, to_date

from payweave.feeds import ROLES
from payweave.functions.measures import percent, row_count, total
from payweave.functions.parsing import CLEAN
from payweave.operators.enrich import attach_labels, attach_parties
from payweave.operators.lookups import (
    highest_risk,
    deduplicate_accounts,
    get_reported_payment_labels,
)
from payweave.plans.consolidation.unified import build_enriched_payments
from payweave.sources.tables import RawTables
from payweave.storage.scratch import new_scratch_path
from payweave.storage.tables import UpsertTable, schema_to_ddl


def _time_range_metrics() -> list[Column]:
    return [
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    ]


def _matched_pct(role: str) -> Column:
    return percent(count(f"{role}_opening_date"), row_count()).alias(
        f"{role}_matched_pct"
    )


def _coverage_metrics(role: str) -> list[Column]:
    matched_count = count(f"{role}_opening_date")
    return [
        matched_count.alias(f"{role}_matched"),
        (row_count() - matched_count).alias(f"{role}_missing"),
        _matched_pct(role),
    ]


def _flagged(role: str) -> Column:
    return count_if(col(f"{role}_risk_flag") > CLEAN).alias(f"{role}_flagged")


def _fraud_metrics() -> list[Column]:
    fraud_count = count_if("fraud_flag")
    return [
        fraud_count.alias("fraud_rows"),
        percent(fraud_count, row_count()).alias("fraud_pct"),
    ]


def summary_metrics() -> list[Column]:
    """Return the run summary's aggregate expressions, for ``agg`` or ``observe`` during a write."""
    party_metrics = [
        metric
        for role in ROLES
        for metric in (*_coverage_metrics(role), _flagged(role))
    ]
    return [
        row_count().alias("total_rows"),
        *_time_range_metrics(),
        *party_metrics,
        *_fraud_metrics(),
    ]


def unified_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize the row count, time range, account coverage, flagged payments and fraud rate."""
    return build_enriched_payments(RawTables(spark, tables_dir)).agg(*summary_metrics())


def payment_time_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the earliest and latest payment timestamps."""
    return RawTables(spark, tables_dir).payments.agg(*_time_range_metrics())


def account_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the payments with and without an account opening date, for payer and payee."""
    tables = RawTables(spark, tables_dir)
    enriched_df = attach_parties(tables.payments, deduplicate_accounts(tables.accounts))
    return enriched_df.agg(
        *(metric for role in ROLES for metric in _coverage_metrics(role))
    )


def flagged_payment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the payments with a flagged payer and those with a flagged payee."""
    tables = RawTables(spark, tables_dir)
    enriched_df = attach_parties(tables.payments, highest_risk(tables.risk_feed))
    return enriched_df.agg(*map(_flagged, ROLES))


def fraud_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the number of payments reported as fraud and their percentage of all payments."""
    tables = RawTables(spark, tables_dir)
    return attach_labels(
        tables.payments, get_reported_payment_labels(tables.fraud_reports)
    ).agg(*_fraud_metrics())


def daily_quality_metrics(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute volume, account coverage, flagged percentage and fraud rate per payment date.

    Results are upserted by date into a metrics table, which is returned, so reruns are idempotent.
    """
    daily_df = (
        build_enriched_payments(RawTables(spark, tables_dir))
        .groupBy(to_date("timestamp").alias("payment_date"))
        .agg(
            row_count().alias("payment_count"),
            total(col("amount")).alias("amount_sum"),
            *map(_matched_pct, ROLES),
            *(
                percent(_flagged(role), row_count()).alias(f"{role}_flagged_pct")
                for role in ROLES
            ),
            percent(count_if("fraud_flag"), row_count()).alias("fraud_pct"),
        )
    )
    path = store_dir or new_scratch_path(spark, "daily-metrics")
    metrics_table = UpsertTable(
        spark, path, schema_to_ddl(daily_df), keys=["payment_date"]
    )
    metrics_table.upsert(daily_df)
    return metrics_table.read()
