"""Analyze fraud label lag and revisions, and estimate fraud that is not yet reported."""

from datetime import datetime, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    explode,
    expr,
    lit,
    struct,
    to_date,
    try_divide,
    zeroifnull,
)

from payweave.functions.measures import percent, row_count
from payweave.functions.times import days_between, timestamp_ntz_literal, week_start
from payweave.operators.joins import join_lookup, union_all, filter_not_null
from payweave.operators.lookups import get_first_report_dates, report_sort_key
from payweave.operators.running import exact_quantiles
from payweave.plans.defaults import LABEL_CUTOFF, MAX_LAG_DAYS, MIN_LAG_DAYS
from payweave.sources.tables import RawTables
from payweave.storage.scratch import materialize

CURVE_AGES_DAYS = (15, 30, 45, 60, 90)


def label_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize payments with multiple dated reports by their first and last fraud type.

    Returns the payment count and the mean number of days between the first and last report.
    """
    reports = filter_not_null(
        RawTables(spark, tables_dir).fraud_reports, "payment_id", "fraud_reported_date"
    )
    revision_days = days_between(
        "first.fraud_reported_date", "last.fraud_reported_date"
    )
    return (
        reports.groupBy("payment_id")
        .agg(
            F.min(report_sort_key()).alias("first"),
            F.max(report_sort_key()).alias("last"),
        )
        .filter("first < last")
        .groupBy(
            col("first.fraud_type").alias("first_type"),
            col("last.fraud_type").alias("last_type"),
        )
        .agg(row_count().alias("payment_count"), avg(revision_days).alias("mean_days"))
    )


def label_lag_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize the days from payment to first report for each fraud type.

    ``expected_count`` is the number of cases within the expected lag range.
    """
    tables = RawTables(spark, tables_dir)
    reported_at = col("fraud_reported_date")
    time_to_cutoff = timestamp_ntz_literal(LABEL_CUTOFF) - reported_at
    first_reports = (
        filter_not_null(tables.fraud_reports, "fraud_reported_date")
        .groupBy("payment_id")
        .agg(F.max(struct(time_to_cutoff, "fraud_type", reported_at)).alias("first"))
        .select("payment_id", "first.fraud_type", "first.fraud_reported_date")
    )
    payments = filter_not_null(tables.payments, "timestamp")
    cases = materialize(
        join_lookup(payments, first_reports, ["payment_id"], "inner")
        .groupBy("payment_id", "fraud_type")
        .agg(F.max(days_between("timestamp", reported_at)).alias("lag"))
        .drop("payment_id")
    )
    quantile_levels = {"p50_days": Fraction(50, 100), "p90_days": Fraction(90, 100)}
    lag_stats = cases.groupBy("fraud_type").agg(
        row_count().alias("case_count"),
        F.min("lag").alias("min_days"),
        F.max("lag").alias("max_days"),
        count_if(col("lag").between(MIN_LAG_DAYS, MAX_LAG_DAYS)).alias(
            "expected_count"
        ),
    )
    quantiles = exact_quantiles(cases, ["fraud_type"], "lag", **quantile_levels)
    return join_lookup(lag_stats, quantiles, ["fraud_type"], match_nulls=True).select(
        "fraud_type",
        "case_count",
        "min_days",
        *quantile_levels,
        "max_days",
        "expected_count",
    )


def label_maturity_curve(
    spark: SparkSession, tables_dir: str, cutoff: datetime = LABEL_CUTOFF
) -> DataFrame:
    """Compute each weekly cohort's fraud rate at fixed ages, so recent cohorts are comparable."""
    lag_counts = _count_payments_by_lag(RawTables(spark, tables_dir), cutoff)
    counts_by_age = lag_counts.withColumn(
        "age_days", explode(lit(list(CURVE_AGES_DAYS)))
    ).filter("age_days <= age")
    return (
        counts_by_age.groupBy(
            week_start("payment_date").alias("week_start"), "age_days"
        )
        .agg(
            F.sum("payments").alias("payment_count"),
            expr("sum(IF(lag <= age_days, payments, 0)) AS fraud_count"),
        )
        .withColumn("fraud_pct", percent(col("fraud_count"), col("payment_count")))
    )


def unreported_fraud_estimate(
    spark: SparkSession, tables_dir: str, cutoff: datetime = LABEL_CUTOFF
) -> DataFrame:
    """Return each payment date's reported fraud count and its expected count at maturity.

    ``pending_rate`` is the fraction of mature payments first reported with a lag greater than the
    date's current age, but still within the maximum expected lag.
    """
    lag_counts = _count_payments_by_lag(
        RawTables(spark, tables_dir), cutoff
    ).withColumn("cases", expr(f"IF(lag <= {MAX_LAG_DAYS}, payments, 0)"))
    daily_counts = lag_counts.groupBy("payment_date", "age").agg(
        F.sum("payments").alias("payment_count"), F.sum("cases").alias("reported_count")
    )
    mature_lags = (
        lag_counts.filter(col("age") >= MAX_LAG_DAYS)
        .groupBy(col("lag").alias("age"))
        .agg(
            F.sum("payments").alias("mature_payments"),
            F.sum("cases").alias("mature_cases"),
        )
    )
    # An unpartitioned window is safe: there is one row per date and one per lag at any data volume.
    age_window = Window.orderBy("age")
    following_frame = age_window.rangeBetween(1, Window.unboundedFollowing)
    full_frame = age_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    pending_rate = try_divide(
        zeroifnull(F.sum("mature_cases").over(following_frame)),
        F.sum("mature_payments").over(full_frame),
    )
    return (
        union_all([daily_counts, mature_lags])
        .withColumn("pending_rate", pending_rate)
        .filter("payment_date IS NOT NULL")
        .selectExpr(
            "payment_date",
            "payment_count",
            "reported_count",
            "pending_rate",
            "reported_count + pending_rate * payment_count AS expected_count",
        )
    )


def _count_payments_by_lag(tables: RawTables, cutoff: datetime) -> DataFrame:
    """Count ``payments`` by payment date and ``lag`` to the first report, as of the cutoff.

    ``age`` is the number of days from the payment date to the last day before the cutoff.
    """
    cutoff_ts = timestamp_ntz_literal(cutoff)
    payments = tables.payments.filter(col("timestamp") < cutoff_ts)
    reports = get_first_report_dates(
        tables.fraud_reports.filter(col("fraud_reported_date") < cutoff_ts)
    )
    return (
        join_lookup(payments, reports, ["payment_id"])
        .groupBy(
            to_date("timestamp").alias("payment_date"),
            days_between("timestamp", "first_reported_at").alias("lag"),
        )
        .agg(row_count().alias("payments"))
        .withColumn(
            "age",
            days_between(
                "payment_date", timestamp_ntz_literal(cutoff - timedelta(days=1))
            ),
        )
    )
