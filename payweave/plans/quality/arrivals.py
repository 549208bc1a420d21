"""Monitor feed volume and arrival latency."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    date_sub,
    expr,
    get,
    lag,
    lead,
    lit,
    size,
    sort_array,
    to_date,
    when,
)

from payweave.concurrency import run_concurrently
from payweave.functions.measures import row_count
from payweave.functions.times import seconds_between
from payweave.operators.joins import union_all, filter_not_null
from payweave.operators.running import exact_quantiles, running_max, running
from payweave.plans.defaults import FRESHNESS_SLA
from payweave.sources.tables import RawTables

BASELINE_DAYS = 7


def feed_volume_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each feed's daily row count with the median of its previous seven active days.

    A day is ``low`` below half that baseline, ``high`` above twice it, and ``silent`` without rows.
    """
    tables = RawTables(spark, tables_dir)
    arrivals = union_all(
        tables.read(feed).select(
            lit(feed).alias("feed"), to_date("received_at").alias("day")
        )
        for feed in ("payments", "risk_batches", "fraud_reports")
    )
    daily_counts = arrivals.groupBy("feed", "day").count()

    feed_window = Window.partitionBy("feed").orderBy("day")
    trailing_counts = collect_list("count").over(
        feed_window.rowsBetween(1 - BASELINE_DAYS, 0)
    )
    median = get(sort_array(trailing_counts), BASELINE_DAYS // 2)
    last_covered_day = coalesce(date_sub(lead("day").over(feed_window), 1), "day")
    calendar = (
        daily_counts.withColumn(
            "median", when(size(trailing_counts) == BASELINE_DAYS, median)
        )
        .withColumn("earlier_median", lag("median").over(feed_window))
        .withColumn("last_covered_day", last_covered_day)
        .selectExpr(
            "*", "explode(sequence(0, datediff(last_covered_day, day))) AS days_stale"
        )
    )
    status_sql = """CASE WHEN row_count = 0 THEN 'silent'
                     WHEN baseline IS NULL THEN 'new'
                     WHEN 2 * row_count < baseline THEN 'low'
                     WHEN row_count > 2 * baseline THEN 'high'
                     ELSE 'normal' END"""
    return calendar.selectExpr(
        "feed",
        "date_add(day, days_stale) AS received_date",
        "IF(days_stale = 0, count, 0) AS row_count",
        "days_stale",
        "IF(days_stale = 0, earlier_median, median) AS baseline",
    ).withColumn("status", expr(status_sql))


def payment_arrival_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute delay statistics and late and out-of-order payment counts per received date."""
    payments = filter_not_null(
        RawTables(spark, tables_dir).payments, "timestamp"
    ).select(
        "arrival_seq",
        "timestamp",
        to_date("received_at").alias("received_date"),
        seconds_between(col("timestamp"), col("received_at")).alias("delay"),
    )
    probabilities = {"p50_seconds": Fraction(50, 100), "p99_seconds": Fraction(99, 100)}
    with_running_max, quantiles = run_concurrently(
        spark,
        lambda: running(
            payments, [], ["arrival_seq"], newest_so_far=running_max("timestamp")
        ),
        lambda: exact_quantiles(payments, ["received_date"], "delay", **probabilities),
    )
    daily_stats = with_running_max.groupBy("received_date").agg(
        row_count().alias("payment_count"),
        F.max("delay").alias("max_seconds"),
        count_if(col("delay") > FRESHNESS_SLA.total_seconds()).alias("late_count"),
        expr("count_if(timestamp < newest_so_far) AS out_of_order_count"),
    )
    return daily_stats.join(quantiles, "received_date").select(
        "received_date",
        "payment_count",
        *probabilities,
        "max_seconds",
        "late_count",
        "out_of_order_count"
    )
