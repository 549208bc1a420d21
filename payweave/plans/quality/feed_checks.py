"""Row counts and validation checks for the four raw feeds."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    current_timestamp,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    row_number,
    when,
    zeroifnull,
)

from payweave.functions.measures import row_count
from payweave.functions.parsing import parse_risk_flag
from payweave.operators.joins import union_all
from payweave.operators.lookups import highest_risk, count_invalid_flags, latest_labels
from payweave.sources.tables import RawTables
from payweave.storage.scratch import new_scratch_path
from payweave.storage.tables import AppendTable, schema_to_ddl

FEED_KEYS = {
    "payments": "payment_id",
    "accounts": "account_id",
    "risk_feed": "account_id",
    "fraud_reports": "payment_id",
}


def feed_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each feed's rows before and after deduplication; payments are not deduplicated."""
    tables = RawTables(spark, tables_dir)

    def count_rows(feed: str, key: str) -> DataFrame:
        df = tables.read(feed)
        group_counts = (
            df.selectExpr("1L AS count")
            if feed == "payments"
            else df.groupBy(key).count()
        )
        return group_counts.selectExpr(
            f"'{feed}' AS feed",
            "coalesce(sum(count), 0) AS raw_rows",
            "count(*) AS kept_rows",
        )

    return union_all(count_rows(feed, key) for feed, key in FEED_KEYS.items())


def run_checks(df: DataFrame, key: str, **failure_conditions: Column) -> DataFrame:
    """Count the rows that fail each named check, and those with a null or duplicate key."""
    per_key = df.groupBy(key).agg(
        row_count().alias("_rows"),
        *(count_if(cond).alias(name) for name, cond in failure_conditions.items()),
    )
    failure_counts = {
        "null_key": when(isnull(key), col("_rows")),
        "repeated_key": when(isnotnull(key), col("_rows") - 1),
        **{name: col(name) for name in failure_conditions},
    }
    totals = per_key.agg(
        zeroifnull(F.sum("_rows")).alias("checked_rows"),
        *(
            zeroifnull(F.sum(count)).alias(name)
            for name, count in failure_counts.items()
        ),
    )
    return totals.unpivot(
        "checked_rows", list(failure_counts), "check_name", "failed_rows"
    ).selectExpr(
        "check_name", "checked_rows", "failed_rows", "failed_rows = 0 AS passed"
    )


def feed_validation_checks(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run the quality checks on the raw feeds, and append the results to a metrics table."""
    tables = RawTables(spark, tables_dir)
    is_incomplete = expr(
        "src_account_id IS NULL OR dest_account_id IS NULL OR amount IS NULL OR timestamp IS NULL"
    )
    row_checks = {
        "payments": {"incomplete": is_incomplete},
        "accounts": {"null_date": isnull("opening_date")},
        "risk_feed": {"invalid_flag": parse_risk_flag(col("risk_flag")).isNull()},
        "fraud_reports": {"null_date": isnull("fraud_reported_date")},
    }
    results = union_all(
        run_checks(tables.read(feed), key, **row_checks[feed]).selectExpr(
            f"'{feed}' AS feed", "*"
        )
        for feed, key in FEED_KEYS.items()
    ).withColumn("checked_at", current_timestamp())
    metrics_table = AppendTable(
        spark,
        store_dir or new_scratch_path(spark, "feed-checks"),
        schema_to_ddl(results),
    )
    return metrics_table.read_commit(metrics_table.append(results)).drop("checked_at")


def invalid_risk_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count risk flag values other than 0, 1 and 2 in the provider's main file and batches."""
    tables = RawTables(spark, tables_dir)
    raw_flags = union_all(
        tables.read(feed).select(lit(feed).alias("feed"), "risk_flag")
        for feed in ("risk_feed", "risk_batches")
    )
    return count_invalid_flags(raw_flags, within=["feed"])


def risk_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count accounts per risk flag, ranked by descending frequency."""
    flags = highest_risk(RawTables(spark, tables_dir).risk_feed)
    frequency_window = Window.orderBy(desc("account_count"), "risk_flag")
    return (
        flags.groupBy("risk_flag")
        .agg(row_count().alias("account_count"))
        .withColumn("position", row_number().over(frequency_window))
    )


def fraud_type_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count reported payments per fraud type, using each payment's latest report."""
    return (
        latest_labels(RawTables(spark, tables_dir).fraud_reports)
        .filter("fraud_type IS NOT NULL")
        .groupBy("fraud_type")
        .agg(row_count().alias("case_count"))
    )
