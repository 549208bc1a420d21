"""Account activity profiles, active account counts and payment amount quantiles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    to_date,
    when,
    xxhash64,
)

from payweave.functions.measures import finite, row_count, total
from payweave.functions.parsing import CLEAN
from payweave.functions.times import month_start
from payweave.operators.enrich import attach_labels, explode_by_party
from payweave.operators.joins import join_lookup, filter_not_null
from payweave.operators.lookups import highest_risk, get_reported_payment_labels
from payweave.sources.tables import RawTables

ACTIVITY_SPANS_DAYS = (1, 7, 30)
AMOUNT_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2**14 HyperLogLog registers keep the standard error of a distinct count below 1%.
_SKETCH_BITS = 14
# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def account_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each account's sent and received totals, counterparty and fraud counts, and flag."""
    tables = RawTables(spark, tables_dir)
    # Pre-aggregate by payer and payee so that counterparties can be counted without DISTINCT.
    pair_stats = (
        attach_labels(
            tables.payments, get_reported_payment_labels(tables.fraud_reports)
        )
        .groupBy("src_account_id", "dest_account_id")
        .agg(
            row_count().alias("payments"),
            total(col("amount")).alias("amount"),
            count_if("fraud_flag").alias("frauds"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
    )

    def build_role_aggs(
        role: str, prefix: str, counterparty_alias: str
    ) -> list[Column]:
        role_filter = f"FILTER (WHERE role = '{role}')"
        return [
            expr(f"coalesce(sum(payments) {role_filter}, 0) AS {prefix}_count"),
            expr(f"coalesce(sum(amount) {role_filter}, 0) AS {prefix}_amount"),
            expr(f"coalesce(sum(frauds) {role_filter}, 0) AS {prefix}_frauds"),
            expr(f"count(counterparty_id) {role_filter} AS {counterparty_alias}"),
        ]

    profiles = (
        filter_not_null(explode_by_party(pair_stats, "*"), "account_id")
        .groupBy("account_id")
        .agg(
            *build_role_aggs("src", "sent", "payee_count"),
            *build_role_aggs("dest", "received", "payer_count"),
            F.min("first_timestamp").alias("first_timestamp"),
            F.max("last_timestamp").alias("last_timestamp"),
        )
    )
    with_risk = join_lookup(profiles, highest_risk(tables.risk_feed), ["account_id"])
    return with_risk.fillna({"risk_flag": CLEAN})


def approx_active_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate distinct active accounts per day over trailing 1, 7 and 30 day windows.

    Payments are scanned once into daily HyperLogLog sketches, which are merged for longer windows.
    """
    payments = filter_not_null(RawTables(spark, tables_dir).payments, "timestamp")
    # Hash the IDs first because the sketch ignores empty strings.
    account_hash = when(isnotnull("account_id"), xxhash64("account_id"))
    daily_sketches = (
        explode_by_party(payments, "timestamp")
        .groupBy(to_date("timestamp").alias("day"))
        .agg(
            expr("count_if(role = 'src') AS payments"),
            hll_sketch_agg(account_hash, _SKETCH_BITS).alias("accounts"),
        )
    )

    def estimate_distinct(window_days: int) -> Column:
        sketch = hll_union_agg(when(col("days_back") < window_days, col("accounts")))
        return hll_sketch_estimate(sketch).alias(f"accounts_{window_days}d")

    return (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0, {max(ACTIVITY_SPANS_DAYS) - 1})) AS days_back"
        )
        .groupBy(date_add("day", "days_back").alias("payment_date"))
        .agg(
            expr("sum(payments) FILTER (WHERE days_back = 0) AS payment_count"),
            *map(estimate_distinct, ACTIVITY_SPANS_DAYS),
        )
        .filter("payment_count IS NOT NULL")
    )


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate monthly quantiles of reported and unreported amounts, for setting review limits."""
    tables = RawTables(spark, tables_dir)
    payments = tables.payments.filter(
        isnotnull("timestamp") & finite(col("amount")).isNotNull()
    )
    quantiles = percentile_approx(
        "amount", list(AMOUNT_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        attach_labels(payments, get_reported_payment_labels(tables.fraud_reports))
        .groupBy(month_start("timestamp").alias("month_start"), "fraud_flag")
        .agg(
            row_count().alias("payment_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(AMOUNT_QUANTILES)
            ),
        )
    )
