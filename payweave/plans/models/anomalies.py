"""Unsupervised anomaly scoring of payments against per-account baselines.

Each signal is a log-scale anomaly score, so the signals are additive. An account's baseline is
leave-one-out (it excludes the payment being scored) and is smoothed towards a global prior, which
dominates for accounts with few payments.
"""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    get,
    greatest,
    lit,
    log,
    log1p,
    when,
)

from payweave.functions.measures import finite
from payweave.functions.times import days_between
from payweave.operators.enrich import attach_party
from payweave.operators.joins import union_all
from payweave.operators.lookups import deduplicate_accounts
from payweave.sources.tables import RawTables

# Weight of the global prior, as an equivalent number of an account's own payments.
PRIOR_PAYMENTS = 5

_HOURS_PER_DAY_PART = 3
_DAY_PARTS = 24 // _HOURS_PER_DAY_PART
# A heavy-tailed Student's t keeps a single outlier amount from dominating the other signals.
_DEGREES_OF_FREEDOM = 4
_ESTABLISHED_ACCOUNT_DAYS = 365
_NEW_ACCOUNT_DAYS = 14


def payment_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each payment's anomaly ``score`` (0 is normal), its components and the main reason."""
    tables = RawTables(spark, tables_dir)
    payments = tables.payments.withColumns(
        {
            "size": log1p(F.abs(finite(col("amount")))),
            "day_part": expr(f"INT(hour(timestamp) div {_HOURS_PER_DAY_PART})"),
        }
    )
    global_stats = payments.agg(*_log_amount_aggregates(), *_day_part_counts()).first()
    payer_stats = payments.groupBy(col("src_account_id").alias("account_id")).agg(
        *_log_amount_aggregates(), *_day_part_counts()
    )
    received = payments.selectExpr("dest_account_id AS account_id", "size")
    payee_stats = (
        union_all([received, deduplicate_accounts(tables.accounts)])
        .groupBy("account_id")
        .agg(*_log_amount_aggregates(), F.max("opening_date").alias("opening_date"))
    )

    # The same amount is scored for both payer and payee, so halve each to avoid double counting.
    signals = {
        "amount_for_payer": _amount_anomaly_score("src", global_stats) / 2,
        "amount_for_payee": _amount_anomaly_score("dest", global_stats) / 2,
        "time_of_day": _time_anomaly_score(global_stats),
        "young_payee": _account_age_anomaly_score(),
    }
    signal_scores = attach_party(
        attach_party(payments, payer_stats, "src"), payee_stats, "dest"
    ).select(
        "arrival_seq",
        "payment_id",
        *(greatest(signal, lit(0.0)).alias(name) for name, signal in signals.items()),
    )
    max_signal = greatest(*signals)
    main_reason = coalesce(
        *(when((max_signal > 0) & (col(n) == max_signal), n) for n in signals)
    )
    return signal_scores.select(
        "arrival_seq",
        "payment_id",
        sum(map(col, signals)).alias("score"),
        main_reason.alias("main_reason"),
        *signals,
    )


def _log_amount_aggregates() -> list[Column]:
    return [
        F.count("size").alias("sizes"),
        expr("coalesce(sum(size), 0) AS size_sum"),
        expr("coalesce(sum(size * size), 0) AS square_sum"),
    ]


def _day_part_counts() -> list[Column]:
    counts = [
        expr(f"count_if(day_part = {day_part})") for day_part in range(_DAY_PARTS)
    ]
    return [F.count("day_part").alias("timed"), array(*counts).alias("per_day_part")]


def _amount_anomaly_score(role: str, global_stats: Row) -> Column:
    """Score how far the log amount deviates from the mean of the party's other payments."""
    log_amount = col("size")
    prior_weight = PRIOR_PAYMENTS / max(global_stats.sizes, 1)
    count = col(f"{role}_sizes") - 1 + PRIOR_PAYMENTS
    mean = (
        col(f"{role}_size_sum") - log_amount + prior_weight * global_stats.size_sum
    ) / count
    mean_square = (
        col(f"{role}_square_sum")
        - log_amount * log_amount
        + prior_weight * global_stats.square_sum
    ) / count
    variance = greatest(mean_square - mean * mean, lit(0.01))
    squared_z_score = F.pow(log_amount - mean, 2) / variance
    return log1p(squared_z_score / _DEGREES_OF_FREEDOM) * (_DEGREES_OF_FREEDOM + 1) / 2


def _time_anomaly_score(global_stats: Row) -> Column:
    """Score how rare this time-of-day bucket is for the payer, relative to a uniform baseline."""
    global_shares = [
        (count + 1) / (global_stats.timed + _DAY_PARTS)
        for count in global_stats.per_day_part
    ]
    leave_one_out_count = get("src_per_day_part", "day_part") - 1
    prior_count = get(lit(global_shares), "day_part") * PRIOR_PAYMENTS
    share = (leave_one_out_count + prior_count) / (
        col("src_timed") - 1 + PRIOR_PAYMENTS
    )
    return -log(share * _DAY_PARTS)


def _account_age_anomaly_score() -> Column:
    """Score how new the payee's account is relative to an established account."""
    age_days = days_between("dest_opening_date", "timestamp")
    return log(
        _ESTABLISHED_ACCOUNT_DAYS
        / when(age_days < _NEW_ACCOUNT_DAYS, _NEW_ACCOUNT_DAYS).otherwise(age_days)
    )
