"""Velocity features: what an account sent or received in trailing windows before each payment.

A window includes its start and excludes the payment's own timestamp. Most accounts use plain
sliding windows. For a hot key, those would re-aggregate the full week for every row in a single
task, so hot keys use running totals instead: a payment is added at its timestamp and subtracted
one window length later. Both strategies sum the amounts' exact digits and give identical results.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    greatest,
    isnull,
    lag,
    lit,
    posexplode,
    size,
)

from payweave.concurrency import run_concurrently
from payweave.functions.measures import (
    compute_digit_units,
    finite,
    combine_amount_digits,
    row_count,
    split_amount,
)
from payweave.functions.times import MICROSECOND, epoch_micros
from payweave.operators.joins import union_all, filter_not_null
from payweave.operators.recent import find_hot_keys, split_by_hot_keys, time_bucket
from payweave.operators.running import (
    aggregate_as_of,
    repartition_for_window,
    running_sum,
)
from payweave.sources.tables import RawTables
from payweave.storage.scratch import materialize

Windows = Mapping[str, timedelta]

PAYER_WINDOWS = {
    "1h": timedelta(hours=1),
    "24h": timedelta(hours=24),
    "7d": timedelta(days=7),
}
PAYEE_WINDOWS = {"7d": timedelta(days=7)}

_ACCOUNT_KEYS = ["account_id"]
_ROW_KEYS = ["arrival_seq", "account_id", "event_time"]


def payer_velocity_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the payer's payment count and total for the hour, day and week before each payment."""
    return compute_trailing_totals(
        RawTables(spark, tables_dir).payments, "src_account_id", PAYER_WINDOWS
    )


def payee_inflow_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the payee's inflow and exact distinct payer count for the week before each payment."""
    payments = RawTables(spark, tables_dir).payments
    return compute_trailing_totals(
        payments, "dest_account_id", PAYEE_WINDOWS, count_payers=True
    )


def compute_trailing_totals(
    payments: DataFrame, account_col: str, windows: Windows, count_payers: bool = False
) -> DataFrame:
    """Compute ``count_<window>`` and ``amount_<window>`` for each ``arrival_seq`` and window.

    ``count_payers`` also adds ``payers_<window>``. All features are null for payments with a null
    timestamp or a null ``account_col``.
    """
    valid_df = filter_not_null(payments, account_col, "timestamp").select(
        "arrival_seq",
        col(account_col).alias("account_id"),
        epoch_micros(col("timestamp")).alias("event_time"),
        finite(col("amount")).alias("amount"),
        *([col("src_account_id").alias("payer")] if count_payers else []),
    )
    hot_keys, units = run_concurrently(
        payments.sparkSession,
        lambda: find_hot_keys(valid_df, _ACCOUNT_KEYS, max(windows.values())),
        lambda: compute_digit_units(valid_df, "amount"),
    )
    cold_df, hot_df = split_by_hot_keys(valid_df, hot_keys)
    cold_df = repartition_for_window(cold_df, _ACCOUNT_KEYS, payments.count())
    results = [_aggregate_by_sliding_windows(cold_df, windows, units, count_payers)]
    if hot_df is not None:
        results.append(
            _aggregate_by_running_totals(hot_df, windows, units, count_payers)
        )
    invalid_df = payments.filter(isnull(account_col) | isnull("timestamp")).select(
        "arrival_seq"
    )
    return union_all([*results, invalid_df])


def amount_digits(units: Sequence[float]) -> dict[str, Column]:
    """Split ``amount`` into one digit expression per unit, keyed by column name."""
    digits = split_amount(col("amount"), units)
    return {f"digit{index}": digit for index, digit in enumerate(digits)}


def _aggregate_by_sliding_windows(
    payments: DataFrame, windows: Windows, units: Sequence[float], count_payers: bool
) -> DataFrame:
    account_window = Window.partitionBy(_ACCOUNT_KEYS).orderBy("event_time")
    digits = amount_digits(units)
    features = []
    for window_name, duration in windows.items():
        frame = account_window.rangeBetween(-(duration // MICROSECOND), -1)
        features.append(row_count().over(frame).alias(f"count_{window_name}"))
        if count_payers:
            payer_count = size(collect_set("payer").over(frame))
            features.append(payer_count.cast("bigint").alias(f"payers_{window_name}"))
        sums = [F.sum(digit).over(frame) for digit in digits]
        features.append(
            combine_amount_digits(sums, units).alias(f"amount_{window_name}")
        )
    return payments.withColumns(digits).select("arrival_seq", *features)


def _aggregate_by_running_totals(
    payments: DataFrame, windows: Windows, units: Sequence[float], count_payers: bool
) -> DataFrame:
    payments, digits = materialize(payments), amount_digits(units)
    deltas = [_build_window_deltas(payments, windows, {"count": lit(1), **digits})]
    if count_payers:
        deltas += [
            materialize(_build_distinct_payer_deltas(payments, *window))
            for window in windows.items()
        ]
    events = union_all(deltas)
    totals = aggregate_as_of(
        payments.select(_ROW_KEYS),
        events,
        keys=_ACCOUNT_KEYS,
        time="event_time",
        row_id="arrival_seq",
        inclusive=False,
        **{name: running_sum(name) for name in events.columns if name not in _ROW_KEYS},
    )
    for window_name in windows:
        sum_cols = [f"{digit}_{window_name}" for digit in digits]
        amount = combine_amount_digits([col(name) for name in sum_cols], units)
        totals = totals.withColumn(f"amount_{window_name}", amount).drop(*sum_cols)
    return totals.drop("account_id", "event_time")


def _build_window_deltas(
    payments: DataFrame, windows: Windows, measures: dict[str, Column]
) -> DataFrame:
    """Build the deltas that each payment contributes to each window's total of each measure."""
    # Step 0 adds the payment to all windows; step n subtracts it from the n-th window.
    delays = [0, *(duration // MICROSECOND for duration in windows.values())]
    return (
        payments.withColumns(measures)
        .select("*", posexplode(lit(delays)).alias("step", "delay"))
        .selectExpr(
            "arrival_seq",
            "account_id",
            "event_time + delay AS event_time",
            *(
                f"CASE step WHEN 0 THEN {name} WHEN {step} THEN -{name} END AS {name}_{window_name}"
                for step, window_name in enumerate(windows, start=1)
                for name in measures
            ),
        )
    )


def _build_distinct_payer_deltas(
    payments: DataFrame, window_name: str, duration: timedelta
) -> DataFrame:
    """Build distinct payer count deltas as payers enter and leave an account's trailing window.

    Within a time bucket of one window length, only a payer's first and last payments matter, since
    no gap between them can exceed the window. This leaves at most one row per account, payer and
    bucket for the ``lag`` below.
    """
    pair_keys = ["account_id", "payer"]
    buckets = (
        filter_not_null(payments, "payer")
        .groupBy(*pair_keys, time_bucket("event_time", duration))
        .agg(
            F.min("event_time").alias("first"),
            (F.max("event_time") + duration // MICROSECOND).alias("until"),
        )
    )
    previous_expiry = lag("until").over(Window.partitionBy(pair_keys).orderBy("first"))
    return (
        buckets.withColumn("since", greatest("first", previous_expiry))
        .selectExpr(
            "account_id", "stack(2, since, 1, until, -1) AS (event_time, change)"
        )
        .groupBy("account_id", "event_time")
        .agg(F.sum("change").alias(f"payers_{window_name}"))
    )
