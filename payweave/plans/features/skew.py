"""Detect training-serving skew caused by late-arriving payments.

Training features cover an account's full 7-day lookback window. Serving features cover only the
payments in that window that had already arrived.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    explode,
    expr,
    lit,
    sequence,
    size,
    struct,
    when,
    zeroifnull,
)

from payweave.concurrency import run_concurrently
from payweave.feeds import ROLES
from payweave.functions.measures import (
    compute_digit_units,
    finite,
    combine_amount_digits,
    row_count,
    split_amount,
)
from payweave.functions.times import MICROSECOND, epoch_micros
from payweave.operators.enrich import explode_by_party
from payweave.operators.joins import union_all, filter_not_null
from payweave.operators.recent import find_hot_keys, split_by_hot_keys, time_bucket
from payweave.operators.running import (
    aggregate_as_of,
    running_min,
    with_row_number,
    running,
    repartition_for_window,
    running_sum,
)
from payweave.plans.features.velocity import amount_digits
from payweave.sources.tables import RawTables
from payweave.storage.scratch import materialize, materialize_observed

LOOKBACK = timedelta(days=7)

_LOOKBACK_MICROS = LOOKBACK // MICROSECOND
_PARTY_KEYS = ["role", "account_id"]
_VIEWS = ("training", "serving")
# Number of consecutive payments of a hot key that are assigned to the same partition.
_RANK_BUCKET_SIZE = 4096


def training_serving_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each payment and party whose lookback window contains later-arriving payments.

    Training counts and sums cover the full window; serving ones cover only earlier arrivals.
    """
    payments = filter_not_null(
        RawTables(spark, tables_dir).payments, "timestamp"
    ).withColumns(
        {"event_time": epoch_micros(col("timestamp")), "amount": finite(col("amount"))}
    )
    party_rows = explode_by_party(payments, "arrival_seq", "event_time", "amount").drop(
        "counterparty_id"
    )
    party_rows = filter_not_null(party_rows, "account_id")
    observation = Observation()
    observed = payments.observe(observation, row_count().alias("payments"))
    hot_keys, units = run_concurrently(
        spark,
        lambda: find_hot_keys(party_rows, _PARTY_KEYS, LOOKBACK),
        lambda: compute_digit_units(observed, "amount"),
    )
    cold_df, hot_df = split_by_hot_keys(party_rows, hot_keys)
    cold_df = repartition_for_window(
        cold_df, _PARTY_KEYS, len(ROLES) * observation.get["payments"]
    )
    results = [_aggregate_by_collect_list(cold_df, units)]
    if hot_df is not None:
        results.append(_aggregate_by_bisection(materialize(hot_df), units))
    measure_cols = [
        f"{view}_{measure}" for measure in ("count", "amount") for view in _VIEWS
    ]
    mismatches = union_all(results).filter("serving_count < training_count")
    return mismatches.select("arrival_seq", *_PARTY_KEYS, *measure_cols)


def _aggregate_by_collect_list(df: DataFrame, units: Sequence[float]) -> DataFrame:
    """Aggregate non-hot keys, whose lookback windows are small enough to collect per payment."""
    window = (
        Window.partitionBy(_PARTY_KEYS)
        .orderBy("event_time")
        .rangeBetween(-_LOOKBACK_MICROS, -1)
    )
    histories = (
        df.withColumn(
            "training", collect_list(struct("arrival_seq", "amount")).over(window)
        )
        .filter("array_max(training.arrival_seq) > arrival_seq")
        .withColumn(
            "serving", expr("filter(training, past -> past.arrival_seq < arrival_seq)")
        )
    )

    def sum_digits(view: str, unit: float) -> Column:
        def add(acc: Column, payment: Column) -> Column:
            return acc + zeroifnull(*split_amount(payment["amount"], [unit]))

        return aggregate(view, lit(0).cast("bigint"), add)

    amounts = {
        view: combine_amount_digits([sum_digits(view, u) for u in units], units)
        for view in _VIEWS
    }
    return histories.select(
        "arrival_seq",
        *_PARTY_KEYS,
        *(size(view).cast("bigint").alias(f"{view}_count") for view in _VIEWS),
        *(amounts[view].alias(f"{view}_amount") for view in _VIEWS),
    )


def _aggregate_by_bisection(df: DataFrame, units: Sequence[float]) -> DataFrame:
    """Aggregate hot keys without a self-join: serving totals are training minus later arrivals.

    Each account's payments are recursively bisected by arrival rank. A payment's later arrivals
    are the second halves of the blocks that have it in their first half, and a running total by
    event time within each block gives their sums. A payment is included at a level only if it can
    be out of order with a payment in the other half. An extra top level uses weekly time buckets
    as blocks and produces the training sums.
    """
    ranked, metrics = materialize_observed(
        _with_arrival_ranks(df),
        row_count().alias("rows"),
        F.max("rank").alias("rank"),
        F.max("lateness").alias("lateness"),
    )
    top_level = metrics["rank"].bit_length()
    digits = amount_digits(units)
    measures = {"count": lit(1), **digits}
    keys = [*_PARTY_KEYS, "level", "block"]
    is_training = col("level") == top_level
    week_block = time_bucket("event_time", LOOKBACK)
    rank_block = expr("shiftright(rank, level + 1)")
    # Tasks buffer their output for a wide shuffle, so size partitions by the exploded row count.
    bucketed = ranked.withColumn("stretch", expr(f"rank div {_RANK_BUCKET_SIZE}"))
    exploded = (
        repartition_for_window(
            bucketed, [*_PARTY_KEYS, "stretch"], metrics["rows"] * top_level // 2
        )
        .withColumns(measures)
        .withColumn("level", explode(sequence(lit(0), lit(top_level))))
        .withColumn("block", when(is_training, week_block).otherwise(rank_block))
    )

    def filter_candidates(half: int, rank_bound: str) -> DataFrame:
        in_half = expr(f"bit_get(rank, level) = {half}")
        crosses_boundary = expr(
            f"shiftright({rank_bound}, level) != shiftright(rank, level)"
        )
        return exploded.filter(is_training | (in_half & crosses_boundary))

    # A payment counts for the rest of its own weekly bucket, and in the next one until it expires.
    last_block = col("block") + is_training.cast("int")
    deltas = (
        filter_candidates(1, "rank - lateness")
        .withColumn("last_block", last_block)
        .withColumn("block", explode(sequence("block", "last_block")))
        .selectExpr("*", f"stack(2, 0L, 1, {_LOOKBACK_MICROS}L, -1) AS (delay, sign)")
        .filter("sign > 0 OR block = last_block")
        .selectExpr(
            *keys,
            "arrival_seq",
            "event_time + delay AS event_time",
            *(f"sign * {name} AS {name}" for name in measures),
        )
    )
    probes = filter_candidates(0, f"rank + {metrics['lateness']}")
    totals = aggregate_as_of(
        probes.select(*keys, "arrival_seq", "event_time"),
        deltas,
        keys=keys,
        time="event_time",
        inclusive=False,
        row_id="arrival_seq",
        **{name: running_sum(name) for name in measures},
    )

    agg_exprs = []
    for view, late_weight in zip(_VIEWS, (0, -1)):
        weight = when(is_training, 1).otherwise(late_weight)
        count, *sums = (F.sum(weight * col(name)) for name in measures)
        agg_exprs += [
            count.alias(f"{view}_count"),
            combine_amount_digits(sums, units).alias(f"{view}_amount"),
        ]
    return (
        totals.filter("count > 0").groupBy("arrival_seq", *_PARTY_KEYS).agg(*agg_exprs)
    )


def _with_arrival_ranks(df: DataFrame) -> DataFrame:
    """Add each payment's arrival ``rank`` within its role and account, and its ``lateness``.

    ``lateness`` is the number of ranks by which a payment trails the earliest-arriving payment
    with a later event time, or 0 if no such payment arrived before it.
    """
    ranked = materialize(with_row_number(df, _PARTY_KEYS, ["arrival_seq"], "rank"))
    descending_keys = {"_time": -col("event_time"), "_rank": -col("rank")}
    ranked = running(
        ranked.withColumns(descending_keys),
        _PARTY_KEYS,
        list(descending_keys),
        first_rank=running_min("rank"),
    )
    return ranked.select(*df.columns, "rank", expr("rank - first_rank AS lateness"))
