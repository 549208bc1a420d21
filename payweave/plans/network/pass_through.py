"""Detect payments that forward nearly all of a recently received amount, a money mule pattern.

Amounts are bucketed into log-scale bands, so an outgoing payment only joins to incoming payments
of a similar amount. Bands that are still hot keys use a tree search instead of the range join.
"""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    lit,
    log,
    sequence,
    shiftright,
    struct,
)

from payweave.functions.measures import finite_positive_or_null
from payweave.functions.times import MICROSECOND, epoch_micros
from payweave.operators.joins import join_lookup
from payweave.operators.recent import (
    find_hot_keys,
    join_recent_events,
    split_by_hot_keys,
)
from payweave.operators.running import aggregate_as_of, running_max, with_row_number
from payweave.sources.tables import RawTables
from payweave.storage.scratch import materialize, materialize_observed

PASS_THROUGH_WINDOW = timedelta(hours=24)
MIN_SHARE = 0.9

# Log-scale width of the range of amounts that can fund a payment. A band is slightly narrower, so
# an overlapping range always covers one of its boundaries. Any subset of a band therefore contains
# a funding amount if and only if its minimum or maximum is one.
_MAX_LOG_RATIO = -math.log(MIN_SHARE)
_BAND_WIDTH = _MAX_LOG_RATIO * 0.999
_LOG_TOLERANCE = 1e-9

_BAND_KEYS = ["account_id", "band"]
_FANOUT_BITS = 4
_MATCH_COLUMNS = [
    "out_seq",
    "account_id",
    "out_amount",
    "event_time",
    "in_seq",
    "in_amount",
]


def pass_through_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return payments that forward 90% to 100% of an amount received in the previous 24 hours.

    Each is paired with the latest matching incoming payment.
    """
    amount = col("amount")
    payments = (
        RawTables(spark, tables_dir)
        .payments.filter("src_account_id <> dest_account_id AND timestamp IS NOT NULL")
        .filter(finite_positive_or_null(amount).isNotNull())
        .withColumns(
            {"time": epoch_micros(col("timestamp")), "band": _amount_band(log(amount))}
        )
    )
    incoming = payments.selectExpr(
        "dest_account_id AS account_id",
        "band",
        "time AS event_time",
        "arrival_seq AS in_seq",
        "amount AS in_amount",
    )
    max_band = _amount_band(log(amount) + (_MAX_LOG_RATIO + _LOG_TOLERANCE))
    outgoing = payments.withColumn(
        "band", explode(sequence("band", max_band))
    ).selectExpr(
        "src_account_id AS account_id",
        "band",
        "time",
        "arrival_seq AS out_seq",
        "amount AS out_amount",
    )
    return (
        _find_funding_candidates(outgoing, incoming)
        .groupBy("out_seq", "account_id", "out_amount")
        .agg(F.max(struct("event_time", "in_seq", "in_amount")).alias("latest"))
        .select(
            "out_seq", "latest.in_seq", "account_id", "latest.in_amount", "out_amount"
        )
    )


def _find_funding_candidates(outgoing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return funding pairs, including at least the latest match per outgoing payment and band."""
    hot_keys = find_hot_keys(incoming, _BAND_KEYS, PASS_THROUGH_WINDOW)
    cold_out, hot_out = split_by_hot_keys(outgoing, hot_keys)
    cold_in, hot_in = split_by_hot_keys(incoming, hot_keys)
    pairs = (
        join_recent_events(cold_out, cold_in, _BAND_KEYS, PASS_THROUGH_WINDOW)
        .filter(_is_funded_by("in_amount"))
        .select(_MATCH_COLUMNS)
    )
    if hot_keys is None:
        return pairs
    return pairs.unionByName(
        _search_latest_funding(materialize(hot_out), materialize(hot_in))
    )


def _search_latest_funding(outgoing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Find the latest funding payment per outgoing payment and band in O(log n) steps.

    A band's incoming payments are ranked by time and grouped into a tree of contiguous runs with a
    fanout of 16. Most payments find a match in their own leaf run. The rest search top-down,
    keeping the latest run that entirely precedes them and contains a funding amount.
    """
    ranked, metrics = materialize_observed(
        with_row_number(incoming, _BAND_KEYS, ["event_time", "in_seq"], "rank"),
        F.max("rank").alias("rank"),
    )
    with_last_rank = aggregate_as_of(
        outgoing,
        ranked.selectExpr(
            *_BAND_KEYS, "event_time AS time", "in_seq AS out_seq", "rank"
        ),
        keys=_BAND_KEYS,
        time="time",
        inclusive=False,
        row_id="out_seq",
        last_rank=running_max("rank"),
    )
    probes = with_last_rank.filter("last_rank IS NOT NULL").withColumn(
        "found", lit(None).cast("bigint")
    )
    leaf_results = materialize(_search_level(probes, ranked, 0))
    tree_results = leaf_results.filter("found IS NULL")
    for shift in reversed(range(0, (metrics["rank"] + 1).bit_length(), _FANOUT_BITS)):
        tree_results = _search_level(tree_results, ranked, shift)

    matches = (
        leaf_results.unionByName(tree_results)
        .withColumnRenamed("found", "rank")
        .filter("rank IS NOT NULL")
    )
    within_window = (
        col("time") - col("event_time") <= PASS_THROUGH_WINDOW // MICROSECOND
    )
    return join_lookup(
        matches, ranked, [*_BAND_KEYS, "rank"], "inner", condition=within_window
    ).select(_MATCH_COLUMNS)


def _search_level(probes: DataFrame, ranked: DataFrame, shift: int) -> DataFrame:
    """Set ``found`` to the latest preceding run of ``2**shift`` ranks with a funding amount.

    Candidates are the children of the run found one level up and of the payment's own parent run.
    """
    runs = (
        ranked.groupBy(*_BAND_KEYS, shiftright("rank", shift).alias("run"))
        .agg(F.min("in_amount").alias("least"), F.max("in_amount").alias("greatest"))
        .withColumn("parent", shiftright("run", _FANOUT_BITS))
    )
    current_run = shiftright(col("last_rank") + 1, shift)
    parents = explode(array("found", shiftright(current_run, _FANOUT_BITS)))
    probes_by_parent = probes.withColumn("parent", parents).filter("parent IS NOT NULL")
    has_funding = (col("run") < current_run) & (
        _is_funded_by("least") | _is_funded_by("greatest")
    )
    return (
        join_lookup(
            probes_by_parent, runs, [*_BAND_KEYS, "parent"], condition=has_funding
        )
        .groupBy(probes.drop("found").columns)
        .agg(F.max("run").alias("found"))
    )


def _is_funded_by(in_amount_col: str) -> Column:
    return col("out_amount").between(col(in_amount_col) * MIN_SHARE, col(in_amount_col))


def _amount_band(log_amount: Column) -> Column:
    return floor(log_amount / _BAND_WIDTH)
