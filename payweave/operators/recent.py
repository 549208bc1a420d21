"""Range joins and aggregations over same-key events within a lookback window.

Times are integer microseconds: ``time`` on the probe rows and ``event_time`` on the events. An
event is recent if it is strictly earlier than the probe, by at most ``lookback``.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, isnotnull

from payweave.functions.times import MICROSECOND
from payweave.operators.joins import join_lookup
from payweave.operators.running import aggregate_as_of, running_min
from payweave.session import get_max_join_fanout
from payweave.storage.scratch import materialize, materialize_with_count


def time_bucket(time_col: str, bucket_width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains ``time_col``."""
    width_micros = bucket_width // MICROSECOND
    return expr(f"({time_col} - pmod({time_col}, {width_micros})) div {width_micros}")


def find_hot_keys(
    events: DataFrame, keys: Sequence[str], lookback: timedelta
) -> DataFrame | None:
    """Return keys that exceed the join fan-out limit in any bucket, or ``None`` if none do."""
    bucket_sizes = events.groupBy(*keys, time_bucket("event_time", lookback)).count()
    hot_buckets = bucket_sizes.filter(
        col("count") > get_max_join_fanout(events.sparkSession)
    )
    hot_keys, count = materialize_with_count(hot_buckets.select(*keys).distinct())
    return hot_keys if count else None


def split_by_hot_keys(
    df: DataFrame, hot_keys: DataFrame | None
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into ``(cold, hot)`` by key. The hot side is ``None`` if ``hot_keys`` is."""
    if hot_keys is None:
        return df, None
    cold_rows, hot_rows = (
        join_lookup(df, hot_keys, hot_keys.columns, how) for how in ("anti", "semi")
    )
    return cold_rows, hot_rows


def join_recent_events(
    probes: DataFrame, events: DataFrame, keys: Sequence[str], lookback: timedelta
) -> DataFrame:
    """Join each probe to its recent events. Exclude the keys from ``find_hot_keys`` first.

    Each probe is compared only with events in its own time bucket and the previous one.
    """
    event_age = col("time") - col("event_time")
    return join_lookup(
        probes.withColumn("_block", time_bucket("time", lookback)),
        _explode_to_adjacent_buckets(events, lookback),
        [*keys, "_block"],
        "inner",
        condition=event_age.between(1, lookback // MICROSECOND),
    ).drop("_block")


def prefilter_probes(
    probes: DataFrame, events: DataFrame, keys: Sequence[str], lookback: timedelta
) -> DataFrame:
    """Return a superset of the probes that have recent events. This is cheap even for hot keys."""
    buckets = (
        _explode_to_adjacent_buckets(events, lookback)
        .select(*keys, "_block")
        .distinct()
    )
    bucketed_probes = probes.withColumn("_block", time_bucket("time", lookback))
    return join_lookup(bucketed_probes, buckets, buckets.columns, "semi").drop("_block")


def min_over_recent_events(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    lookback: timedelta,
    row_id: str,
    value_col: str,
) -> DataFrame:
    """Return each probe that has recent events, with the minimum ``value_col`` over those events."""
    hot_keys = find_hot_keys(events, keys, lookback)
    cold_events, hot_events = split_by_hot_keys(events, hot_keys)
    candidates = join_recent_events(probes, cold_events, keys, lookback).select(
        *probes.columns, value_col
    )
    if hot_keys is not None:
        hot_probes = materialize(prefilter_probes(probes, hot_events, keys, lookback))
        bucket_minima = _compute_bucket_minima(
            hot_probes, hot_events, keys, lookback, row_id, value_col
        )
        candidates = candidates.unionByName(bucket_minima)
    return candidates.groupBy(probes.columns).agg(F.min(value_col).alias(value_col))


def _explode_to_adjacent_buckets(events: DataFrame, lookback: timedelta) -> DataFrame:
    bucket = time_bucket("event_time", lookback)
    return events.withColumn("_block", explode(array(bucket, bucket + 1)))


def _compute_bucket_minima(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    lookback: timedelta,
    row_id: str,
    value_col: str,
) -> DataFrame:
    """Compute up to two minima per probe that cover its lookback window, without a pairwise join.

    The window consists of a prefix of the probe's bucket and a suffix of the previous bucket. The
    prefix uses a forward running minimum; the suffix uses a backward one, by negating the times.
    """
    lookback_micros = lookback // MICROSECOND
    scan_aliases = "AS (_direction, _scan_block, _place)"
    probe_scans = probes.withColumn("_block", time_bucket("time", lookback)).selectExpr(
        "*",
        f"stack(2, 1, _block, time, -1, _block - 1, {lookback_micros} - time + 1) {scan_aliases}",
    )
    min_per_timestamp = materialize(
        events.groupBy(*keys, "event_time").agg(F.min(value_col).alias(value_col))
    )
    event_scans = min_per_timestamp.withColumn(
        "_block", time_bucket("event_time", lookback)
    ).selectExpr(
        *keys,
        value_col,
        f"stack(2, 1, _block, event_time, -1, _block, -event_time) {scan_aliases}",
    )
    minima = aggregate_as_of(
        probe_scans,
        event_scans,
        keys=[*keys, "_direction", "_scan_block"],
        time="_place",
        row_id=row_id,
        inclusive=False,
        **{value_col: running_min(value_col)},
    )
    return minima.filter(isnotnull(value_col)).select(*probes.columns, value_col)
