"""Test running aggregates and time-range lookups against brute force, with hot-key splitting."""

import math
import random
from datetime import timedelta
from fractions import Fraction

import pytest
from hypothesis import HealthCheck, given, strategies
from hypothesis import settings as example_settings
from pyspark.sql.functions import expr, spark_partition_id

from payweave.operators.recent import find_hot_keys, min_over_recent_events
from payweave.operators.running import (
    aggregate_as_of,
    exact_quantiles,
    running_max,
    running_min,
    with_row_number,
    running,
    running_sum,
)
from payweave.plans.features.velocity import payer_velocity_features
from payweave.session import MAX_JOIN_FANOUT_KEY, settings
from tests.support import assert_rows, at, make_df, make_payment, write_tables


def make_skewed_rows(seed, num_rows, time_bound):
    """Generate (id, key, time, value) rows skewed towards one key and one timestamp."""
    rng = random.Random(seed)
    return [
        (
            row_id,
            rng.choice(["hot", "hot", None, f"k{rng.randrange(30)}"]),
            rng.choice([7, rng.randrange(-time_bound, time_bound)]),
            rng.choice([None, *range(-9, 10)]),
        )
        for row_id in range(num_rows)
    ]


SCHEMA = "id bigint, key string, time bigint, value bigint"


@pytest.mark.parametrize("keys", [["key"], []], ids=["per key", "whole table"])
def test_running_aggregates(stressed, keys):
    rows = make_skewed_rows(0, 3000, 500)
    values_by_key, expected = {}, []
    for row in sorted(rows, key=lambda row: (row[2], row[0])):
        values = values_by_key.setdefault(row[1] if keys else None, [])
        values += [] if row[3] is None else [row[3]]
        expected.append(
            (*row, sum(values), min(values, default=None), max(values, default=None))
        )

    aggregates = {
        "total": running_sum("value"),
        "least": running_min("value"),
        "most": running_max("value"),
    }
    assert_rows(
        running(make_df(stressed, SCHEMA, rows), keys, ["time", "id"], **aggregates),
        expected,
    )


def test_rows_with_same_key_and_timestamp_are_split_across_partitions(stressed):
    df = stressed.range(40_000).selectExpr("id", "id * 0 AS key", "id * 0 AS time")
    with settings(stressed, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_df = with_row_number(df, ["key"], ["time", "id"], "rank")
        partition_counts_df = ranked_df.groupBy(spark_partition_id()).agg(
            expr("count_if(rank = id + 1)")
        )
        sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(sizes) == 40_000
    assert max(sizes) < 40_000 / 3


@pytest.mark.parametrize("inclusive", [True, False])
def test_aggregate_as_of(stressed, inclusive):
    probes = [row[:3] for row in make_skewed_rows(1, 600, 50)]
    events = [row for row in make_skewed_rows(2, 600, 50) if row[3] is not None]

    def sum_as_of(key, time):
        cutoff = time + 1 if inclusive else time
        return sum(
            event[3] for event in events if event[1] == key and event[2] < cutoff
        )

    result = aggregate_as_of(
        make_df(stressed, "id bigint, key string, time bigint", probes),
        make_df(stressed, SCHEMA, events),
        ["key"],
        "time",
        inclusive,
        row_id="id",
        total=running_sum("value"),
    )
    assert_rows(result, [(*probe, sum_as_of(*probe[1:])) for probe in probes])


@given(strategies.lists(strategies.integers(-5, 40), min_size=1, max_size=200))
@example_settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
def test_exact_quantiles(stressed, values):
    quantiles = {
        "low": Fraction(1, 10),
        "median": Fraction(1, 2),
        "high": Fraction(99, 100),
    }
    df = make_df(
        stressed, "key string, value bigint", [(None, v) for v in [*values, None]]
    )
    expected = [
        sorted(values)[math.ceil(quantile * len(values)) - 1]
        for quantile in quantiles.values()
    ]
    assert_rows(exact_quantiles(df, ["key"], "value", **quantiles), [(None, *expected)])


@pytest.mark.parametrize("partners, crowded", [("1000", False), ("3", True)])
def test_recent_minimum_matches_for_join_and_scan_strategies(
    stressed, partners, crowded
):
    lookback = timedelta(microseconds=10)
    probes = [row[:3] for row in make_skewed_rows(3, 500, 100)]
    events = [
        (key, time, row_id) for row_id, key, time, _ in make_skewed_rows(4, 300, 100)
    ]
    expected = [
        (row_id, key, time, min(recent))
        for row_id, key, time in probes
        if (
            recent := [
                v for k, t, v in events if key and k == key and time - 10 <= t < time
            ]
        )
    ]
    with settings(stressed, {MAX_JOIN_FANOUT_KEY: partners}):
        events_df = make_df(
            stressed, "key string, event_time bigint, value bigint", events
        )
        probes_df = make_df(stressed, "id bigint, key string, time bigint", probes)
        assert (find_hot_keys(events_df, ["key"], lookback) is not None) == crowded
        assert_rows(
            min_over_recent_events(
                probes_df, events_df, ["key"], lookback, "id", "value"
            ),
            expected,
        )


@pytest.mark.parametrize(
    "partners", ["1000", "1"], ids=["sliding windows", "running totals"]
)
def test_large_amounts_do_not_cause_precision_loss_in_later_windows(
    spark, tmp_path, partners
):
    amounts = {
        0: 0.07,
        1: 1e300,
        2: 1e22,
        3: 0.01,
        70: 3e17,
        71: 0.02,
        131: 1.0,
        400: 1.0,
    }
    rows = [
        make_payment(
            minute, amount=amount, time=at("2025-01-01") + timedelta(minutes=minute)
        )
        for minute, amount in amounts.items()
    ]
    with settings(spark, {MAX_JOIN_FANOUT_KEY: partners}):
        features_df = payer_velocity_features(
            spark, write_tables(tmp_path, payments=rows)
        )
    sums = dict(features_df.select("arrival_seq", "amount_1h").collect())
    assert sums == {
        0: 0.0,
        1: 0.07,
        2: 1e300,
        3: 1e300,
        70: 0.0,
        71: 3e17,
        131: 0.02,
        400: 0.0,
    }
