"""Test network jobs on dense traffic among a few accounts to stress their optimizations."""

import random
from datetime import timedelta

import pytest

from payweave.plans.network.cycles import round_trip_cycles
from payweave.plans.network.pass_through import pass_through_payments
from payweave.plans.network.spread import fraud_money_trace
from payweave.plans.specs import load_spec_sql
from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    make_payment,
    write_tables,
)

START = at("2025-03-08")


def after(hours: float, microseconds: int = 0):
    return START + timedelta(hours=hours, microseconds=microseconds)


@pytest.fixture(scope="module")
def dense_dir(tmp_path_factory):
    """Write payments skewed to one hub account, timed within a microsecond of 6-hour boundaries."""
    rng = random.Random(0)

    def sample_account():
        return rng.choice(["HUB", "HUB", "HUB", "SHOP", f"A{rng.randrange(60)}"])

    rows = [
        make_payment(
            seq,
            sample_account(),
            sample_account(),
            amount=rng.randrange(8500, 11500) / 100,
            time=after(6 * rng.randrange(60), rng.choice([0, 0, 1, -1])),
        )
        for seq in range(3000)
    ]
    reports = [(f"P{seq}", "mule", None, START) for seq in rng.sample(range(3000), 25)]
    return write_tables(
        tmp_path_factory.mktemp("dense"), payments=rows, fraud_reports=reports
    )


@pytest.mark.parametrize(
    "job", [pass_through_payments, round_trip_cycles, fraud_money_trace]
)
def test_dense_traffic_matches_sql(stressed, dense_dir, job):
    assert_matches_sql(job(stressed, dense_dir), dense_dir, load_spec_sql(job))


def test_funding_payment_is_found_among_many_near_matches(spark, tmp_path):
    rows = [
        make_payment(seq, "A", "HUB", 99.99, after(1, seq)) for seq in range(10, 5000)
    ] + [
        make_payment(1, "A", "HUB", 100.01, after(0)),
        make_payment(2, "A", "HUB", 100.0, after(1, 777)),
        make_payment(3, "HUB", "B", 100.0, after(2)),
        make_payment(4, "HUB", "B", 100.01, after(24)),
        make_payment(5, "HUB", "B", 100.01, after(24, 1)),
    ]
    matches_df = pass_through_payments(spark, write_tables(tmp_path, payments=rows))
    assert_rows(matches_df.select("out_seq", "in_seq"), [(3, 2), (4, 1)])


def test_money_is_traced_to_the_end_of_a_long_chain(spark, tmp_path):
    chain = [
        make_payment(hop, f"A{hop}", f"A{hop + 1}", time=after(24 * hop))
        for hop in range(12)
    ]
    outside_window = make_payment(12, "A12", "A13", time=after(24 * 12, 1))
    input_dir = write_tables(
        tmp_path,
        payments=[*chain, outside_window],
        fraud_reports=[("P0", None, None, START)],
    )
    traced_df = fraud_money_trace(spark, input_dir).select(
        "arrival_seq", "hops", "origin_seq"
    )
    assert_rows(traced_df, [(hop, hop, 0) for hop in range(12)])


def test_round_trip_three_day_window_is_inclusive(spark, tmp_path):
    rows = [
        make_payment(1, "A", "B", time=after(0, -1)),
        make_payment(2, "A", "B", time=after(0)),
        make_payment(3, "B", "C", time=after(1)),
        make_payment(4, "C", "A", time=after(1)),
        make_payment(5, "C", "A", time=after(72)),
    ]
    cycles_df = round_trip_cycles(spark, write_tables(tmp_path, payments=rows))
    assert_rows(cycles_df, [("A", "B", "C", START)])
