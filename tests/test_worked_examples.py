"""Test jobs against hand-computed results, covering both sides of every boundary.

The malformed lines and headers in these tests are synthetic and intentional.
"""

from datetime import date, timedelta
from math import log

import pytest

from payweave.plans.features.habits import payer_habit_features
from payweave.plans.features.skew import training_serving_skew
from payweave.plans.features.velocity import payer_velocity_features
from payweave.plans.labels.lag import label_maturity_curve, unreported_fraud_estimate
from payweave.plans.landing import loading
from payweave.plans.landing.schema_changes import schema_change_detection
from payweave.plans.quality.arrivals import feed_volume_alerts
from payweave.plans.quality.drift import amount_drift
from payweave.reporting import ReportStore
from payweave.session import MAX_JOIN_FANOUT_KEY, settings
from tests.support import (
    assert_rows,
    at,
    make_landing_tables,
    make_payment,
    to_sorted_rows,
    write_tables,
)

ACCOUNTS = "account_id,opening_date"
RISK = "account_id,risk_flag"
FRAUD_HEADER = "payment_id,fraud_type,fraud_reported_date"


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_job(job, *args, **tables):
        return job(
            spark, write_tables(tmp_path_factory.mktemp("tables"), **tables), *args
        )

    return run_job


def make_feed_landing_tables(feed: str, *files: tuple) -> dict:
    return make_landing_tables(*(("north", "any.csv", feed, *file) for file in files))


def report(payment_id: str, reported_date: str | None) -> tuple:
    return payment_id, "mule", reported_date, "2025-01-01"


def test_batch_discovery_selects_files_by_name_only(run):
    main_filename = "external_risk_feed.csv"
    tables = make_landing_tables(
        ("both", "risk_feed_batch_1.csv", "risk", RISK, "A,1", ",2"),
        (
            "both",
            "risk_feed_batch_.csv",
            "accounts",
            "risk_flag,account_id",
            "2.0,A",
            "9,B",
        ),
        ("both", main_filename, "risk", RISK, "M,2"),
        ("misnamed", "Risk_feed_batch_1.csv", "risk", RISK, "X,2"),
        ("misnamed", "risk_feed_batch_1.csv.bak", "risk", RISK, "X,2"),
        ("misnamed", main_filename, "risk", RISK, "M,1"),
        ("misnamed", main_filename, "risk", RISK, "M, 2"),
        ("rejected", "risk_feed_batch_1.csv", "risk", RISK, "A,1", "B,1,surplus"),
        ("rejected", main_filename, "risk", RISK, "M,2"),
    )
    batch_rows = [
        ("both", account_id, flag, "batches")
        for account_id, flag in [("A", 2), ("B", 0), (None, 2)]
    ]
    fallback_row = ("misnamed", "M", 2, "main")
    assert_rows(
        run(loading.risk_batch_discovery, **tables), [*batch_rows, fallback_row]
    )


def test_load_account_files_deduplicates_and_rejects_malformed_files(
    spark, run, tmp_path
):
    lines = [
        "A,2024-02-29",
        "A,2020-01-01 23:59:59.123456",
        "",
        None,
        "a,2024-01-01",
        "a,NA",
    ]
    tables = make_feed_landing_tables(
        "accounts",
        (ACCOUNTS, *lines),
        ('x,"opening_date",account_id', "1,2020-01-01,NULL", '2,2021-01-01,""'),
        (ACCOUNTS, "A,2020-01-01", "B,2023-02-29"),
        (ACCOUNTS, "A,2020-01-01 00:00:00.1234567"),
        (ACCOUNTS.upper(), "A,2020-01-01"),
        (ACCOUNTS, 'A"x,2020-01-01'),
    )
    assert_rows(
        run(loading.load_account_files, str(tmp_path), **tables),
        [
            (1, "A", at("2020-01-01 23:59:59.123456")),
            (1, "a", None),
            (2, None, at("2021-01-01")),
        ],
    )
    assert_rows(
        ReportStore(spark, str(tmp_path)).read("accounts_per_file"), [(1, 2), (2, 1)]
    )


def test_load_risk_files_reports_all_invalid_flags(spark, run, tmp_path, caplog):
    invalid_flags = [f"bad{i}" for i in range(147)] + ["9", "1.5"]
    lines = ["A,1", "B, 1", "B,02", "C,", *(f"A,{flag}" for flag in invalid_flags)]
    tables = make_feed_landing_tables(
        "risk", (RISK, *lines), (RISK, "A,2", "B"), (RISK, "A,2e0")
    )
    loaded_df = run(loading.load_risk_files, str(tmp_path), **tables)
    assert_rows(loaded_df, [(1, "A", 1), (1, "B", 2), (1, "C", 0), (3, "A", 2)])
    invalid_flags_df = ReportStore(spark, str(tmp_path)).read("invalid_risk_flags")
    assert_rows(invalid_flags_df, [(flag, 1) for flag in [*invalid_flags, None]])
    assert "counted as 0: 150" in caplog.text


def test_load_fraud_files_keeps_latest_report_per_payment(run):
    lines = ["P,z,2025-01-01", "P,a,2025-01-01 00:00:01", "P,zz,", "Q,Z,2025-01-01"]
    lines += ["Q,a,2025-01-01", "Q,,2025-01-01", "R,,", ",a,", "N/A,b,"]
    tables = make_feed_landing_tables(
        "fraud",
        (FRAUD_HEADER, *lines),
        (FRAUD_HEADER, "P,a,2025-01-01", "P,a,2025-01-01 24:00:00"),
    )
    labels = [
        ("P", "a", at("2025-01-01 00:00:01")),
        ("Q", "a", at("2025-01-01")),
        ("R", None, None),
        (None, "b", None),
    ]
    assert_rows(
        run(loading.load_fraud_files, **tables), [(1, *label, True) for label in labels]
    )


def test_detects_schema_changes(run):
    tables = make_landing_tables(
        ("north", "r.csv", "risk", RISK, "A,7", "B,NA", "C,high,surplus"),
        ("north", "r.csv", "risk", '"account_id",risk_flag', "A,high"),
        ("north", "r.csv", "risk", "risk_flag,b,Z,b,account_id"),
        ("south", "r.csv", "risk", "RISK_FLAG,account_id"),
        ("south", "r.csv", "risk", None),
        ("south", "a.csv", "accounts", ACCOUNTS, "A,2025-02-30"),
        ("south", "x.csv", "other", RISK),
    )
    assert_rows(
        run(schema_change_detection, **tables),
        [
            (1, "risk", "", "", "", False, False),
            (2, "risk", "", "", "risk_flag", False, False),
            (3, "risk", "", "Z,b", "", True, True),
            (4, "risk", "risk_flag", "RISK_FLAG", "", False, False),
            (5, "risk", "account_id,risk_flag", "", "", False, True),
            (6, "accounts", "", "", "opening_date", False, False),
        ],
    )


def test_volume_alerts_trigger_below_half_or_above_twice_the_median(run):
    # Per day: row count, days since the last delivery, median of seven deliveries, and status.
    daily_stats = [(4, 0, None, "new")] * 6 + [
        (0, 1, None, "silent"),
        (4, 0, None, "new"),
    ]
    daily_stats += [
        (2, 0, 4, "normal"),
        (8, 0, 4, "normal"),
        (0, 1, 4, "silent"),
        (0, 2, 4, "silent"),
    ]
    daily_stats += [(1, 0, 4, "low"), (9, 0, 4, "high")]
    expected = [
        ("risk_batches", date(2025, 1, day), *stats)
        for day, stats in enumerate(daily_stats, start=1)
    ]
    rows = [
        ("A", "1", 1, f"{row[1]} 23:59:59") for row in expected for _ in range(row[2])
    ]
    assert_rows(run(feed_volume_alerts, risk_batches=rows), expected)


def test_amount_on_bin_boundary_falls_into_lower_bin(run):
    january = [(float(amount), "2025-01-31 23:59:59") for amount in range(1, 11)]
    february = [
        (amount, "2025-02-01")
        for amount in (1.0, 1.0, 1.5, 9.0, 9.5, float("inf"), None)
    ]
    rows = [
        make_payment(seq, amount=amount, time=time)
        for seq, (amount, time) in enumerate(january + february)
    ]
    smoothed_shares = [
        (rows_in_bin + 1) / 15 for rows_in_bin in (2, 1, 0, 0, 0, 0, 0, 0, 1, 1)
    ]
    psi = sum((share - 0.1) * log(share / 0.1) for share in smoothed_shares)
    expected = [(date(2025, 1, 1), 10, 0.0), (date(2025, 2, 1), 5, psi)]
    assert_rows(run(amount_drift, payments=rows), expected)


def test_habit_features_use_only_strictly_earlier_payments(run):
    rows = [
        make_payment(1, "A", "B", 10.0, "2025-01-01"),
        make_payment(2, "A", "B", -50.0, "2025-01-01"),
        make_payment(3, "A", "B", 30.0, "2025-01-01 00:00:01.5"),
        make_payment(4, "A", "C", -10.0, "2025-01-01 00:01:01.5"),
        make_payment(5, "A", None, float("inf"), "2025-01-01 00:01:02"),
        make_payment(6, None),
        make_payment(7, time=None),
    ]
    assert_rows(
        run(payer_habit_features, payments=rows),
        [
            (1, 0, None, True, None),
            (2, 0, None, True, None),
            (3, 2, 1.5, False, 3.0),
            (4, 3, 60.0, True, -0.5),
            (5, 4, 0.5, None, None),
            *((seq, None, None, None, None) for seq in (6, 7)),
        ],
    )


def test_maturity_curve_includes_reports_on_last_day_of_age_window(run):
    times = [
        "2025-05-31 00:00",
        "2025-06-01 00:00",
        "2025-06-15 23:59",
        "2025-06-16 00:00",
    ]
    reports = [
        report("P0", "2025-06-15 23:59"),
        report("P1", "2025-06-17"),
        report("P2", None),
    ]
    payments = [make_payment(seq, time=time) for seq, time in enumerate(times)]
    assert_rows(
        run(label_maturity_curve, payments=payments, fraud_reports=reports),
        [
            (date(2025, 5, 26), 15, 2, 1, 50.0),
            (date(2025, 5, 26), 30, 1, 1, 100.0),
            (date(2025, 6, 9), 15, 1, 0, 0.0),
        ],
    )


def test_unreported_fraud_estimate_uses_lags_of_mature_payments(run):
    times = ["2025-05-01"] * 4 + [
        "2025-05-02",
        "2025-06-20",
        "2025-06-21",
        "2025-07-01",
    ]
    # Mature payments have lags of 60, 61 and 10 days. P5 has a negative lag; P6 is reported after the cutoff.
    reported_dates = {"P0": "2025-06-30", "P1": "2025-07-01", "P2": "2025-05-11"}
    reported_dates |= {"P5": "2025-06-01", "P6": "2025-07-01"}
    payments = [make_payment(seq, time=time) for seq, time in enumerate(times)]
    reports = [
        *(report(*item) for item in reported_dates.items()),
        report("P2", "2025-06-29"),
    ]
    assert_rows(
        run(unreported_fraud_estimate, payments=payments, fraud_reports=reports),
        [
            (date(2025, 5, 1), 4, 2, 0.0, 2.0),
            (date(2025, 5, 2), 1, 0, 0.25, 0.25),
            (date(2025, 6, 20), 1, 1, 0.25, 1.25),
            (date(2025, 6, 21), 1, 0, 0.5, 0.5),
        ],
    )


def test_earlier_sums_are_unchanged_when_account_becomes_hot_key(run):
    start = at("2025-01-03")
    amounts = [4e-10] * 120 + [0.1, 1e15, 0.2, -1e15] * 2 + [1e-30]
    rows = [
        make_payment(i, amount=amount, time=start + timedelta(seconds=i))
        for i, amount in enumerate(amounts)
    ]
    baseline_df = run(payer_velocity_features, payments=rows[:128])
    hot_key_df = run(payer_velocity_features, payments=rows).filter("arrival_seq < 128")
    assert to_sorted_rows(hot_key_df) == to_sorted_rows(baseline_df)
    assert hot_key_df.filter("arrival_seq = 100").first().amount_7d == pytest.approx(
        4e-8, rel=1e-15
    )


@pytest.mark.parametrize("max_partners", ["128", "1"])
def test_serving_features_exclude_late_arriving_payments(spark, run, max_partners):
    rows = [
        make_payment(1, "A", None, 1.0, "2025-01-02"),
        make_payment(2, "A", "B", 2.0, "2025-01-08"),
        make_payment(3, "A", None, 4.0, "2025-01-01"),
        make_payment(4, "A", "B", 8.0, "2025-01-08"),
        make_payment(5, "C", "B", float("nan"), "2025-01-07"),
        make_payment(6, "C", "B", 16.0, "2024-12-31 23:59:59.999999"),
    ]
    with settings(spark, {MAX_JOIN_FANOUT_KEY: max_partners}):
        skew_df = run(training_serving_skew, payments=rows)
    assert_rows(
        skew_df,
        [
            (1, "src", "A", 1, 0, 4.0, 0.0),
            (2, "src", "A", 2, 1, 5.0, 1.0),
            (2, "dest", "B", 1, 0, 0.0, 0.0),
            (4, "dest", "B", 1, 0, 0.0, 0.0),
            (5, "src", "C", 1, 0, 16.0, 0.0),
            (5, "dest", "B", 1, 0, 16.0, 0.0),
        ],
    )
