"""Test that incremental jobs match a full rebuild when input arrives late or across batches."""

import pytest
from pyspark.sql.functions import count

from payweave.plans.consolidation.gold import GoldTable
from payweave.plans.history.accounts import AccountHistory
from payweave.plans.history.gate import SnapshotValidator, account_snapshot_gate
from payweave.plans.landing import bronze, dead_letters, layers
from payweave.plans.landing.loading import load_payment_files
from payweave.sources.landing import parse_lines
from payweave.sources.tables import TABLE_SCHEMAS, RawTables
from tests.support import (
    assert_rows,
    at,
    make_df,
    make_landing_tables,
    make_payment,
    count_parquet_rows,
    list_data_files,
    write_tables,
)

PAYMENT_HEADER = (
    "payment_id,src_account_id,dest_account_id,payment_reference,amount,timestamp"
)
PAYMENT_FILE = ("north", "p.csv", "payments", PAYMENT_HEADER)
FIRST = "P1,A,B,x,1,2025-01-01"
SECOND = "P2,C,B,x,2,2025-01-02"
# This line intentionally uses the wrong timestamp format.
DAY_FIRST_DATE_LINE = "P3,A,B,x,3,03/01/2025 00:00:00"


@pytest.fixture
def run(spark, tmp_path_factory, tmp_path):
    """Run a job on new raw tables, reusing the same storage directory within a test."""

    def run_job(job, **tables):
        return job(
            spark,
            write_tables(tmp_path_factory.mktemp("tables"), **tables),
            str(tmp_path),
        )

    return run_job


@pytest.fixture
def parsed_counts(monkeypatch):
    """Record the number of lines passed to each ``parse_lines`` call."""
    counts = []

    def parse_lines_spy(files_df, lines_df, *args, **kwargs):
        counts.append(lines_df.count())
        return parse_lines(files_df, lines_df, *args, **kwargs)

    for module in (dead_letters, layers):
        monkeypatch.setattr(module, "parse_lines", parse_lines_spy)
    return counts


def test_file_is_revalidated_when_lines_are_appended(run):
    def load_payment_ids(*lines):
        return run(
            load_payment_files, **make_landing_tables((*PAYMENT_FILE, *lines))
        ).select("payment_id")

    assert_rows(load_payment_ids(FIRST), [("P1",)])
    assert_rows(load_payment_ids(FIRST, SECOND), [("P1",), ("P2",)])
    assert_rows(load_payment_ids(FIRST, SECOND, DAY_FIRST_DATE_LINE), [])


def test_layers_parse_only_new_lines_and_write_only_changed_rows(
    run, parsed_counts, tmp_path
):
    run(layers.layered_refresh, **make_landing_tables((*PAYMENT_FILE, FIRST, SECOND)))
    initial_files = list_data_files(tmp_path / "gold")
    risk_file = ("north", "r.csv", "risk", "account_id,risk_flag", "A,2")
    gold_df = run(
        layers.layered_refresh,
        **make_landing_tables((*PAYMENT_FILE, FIRST, SECOND, SECOND), risk_file),
    )
    assert_rows(
        gold_df.select("line_id", "src_risk_flag"), [(1000, 2), (1001, 0), (1002, 0)]
    )
    assert parsed_counts == [2, 2]
    assert count_parquet_rows(list_data_files(tmp_path / "gold") - initial_files) == 2


def test_each_line_is_in_one_table_after_late_file_metadata_and_replay(
    spark, run, parsed_counts, tmp_path
):
    tables = make_landing_tables((*PAYMENT_FILE, FIRST, DAY_FIRST_DATE_LINE, "short"))
    orphan_lines_df = run(
        dead_letters.dead_letter_lines, landing_lines=tables["landing_lines"]
    )
    assert_rows(orphan_lines_df.select("reason"), [("unknown_feed",)] * 3)
    dead_letters_df = run(dead_letters.dead_letter_lines, **tables)
    assert_rows(
        dead_letters_df.select("line_id", "reason"),
        [(1001, "bad_time"), (1002, "field_count")],
    )
    parsed_counts.clear()
    assert_rows(
        run(dead_letters.dead_letter_replay, **tables).select("line_id"), [(1001,)]
    )
    assert parsed_counts == [0, 2]
    assert_rows(
        run(dead_letters.dead_letter_lines, **tables).select("line_id"), [(1002,)]
    )
    stored_df = (
        dead_letters.ParsedLineStore(spark, str(tmp_path)).typed["payments"].read()
    )
    assert_rows(stored_df.select("line_id"), [(1000,), (1001,)])


def test_fingerprint_collisions_are_resolved_by_comparing_content(run, monkeypatch):
    def make_colliding_fingerprints(lines_df):
        return lines_df.groupBy("file_id").agg(count("*").alias("fingerprint"))

    monkeypatch.setattr(bronze, "_fingerprints", make_colliding_fingerprints)
    file_contents = [
        (FIRST, SECOND),
        (SECOND, FIRST),
        (FIRST, SECOND),
        (SECOND, FIRST),
        (FIRST, FIRST),
    ]
    ledger_df = run(
        bronze.bronze_delivery_ledger,
        **make_landing_tables(*((*PAYMENT_FILE, *lines) for lines in file_contents)),
    )
    expected = [(1, None), (2, None), (3, 1), (4, 2), (5, None)]
    assert_rows(ledger_df.select("file_id", "duplicate_of"), expected)


def test_late_snapshot_splits_validity_interval_and_correction_merges_it(
    spark, tmp_path
):
    history = AccountHistory(spark, str(tmp_path))
    original_date = at("2020-01-01")
    changed_date = at("2021-01-01")
    day1, day2, day3 = (at(f"2025-01-0{day}") for day in (1, 2, 3))

    def merge_and_read(*rows):
        history.merge(make_df(spark, TABLE_SCHEMAS["account_snapshots"], rows))
        return history.read().drop("account_id")

    assert_rows(
        merge_and_read((1, "A", original_date, day1), (9, "A", original_date, day3)),
        [(original_date, day1, None)],
    )
    split_intervals = [
        (original_date, day1, day2),
        (changed_date, day2, day3),
        (original_date, day3, None),
    ]
    assert_rows(merge_and_read((4, "A", changed_date, day2)), split_intervals)
    assert_rows(
        merge_and_read((5, "A", original_date, day2)), [(original_date, day1, None)]
    )


def test_late_row_with_received_time_before_last_refresh_is_inserted(spark, tmp_path):
    gold = GoldTable(spark, str(tmp_path / "gold"))
    rows = [make_payment(1), make_payment(2, time=None)]
    gold.refresh(
        RawTables(spark, write_tables(tmp_path / "a", payments=rows)),
        at("2025-02-01 20:00"),
    )
    rows.append(make_payment(3, time=None, received="2025-02-01 19:59:59"))
    tables = RawTables(spark, write_tables(tmp_path / "b", payments=rows))
    report_df = gold.refresh(tables, at("2025-02-02 20:00")).drop("refreshed_at")
    assert_rows(
        report_df, [(at("2025-01-01").date(), 0, 0, 1, False), (None, 1, 0, 1, True)]
    )
    assert_rows(gold.read().select("arrival_seq"), [(1,), (2,), (3,)])


def test_partial_snapshot_is_quarantined_until_complete(spark, run, tmp_path):
    day1, day2, day3 = (at(f"2025-01-0{day}") for day in (1, 2, 3))

    def validate_snapshots(day3_size: int):
        sizes = {day1: 10, day2: 9, day3: day3_size}
        rows = [
            (100 * t.day + n, f"A{n}", None, t) for t in sizes for n in range(sizes[t])
        ]
        payments = [
            make_payment(1, "A7", "A8"),
            make_payment(2, "A9"),
            make_payment(3, "A8", received=day3),
        ]
        return run(account_snapshot_gate, account_snapshots=rows, payments=payments)

    expected = [
        (day1, None, 10, 10, 0, 0, True),
        (day2, day1, 9, 0, 1, 1, True),
        (day3, day2, 7, 0, 2, 1, False),
    ]
    assert_rows(validate_snapshots(7), expected)
    validator = SnapshotValidator(spark, str(tmp_path))
    initial_files = list_data_files(tmp_path)
    assert (validator.accounts.read().count(), validator.quarantine.read().count()) == (
        9,
        7,
    )
    validate_snapshots(7)
    assert list_data_files(tmp_path) == initial_files
    validate_snapshots(11)
    assert (validator.accounts.read().count(), validator.quarantine.read().count()) == (
        11,
        0,
    )
