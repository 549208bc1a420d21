"""Test gold refresh scan counts and the handling of edge-case and deleted rows."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from payweave.operators import joins
from payweave.plans.consolidation.gold import GoldTable
from payweave.sources.tables import RawTables
from tests.support import assert_rows, at, make_payment, list_data_files, write_tables
from tests.test_data_movement import get_stage_metrics

NUM_PAYMENTS = 20_000
FIRST_DAY = at("2025-02-01 20:00")
SECOND_DAY = at("2025-02-02 20:00")
LATE_REPORT = [("P1", "mule", None, "2025-02-02")]


@pytest.fixture
def gold(spark, tmp_path):
    return GoldTable(spark, str(tmp_path / "gold"))


@pytest.fixture
def raw(spark, tmp_path_factory):
    def make_raw_tables(payments):
        raw_dir = tmp_path_factory.mktemp("raw")
        return RawTables(
            spark, write_tables(raw_dir, payments=payments, fraud_reports=LATE_REPORT)
        )

    return make_raw_tables


def test_refresh_scans_payments_four_times_and_skips_unchanged_partitions(
    spark, gold, raw
):
    unchanged = [make_payment(n, time="2025-01-02") for n in range(2, NUM_PAYMENTS + 1)]
    tables = raw([make_payment(1), *unchanged])
    gold.refresh(tables, FIRST_DAY)
    stages = get_stage_metrics(spark, lambda: gold.refresh(tables, SECOND_DAY))
    payment_scans, stored_id_scans = 4, 1
    records_read = sum(stage.inputRecords() for stage in stages)
    assert records_read // NUM_PAYMENTS == payment_scans + stored_id_scans
    assert_rows(
        gold.read().groupBy("fraud_flag").count(),
        [(True, 1), (False, NUM_PAYMENTS - 1)],
    )


def test_payment_is_inserted_once_regardless_of_received_time(gold, raw):
    existing = [make_payment(1), make_payment(5, time=None)]
    gold.refresh(raw([*existing, make_payment(6)]), FIRST_DAY)
    redelivered = make_payment(6, received="2025-02-02")
    backdated = make_payment(7, payment_id="P1")
    recent = [
        make_payment(n, None, None, None, None, FIRST_DAY, payment_id=None)
        for n in (2, 8)
    ]
    report_df = gold.refresh(
        raw([*existing, redelivered, backdated, *recent]), SECOND_DAY
    )
    assert_rows(
        report_df.drop("refreshed_at"),
        [(date(2025, 1, 1), 1, 1, 1, True), (None, 2, 0, 1, True)],
    )
    assert_rows(gold.read().select("arrival_seq"), [(n,) for n in (1, 2, 5, 6, 7, 8)])


def test_prefilter_false_positives_do_not_duplicate_payments(gold, raw, monkeypatch):
    monkeypatch.setattr(joins, "_FILTER_WORDS", 1)
    tables = raw([make_payment(n, payment_id=f"P{n % 10}") for n in range(300)])
    for day in (FIRST_DAY, SECOND_DAY):
        gold.refresh(tables, day)
    stored_df = gold.read().select("arrival_seq", "fraud_flag")
    assert_rows(stored_df, [(n, n % 10 == 1) for n in range(300)])


def test_partition_rewrite_drops_payments_deleted_from_raw_table(gold, raw):
    gold.refresh(raw([make_payment(1), make_payment(2), make_payment(3)]), FIRST_DAY)
    gold.refresh(raw([make_payment(1), make_payment(2)]), SECOND_DAY)
    assert_rows(
        gold.read().select("arrival_seq", "fraud_flag"), [(1, True), (2, False)]
    )


def test_partition_rewrite_restores_rows_missing_from_gold_table(gold, raw, tmp_path):
    tables = raw([make_payment(1), make_payment(2)])
    gold.refresh(tables, FIRST_DAY)
    for file in list_data_files(tmp_path / "gold/unified"):
        pq.write_table(pq.read_schema(file).empty_table(), file)
        file.with_name(f".{file.name}.crc").unlink()
    gold.refresh(tables, SECOND_DAY)
    assert_rows(
        gold.read().select("arrival_seq", "fraud_flag"), [(1, True), (2, False)]
    )
