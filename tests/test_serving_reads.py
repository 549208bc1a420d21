"""Tests for serving scan counts, shuffle volume and edge-case micro-batches."""

import pytest
from pyspark.sql.functions import col

from payweave.operators.history import (
    attach_labels_received_before,
    build_party_timeline,
    build_timeline_for_payments,
)
from payweave.operators.joins import (
    is_estimated_larger,
    is_small,
    join_lookup,
    with_row_based_size_estimate,
)
from payweave.session import settings
from payweave.sources.tables import RawTables
from payweave.storage.scratch import materialize_with_count
from payweave.streaming.serving import ServingBatches
from tests.support import assert_rows, at, make_payment, to_sorted_rows, write_tables
from tests.test_data_movement import count_shuffled_rows, get_stage_metrics

NUM_ROWS = 20_000


def test_backlog_is_scanned_once_each_for_parties_labels_and_serving(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path / "tables",
        payments=[make_payment(n, time="2025-01-02") for n in range(NUM_ROWS)],
        account_snapshots=[
            (n, f"A{n or ''}", "2020-01-01", "2025-01-01") for n in range(NUM_ROWS)
        ],
        risk_batches=[("B", "2", 1, "2025-01-01")],
        fraud_reports=[("P7", "mule", None, "2025-01-01")],
    )
    job = ServingBatches(spark, str(tmp_path / "state"), tables_dir)
    batch_df = job.transform(RawTables(spark, tables_dir).payments)
    records_read = sum(
        stage.inputRecords()
        for stage in get_stage_metrics(spark, lambda: job.apply(batch_df, 0))
    )
    batch_scans, snapshot_scans = 3, 2
    assert records_read // NUM_ROWS == batch_scans + snapshot_scans
    assert_rows(
        job.result()
        .groupBy("src_opening_date", "dest_risk_flag", "fraud_flag")
        .count(),
        [(at("2020-01-01"), 2, True, 1), (at("2020-01-01"), 2, False, NUM_ROWS - 1)],
    )


@pytest.mark.parametrize(("unreported", "orphans"), [(NUM_ROWS, 0), (0, NUM_ROWS)])
def test_label_join_does_not_shuffle_larger_side(spark, tmp_path, unreported, orphans):
    edge_cases = [
        ("X", "2025-01-01"),
        ("X", "2025-01-02"),
        ("X", "2025-01-02"),
        (None, "2025-01-02"),
    ]
    payments = [
        make_payment(n, payment_id=payment_id, time=time)
        for n, (payment_id, time) in enumerate(edge_cases)
    ]
    payments += [make_payment(n) for n in range(len(edge_cases), unreported)]
    reported_ids = ["X", "X", None, *(f"Q{n}" for n in range(orphans))]
    reports = [(payment_id, "mule", None, "2025-01-01") for payment_id in reported_ids]
    tables = RawTables(
        spark, write_tables(tmp_path, payments=payments, fraud_reports=reports)
    )
    assert is_estimated_larger(tables.payments, tables.fraud_reports) == (
        unreported > orphans
    )

    def attach_and_check_labels():
        labelled_df = attach_labels_received_before(
            tables.payments, tables.fraud_reports, "received_at"
        )
        assert_rows(
            labelled_df.filter("fraud_flag").select("arrival_seq"), [(1,), (2,)]
        )
        assert labelled_df.count() == len(payments)

    assert count_shuffled_rows(spark, attach_and_check_labels) < NUM_ROWS / 10


@pytest.mark.parametrize(
    ("size", "join"), [(10, "BroadcastHashJoin"), (NUM_ROWS, "SortMergeJoin")]
)
def test_materialized_parties_are_broadcast_only_below_threshold(
    spark, capsys, size, join
):
    accounts_df = spark.range(size).selectExpr("STRING(id) AS account_id")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "200k"}):
        parties_df, row_count = materialize_with_count(accounts_df)
        assert is_small(parties_df)
        join_lookup(
            accounts_df,
            with_row_based_size_estimate(parties_df, row_count),
            ["account_id"],
            "semi",
        ).explain()
    assert join in capsys.readouterr().out


@pytest.mark.parametrize(
    ("payments", "is_known"),
    [
        ([], False),
        ([make_payment(1, None, None, time="2025-02-01")], False),
        ([make_payment(1, time="2024-01-01")], False),
        ([make_payment(1, time=None)], True),
        ([make_payment(1, time=None), make_payment(2, time="2025-01-01")], True),
    ],
)
def test_timeline_handles_edge_case_batches(spark, tmp_path, payments, is_known):
    snapshots = [
        (1, "A", "2020-01-01", "2025-01-01"),
        (2, None, "2020-01-01", "2025-01-01"),
    ]
    tables = RawTables(
        spark, write_tables(tmp_path, payments=payments, account_snapshots=snapshots)
    )
    lookups = tables.account_snapshots, tables.risk_batches
    timeline_df = build_timeline_for_payments(
        tables.payments, col("timestamp"), *lookups
    )
    assert_rows(
        timeline_df, to_sorted_rows(build_party_timeline(*lookups)) if is_known else []
    )
