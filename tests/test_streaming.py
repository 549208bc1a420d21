"""Tests for the streaming jobs. Each delivery uses a new job instance to simulate a restart."""

import gzip
import os
import random
from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from payweave.feeds import MissingColumnsError
from payweave.operators.joins import filter_not_null
from payweave.sources.deliveries import (
    DataFolder,
    InvalidDeliveryError,
    read_table_stream,
)
from payweave.sources.tables import TABLE_SCHEMAS
from payweave.storage import tables as stored_tables
from payweave.streaming.bursts import PayerBursts, find_bursts
from payweave.streaming.consolidation import (
    FolderConsolidation,
    IncrementalConsolidation,
    run_streaming_consolidation,
)
from payweave.streaming.intake import FileIngestion
from payweave.streaming.matching import PaymentDeduplicator, FraudReportMatcher
from payweave.streaming.monitoring import (
    HeavyHitterPayees,
    IngestProgress,
    WindowVolume,
)
from payweave.streaming.serving import ServingBatches
from payweave.streaming.state import (
    CurrentAccounts,
    DueLabelState,
    LabelState,
    PaymentLog,
    RiskState,
)
from tests.edge_feeds import EXPORT_RECORDS, FEEDS, read_exported_records
from tests.support import (
    make_arrow_table,
    assert_rows,
    at,
    make_df,
    make_landing_tables,
    make_payment,
    count_parquet_rows,
    to_sorted_rows,
    list_data_files,
    write_csv_files,
    write_tables,
)

PAYMENT_HEADER = FEEDS["payment_transactions"].splitlines()[0]


def write_to_inbox(spark, base_dir: Path, table_name: str, rows):
    """Write a file with reversed column order to a table's inbox and return the inbox stream."""
    inbox = base_dir / f"{table_name}, [inbox]"
    inbox.mkdir(parents=True, exist_ok=True)
    arrow_table = make_arrow_table(TABLE_SCHEMAS[table_name], rows)
    path = inbox / f"{len(list(inbox.iterdir()))}.parquet"
    pq.write_table(arrow_table.select(arrow_table.column_names[::-1]), path)
    return read_table_stream(spark, str(inbox), table_name)


@pytest.fixture
def feed(spark, tmp_path):
    """Run a job on a new delivery. With ``crash``, fail once just after the writes, then retry."""

    def run(job_class, *deliveries, crash=False, **options):
        def create_job():
            return job_class(spark, str(tmp_path / "state"), **options)

        streams = [
            write_to_inbox(spark, tmp_path, table_name, rows)
            for table_name, rows in zip(job_class.inputs, deliveries)
        ]
        if crash:
            failing_job = create_job()

            def apply_then_fail(batch_df, batch_id):
                job_class.apply(failing_job, batch_df, batch_id)
                raise InterruptedError

            failing_job.apply = apply_then_fail
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                failing_job.catch_up(*streams)
        job = create_job()
        job.catch_up(*streams)
        return job

    return run


def test_payment_log_writes_each_row_exactly_once(feed):
    rows = [
        make_payment(1),
        make_payment(2, None, " b", None, None, payment_id="P1"),
        make_payment(3),
    ]
    feed(PaymentLog, rows[:2])
    feed(PaymentLog, rows[2:], crash=True)
    log_df = feed(PaymentLog, []).result()
    assert_rows(
        log_df, to_sorted_rows(make_arrow_table(TABLE_SCHEMAS["payments"], rows))
    )


def test_crash_around_compaction_does_not_lose_or_duplicate_rows(feed, monkeypatch):
    monkeypatch.setattr(stored_tables, "WRITES_PER_FOLD", 2)
    for seq in range(3):
        log_df = feed(PaymentLog, [make_payment(seq)], crash=seq == 2).result()
    assert_rows(log_df.select("arrival_seq"), [(0,), (1,), (2,)])
    assert len(log_df.inputFiles()) == 2


def test_ingests_file_with_old_modification_time(feed, spark, tmp_path):
    feed(PaymentLog, [make_payment(1)])
    stream = write_to_inbox(spark, tmp_path, "payments", [make_payment(2)])
    os.utime(next(tmp_path.glob("payments*/1.parquet")), (1e9, 1e9))
    job = PaymentLog(spark, str(tmp_path / "state"))
    job.catch_up(stream)
    assert job.result().count() == 2


@pytest.mark.parametrize(
    ("job_class", "row", "column"),
    [
        (WindowVolume, make_payment(1), "amount"),
        (RiskState, ("A", "2", 1, "2025-01-01"), "risk_flag"),
    ],
)
def test_renamed_column_fails_stream_before_any_write(
    spark, tmp_path, job_class, row, column
):
    (table_name,) = job_class.inputs
    renamed_table = make_arrow_table(TABLE_SCHEMAS[table_name], [row]).rename_columns(
        {column: f"{column}_v2"}
    )
    pq.write_table(renamed_table, tmp_path / "sent.parquet")
    job = job_class(spark, str(tmp_path / "state"))
    expected_error = f"sent.parquet lacks required columns: {column}"
    with pytest.raises(StreamingQueryException, match=expected_error):
        job.catch_up(
            read_table_stream(spark, str(tmp_path / "sent.parquet"), table_name)
        )
    assert job.result().isEmpty()


def test_job_stays_active_with_processing_time_trigger(spark, tmp_path):
    job = PaymentLog(spark, str(tmp_path / "state"))
    query = job.start(
        write_to_inbox(spark, tmp_path, "payments", [make_payment(1)]), every="1 second"
    )
    try:
        query.processAllAvailable()
        assert query.isActive and job.result().count() == 1
    finally:
        query.stop()


def test_ingest_progress_handles_split_and_out_of_order_chunks(feed):
    feed(IngestProgress, [make_payment(1, chunk=9), make_payment(2, chunk=5)])
    job = feed(
        IngestProgress, [make_payment(3, chunk=5), make_payment(4, chunk=2)], crash=True
    )
    assert_rows(job.result(), [(2, 1, 1, 1), (5, 2, 3, 2), (9, 1, 4, 3)])


def test_late_payment_updates_its_window(feed):
    feed(
        WindowVolume,
        [
            make_payment(1, time="2025-01-01 00:14:59"),
            make_payment(2, time="2025-06-01"),
        ],
    )
    feed(WindowVolume, [make_payment(3, amount=2.5, received="2025-06-02")], crash=True)
    job = feed(
        WindowVolume, [make_payment(4, amount=float("nan")), make_payment(5, time=None)]
    )
    assert_rows(
        job.result(), [(at("2025-01-01"), 3, 12.5, 1), (at("2025-06-01"), 1, 10.0, 0)]
    )


def test_current_accounts_uses_only_latest_snapshot(feed):
    old_time = at("2025-01-01")
    new_time = at("2025-01-03")
    feed(CurrentAccounts, [(1, "A", old_time, old_time), (2, "B", old_time, old_time)])
    feed(CurrentAccounts, [(9, "B", None, new_time)], crash=True)
    feed(CurrentAccounts, [(5, "Z", old_time, at("2025-01-02"))])
    job = feed(
        CurrentAccounts, [(7, "B", old_time, new_time), (8, None, old_time, new_time)]
    )
    assert_rows(job.result(), [("B", None, new_time), (None, old_time, new_time)])


def test_risk_flag_never_decreases(feed):
    job = feed(
        RiskState, [(key, flag, 1, "2025-01-01") for key, flag in ["A1", "A9", "B2"]]
    )
    assert_rows(job.result(), [("A", 1), ("B", 2)])
    second_batch = [
        (key, flag, 2, "2025-01-02") for key, flag in ["A2", "B0", (None, "x")]
    ]
    assert_rows(
        feed(RiskState, second_batch, crash=True).result(),
        [("A", 2), ("B", 2), (None, 0)],
    )


def test_keeps_latest_dated_report_regardless_of_arrival_order(feed):
    march, april = at("2025-03-01"), at("2025-04-01")
    feed(LabelState, [("P1", "a", april, march), ("P2", "a", None, march)])
    job = feed(
        LabelState, [("P1", "z", march, april), ("P2", None, march, april)], crash=True
    )
    assert_rows(job.result(), [("P1", "a", april, True), ("P2", None, march, True)])


def test_later_poll_emits_due_reports_without_new_input(feed):
    march, april = at("2025-03-01"), at("2025-04-01")
    reports = [
        ("P1", "a", march, march),
        ("P1", "b", april, march),
        ("P2", "a", None, march),
    ]
    polls_df = feed(DueLabelState, reports, crash=True).polls(
        [at("2025-01-01"), march, april]
    )
    assert_rows(
        polls_df, [(march, "P1", "a", march, True), (april, "P1", "b", april, True)]
    )


def test_deduplicates_payments_across_restarts(feed):
    def make_payments(*payment_ids, start):
        return [
            make_payment(seq, payment_id=key)
            for seq, key in enumerate(payment_ids, start)
        ]

    feed(PaymentDeduplicator, make_payments("X", "X", None, start=1)[::-1])
    job = feed(
        PaymentDeduplicator, make_payments("X", None, "x", "x", start=4), crash=True
    )
    assert_rows(job.result().select("arrival_seq"), [(1,), (3,), (5,), (6,)])


def test_matches_payments_and_reports_once_in_either_arrival_order(feed):
    january, june = at("2025-01-01"), at("2025-06-01")
    feed(
        FraudReportMatcher,
        [make_payment(1)],
        [("P2", None, None, january), (None, "a", june, january)],
    )
    job = feed(
        FraudReportMatcher,
        [
            make_payment(2, received=june),
            make_payment(3, received=june, payment_id=None),
        ],
        [("P1", "a", june, june), ("P2", None, None, at("2025-07-01"))],
        crash=True,
    )
    matches_df = job.result().select("arrival_seq", "fraud_type", "matched_at")
    assert_rows(matches_df, [(1, "a", june), (2, None, june)])


def test_matched_at_uses_earliest_duplicate_report(feed):
    duplicate_reports = [("P1", "a", None, f"2025-0{month}-01") for month in (4, 2, 3)]
    matches_df = feed(FraudReportMatcher, [make_payment(1)], duplicate_reports).result()
    assert_rows(matches_df.select("matched_at"), [(at("2025-02-01"),)])


def test_files_are_accepted_or_rejected_in_bounded_batches(
    feed, spark, tmp_path, monkeypatch, caplog
):
    accounts_header = "account_id,opening_date"
    risk_header = "account_id,risk_flag"
    # The third and sixth files are intentionally malformed.
    files = [
        ("north", "a.csv", "accounts", accounts_header, "A,2020-01-01", "B,", "B,"),
        ("north", "r.csv", "risk", risk_header, "A,2", ",1"),
        ("north", "a.csv", "accounts", accounts_header, "C,01/02/2020 00:00:00"),
        ("north", "r.csv", "risk", risk_header, "A,1", "NA,0", "B,1"),
        ("south", "r.csv", "risk", risk_header, "A,1"),
        ("south", "r.csv", "risk", "account_id"),
        ("north", "a.csv", "accounts", accounts_header, "Z,2021-01-01", ""),
        ("north", "p.csv", "payments", PAYMENT_HEADER, "P,A,B,x,1,09/03/2025 02:30:00"),
    ]
    file_rows = make_landing_tables(*files)["landing_files"]
    options = {
        "tables_dir": write_tables(tmp_path / "tables", **make_landing_tables(*files)),
        "batch_size": 3,
    }
    feed(FileIngestion, file_rows[:2], **options)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr("payweave.streaming.intake._with_state_sizes", None)
        feed(FileIngestion, file_rows[2:], **options)
    write_tables(
        tmp_path / "tables", **make_landing_tables((*files[0], "LATE,"), *files[1:])
    )
    job = feed(FileIngestion, [], **options)

    assert_rows(
        job.result().drop("folder", "feed"),
        [
            (1, True, 3, at("2020-01-01"), 2),
            (2, True, 2, None, 2),
            (3, False, 1, None, 2),
            (4, True, 3, None, 3),
            (5, True, 1, None, 1),
            (6, False, 0, None, 1),
            (7, True, 1, at("2021-01-01"), 1),
            (8, True, 1, at("2025-03-09 02:30"), 1),
        ],
    )
    expected_reasons = [(3, "bad_time in line 3000"), (6, "missing columns: risk_flag")]
    assert_rows(job.refusals().select("file_id", "reason"), expected_reasons)
    assert_rows(job.accounts.read(), [("north", "Z", at("2021-01-01"))])
    expected_flags = [
        ("north", "A", 2),
        ("north", "B", 1),
        ("north", None, 1),
        ("south", "A", 1),
    ]
    assert_rows(job.flags.read(), expected_flags)
    assert "Files that gained lines after they were judged: 1" in caplog.text


def test_late_payment_merges_two_bursts(feed):
    def make_payments_at(*minutes):
        start = at("2025-01-01")
        return [
            make_payment(m, dest=f"B{m // 60}", time=start + timedelta(minutes=m))
            for m in minutes
        ]

    job = feed(PayerBursts, make_payments_at(0, 29, 58, 87, 116, 146, 150, 155, 185))
    assert_rows(job.result().select("payment_count"), [(5,), (3,)])
    job = feed(PayerBursts, make_payments_at(130), crash=True)
    assert_rows(
        job.result(), [("A", at("2025-01-01"), at("2025-01-01 02:35"), 9, 3, 90.0)]
    )


def test_bursts_are_independent_of_arrival_order(feed, spark):
    rng = random.Random(0)
    rows = [
        make_payment(
            seq,
            f"A{rng.randrange(60)}",
            time=at("2025-01-01") + timedelta(minutes=minute),
        )
        for seq, minute in enumerate(rng.choices(range(0, 300, 5), k=700))
    ]
    for batch in (rows[:500], rows[500:600], rows[600:]):
        job = feed(PayerBursts, batch)
    all_payments_df = filter_not_null(
        make_df(spark, TABLE_SCHEMAS["payments"], rows), "timestamp"
    )
    assert_rows(job.result(), to_sorted_rows(find_bursts(all_payments_df)))


def test_heavy_hitters_stay_within_error_bounds_with_few_counters(
    feed, spark, tmp_path
):
    rng = random.Random(0)
    payees = (
        ["early"] * 700 + [f"B{rng.randrange(900)}" for _ in range(2300)] + [None] * 50
    )
    payees = [
        key
        for i, payee in enumerate(payees)
        for key in [payee] + ["steady"] * (i % 8 == 0)
    ]
    rows = [make_payment(seq, dest=payee) for seq, payee in enumerate(payees)]
    for start in range(0, len(rows), 1200):
        batch = rows[start : start + 1200]
        job = feed(
            HeavyHitterPayees, batch, crash=start == 1200, min_share=0.1, counters=40
        )

    exact_counts = Counter(filter(None, payees))
    heavy_hitters = job.result().collect()
    assert {row.dest_account_id for row in heavy_hitters} == {"early", "steady"}
    for payee, estimate, total in heavy_hitters:
        assert total == exact_counts.total()
        assert exact_counts[payee] - total / 40 < estimate <= exact_counts[payee]
    state_sizes_df = (
        spark.read.parquet(str(tmp_path / "state/summary")).groupBy("commit").count()
    )
    assert max(size for _, size in state_sizes_df.collect()) <= 41


def test_serving_uses_only_data_received_before_batch_end(feed, tmp_path):
    batch_end = at("2025-01-01 00:15")
    tables_dir = write_tables(
        tmp_path / "raw tables, [100%]",
        account_snapshots=[
            (1, "A", "2020-01-01", "2025-01-01"),
            (2, "Z", None, batch_end),
        ],
        risk_batches=[("B", "1", 1, "2025-01-01 00:14:59"), ("B", "2", 2, batch_end)],
        fraud_reports=[("X", "mule", None, batch_end)],
    )
    feed(ServingBatches, [make_payment(1, payment_id="X")], tables_dir=tables_dir)
    second_batch = [make_payment(2, payment_id="X", received=batch_end)]
    served_df = feed(
        ServingBatches, second_batch, crash=True, tables_dir=tables_dir
    ).result()
    assert_rows(
        served_df.select(
            "batch_end", "src_opening_date", "dest_risk_flag", "fraud_flag"
        ),
        [
            (batch_end, at("2020-01-01"), 1, False),
            (at("2025-01-01 00:30"), None, 2, True),
        ],
    )


def test_later_deliveries_restate_earlier_payments(spark, tmp_path):
    def create_consolidation():
        return IncrementalConsolidation(spark, str(tmp_path / "state"))

    day = at("2025-02-01")
    create_consolidation().catch_up(
        payments=write_to_inbox(spark, tmp_path, "payments", [make_payment(1)])
    )
    assert create_consolidation().publish() == 1
    create_consolidation().catch_up(
        snapshots=write_to_inbox(
            spark, tmp_path, "account_snapshots", [(1, "A", day, day)]
        ),
        risk_batches=write_to_inbox(
            spark, tmp_path, "risk_batches", [("B", "2", 1, day)] * 2
        ),
        reports=write_to_inbox(
            spark, tmp_path, "fraud_reports", [("P1", "mule", day, day)] * 2
        ),
    )
    assert create_consolidation().publish() == 2
    for version, expected in [(1, (None, 0, False)), (2, (day, 2, True))]:
        version_df = create_consolidation().versions.read(version)
        assert_rows(
            version_df.select("src_opening_date", "dest_risk_flag", "fraud_flag"),
            [expected],
        )


def test_late_label_rewrites_one_row_and_idle_run_writes_nothing(spark, tmp_path):
    state_dir = tmp_path / "state"
    due_at = at("2025-03-01")
    consolidation = IncrementalConsolidation(spark, str(state_dir))
    consolidation.catch_up(
        payments=write_to_inbox(
            spark, tmp_path, "payments", [make_payment(seq) for seq in range(50)]
        ),
        reports=write_to_inbox(
            spark, tmp_path, "fraud_reports", [("P7", "mule", due_at, due_at)]
        ),
    )
    assert consolidation.publish(at("2025-02-01")) == 1
    files_before = list_data_files(state_dir)
    assert (
        consolidation.publish(at("2025-02-02")) == 1
        and list_data_files(state_dir) == files_before
    )
    assert consolidation.publish(due_at) == 2
    assert (
        count_parquet_rows(list_data_files(state_dir / "unified") - files_before) == 1
    )
    counts_df = consolidation.versions.read().groupBy("fraud_flag").count()
    assert_rows(counts_df, [(False, 49), (True, 1)])


@pytest.fixture
def run_folder(spark, tmp_path):
    def run(state="state", data="data", **files):
        return run_streaming_consolidation(
            spark,
            write_csv_files(tmp_path / data, **files),
            str(tmp_path / "out"),
            state_dir=str(tmp_path / state),
            ordered=True,
        )

    return run


def test_folder_consolidation_matches_batch_output_and_resumes(run_folder, tmp_path):
    summary = run_folder(**FEEDS).summary
    expected_counts = {
        "total_rows": 6,
        "accounts": 3,
        "risk_accounts": 5,
        "reported_payments": 4,
    }
    assert expected_counts.items() <= summary.items()
    # An undated report is never due.
    expected_records = EXPORT_RECORDS.replace("True,mule,\n", "False,,\n")
    assert read_exported_records(tmp_path / "out") == expected_records

    new_files = {
        "payment_transactions_2": "timestamp,amount,payment_reference,dest_account_id,"
        "src_account_id,payment_id\n2024-04-01,1,x,A,B,T9\n",
        "account_details_2999-01-01": "account_id,opening_date\nB,2021-01-01\n",
        "account_details_2000-01-01": "account_id,opening_date\nA,2000-01-01\n",
        "risk_feed_batch_1": "account_id,risk_flag\nB,1\n",
    }
    unified_df = run_folder(**new_files).table
    assert unified_df.count() == 7
    assert_rows(
        unified_df.filter("payment_id IN ('T1', 'T9')").select(
            "payment_id", "src_opening_date", "src_risk_flag", "fraud_type"
        ),
        [("T1", None, 0, "mule"), ("T9", at("2021-01-01"), 1, "takeover")],
    )

    exported_records = read_exported_records(tmp_path / "out")
    assert run_folder(state="new", data="nothing").summary["total_rows"] == 0
    assert read_exported_records(tmp_path / "out") == exported_records


def test_uses_latest_snapshot_and_ingests_gzip_files(run_folder, tmp_path):
    def run_and_get_opening_years(**snapshots):
        csv_files = {
            stem: f"account_id,opening_date\nA,{day}\n"
            for stem, day in snapshots.items()
        }
        return to_sorted_rows(
            run_folder(**csv_files).table.selectExpr("year(src_opening_date)")
        )

    (tmp_path / "data").mkdir()
    compressed = gzip.compress(f"{PAYMENT_HEADER}\nT1,A,B,x,1,2024-01-01\n".encode())
    (tmp_path / "data/payment_transactions_2.csv.gz").write_bytes(compressed)
    assert run_and_get_opening_years(account_details="2001-01-01") == [(2001,)]
    assert run_and_get_opening_years(
        **{f"account_details_{date.today()}": "2002-01-01"}
    ) == [(2002,)]
    assert run_and_get_opening_years(account_details="2003-01-01") == [(2003,)]


def test_invalid_delivery_errors_name_the_file_or_column(spark, tmp_path):
    def ingest(name, **files):
        folder = DataFolder(spark, write_csv_files(tmp_path / name, **files))
        FolderConsolidation(folder, str(tmp_path / f"{name}-state")).take_in()

    with pytest.raises(
        MissingColumnsError, match="lacks required columns: opening_date"
    ):
        ingest("renamed", account_details="account_id,opened\nA,2020-01-01\n")
    ingest("grown", risk_feed_batch_1="account_id,risk_flag\n")
    with pytest.raises(InvalidDeliveryError, match="risk_feed_batch_1.csv changed"):
        ingest("grown", risk_feed_batch_1="account_id,risk_flag\nA,2\n")
    (tmp_path / "packed").mkdir()
    (tmp_path / "packed/payment_transactions.csv.zip").write_bytes(b"PK")
    with pytest.raises(InvalidDeliveryError, match="payment_transactions.csv.zip"):
        ingest("packed")
