"""Tests for the command-line interface."""

import pytest

from payweave.cli import main
from payweave.plans.catalog import discover_batch_jobs
from payweave.sources.tables import TABLE_SCHEMAS
from payweave.streaming.state import PaymentLog
from tests.edge_feeds import EXPORT_RECORDS, FEEDS, read_exported_records
from tests.support import (
    assert_rows,
    make_df,
    make_payment,
    write_csv_files,
    write_tables,
)


def test_consolidate_applies_time_formats_and_writes_export(spark, tmp_path, capsys):
    reformatted_feeds = {
        stem: text.replace("2021-06-15", "06/15/2021").replace(
            "2024-05-01", "01/05/2024"
        )
        for stem, text in FEEDS.items()
    }
    data_dir = write_csv_files(tmp_path / "data", **reformatted_feeds)
    format_args = [
        "--time-format",
        "accounts=MM/dd/yyyy",
        "--time-format",
        "dd/MM/yyyy",
    ]
    main(["consolidate", data_dir, str(tmp_path / "out"), "--ordered", *format_args])
    assert read_exported_records(tmp_path / "out") == EXPORT_RECORDS
    assert "total_rows: 6" in capsys.readouterr().out


def test_stream_applies_as_of_cutoff(spark, tmp_path, capsys):
    data_dir = write_csv_files(tmp_path / "data", **FEEDS)
    main(["stream", data_dir, str(tmp_path / "out"), "--as-of", "2024-04-01"])
    assert "fraud_rows: 1" in capsys.readouterr().out


def test_run_forwards_job_specific_options(spark, tmp_path):
    reports = [
        ("P1", "a", "2025-01-01", "2025-01-01"),
        ("P2", "a", "2025-03-01", "2025-03-01"),
    ]
    tables_dir = write_tables(tmp_path, fraud_reports=reports)
    output_dir = str(tmp_path / "out")
    main(
        [
            "run",
            "labels_as_of",
            tables_dir,
            "--cutoff",
            "2025-02-01",
            "--output",
            output_dir,
        ]
    )
    assert_rows(spark.read.parquet(output_dir).select("payment_id"), [("P1",)])


def test_follow_prints_job_results(spark, tmp_path, capsys):
    tables_dir = write_tables(tmp_path, payments=[make_payment(1, dest="SHOP")])
    main(
        [
            "follow",
            "heavy_payees",
            tables_dir,
            str(tmp_path / "state"),
            "--min-share",
            "0.5",
        ]
    )
    assert "SHOP" in capsys.readouterr().out


def test_follow_processes_backlog_in_bounded_batches(spark, tmp_path):
    payments_df = make_df(
        spark, TABLE_SCHEMAS["payments"], [make_payment(seq) for seq in range(5)]
    )
    payments_df.write.option("maxRecordsPerFile", 1).parquet(
        str(tmp_path / "payments.parquet")
    )
    state_dir = str(tmp_path / "state")
    main(["follow", "payment_log", str(tmp_path), state_dir, "--files-per-batch", "2"])
    log = PaymentLog(spark, state_dir).log
    assert [log.read_commit(commit_id).count() for commit_id in range(3)] == [2, 2, 1]


def test_help_lists_every_batch_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in discover_batch_jobs())
