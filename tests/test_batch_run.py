"""Tests for the batch pipeline, from CSV feed ingestion to CSV export."""

import csv
import gzip
import io
import random
from itertools import product

import pytest
from pyspark.errors import PySparkException

from payweave.feeds import (
    ACCOUNTS,
    CONTEXT_COLUMNS,
    RISK,
    MissingFeedError,
    MissingColumnsError,
)
from payweave.operators.enrich import consolidate
from payweave.operators.lookups import (
    FLAG_SCHEMA,
    LABEL_SCHEMA,
    highest_risk,
    deduplicate_accounts,
)
from payweave.plans.consolidation.batch_run import run_batch_consolidation
from payweave.plans.consolidation.export import unified_csv_export
from payweave.plans.consolidation.unified import build_batch_lookups
from payweave.reporting import ReportStore
from payweave.session import settings
from payweave.sinks.csv_export import export_unless_empty
from payweave.sources.csv_feeds import CsvDialect, read_csv_feed, resolve_risk_paths
from payweave.sources.csv_records import UnclosedQuoteError
from payweave.sources.tables import TABLE_SCHEMAS, RawTables
from tests.edge_feeds import EXPORT_RECORDS, FEEDS, read_exported_records
from tests.support import assert_rows, at, make_df, make_payment, write_csv_files

PAYMENT_HEADER = FEEDS["payment_transactions"].splitlines()[0] + "\n"


@pytest.fixture
def run(spark, tmp_path):
    def run_batch(options=None, **feed_overrides):
        data_dir = write_csv_files(tmp_path / "data", **FEEDS | feed_overrides)
        output_dir = str(tmp_path / "out")
        return run_batch_consolidation(
            spark, data_dir, output_dir, ordered=True, **options or {}
        )

    return run_batch


def test_produces_export_reports_and_warnings(spark, run, tmp_path, caplog):
    result = run()
    assert read_exported_records(tmp_path / "out") == EXPORT_RECORDS
    assert [row.payment_id for row in result.preview.collect()] == [
        "T1",
        "T2",
        "T2",
        "T3",
        "T4",
    ]
    assert result.summary == {
        "total_rows": 6,
        "first_timestamp": at("2024-03-01 09:00"),
        "last_timestamp": at("2024-03-04 13:00"),
        "src_matched": 4,
        "src_missing": 2,
        "src_matched_pct": 400 / 6,
        "src_flagged": 4,
        "dest_matched": 3,
        "dest_missing": 3,
        "dest_matched_pct": 50.0,
        "dest_flagged": 4,
        "fraud_rows": 5,
        "fraud_pct": 500 / 6,
        "accounts": 3,
        "risk_accounts": 5,
        "reported_payments": 5,
    }
    assert "'7'" in caplog.text and "'high'" in caplog.text
    reports = ReportStore(spark, str(tmp_path / "out_reports"))
    assert_rows(reports.read("invalid_risk_flags"), [("7", 1), ("high", 1), (None, 1)])
    assert_rows(
        reports.read("payments_per_fraud_type"),
        [("mule", 3), ("takeover", 1), (None, 1)],
    )


def test_uses_fraud_reports_as_of_cutoff(run):
    fraud_df = run({"as_of": at("2024-04-10")}).table.filter("fraud_flag")
    expected = [("T1", "takeover"), ("T2", "mule"), ("T2", "mule")]
    assert_rows(fraud_df.select("payment_id", "fraud_type"), expected)


def test_columns_resolve_by_name_and_rerun_overwrites_export(run, tmp_path):
    run(payment_transactions=PAYMENT_HEADER + "T0,A,B,x,1,2024-01-01\n")
    rows = [line.split(",") for line in FEEDS["account_details"].splitlines()[1:]]
    header = '\N{BYTE ORDER MARK}"opening_date",amount,account_id,opening_date\r\n\r\n'
    run(
        account_details=header
        + "".join(f"{date},1,{account_id},never\r\n" for account_id, date in rows)
    )
    assert read_exported_records(tmp_path / "out") == EXPORT_RECORDS


def test_empty_payments_produce_header_only_export(run, tmp_path):
    summary = run(payment_transactions=PAYMENT_HEADER).summary
    assert (summary["total_rows"], summary["fraud_pct"]) == (0, None)
    assert read_exported_records(tmp_path / "out") == ""


def test_error_lists_all_missing_columns(run):
    with pytest.raises(MissingColumnsError, match="fraud_type, fraud_reported_date"):
        run(historical_fraud_cases="payment_id,FRAUD_TYPE\n")


def test_missing_feed_error_includes_file_name(spark, tmp_path):
    other_feeds = {stem: text for stem, text in FEEDS.items() if stem != RISK.file_stem}
    with pytest.raises(FileNotFoundError, match=RISK.file_name):
        run_batch_consolidation(
            spark, write_csv_files(tmp_path, **other_feeds), str(tmp_path / "out")
        )


def test_malformed_input_fails_run_and_preserves_previous_export(run, tmp_path):
    run()
    # These lines are intentionally malformed.
    malformed_cases = [
        (
            "payment_transactions",
            "T6,A,B,x,1,2024-02-30",
            "malformed timestamp.*2024-02-30",
        ),
        ("payment_transactions", "T6,A,B,x,ten,2024-02-01", "malformed amount.*ten"),
        ("account_details", ",soon\n,2024-01-01", "malformed opening_date.*soon"),
        ("external_risk_feed", "A,1,2", "more fields than the header"),
    ]
    for stem, line, message in malformed_cases:
        with pytest.raises(PySparkException, match=message):
            run(**{stem: f"{FEEDS[stem]}{line}\n"})
    with pytest.raises(UnclosedQuoteError, match="external_risk_feed.csv"):
        run(external_risk_feed='account_id,risk_flag\nA,"1\nB,2\nC,2\n')
    assert read_exported_records(tmp_path / "out") == EXPORT_RECORDS


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    data_dir = write_csv_files(tmp_path, **FEEDS)
    for output_path in (data_dir, f"{data_dir}/{RISK.file_name}"):
        with pytest.raises(FileExistsError):
            run_batch_consolidation(spark, data_dir, output_path)
    assert len(list(tmp_path.glob("*.csv"))) == 4


def test_deduplication_keeps_last_row_across_file_splits(spark, tmp_path):
    dates = [f"{year}-01-01" for year in range(2999, 1999, -1)]
    write_csv_files(
        tmp_path,
        big="account_id,opening_date\n" + "".join(f"A,{date}\n" for date in dates),
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "900"}):
        accounts_df = read_csv_feed(spark, ACCOUNTS, [str(tmp_path)])
        assert accounts_df.select("line_no.file_block_start").distinct().count() > 10
        assert_rows(deduplicate_accounts(accounts_df), [("A", at("2000-01-01"))])


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_file_splits_preserve_quoted_newlines_and_row_order(spark, tmp_path, line_end):
    rng = random.Random(0)
    parts = ["a", "é", ",", '"', "\n", "\r\n", "\n\n", " ", "b" * 30]
    rows = [(f"A{n}", "x" + "".join(rng.choices(parts, k=n % 7))) for n in range(600)]
    rows[300] = ("long", "line\n" * 1000)
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_end)
    writer.writerows([(), RISK.columns, *rows[:9], (), *rows[9:]])
    write_csv_files(tmp_path, big=buffer.getvalue())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        parsed_rows = sorted(read_csv_feed(spark, RISK, [str(tmp_path)]).collect())
    assert len({row.line_no.file_block_start for row in parsed_rows}) > 10
    assert [row[1:] for row in parsed_rows] == rows


@pytest.mark.parametrize(
    ("lines", "message"),
    # These files are intentionally malformed.
    [
        ('\nA,"oops\nB,2\nC,"oops\n', "bad quoting in line 4 of .*broken.csv"),
        ('\nA,1\nB,"2"x\n', "bad quoting in line 3 of .*broken.csv"),
        ("\rA,1\rB,2\r", "must end in LF or CRLF in .*broken.csv"),
    ],
)
def test_malformed_records_raise_even_when_all_columns_are_pruned(
    spark, tmp_path, lines, message
):
    write_csv_files(tmp_path, broken=f"account_id,risk_flag{lines}")
    with pytest.raises(PySparkException, match=message):
        read_csv_feed(spark, RISK, [str(tmp_path)]).count()


def test_reads_part_files_with_mixed_compression_and_column_order(spark, tmp_path):
    (tmp_path / "part-1.csv.gz").write_bytes(
        gzip.compress(b"opening_date,account_id\n,A\n,B\n")
    )
    write_csv_files(tmp_path, **{"part-2": "account_id,opening_date\nA,2024-01-01\n"})
    accounts_df = deduplicate_accounts(read_csv_feed(spark, ACCOUNTS, [str(tmp_path)]))
    assert_rows(accounts_df, [("A", at("2024-01-01")), ("B", None)])


def test_parses_custom_time_format_and_missing_trailing_fields(spark, tmp_path):
    write_csv_files(
        tmp_path, accounts="account_id,opening_date\nA,02/03/2024\nB,2024-01-01\nC\n"
    )
    accounts_df = read_csv_feed(
        spark, ACCOUNTS, [str(tmp_path)], CsvDialect(time_format="dd/MM/yyyy")
    )
    expected = [("A", at("2024-03-02")), ("B", at("2024-01-01")), ("C", None)]
    assert_rows(accounts_df.drop("line_no"), expected)


def test_risk_batches_take_precedence_over_main_file(spark, tmp_path):
    def read_risk_flags():
        return highest_risk(
            read_csv_feed(spark, RISK, resolve_risk_paths(spark, str(tmp_path)))
        )

    write_csv_files(tmp_path, external_risk_feed="account_id,risk_flag\nM,2\n")
    assert_rows(read_risk_flags(), [("M", 2)])
    write_csv_files(
        tmp_path,
        risk_feed_batch_1="account_id,risk_flag\nA,2\n",
        risk_feed_batch_2="risk_flag,account_id\n1,A\n1,B\n",
        risk_feed_backup="account_id,risk_flag\nZ,2\n",
    )
    assert_rows(read_risk_flags(), [("A", 2), ("B", 1)])


def test_missing_feeds_raise_by_default(spark, empty_dir):
    tables = RawTables(spark, empty_dir)
    with pytest.raises(MissingFeedError, match="accounts, fraud"):
        consolidate(tables.payments, None, build_batch_lookups(tables)[1], None)


@pytest.mark.parametrize("present", list(product([True, False], repeat=3)), ids=str)
def test_missing_feed_affects_only_its_own_columns(spark, present):
    date = at("2024-01-01")
    lookups = [
        make_df(spark, ACCOUNTS.schema, [("A", date)]),
        make_df(spark, FLAG_SCHEMA, [("B", 2)]),
        make_df(spark, LABEL_SCHEMA, [("P1", "mule", date, True)]),
    ]
    payments_df = make_df(spark, TABLE_SCHEMAS["payments"], [make_payment(1)])
    input_lookups = [
        lookup if is_present else None for lookup, is_present in zip(lookups, present)
    ]
    expected_dates = (date, None) if present[0] else (None, None)
    expected_flags = (0, 2) if present[1] else (0, 0)
    expected_label = (True, "mule", date) if present[2] else (False, None, None)
    unified_df = consolidate(payments_df, *input_lookups, allow_absent=True)
    assert unified_df.dtypes[-7:] == list(CONTEXT_COLUMNS.items())
    assert_rows(
        unified_df.select(*CONTEXT_COLUMNS),
        [expected_dates + expected_flags + expected_label],
    )


def test_raw_table_with_missing_columns_raises(spark, tmp_path):
    make_df(spark, "account_id string", []).write.parquet(
        str(tmp_path / "accounts.parquet")
    )
    with pytest.raises(MissingColumnsError, match="line_no, opening_date"):
        RawTables(spark, str(tmp_path)).read("accounts")


def test_exported_files_match_returned_records_in_order(spark, awkward_dir, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        records = unified_csv_export(spark, awkward_dir, str(tmp_path)).collect()
    assert len(list(tmp_path.glob("part-*.csv"))) > 1
    assert read_exported_records(tmp_path) == "".join(
        f"{line}\n" for _, line in sorted(records)
    )


def test_empty_or_missing_table_preserves_previous_export(
    run, spark, empty_dir, tmp_path, caplog
):
    run()
    unified_csv_export(spark, empty_dir, str(tmp_path / "out"))
    assert not export_unless_empty(None, str(tmp_path / "out"))
    assert read_exported_records(tmp_path / "out") == EXPORT_RECORDS
    assert caplog.text.count("left as it was") == 2
