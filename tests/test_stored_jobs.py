"""Tests for jobs that persist tables: output, idempotent reruns and crash recovery."""

import pytest

from payweave.functions.times import timestamp_ntz_literal
from payweave.operators.enrich import select_unified_columns
from payweave.plans.consolidation.gold import GoldTable
from payweave.plans.consolidation.label_merge import LabelledPayments, late_label_merge
from payweave.plans.consolidation.steps import join_fraud_labels
from payweave.plans.consolidation.summary import daily_quality_metrics
from payweave.plans.history.accounts import AccountHistory, account_history
from payweave.plans.labels.training_set import matured_labels
from payweave.plans.landing.bronze import BronzeTable
from payweave.plans.landing.dead_letters import (
    ParsedLineStore,
    dead_letter_lines,
    dead_letter_replay,
)
from payweave.plans.landing.layers import (
    LayerCheckError,
    MedallionPipeline,
    check_line_counts,
    check_unique_keys,
    layered_refresh,
)
from payweave.plans.landing.loading import load_payment_files
from payweave.plans.quality.feed_checks import feed_validation_checks
from payweave.plans.specs import load_spec_sql
from payweave.sources.landing import filter_lines_by_files
from payweave.sources.tables import RawTables
from payweave.storage.tables import AppendTable
from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    make_df,
    make_payment,
    to_sorted_rows,
    list_data_files,
    write_tables,
)

PAYMENT_HEADER = (
    "payment_id,src_account_id,dest_account_id,payment_reference,amount,timestamp"
)


@pytest.fixture
def deliveries(tmp_path):
    """Synthetic payment files: one valid, one with renamed columns and one with malformed lines."""
    headers = {1: PAYMENT_HEADER, 2: PAYMENT_HEADER.upper() + "_V2", 3: PAYMENT_HEADER}
    lines = [
        (1, "P1,A,B,x,1,2025-01-01"),
        (2, "P2,A,B,x,2,2025-01-02"),
        (3, "P3,A,B,x,3,2025-01-03"),
        (3, "P4,A,B,x,4,04/01/2025 00:00:00"),
        (3, 'P5,A,B,"x,5,2025-01-05'),
        (3, ""),
    ]
    return write_tables(
        tmp_path / "tables",
        landing_files=[
            (
                file_id,
                "north",
                f"{file_id}.csv",
                "payments",
                header,
                f"2025-02-0{file_id}",
            )
            for file_id, header in headers.items()
        ],
        landing_lines=[(line_id, *line) for line_id, line in enumerate(lines, start=1)],
    )


def test_rejected_files_are_logged_and_accepted_files_load_once(
    spark, deliveries, tmp_path, caplog
):
    for _ in range(2):
        loaded_df = load_payment_files(spark, deliveries, str(tmp_path / "store"))
        assert_rows(loaded_df.select("payment_id"), [("P1",)])
    assert str(PAYMENT_HEADER.split(",")) in caplog.text
    assert "'bad_line_id': 4, 'bad_line_reason': 'bad_time'" in caplog.text


def test_dead_letter_replay_moves_each_recovered_line_once(spark, deliveries, tmp_path):
    store_dir = str(tmp_path / "store")
    assert dead_letter_lines(spark, deliveries, store_dir).count() == 3
    store = ParsedLineStore(spark, store_dir)
    assert_rows(store.typed["payments"].read().select("line_id"), [(1,), (3,)])
    for _ in range(2):
        assert_rows(
            dead_letter_replay(spark, deliveries, store_dir).select("line_id"),
            [(2,), (4,)],
        )
    assert_rows(
        store.typed["payments"].read().select("line_id"), [(1,), (2,), (3,), (4,)]
    )
    assert_rows(
        store.dead_letters.read().select("line_id", "reason"), [(5, "bad_quoting")]
    )


def test_bronze_ingests_each_file_once_partitioned_by_feed_and_date(
    spark, deliveries, tmp_path
):
    tables = RawTables(spark, deliveries)
    bronze = BronzeTable(spark, str(tmp_path / "bronze"))
    first_file_df = tables.landing_files.filter("file_id = 1")
    assert (
        bronze.land(
            first_file_df, filter_lines_by_files(tables.landing_lines, first_file_df)
        )
        == 1
    )
    for _ in range(2):
        assert bronze.land(tables.landing_files, tables.landing_lines) == 2
    assert_rows(bronze.files(), to_sorted_rows(tables.landing_files))
    assert_rows(
        bronze.lines().select(tables.landing_lines.columns),
        to_sorted_rows(tables.landing_lines),
    )
    assert (
        len(list(tmp_path.glob("bronze/*/feed=payments/arrival_date=2025-02-0?"))) == 3
    )


def test_incremental_layer_refresh_matches_full_build_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    tables = RawTables(spark, awkward_dir)
    # Lines from the other files arrive before their landing_files rows.
    north_files_df = tables.landing_files.filter("folder = 'north'")
    MedallionPipeline(spark, str(tmp_path)).refresh(
        north_files_df, tables.landing_lines
    )
    layered_refresh(spark, awkward_dir, str(tmp_path))
    files_before = list_data_files(tmp_path)
    gold_df = layered_refresh(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(gold_df, awkward_dir, load_spec_sql(layered_refresh))
    assert list_data_files(tmp_path) == files_before


def test_layer_checks_detect_missing_lines_and_duplicate_keys(spark):
    with pytest.raises(LayerCheckError, match="3 bronze lines"):
        check_line_counts(
            make_df(spark, "line_text string", [("a",), ("b",), ("",)]), 1, 0
        )
    with pytest.raises(LayerCheckError, match="risk repeats the key 'A'"):
        check_unique_keys(
            {"risk": make_df(spark, "account_id string", [("A",), ("A",)])}
        )


@pytest.fixture
def changing_tables(spark, tmp_path):
    """Three payment dates. Account A is missing from the second of three daily snapshots."""
    tables_dir = write_tables(
        tmp_path / "tables",
        payments=[
            make_payment(1, "A", "B", time="2025-01-01"),
            make_payment(2, "C", "B", time="2025-01-02"),
            make_payment(3, "C", "B", time=None),
        ],
        account_snapshots=[
            (1, "A", "2020-01-01", "2025-02-01"),
            (2, "Z", "2020-01-01", "2025-02-02"),
            (3, "A", "2020-01-01", "2025-02-03"),
        ],
        fraud_reports=[("P3", "mule", "2025-02-02", "2025-02-02")],
    )
    return RawTables(spark, tables_dir)


def assert_matches_full_rebuild(gold, tables, as_of, path):
    rebuilt = GoldTable(tables.spark, str(path))
    rebuilt.refresh(tables, as_of)
    assert_rows(
        select_unified_columns(gold.read()),
        to_sorted_rows(select_unified_columns(rebuilt.read())),
    )


def test_refresh_rewrites_only_changed_date_partitions(
    spark, changing_tables, tmp_path
):
    gold = GoldTable(spark, str(tmp_path / "gold"))
    second_day = at("2025-02-02 20:00")
    gold.refresh(changing_tables, at("2025-02-01 20:00"))
    files_before = list_data_files(tmp_path / "gold/unified")
    report_df = gold.refresh(changing_tables, second_day)
    files_after = list_data_files(tmp_path / "gold/unified")
    assert {file.parent.name for file in files_before & files_after} == {
        "payment_date=2025-01-02"
    }
    assert_matches_full_rebuild(gold, changing_tables, second_day, tmp_path / "rebuilt")

    assert_rows(gold.refresh(changing_tables, second_day), to_sorted_rows(report_df))
    assert list_data_files(tmp_path / "gold/unified") == files_after
    with pytest.raises(ValueError, match="already refreshed"):
        gold.refresh(changing_tables, at("2025-02-02 10:00"))


def test_next_refresh_recovers_from_interrupted_refresh(
    spark, changing_tables, tmp_path, monkeypatch
):
    gold = GoldTable(spark, str(tmp_path / "gold"))
    third_day = at("2025-02-03 20:00")
    gold.refresh(changing_tables, at("2025-02-01 20:00"))
    original_append = AppendTable.append

    def crash_before_finishing(table, *args, **kwargs):
        if table.path.endswith("finished_refreshes"):
            raise InterruptedError
        return original_append(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AppendTable, "append", crash_before_finishing)
        gold.refresh(changing_tables, at("2025-02-02 20:00"))
    gold.refresh(changing_tables, third_day)
    assert_matches_full_rebuild(gold, changing_tables, third_day, tmp_path / "rebuilt")


def test_late_label_merge_matches_full_recompute_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    assert not late_label_merge(spark, awkward_dir, str(tmp_path)).isEmpty()
    files_before = list_data_files(tmp_path)
    assert late_label_merge(spark, awkward_dir, str(tmp_path)).isEmpty()
    assert list_data_files(tmp_path) == files_before
    expected_df = join_fraud_labels(spark, awkward_dir)
    assert_rows(
        LabelledPayments(spark, str(tmp_path)).read().select(expected_df.columns),
        to_sorted_rows(expected_df),
    )


def test_incremental_history_merge_matches_single_merge(spark, awkward_dir, tmp_path):
    snapshots_df = RawTables(spark, awkward_dir).account_snapshots
    history = AccountHistory(spark, str(tmp_path))
    for day in ("2025-03-01", "2025-05-15"):
        history.merge(
            snapshots_df.filter(
                snapshots_df.snapshot_at <= timestamp_ntz_literal(at(day))
            )
        )
    history.merge(snapshots_df)
    files_before = list_data_files(tmp_path)
    result_df = account_history(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(result_df, awkward_dir, load_spec_sql(account_history))
    assert list_data_files(tmp_path) == files_before


def test_daily_metrics_overwrite_only_recomputed_dates(spark, tmp_path):
    times_by_run = [
        ["2025-01-01", "2025-01-02", None],
        ["2025-01-02", "2025-01-02", None, None, None],
    ]
    for run, times in enumerate(times_by_run):
        rows = [make_payment(seq, time=time) for seq, time in enumerate(times)]
        tables_dir = write_tables(tmp_path / f"tables{run}", payments=rows)
        metrics_df = daily_quality_metrics(spark, tables_dir, str(tmp_path / "metrics"))
    counts_df = metrics_df.selectExpr("STRING(payment_date)", "payment_count")
    assert_rows(counts_df, [("2025-01-01", 1), ("2025-01-02", 2), (None, 3)])


def test_validation_results_accumulate(spark, empty_dir, tmp_path):
    for _ in range(2):
        assert feed_validation_checks(spark, empty_dir, str(tmp_path)).count() == 12
    assert spark.read.parquet(str(tmp_path)).count() == 24


def test_matured_labels_preserves_training_sets_for_other_cutoffs(spark, tmp_path):
    rows = [make_payment(1, time="2025-01-01"), make_payment(2, time="2025-04-01")]
    tables_dir = write_tables(tmp_path / "tables", payments=rows)
    store_dir = str(tmp_path / "sets")
    early_cutoff_df = matured_labels(spark, tables_dir, store_dir, at("2025-04-01"))
    late_cutoff_df = matured_labels(spark, tables_dir, store_dir, at("2025-07-01"))
    assert (early_cutoff_df.count(), late_cutoff_df.count()) == (1, 2)
