"""Tests for the volume of data that jobs shuffle, sort and write."""

import random
import re
from datetime import timedelta
from urllib.parse import unquote, urlparse
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from payweave.operators.enrich import attach_labels, attach_parties, consolidate
from payweave.operators.history import attach_labels_received_before
from payweave.operators.lookups import highest_risk, latest_labels
from payweave.plans.consolidation.gold import GoldTable
from payweave.plans.features.skew import training_serving_skew
from payweave.plans.features.velocity import PAYER_WINDOWS, compute_trailing_totals
from payweave.plans.specs import load_spec_sql
from payweave.session import settings
from payweave.sources.tables import RawTables
from payweave.storage.scratch import materialize
from payweave.storage.tables import UpsertTable
from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    make_payment,
    to_sorted_rows,
    write_tables,
)

NUM_PAYMENTS = 20_000
MIN_BROADCAST_THRESHOLD = {"spark.sql.autoBroadcastJoinThreshold": "1"}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write tables with 50 accounts and 200 payment IDs; one more of each is flagged on day two."""
    payment_dates = ("2025-01-01", "2025-01-02", None)
    feed_dates = ("2025-02-01", "2025-02-02")
    return write_tables(
        tmp_path_factory.mktemp("movement"),
        payments=[
            make_payment(
                n,
                f"A{n % 50}",
                f"A{n % 49}",
                time=payment_dates[n % 3],
                payment_id=f"P{n % 200}",
            )
            for n in range(NUM_PAYMENTS)
        ],
        accounts=[(n, f"A{n}", "2020-01-01") for n in range(50)],
        account_snapshots=[
            (n, f"A{n}", "2020-01-01", feed_dates[0]) for n in range(50)
        ],
        risk_feed=[(f"A{n}", "0" if n else "2") for n in range(50)],
        risk_batches=[(f"A{n}", "2", n, date) for n, date in enumerate(feed_dates)],
        fraud_reports=[
            (f"P{n}", "mule", date, date) for n, date in enumerate(feed_dates, start=7)
        ],
    )


@pytest.fixture
def tables(spark, folder):
    with settings(spark, MIN_BROADCAST_THRESHOLD):
        yield RawTables(spark, folder)


def get_stage_metrics(spark, action) -> list:
    """Run the action and return the stage metrics of the Spark jobs it triggers."""
    sc, group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]


def count_shuffled_rows(spark, action) -> int:
    """Run the action and return the total number of shuffle records written."""
    row_count = sum(
        stage.shuffleWriteRecords() for stage in get_stage_metrics(spark, action)
    )
    assert row_count > 0
    return row_count


def test_label_join_does_not_shuffle_unreported_payments(spark, tables):
    labelled_df = attach_labels(tables.payments, latest_labels(tables.fraud_reports))
    assert count_shuffled_rows(spark, labelled_df.toArrow) < NUM_PAYMENTS / 10
    assert_rows(
        labelled_df.groupBy("fraud_flag").count(),
        [(True, 200), (False, NUM_PAYMENTS - 200)],
    )


def test_incremental_refresh_does_not_shuffle_unchanged_payments(
    spark, folder, tmp_path
):
    tables = RawTables(spark, folder)
    gold, rebuilt = (
        GoldTable(spark, str(tmp_path / name)) for name in ("gold", "rebuilt")
    )
    gold.refresh(tables, at("2025-02-01 20:00"))
    second_day = at("2025-02-02 20:00")
    assert (
        count_shuffled_rows(spark, lambda: gold.refresh(tables, second_day))
        < NUM_PAYMENTS / 4
    )
    rebuilt.refresh(tables, second_day)
    assert_rows(gold.read(), to_sorted_rows(rebuilt.read()))


def test_payments_of_unflagged_parties_are_not_shuffled_without_accounts_feed(
    spark, tables
):
    lookups = highest_risk(tables.risk_feed), latest_labels(tables.fraud_reports)
    unified_df = consolidate(tables.payments, None, *lookups, allow_absent=True)
    assert count_shuffled_rows(spark, unified_df.toArrow) < NUM_PAYMENTS / 4
    assert_rows(
        unified_df.groupBy("src_risk_flag").count(), [(2, 400), (0, NUM_PAYMENTS - 400)]
    )


@pytest.mark.parametrize(("total", "payers"), [(300_000, 30_000), (60_000, 200)])
def test_highly_compressible_rows_are_not_sorted_in_single_partition(
    spark, total, payers
):
    payments_df = spark.range(total).selectExpr(
        "id AS arrival_seq",
        f"STRING(id % {payers}) AS src_account_id",
        "TIMESTAMP_NTZ '2025-01-01' AS timestamp",
        "1D AS amount",
    )
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
    ):
        features_df = compute_trailing_totals(
            payments_df, "src_account_id", PAYER_WINDOWS
        )
        partition_sizes_df = features_df.groupBy(spark_partition_id()).agg(
            F.sum(col("count_7d") + 1)
        )
        partition_sizes = [size for _, size in partition_sizes_df.collect()]
    assert sum(partition_sizes) == total and max(partition_sizes) < 0.7 * total


def assert_skew_matches_sql(spark, folder):
    skew_df = training_serving_skew(spark, folder)
    assert_matches_sql(skew_df, folder, load_spec_sql(training_serving_skew))


def test_serving_skew_shuffle_is_bounded_for_nearly_ordered_hot_key(spark, tmp_path):
    minute_offsets = [n - 3 if n % 50 == 0 else n for n in range(NUM_PAYMENTS)]
    timestamps = (
        at("2025-01-01") + timedelta(minutes=offset) for offset in minute_offsets
    )
    rows = [
        make_payment(n, None, "B", time=timestamp)
        for n, timestamp in enumerate(timestamps)
    ]
    folder = write_tables(tmp_path, payments=rows)
    assert (
        count_shuffled_rows(spark, lambda: assert_skew_matches_sql(spark, folder))
        < 12 * NUM_PAYMENTS
    )


def test_serving_skew_matches_sql_for_out_of_order_hot_keys_and_edge_cases(
    stressed, tmp_path
):
    # Synthetic payments in random order, with ties, exact one-week gaps, nulls and duplicate IDs.
    choice = random.Random(0).choice
    timestamps = [
        None,
        *(at("1969-12-15") + timedelta(hours=12 * n) for n in range(70)),
    ]
    account_ids = ["A", "A", "", None]
    amounts = [0.1, -7.0, 1e15, None, float("nan"), float("inf")]
    rows = [
        make_payment(
            n,
            choice(account_ids),
            choice(account_ids),
            choice(amounts),
            choice(timestamps),
            payment_id="P",
        )
        for n in range(300)
    ]
    assert_skew_matches_sql(stressed, write_tables(tmp_path, payments=rows))


def test_as_of_label_join_does_not_shuffle_unreported_payments(spark, tables):
    payments_df = tables.payments.withColumn(
        "served_at", expr("TIMESTAMP_NTZ '2025-02-02'")
    )

    def attach_and_check_labels():
        labelled_df = attach_labels_received_before(
            payments_df, tables.fraud_reports, "served_at"
        )
        assert_rows(
            labelled_df.groupBy("fraud_flag").count(),
            [(True, 100), (False, NUM_PAYMENTS - 100)],
        )

    assert count_shuffled_rows(spark, attach_and_check_labels) < NUM_PAYMENTS / 10


def test_reading_upserted_table_does_not_shuffle_unchanged_rows(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "key bigint, version int", ["key"])
    for version, row_count in enumerate([NUM_PAYMENTS, 100]):
        table.upsert(
            spark.range(row_count).selectExpr(
                "nullif(id, 0) AS key", f"{version} AS version"
            )
        )
    with settings(spark, MIN_BROADCAST_THRESHOLD):
        assert count_shuffled_rows(spark, table.read().toArrow) < NUM_PAYMENTS / 10
        assert_rows(
            table.read().groupBy("version").count(), [(1, 100), (0, NUM_PAYMENTS - 100)]
        )


def get_compression_codecs(df) -> set[str]:
    footers = (pq.read_metadata(unquote(urlparse(uri).path)) for uri in df.inputFiles())
    return {footer.row_group(0).column(0).compression for footer in footers}


def test_stored_tables_use_zstd_unless_session_overrides_codec(spark, tmp_path):
    def write_and_read(name):
        table = UpsertTable(spark, str(tmp_path / name), "id bigint", ["id"])
        table.upsert(spark.range(1000))
        return table.read()

    assert get_compression_codecs(write_and_read("default")) == {"ZSTD"}
    with settings(spark, {"spark.sql.parquet.compression.codec": "gzip"}):
        assert get_compression_codecs(write_and_read("chosen")) == {"GZIP"}


def test_intermediate_results_use_zstd(spark):
    assert get_compression_codecs(materialize(spark.range(1000))) == {"ZSTD"}


def test_payment_shuffle_includes_salt_but_not_its_source_hash(tables, capsys):
    attach_parties(tables.payments, highest_risk(tables.risk_feed)).explain("formatted")
    exchange_inputs = " ".join(
        re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    )
    assert "_lane" in exchange_inputs and "_turn" not in exchange_inputs
