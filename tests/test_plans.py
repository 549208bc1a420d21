"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql.functions import count, expr, spark_partition_id

from payweave.operators.enrich import attach_parties
from payweave.operators.joins import join_lookup, prefilter_by_keys
from payweave.operators.lookups import highest_risk
from payweave.plans.consolidation.export import unified_csv_export
from payweave.plans.consolidation.steps import project_unified
from payweave.plans.consolidation.summary import fraud_rate
from payweave.plans.consolidation.unified import unified_payments
from payweave.plans.features.context import point_in_time_context
from payweave.plans.reports.fraud import top_fraud_payees
from payweave.session import settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan(capsys):
    def capture_plan(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_unified_table_uses_three_joins_and_no_forced_broadcast(
    spark, sample_dir, plan
):
    with settings(spark, NO_BROADCAST):
        plan_text = plan(unified_payments(spark, sample_dir))
    assert len(re.findall(r"\w+Join", plan_text)) == 3
    assert not re.search("Broadcast|Cartesian|Python|Window|SinglePartition", plan_text)


@pytest.mark.parametrize("hot_key", ["'7'", "STRING(NULL)"])
@pytest.mark.parametrize("shuffled", [False, True])
def test_skewed_join_is_balanced_when_hot_key_rows_are_duplicates(
    spark, hot_key, shuffled
):
    ids_df = spark.range(90_000, numPartitions=1)
    key_expr = f"IF(id % 3 = 0, {hot_key}, STRING(id))"
    payments_df = (ids_df.repartition(40, "id") if shuffled else ids_df).selectExpr(
        f"{key_expr} AS src_account_id", f"{key_expr} AS dest_account_id"
    )
    risk_df = spark.range(5, 9).selectExpr(
        "STRING(id) AS account_id", "'1' AS risk_flag"
    )
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "10",
    }
    with settings(spark, NO_BROADCAST | no_aqe_conf):
        by_partition = attach_parties(payments_df, highest_risk(risk_df)).groupBy(
            spark_partition_id()
        )
        partition_stats = by_partition.agg(
            count("*"), expr("sum(src_risk_flag + dest_risk_flag)")
        ).collect()
    _, row_counts, flag_sums = zip(*partition_stats)
    assert sum(row_counts) == 90_000 and max(row_counts) < 0.15 * 90_000
    assert sum(flag_sums) == 2 * (3 + 30_000 * (hot_key == "'7'"))


def test_lookup_join_supports_aqe_skew_optimization(spark, plan):
    facts_df = spark.range(120_000, numPartitions=12).selectExpr(
        "STRING(IF(id < 40000, 0, id)) AS account_id", "md5(STRING(id))"
    )
    risk_df = spark.range(1000).selectExpr(
        "STRING(id) AS account_id", "'1' AS risk_flag"
    )
    skew_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, NO_BROADCAST | skew_conf):
        joined_df = join_lookup(facts_df, highest_risk(risk_df), ["account_id"])
        assert joined_df.toArrow().num_rows == 120_000
        assert "skew=true" in plan(joined_df)


def test_prefilter_by_batch_keys_does_not_shuffle_history(spark, plan):
    with settings(spark, NO_BROADCAST):
        filtered_df = prefilter_by_keys(
            spark.range(200_000), spark.range(0, 200_000, 100), "id"
        )
        assert not re.search(r"hashpartitioning\(id|SortMergeJoin", plan(filtered_df))
        filtered_ids = set(filtered_df.toArrow()["id"].to_pylist())
    assert filtered_ids >= set(range(0, 200_000, 100)) and len(filtered_ids) < 2020


def test_point_in_time_context_joins_payments_twice(spark, sample_dir, plan):
    assert (
        len(re.findall(r"\w+Join", plan(point_in_time_context(spark, sample_dir)))) == 2
    )


def test_projection_avoids_global_sort(spark, sample_dir, plan):
    assert "rangepartitioning" not in plan(project_unified(spark, sample_dir))


def test_ordered_export_sorts_payments_once(spark, awkward_dir, plan, monkeypatch):
    df_class, sort_calls = type(spark.range(1)), []
    original_order_by = df_class.orderBy
    monkeypatch.setattr(
        df_class,
        "orderBy",
        lambda *args: sort_calls.append(args[1:]) or original_order_by(*args),
    )
    plan_text = plan(unified_csv_export(spark, awkward_dir))
    assert sort_calls == [("arrival_seq",)]
    assert set(re.findall(r"Sort \[(\w+)", plan_text)) == {"part"}


def test_scans_prune_unused_columns(spark, sample_dir, plan):
    schemas = re.findall(
        r"ReadSchema: (.*)", plan(fraud_rate(spark, sample_dir), "formatted")
    )
    assert schemas == ["struct<payment_id:string>"] * 2


def test_top_n_pushes_down_filters_and_limits_before_shuffle(spark, sample_dir, plan):
    plan_text = plan(top_fraud_payees(spark, sample_dir), "formatted")
    assert (
        "PushedFilters: [IsNotNull(dest_account_id), IsNotNull(timestamp)]" in plan_text
    )
    assert "row_number(), 20, Partial" in plan_text
