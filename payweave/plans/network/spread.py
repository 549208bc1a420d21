"""Graph jobs that measure how closely accounts and payments are connected to known fraud."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from payweave.functions.measures import row_count
from payweave.functions.parsing import CLEAN, CONFIRMED
from payweave.functions.times import epoch_micros
from payweave.operators.graph import (
    breadth_first_search,
    connected_components,
    personalized_page_rank,
)
from payweave.operators.joins import join_lookup, filter_not_null
from payweave.operators.lookups import highest_risk, get_reported_payment_labels
from payweave.operators.recent import prefilter_probes, min_over_recent_events
from payweave.sources.tables import RawTables
from payweave.storage.scratch import materialize, materialize_observed

ONWARD_PAYMENT_WINDOW = timedelta(hours=24)


def mule_rings(
    spark: SparkSession, tables_dir: str, fraud_type: str = "mule_transfer"
) -> DataFrame:
    """Find connected components of accounts linked by payments ever reported as ``fraud_type``."""
    tables = RawTables(spark, tables_dir)
    reported = get_reported_payment_labels(
        tables.fraud_reports.filter(col("fraud_type") == fraud_type)
    )
    edges = materialize(
        _build_transfer_edges(
            join_lookup(tables.payments, reported, ["payment_id"], "semi")
        )
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )
    members = connected_components(edges).toDF("account_id", "ring_id")
    ring_sizes = members.groupBy("ring_id").agg(row_count().alias("ring_size"))
    degrees = (
        _explode_endpoints(edges)
        .groupBy("account_id")
        .agg(row_count().alias("link_count"))
    )
    return join_lookup(
        join_lookup(members, ring_sizes, ["ring_id"]), degrees, ["account_id"]
    )


def hops_from_confirmed_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each reachable account's nearest upstream confirmed-risk account and hop count."""
    tables = RawTables(spark, tables_dir)
    edges = _build_transfer_edges(tables.payments).distinct().toDF("src", "account_id")
    confirmed = highest_risk(filter_not_null(tables.risk_feed, "account_id")).filter(
        col("risk_flag") == CONFIRMED
    )

    def expand_to_payees(frontier: DataFrame, steps: DataFrame) -> DataFrame:
        return (
            join_lookup(
                steps, frontier.withColumnRenamed("account_id", "src"), ["src"], "inner"
            )
            .groupBy("account_id")
            .agg(F.min("origin_id").alias("origin_id"))
        )

    seeds = confirmed.selectExpr("account_id", "account_id AS origin_id")
    visited = breadth_first_search(seeds, edges, "account_id", expand_to_payees)
    return visited.select("account_id", "hops", "origin_id")


def risk_propagation_rank(
    spark: SparkSession, tables_dir: str, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Propagate risk over the payment graph to score accounts that the risk feed missed.

    The score is personalized PageRank. Initial weights are proportional to the risk flags, or
    uniform if no account is flagged.
    """
    tables = RawTables(spark, tables_dir)
    edges = materialize(
        _build_transfer_edges(tables.payments)
        .groupBy("src", "dst")
        .agg(row_count().alias("weight"))
    )
    account_flags = join_lookup(
        _explode_endpoints(edges).distinct(),
        highest_risk(tables.risk_feed),
        ["account_id"],
    )
    accounts, totals = materialize_observed(
        account_flags.fillna({"risk_flag": CLEAN}),
        F.sum("risk_flag").alias("flags"),
        row_count().alias("accounts"),
    )
    if totals["flags"]:
        weight = col("risk_flag") / totals["flags"]
    else:
        weight = lit(1 / max(totals["accounts"], 1))
    nodes = accounts.withColumnRenamed("account_id", "node").withColumn(
        "start_weight", weight
    )
    ranked = personalized_page_rank(edges, nodes, steps, damping)
    return ranked.selectExpr("node AS account_id", "risk_flag", "score")


def fraud_money_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trace funds from reported payments through chains of payments at most 24 hours apart.

    Each reachable payment gets its minimum ``hops`` and the lowest ``origin_seq`` at that distance.
    """
    tables = RawTables(spark, tables_dir)
    valid_payments = filter_not_null(
        tables.payments, "src_account_id", "dest_account_id", "timestamp"
    )
    payments = valid_payments.select(
        "arrival_seq",
        "payment_id",
        "src_account_id",
        "dest_account_id",
        epoch_micros(col("timestamp")).alias("time"),
    )
    join_keys = ["src_account_id"]

    def to_credit_events(df: DataFrame, *extra_cols: str) -> DataFrame:
        return df.selectExpr(
            "dest_account_id AS src_account_id", "time AS event_time", *extra_cols
        )

    def expand_to_onward_payments(frontier: DataFrame, steps: DataFrame) -> DataFrame:
        traced_credits = to_credit_events(frontier, "origin_seq")
        return min_over_recent_events(
            steps,
            traced_credits,
            join_keys,
            ONWARD_PAYMENT_WINDOW,
            "arrival_seq",
            "origin_seq",
        )

    # Most payments have no recent credit, so prefilter once to avoid rescanning them on every hop.
    candidates = prefilter_probes(
        payments, to_credit_events(payments), join_keys, ONWARD_PAYMENT_WINDOW
    )
    origins = join_lookup(
        payments,
        get_reported_payment_labels(tables.fraud_reports),
        ["payment_id"],
        "semi",
    )
    seeds = origins.withColumn("origin_seq", col("arrival_seq"))
    visited = breadth_first_search(
        seeds, candidates, "arrival_seq", expand_to_onward_payments
    )
    return visited.select(
        "arrival_seq", "payment_id", "dest_account_id", "hops", "origin_seq"
    )


def _build_transfer_edges(payments: DataFrame) -> DataFrame:
    """Return one directed edge per payment, excluding self-transfers."""
    edges = payments.selectExpr("src_account_id AS src", "dest_account_id AS dst")
    return edges.filter("src <> dst")


def _explode_endpoints(edges: DataFrame) -> DataFrame:
    return edges.select(explode(array("src", "dst")).alias("account_id"))
