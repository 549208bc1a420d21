"""Point-in-time features for a payment's payer and payee."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lit

from payweave.feeds import ROLES
from payweave.functions.parsing import CLEAN
from payweave.operators.enrich import explode_by_party
from payweave.operators.history import attach_parties_as_of, build_party_timeline
from payweave.operators.joins import join_lookup, union_all, filter_not_null
from payweave.operators.lookups import get_first_report_dates
from payweave.operators.running import aggregate_as_of, running_sum
from payweave.sources.tables import RawTables
from payweave.storage.scratch import materialize


def point_in_time_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich each payment with the opening dates and risk flags known at its timestamp.

    ``raised_later`` marks the payments for which using the current flags would cause data leakage.
    """
    tables = RawTables(spark, tables_dir)
    timeline_df = build_party_timeline(tables.account_snapshots, tables.risk_batches)
    periods_df = _with_final_flags(timeline_df)
    return attach_parties_as_of(
        tables.payments, periods_df, col("timestamp")
    ).selectExpr(
        "arrival_seq",
        "payment_id",
        "src_opening_date",
        "dest_opening_date",
        "src_risk_flag",
        "dest_risk_flag",
        "(src_final_flag > src_risk_flag OR dest_final_flag > dest_risk_flag) IS TRUE"
        " AS raised_later",
    )


def _with_final_flags(timeline_df: DataFrame) -> DataFrame:
    """Add each account's final flag to its validity periods.

    Flagged accounts also get an initial period covering the time before their first record.
    """
    account_window = Window.partitionBy("account_id")
    periods_df = timeline_df.withColumn(
        "final_flag", F.max("risk_flag").over(account_window)
    )
    initial_periods_df = (
        timeline_df.groupBy("account_id")
        .agg(
            F.min("valid_from").alias("valid_to"),
            F.max("risk_flag").alias("final_flag"),
        )
        .filter(col("final_flag") > CLEAN)
    )
    return union_all([periods_df, initial_periods_df])


def known_fraud_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each payment, count the other frauds already reported for its payer and for its payee."""
    tables = RawTables(spark, tables_dir)
    reported_df = join_lookup(
        tables.payments,
        get_first_report_dates(tables.fraud_reports),
        ["payment_id"],
        "inner",
    )
    reported_df = materialize(
        filter_not_null(
            explode_by_party(
                reported_df,
                "arrival_seq",
                "payment_id",
                "timestamp",
                "first_reported_at",
            ),
            "account_id",
        )
    )
    party_keys = ["role", "account_id"]
    report_events_df = reported_df.groupBy(
        *party_keys, col("first_reported_at").alias("timestamp")
    ).agg(count_distinct("payment_id").alias("frauds"))
    # Most payments precede any report on their party, so filter them out before the as-of join.
    candidates_df = join_lookup(
        explode_by_party(tables.payments, "arrival_seq", "timestamp").drop(
            "counterparty_id"
        ),
        reported_df.groupBy(party_keys).agg(
            F.min("first_reported_at").alias("first_reported_at")
        ),
        party_keys,
        "semi",
        condition=expr("first_reported_at <= timestamp"),
    )
    counts_df = aggregate_as_of(
        materialize(candidates_df),
        report_events_df,
        keys=party_keys,
        time="timestamp",
        inclusive=True,
        row_id="arrival_seq",
        known=running_sum("frauds"),
    )

    # A payment that was reported at or before its own timestamp must not count itself.
    adjustments_df = reported_df.filter("first_reported_at <= timestamp").withColumn(
        "known", lit(-1)
    )
    totals_df = (
        union_all(
            df.select("arrival_seq", "role", "known")
            for df in (counts_df, adjustments_df)
        )
        .groupBy("arrival_seq")
        .agg(
            *(
                expr(f"sum(known) FILTER (WHERE role = '{role}') AS {role}")
                for role in ROLES
            )
        )
    )
    return tables.payments.join(totals_df, "arrival_seq", "left").selectExpr(
        "arrival_seq",
        *(
            f"IF({role}_account_id IS NULL OR timestamp IS NULL, NULL, coalesce({role}, 0))"
            f" AS {role}_known_frauds"
            for role in ROLES
        ),
    )
