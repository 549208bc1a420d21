"""Find duplicate, conflicting and unmatched join keys that consolidation does not report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit, max_by, min_by

from payweave.feeds import PAYMENTS
from payweave.functions.measures import row_count
from payweave.functions.parsing import CLEAN, loose_id, repair_risk_flag
from payweave.operators.enrich import explode_by_party
from payweave.operators.joins import join_lookup, union_all, filter_not_null
from payweave.operators.lookups import (
    highest_risk,
    deduplicate_accounts,
    report_sort_key,
)
from payweave.sources.tables import RawTables


def repeated_payment_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find duplicate payment IDs; a ``version_count`` above 1 means the duplicates conflict."""
    payments = RawTables(spark, tables_dir).payments
    duplicate_ids = (
        payments.groupBy("payment_id").count().filter("count > 1").select("payment_id")
    )
    versions = (
        join_lookup(payments, duplicate_ids, ["payment_id"], "semi")
        .groupBy(*PAYMENTS.columns)
        .agg(
            row_count().alias("copies"),
            F.min("arrival_seq").alias("first_seq"),
            F.max("arrival_seq").alias("last_seq"),
        )
    )
    return versions.groupBy("payment_id").agg(
        F.sum("copies").alias("row_count"),
        row_count().alias("version_count"),
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
        min_by("amount", "first_seq").alias("first_amount"),
        max_by("amount", "last_seq").alias("last_amount"),
    )


def conflicting_lookup_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find lookup keys with conflicting values, where deduplication loses information."""
    tables = RawTables(spark, tables_dir)
    risk = tables.risk_feed.withColumn("risk_flag", repair_risk_flag(col("risk_flag")))
    lookups = [
        ("accounts", tables.accounts, "account_id", ["opening_date"]),
        ("risk_feed", risk, "account_id", ["risk_flag"]),
        ("fraud_reports", tables.fraud_reports, "payment_id", [report_sort_key()]),
    ]
    return union_all(
        filter_not_null(df, key)
        .groupBy(key, *value_cols)
        .count()
        .groupBy(col(key).alias("lookup_key"))
        .agg(F.sum("count").alias("row_count"), row_count().alias("value_count"))
        .select(lit(feed).alias("feed"), "*")
        for feed, df, key, value_cols in lookups
    ).filter("value_count > 1")


def risk_source_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find accounts whose risk flag differs between the provider's main file and its batches.

    These explain any risk mismatch between the batch and streaming runs. A flag is null if the
    account is missing from that source, which is treated as clean.
    """
    tables = RawTables(spark, tables_dir)
    main_flags = highest_risk(tables.risk_feed).withColumnRenamed(
        "risk_flag", "main_flag"
    )
    batch_flags = highest_risk(tables.risk_batches).withColumnRenamed(
        "risk_flag", "batch_flag"
    )
    joined = filter_not_null(
        main_flags.join(batch_flags, "account_id", "full"), "account_id"
    )
    return joined.filter(f"nvl(main_flag, {CLEAN}) <> nvl(batch_flag, {CLEAN})")


def orphan_fraud_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find fraud reports with no matching payment.

    ``near_match`` is true if a payment ID differs only in case or leading and trailing spaces.
    """
    tables = RawTables(spark, tables_dir)
    normalized_id = loose_id(col("payment_id")).alias("loose_id")
    reported = tables.fraud_reports.groupBy("payment_id").agg(
        row_count().alias("report_count"), F.max(report_sort_key()).alias("latest")
    )
    payment_ids = tables.payments.select("payment_id", normalized_id)
    normalized_report_ids = tables.fraud_reports.select(normalized_id).distinct()
    candidate_ids = join_lookup(
        payment_ids, normalized_report_ids, ["loose_id"], "semi"
    ).distinct()

    orphans = join_lookup(
        reported, candidate_ids.select("payment_id"), ["payment_id"], "anti"
    )
    near_match_counts = candidate_ids.groupBy("loose_id").agg(
        count("payment_id").alias("similar_ids")
    )
    return join_lookup(
        orphans.select("*", normalized_id), near_match_counts, ["loose_id"]
    ).select(
        "payment_id",
        "report_count",
        "latest.fraud_type",
        "latest.fraud_reported_date",
        isnotnull("similar_ids").alias("near_match"),
    )


def unknown_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find payers and payees with no opening date, with the cause and their payment counts."""
    tables = RawTables(spark, tables_dir)
    normalized_id = loose_id(col("account_id")).alias("loose_id")
    active_accounts = (
        filter_not_null(explode_by_party(tables.payments), "account_id")
        .groupBy("account_id")
        .agg(
            expr("count_if(role = 'src') AS sent_count"),
            expr("count_if(role = 'dest') AS received_count"),
        )
    )
    known_accounts = deduplicate_accounts(tables.accounts).withColumn(
        "listed", lit(True)
    )
    missing_date = join_lookup(active_accounts, known_accounts, ["account_id"]).filter(
        "opening_date IS NULL"
    )
    normalized_account_ids = tables.accounts.select(
        normalized_id, lit(True).alias("similar")
    ).distinct()
    return join_lookup(
        missing_date.select("*", normalized_id), normalized_account_ids, ["loose_id"]
    ).selectExpr(
        "account_id",
        "CASE WHEN listed THEN 'null_date' WHEN similar THEN 'near_match' ELSE 'not_listed' END"
        " AS cause",
        "sent_count",
        "received_count",
    )
