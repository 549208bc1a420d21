"""Reports on fraud rates, fraud losses and the predictive performance of risk flags."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    desc,
    expr,
    inline,
    min_by,
    row_number,
)
from pyspark.sql.group import GroupedData

from payweave.feeds import ROLES
from payweave.functions.measures import finite, percent, row_count, total
from payweave.functions.parsing import CONFIRMED, SUSPICIOUS
from payweave.functions.times import days_between, month_start
from payweave.operators.enrich import (
    attach_labels,
    attach_parties,
    attach_party,
    explode_by_party,
)
from payweave.operators.history import get_flag_onsets
from payweave.operators.joins import join_lookup, filter_not_null
from payweave.operators.lookups import (
    highest_risk,
    deduplicate_accounts,
    latest_labels,
    get_reported_payment_labels,
)
from payweave.sources.tables import RawTables

_AGE_BAND_SQL = """CASE WHEN age IS NULL THEN 'unknown'
                    WHEN age < 0 THEN 'negative'
                    WHEN age < 30 THEN '0-29'
                    WHEN age < 90 THEN '30-89'
                    WHEN age < 365 THEN '90-364'
                    ELSE '365+' END"""
_FLAG_ONSET_COLUMNS = {SUSPICIOUS: "suspicious_at", CONFIRMED: "confirmed_at"}


def fraud_rate_by_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the fraud rate by payer and payee risk flag; a null flag marks a cube subtotal."""
    tables = RawTables(spark, tables_dir)
    with_risk = attach_parties(
        _build_labelled_payments(tables), highest_risk(tables.risk_feed)
    )
    return _aggregate_fraud_rates(with_risk.cube("src_risk_flag", "dest_risk_flag"))


def fraud_rate_by_account_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the fraud rate by party role and account age in days at payment time."""
    tables = RawTables(spark, tables_dir)
    parties = explode_by_party(
        _build_labelled_payments(tables), "timestamp", "fraud_flag"
    )
    with_age = join_lookup(
        parties, deduplicate_accounts(tables.accounts), ["account_id"]
    ).withColumn("age", days_between("opening_date", "timestamp"))
    return _aggregate_fraud_rates(
        with_age.groupBy("role", expr(_AGE_BAND_SQL).alias("age_band"))
    )


def fraud_losses_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate cases and losses by payment month and fraud type, deduplicating redeliveries."""
    tables = RawTables(spark, tables_dir)
    cases = (
        join_lookup(
            tables.payments,
            latest_labels(tables.fraud_reports),
            ["payment_id"],
            "inner",
        )
        .groupBy("payment_id", "fraud_type")
        .agg(
            *(
                min_by(name, "arrival_seq").alias(name)
                for name in ("timestamp", "amount")
            )
        )
    )
    return cases.groupBy(
        month_start("timestamp").alias("month_start"), "fraud_type"
    ).agg(
        row_count().alias("case_count"),
        total(col("amount")).alias("loss_amount"),
        F.max(finite(col("amount"))).alias("max_amount"),
    )


def risk_flag_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute precision and recall of risk flag alerts, at payment time and in hindsight."""
    tables = RawTables(spark, tables_dir)
    timestamped_payments = filter_not_null(
        _build_labelled_payments(tables), "timestamp"
    )
    payments = attach_parties(
        timestamped_payments, get_flag_onsets(tables.risk_batches)
    )

    def build_confusion_matrix_sql(basis: str, threshold: int) -> str:
        flagged_at = f"least({', '.join(f'{role}_{_FLAG_ONSET_COLUMNS[threshold]}' for role in ROLES)})"
        alert = {
            "at_payment": f"(({flagged_at} <= timestamp) IS TRUE)",
            "hindsight": f"({flagged_at} IS NOT NULL)",
        }[basis]
        return f"""struct('{basis}' AS basis, {threshold} AS threshold,
                          count_if({alert} AND fraud_flag) AS true_positives,
                          count_if({alert} AND NOT fraud_flag) AS false_positives,
                          count_if(NOT {alert} AND fraud_flag) AS false_negatives,
                          count_if(NOT {alert} AND NOT fraud_flag) AS true_negatives)"""

    matrices = [
        expr(build_confusion_matrix_sql(basis, t))
        for basis in ("at_payment", "hindsight")
        for t in _FLAG_ONSET_COLUMNS
    ]
    return (
        payments.agg(array(*matrices).alias("tests"))
        .select(inline("tests"))
        .selectExpr(
            "*",
            "try_divide(true_positives, true_positives + false_positives) AS precision",
            "try_divide(true_positives, true_positives + false_negatives) AS recall",
        )
    )


def top_fraud_payees(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """Return each month's top payees by number of reported payments, with their risk flag."""
    tables = RawTables(spark, tables_dir)
    payments = filter_not_null(tables.payments, "dest_account_id", "timestamp")
    rank_window = Window.partitionBy("month_start").orderBy(
        desc("fraud_count"), desc("payer_count"), "dest_account_id"
    )
    # The rank filter lets Spark keep only each partition's top rows before the window shuffle.
    top_payees = (
        join_lookup(
            payments,
            get_reported_payment_labels(tables.fraud_reports),
            ["payment_id"],
            "semi",
        )
        .groupBy(month_start("timestamp").alias("month_start"), "dest_account_id")
        .agg(
            count_distinct("payment_id").alias("fraud_count"),
            count_distinct("src_account_id").alias("payer_count"),
        )
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top)
    )
    return attach_party(top_payees, highest_risk(tables.risk_feed), "dest").selectExpr(
        "month_start",
        "position",
        "dest_account_id",
        "fraud_count",
        "payer_count",
        "dest_risk_flag AS risk_flag",
    )


def _build_labelled_payments(tables: RawTables) -> DataFrame:
    return attach_labels(
        tables.payments, get_reported_payment_labels(tables.fraud_reports)
    )


def _aggregate_fraud_rates(grouped: GroupedData) -> DataFrame:
    fraud_count = count_if("fraud_flag")
    return grouped.agg(
        row_count().alias("payment_count"),
        fraud_count.alias("fraud_count"),
        percent(fraud_count, row_count()).alias("fraud_pct"),
    )
