"""Behavioral features that compare each payment with its payer's history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, try_divide, when

from payweave.functions.measures import finite, finite_positive_or_null
from payweave.functions.times import seconds_between
from payweave.operators.enrich import explode_by_party
from payweave.operators.joins import join_lookup, filter_not_null
from payweave.operators.running import aggregate_as_of, running_max, running_sum
from payweave.sources.tables import RawTables


def payer_habit_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute per-payment features from all of the payer's earlier payments.

    The features are the number of prior payments, the time since the last one, whether the payee
    is new, and the ratio of the amount to the payer's mean positive amount.
    """
    tables = RawTables(spark, tables_dir)
    pair_keys = ["src_account_id", "dest_account_id"]
    payments = tables.payments.select("arrival_seq", *pair_keys, "timestamp", "amount")
    positive_amount = finite_positive_or_null(col("amount"))
    history = aggregate_as_of(
        payments,
        filter_not_null(payments, "src_account_id", "timestamp").select(
            "arrival_seq",
            "src_account_id",
            "timestamp",
            col("timestamp").alias("paid_at"),
            lit(1).alias("paid"),
            positive_amount.alias("positive"),
            positive_amount.isNotNull().cast("int").alias("is_positive"),
        ),
        keys=["src_account_id"],
        time="timestamp",
        row_id="arrival_seq",
        inclusive=False,
        prior_count=running_sum("paid"),
        last_paid_at=running_max("paid_at"),
        positive_sum=running_sum("positive"),
        positive_count=running_sum("is_positive"),
    )
    first_payments = payments.groupBy(pair_keys).agg(
        F.min("timestamp").alias("first_paid_at")
    )
    mean_amount = try_divide("positive_sum", "positive_count")
    features = {
        "prior_count": col("prior_count"),
        "seconds_since_last": seconds_between(col("last_paid_at"), col("timestamp")),
        "new_payee": col("timestamp") == col("first_paid_at"),
        "amount_ratio": try_divide(finite(col("amount")), mean_amount),
    }
    is_valid = isnotnull("src_account_id") & isnotnull("timestamp")
    return join_lookup(history, first_payments, pair_keys).select(
        "arrival_seq",
        *(when(is_valid, value).alias(name) for name, value in features.items())
    )


def attach_last_activity(payments: DataFrame, history: DataFrame) -> DataFrame:
    """Add the payer's last send time (``last_sent_at``) and last inflow (``last_received``).

    Both use only strictly earlier payments in ``history``. ``last_received`` is a struct of
    ``timestamp`` and ``amount``.
    """
    activity = filter_not_null(
        explode_by_party(history, "arrival_seq", "timestamp", "amount"),
        "account_id",
        "timestamp",
    )
    return aggregate_as_of(
        payments,
        activity.selectExpr(
            "arrival_seq",
            "account_id AS src_account_id",
            "timestamp",
            "IF(role = 'src', timestamp, NULL) AS sent_at",
            "IF(role = 'dest', struct(timestamp, amount), NULL) AS received",
        ),
        keys=["src_account_id"],
        time="timestamp",
        row_id="arrival_seq",
        inclusive=False,
        last_sent_at=running_max("sent_at"),
        last_received=running_max("received"),
    )
