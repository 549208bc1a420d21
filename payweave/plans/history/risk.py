"""Build risk flag history from the risk provider's batches."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from payweave.operators.enrich import explode_by_party
from payweave.operators.history import get_flag_onsets, build_risk_periods
from payweave.operators.joins import join_lookup
from payweave.sources.tables import RawTables
from payweave.storage.scratch import new_scratch_path
from payweave.storage.tables import VersionedTable, schema_to_ddl


def risk_flag_history(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Persist and return the validity periods of each account's risk flags."""
    periods = build_risk_periods(RawTables(spark, tables_dir).risk_batches)
    history = VersionedTable(
        spark,
        store_dir or new_scratch_path(spark, "risk-history"),
        schema_to_ddl(periods),
    )
    return history.read(history.publish(periods))


def risk_escalation_lookback(
    spark: SparkSession, tables_dir: str, days: int = 30
) -> DataFrame:
    """Return each account's payments in the ``days`` before it was confirmed risky, for review.

    Both sent and received payments are included.
    """
    tables = RawTables(spark, tables_dir)
    confirmed = get_flag_onsets(tables.risk_batches).select(
        "account_id", "confirmed_at"
    )
    paid_at = col("timestamp")
    confirmed_at = col("confirmed_at")
    payment_cols = ["payment_id", "amount", "timestamp"]
    return join_lookup(
        explode_by_party(tables.payments, "arrival_seq", *payment_cols),
        confirmed,
        ["account_id"],
        "inner",
        condition=(paid_at >= confirmed_at - timedelta(days=days))
        & (paid_at < confirmed_at),
    ).select(
        "arrival_seq",
        "role",
        "account_id",
        "confirmed_at",
        "counterparty_id",
        *payment_cols
    )
