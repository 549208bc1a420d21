"""Build point-in-time correct training sets from payments with mature labels."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from payweave.functions.times import timestamp_ntz_literal
from payweave.operators.enrich import attach_labels
from payweave.operators.history import attach_parties_as_of, build_risk_periods
from payweave.operators.lookups import latest_labels, filter_reports_as_of
from payweave.plans.defaults import LABEL_CUTOFF, LABEL_MATURITY
from payweave.sources.tables import RawTables
from payweave.storage.scratch import new_scratch_path
from payweave.storage.tables import VersionedTable, cutoff_path, schema_to_ddl


def is_mature(cutoff: datetime) -> Column:
    """Return whether a payment is old enough at the cutoff to treat "no report" as "no fraud"."""
    return col("timestamp") <= timestamp_ntz_literal(cutoff - LABEL_MATURITY)


def matured_labels(
    spark: SparkSession,
    tables_dir: str,
    store_dir: str | None = None,
    cutoff: datetime = LABEL_CUTOFF,
) -> DataFrame:
    """Return mature payments with risk flags as of payment time and labels as of the cutoff.

    The training set is stored under its cutoff, leaving those of other cutoffs unchanged.
    """
    tables = RawTables(spark, tables_dir)
    payments = tables.payments.filter(is_mature(cutoff))
    enriched = attach_parties_as_of(
        payments, build_risk_periods(tables.risk_batches), col("timestamp")
    )
    training_df = attach_labels(
        enriched, latest_labels(filter_reports_as_of(tables.fraud_reports, cutoff))
    ).select(
        "arrival_seq",
        "payment_id",
        "amount",
        "timestamp",
        "src_risk_flag",
        "dest_risk_flag",
        "fraud_flag",
        "fraud_type",
    )
    base_dir = store_dir or new_scratch_path(spark, "labelled-sets")
    table = VersionedTable(
        spark, cutoff_path(base_dir, cutoff), schema_to_ddl(training_df)
    )
    return table.read(table.publish(training_df))
