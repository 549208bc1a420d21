"""Merge late-arriving fraud reports into the labels of stored payments."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from payweave.feeds import PAYMENTS
from payweave.functions.times import timestamp_ntz_literal
from payweave.operators.enrich import attach_labels
from payweave.operators.joins import join_lookup
from payweave.operators.lookups import latest_labels, report_sort_key
from payweave.sources.tables import RawTables
from payweave.storage.scratch import materialize_with_count, new_scratch_path
from payweave.storage.tables import UpsertTable

LATE_REPORTS_START = datetime(2025, 6, 1)

_PAYMENT_COLUMNS = ("arrival_seq", *PAYMENTS.columns)
_SCHEMA = (
    f"arrival_seq bigint, {PAYMENTS.schema}, "
    "fraud_flag boolean, fraud_type string, fraud_reported_date timestamp_ntz"
)


class LabelledPayments:
    """A stored table of labelled payments; a merge upserts only the rows whose label changes."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(spark, path, _SCHEMA, keys=["arrival_seq"])

    def read(self) -> DataFrame:
        """Read the payments with their current labels."""
        return self._table.read()

    def create(self, payments_df: DataFrame, reports_df: DataFrame) -> None:
        """Label the payments from the fraud reports and store them, unless the table exists."""
        labelled_df = attach_labels(
            payments_df.select(*_PAYMENT_COLUMNS), latest_labels(reports_df)
        )
        self._table.upsert(labelled_df, number=0)

    def merge(self, reports_df: DataFrame) -> DataFrame:
        """Upsert the reports that supersede a payment's stored label, and return the changes."""
        latest_reports_df = reports_df.groupBy("payment_id").agg(
            F.max(report_sort_key()).alias("new")
        )
        should_update = ~col("fraud_flag") | (col("new") > report_sort_key())
        changed_df, changed_count = materialize_with_count(
            join_lookup(
                self.read(),
                latest_reports_df,
                ["payment_id"],
                "inner",
                condition=should_update,
            )
        )
        if changed_count:
            self._table.upsert(
                changed_df.select(
                    *_PAYMENT_COLUMNS, lit(True).alias("fraud_flag"), "new.*"
                )
            )
        return changed_df.selectExpr(
            "arrival_seq",
            "payment_id",
            "IF(fraud_flag, 'revised', 'labelled') AS change",
            "fraud_type AS old_fraud_type",
            "fraud_reported_date AS old_reported_date",
            "new.fraud_type AS new_fraud_type",
            "new.fraud_reported_date AS new_reported_date",
        )


def late_label_merge(
    spark: SparkSession,
    tables_dir: str,
    store_dir: str | None = None,
    late_from: datetime = LATE_REPORTS_START,
) -> DataFrame:
    """Merge reports received at or after ``late_from`` into stored payments; return the changes."""
    tables = RawTables(spark, tables_dir)
    is_late = col("received_at") >= timestamp_ntz_literal(late_from)
    labelled_table = LabelledPayments(
        spark, store_dir or new_scratch_path(spark, "labelled-payments")
    )
    labelled_table.create(tables.payments, tables.fraud_reports.filter(~is_late))
    return labelled_table.merge(tables.fraud_reports.filter(is_late))
