"""Raw feed tables, each stored as a Parquet file or directory under a common base directory."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from payweave.feeds import ACCOUNTS, FRAUD, PAYMENTS, RISK, require_columns
from payweave.storage.files import escape_glob

# Each schema consists of the feed's columns plus the metadata columns added at ingestion.
TABLE_SCHEMAS = {
    "payments": f"arrival_seq bigint, {PAYMENTS.schema}, chunk_id bigint, "
    "received_at timestamp_ntz",
    "accounts": f"line_no bigint, {ACCOUNTS.schema}",
    "account_snapshots": f"line_no bigint, {ACCOUNTS.schema}, snapshot_at timestamp_ntz",
    "risk_feed": RISK.schema,
    "risk_batches": f"{RISK.schema}, batch_id bigint, received_at timestamp_ntz",
    "fraud_reports": f"{FRAUD.schema}, received_at timestamp_ntz",
    "landing_files": "file_id bigint, folder string, file_name string, feed string, "
    "header string, received_at timestamp_ntz",
    "landing_lines": "line_id bigint, file_id bigint, line_text string",
}


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema, in order."""
    return [field.split()[0] for field in schema.split(",")]


class RawTables:
    """The raw tables in one directory. Each is loaded and its columns validated on first access."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.folder = base_dir

    def read(self, table_name: str) -> DataFrame:
        """Read a table by name, validating and selecting its required columns."""
        df = self.spark.read.parquet(f"{escape_glob(self.folder)}/{table_name}.parquet")
        required_columns = column_names(TABLE_SCHEMAS[table_name])
        require_columns(df.columns, required_columns, f"table {table_name}")
        return df.select(required_columns)

    @cached_property
    def payments(self) -> DataFrame:
        """One row per delivered payment; a redelivery has a new ``arrival_seq``."""
        return self.read("payments")

    @cached_property
    def accounts(self) -> DataFrame:
        """The account file for the batch run, with each row's position in ``line_no``."""
        return self.read("accounts")

    @cached_property
    def account_snapshots(self) -> DataFrame:
        """Daily full account snapshots; each ``snapshot_at`` supersedes all earlier ones."""
        return self.read("account_snapshots")

    @cached_property
    def risk_feed(self) -> DataFrame:
        """The risk provider's main file, with raw flag values."""
        return self.read("risk_feed")

    @cached_property
    def risk_batches(self) -> DataFrame:
        """The risk provider's ad hoc batch files, with raw flag values."""
        return self.read("risk_batches")

    @cached_property
    def fraud_reports(self) -> DataFrame:
        """Fraud reports, which arrive weeks after their payment and may be revised."""
        return self.read("fraud_reports")

    @cached_property
    def landing_files(self) -> DataFrame:
        """One row per delivered, unparsed CSV file, with its header line."""
        return self.read("landing_files")

    @cached_property
    def landing_lines(self) -> DataFrame:
        """The raw data lines of the files in ``landing_files``."""
        return self.read("landing_lines")
