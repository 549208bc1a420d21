"""Streaming file sources for feed deliveries.

A delivery must appear atomically, through a rename or an object upload. Each delivery is either
ingested or rejected by name; none is silently skipped.
"""

import logging
import re
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import assert_true, col, concat, concat_ws, expr, lit, when
from pyspark.sql.types import StructType

from payweave.feeds import ACCOUNTS, FEEDS, RISK, RISK_BATCH_PREFIX, Feed
from payweave.functions.times import timestamp_ntz_literal
from payweave.operators.joins import union_all
from payweave.operators.lookups import deduplicate_accounts
from payweave.sources.csv_feeds import (
    CSV_EXTENSIONS,
    LINE_NO_TYPE,
    RISK_BATCH_PATTERN,
    STANDARD_DIALECT,
    CsvDialect,
    resolve_feed_path,
    read_csv_feed,
)
from payweave.sources.seen_files import MAX_FILES_PER_BATCH
from payweave.sources.tables import TABLE_SCHEMAS
from payweave.storage import files
from payweave.storage.tables import create_empty_df

logger = logging.getLogger(__name__)

# Default timestamp for undated snapshots, so that any later delivery supersedes them.
UNDATED_DELIVERY_TIME = datetime(1900, 1, 1)

_SUPPORTED_EXTENSIONS = (*CSV_EXTENSIONS, ".parquet")
_UNSUPPORTED_EXTENSIONS = (
    ".7z",
    ".bz2",
    ".gz",
    ".lz4",
    ".snappy",
    ".tar",
    ".xz",
    ".zip",
    ".zst",
)
_FEED_PREFIXES = [
    RISK_BATCH_PREFIX if feed is RISK else feed.file_stem for feed in FEEDS
]
# By default, a file stream skips files more than a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"
# Sentinel values that no sender uses. The Parquet reader returns them for missing columns.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-9223372036854775783L",
    "double": "-1.2345678987654321E-301D",
    "string": "'<payweave: no such column>'",
    "timestamp_ntz": "TIMESTAMP_NTZ '1601-02-03 04:05:06.070809'",
}


class InvalidDeliveryError(ValueError):
    """Raised when a delivery cannot be ingested."""


def read_table_stream(
    spark: SparkSession,
    input_path: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from ``input_path``, using a raw table's schema.

    Columns are resolved by name, and a file with a missing column fails its micro-batch.
    ``input_path`` may be a single file and need not exist yet. Delivered files must be immutable.
    """
    reader = spark.readStream.schema(
        _with_sentinel_defaults(TABLE_SCHEMAS[table_name])
    ).options(recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Spark requires the directory to exist unless the path is a glob pattern.
    parent_dir, separator, name = files.escape_glob(input_path.rstrip("/")).rpartition(
        "/"
    )
    return _fail_on_missing_columns(
        reader.parquet(f"{parent_dir}{separator}{{{name}}}")
    )


def _with_sentinel_defaults(schema_ddl: str) -> StructType:
    schema = StructType.fromDDL(schema_ddl)
    for field in schema:
        field.metadata = {
            "EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]
        }
    return schema


def _fail_on_missing_columns(df: DataFrame) -> DataFrame:
    """Add a check that fails the scan task if any column holds its missing-column sentinel."""
    name_if_missing = (
        when(col(name) == expr(_MISSING_COLUMN_SENTINELS[dtype]), name)
        for name, dtype in df.dtypes
    )
    missing_columns = concat_ws(", ", *name_if_missing)
    error_message = concat(
        "_metadata.file_path", lit(" lacks required columns: "), missing_columns
    )
    validated_df = df.filter(assert_true(missing_columns == "", error_message).isNull())
    return validated_df.select(
        [col(name).cast(dtype).alias(name) for name, dtype in df.dtypes]
    )


class DataFolder:
    """An input directory that receives deliveries for all four feeds.

    A delivery is a CSV file with a header, a Parquet file, or a directory of such part files. Its
    name starts with the feed's file stem and ends in ``.csv``, ``.csv.gz``, ``.csv.bz2`` or
    ``.parquet``; risk deliveries are CSV files named ``risk_feed_batch_*``. Account deliveries are
    full snapshots, and are the only deliveries that may be overwritten. Parquet snapshots use the
    snapshot table's schema; CSV snapshots may include a ``yyyy-MM-dd`` date in their name.

    The streams contain only file paths. Files are read per micro-batch so that each delivery can
    have its own column order.
    """

    # Glob that matches any name a sender may have intended as a delivery.
    PATTERN = f"{{{','.join(_FEED_PREFIXES)}}}*"

    def __init__(
        self, spark: SparkSession, path: str, dialect: CsvDialect = STANDARD_DIALECT
    ):
        if not files.exists(spark, path):
            raise FileNotFoundError(f"no data folder at {path}")
        self.spark = spark
        self.path = path
        self.dialect = dialect

    @staticmethod
    def schema(feed: Feed) -> str:
        """Return the DDL schema of the rows produced by ``load``."""
        if feed is ACCOUNTS:
            return TABLE_SCHEMAS["account_snapshots"]
        return f"line_no {LINE_NO_TYPE}, {feed.schema}"

    def arrivals(self, feed: Feed) -> DataFrame:
        """Return a streaming DataFrame with the ``path`` of each file delivered for the feed."""
        extensions = ",".join(_SUPPORTED_EXTENSIONS)
        pattern = (
            RISK_BATCH_PATTERN if feed is RISK else f"{feed.file_stem}*{{{extensions}}}"
        )
        return (
            self.spark.readStream.format("binaryFile")
            .schema(
                "path string, modificationTime timestamp, length bigint, content binary"
            )
            .options(maxFilesPerTrigger=MAX_FILES_PER_BATCH, maxFileAge=_MAX_FILE_AGE)
            .load(f"{files.escape_glob(self.path)}/{pattern}")
            .select("path")
        )

    def load(self, feed: Feed, batch_df: DataFrame) -> DataFrame:
        """Read the files in one ``arrivals`` micro-batch as validated, typed rows."""
        paths = sorted(row.path for row in batch_df.collect())
        parquet_paths = [path for path in paths if path.endswith(".parquet")]
        csv_paths = [path for path in paths if not path.endswith(".parquet")]
        dfs = [create_empty_df(self.spark, self.schema(feed))]
        if parquet_paths:
            dfs.append(self._read_parquet(feed, parquet_paths))
        if csv_paths:
            dfs.append(read_csv_feed(self.spark, feed, csv_paths, self.dialect))
        return union_all(dfs)

    def main_risk_file(self) -> DataFrame | None:
        """Read the risk provider's main file, or return ``None`` if it does not exist."""
        path = resolve_feed_path(self.spark, self.path, RISK)
        if not files.exists(self.spark, path):
            return None
        return read_csv_feed(self.spark, RISK, [path], self.dialect)

    def vet(self, changed_files: Iterable[Row]) -> list[str]:
        """Validate new or modified files and return the account delivery paths in input order.

        Raises ``InvalidDeliveryError`` for unsupported archives and for non-account deliveries
        whose size has changed: their rows are already stored, and a stream would not reread them.
        """
        snapshot_paths: dict[str, None] = {}
        for file in changed_files:
            delivery = _get_delivery_path(file.path)
            name = delivery.rpartition("/")[2]
            extensions = (
                CSV_EXTENSIONS
                if name.startswith(RISK_BATCH_PREFIX)
                else _SUPPORTED_EXTENSIONS
            )
            if not (
                name.startswith(tuple(_FEED_PREFIXES)) and name.endswith(extensions)
            ):
                if name.endswith(_UNSUPPORTED_EXTENSIONS):
                    raise InvalidDeliveryError(
                        f"{delivery} is packed in a way that cannot be read"
                    )
                logger.warning(
                    "%s is not named like a delivery and is left out", delivery
                )
            elif name.startswith(ACCOUNTS.file_stem):
                snapshot_paths[delivery] = snapshot_paths.pop(delivery, None)
            elif file.earlier_size not in (None, file.size):
                raise InvalidDeliveryError(
                    f"{file.path} changed after it was taken in; deliver new rows under a new name"
                )
            elif file.earlier_size is not None:
                logger.warning("%s was written again, and is not read again", file.path)
        return list(snapshot_paths)

    def csv_snapshot(self, delivery: str) -> DataFrame:
        """Read a full CSV account delivery as deduplicated rows of the snapshot table."""
        accounts_df = deduplicate_accounts(
            read_csv_feed(self.spark, ACCOUNTS, [delivery], self.dialect)
        )
        metadata_cols = {
            "line_no": lit(0).cast("bigint"),
            "snapshot_at": timestamp_ntz_literal(date_in(delivery)),
        }
        return accounts_df.withColumns(metadata_cols)

    def parquet_snapshots(self, delivery_paths: list[str]) -> DataFrame:
        """Read account snapshots from Parquet deliveries."""
        return self._read_parquet(ACCOUNTS, delivery_paths)

    def _read_parquet(self, feed: Feed, paths: list[str]) -> DataFrame:
        schema = _with_sentinel_defaults(
            self.schema(feed) if feed is ACCOUNTS else feed.schema
        )
        scan_df = self.spark.read.schema(schema).parquet(*map(files.escape_glob, paths))
        line_no = expr("struct(_metadata.file_path, 0L, _metadata.row_index)").cast(
            LINE_NO_TYPE
        )
        validated_df = _fail_on_missing_columns(scan_df)
        return (
            validated_df
            if feed is ACCOUNTS
            else validated_df.withColumn("line_no", line_no)
        )


def date_in(delivery: str) -> datetime:
    """Parse the date from a delivery's name, defaulting to ``UNDATED_DELIVERY_TIME``."""
    date_match = re.search(r"\d{4}-\d{2}-\d{2}", delivery.rpartition("/")[2])
    return (
        datetime.fromisoformat(date_match[0]) if date_match else UNDATED_DELIVERY_TIME
    )


def _get_delivery_path(file_path: str) -> str:
    parent_dir = file_path.rpartition("/")[0]
    return parent_dir if parent_dir.endswith(_SUPPORTED_EXTENSIONS) else file_path
