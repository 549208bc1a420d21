"""Export the unified table as CSV with a header row."""

import logging

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    to_csv,
)

from payweave.concurrency import run_concurrently
from payweave.feeds import UNIFIED_COLUMNS, UNIFIED_SCHEMA
from payweave.functions.csv_text import amount_cell, boolean_cell, date_cell, time_cell
from payweave.storage import files
from payweave.storage.scratch import materialize
from payweave.storage.tables import create_empty_df

logger = logging.getLogger(__name__)

_COLUMN_FORMATTERS = {
    "amount": amount_cell,
    "timestamp": time_cell,
    "src_opening_date": date_cell,
    "dest_opening_date": date_cell,
    "fraud_flag": boolean_cell,
    "fraud_reported_date": date_cell,
}

# RFC 4180 with minimal quoting. Spark would otherwise escape with backslashes, trim whitespace,
# quote empty strings, and quote a first field that starts with its default comment character, "#".
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "comment": '"',
}


def format_csv_columns() -> list[Column]:
    """Return the unified table's columns in the formats that downstream consumers expect."""
    return [
        (
            _COLUMN_FORMATTERS[name](col(name)).alias(name)
            if name in _COLUMN_FORMATTERS
            else col(name)
        )
        for name in UNIFIED_COLUMNS
    ]


def write_unified_csv(
    unified: DataFrame, output: str, order: str | None = None
) -> None:
    """Write a directory of CSV part files with headers, overwriting any previous export.

    If ``order`` is set, rows are globally sorted by that column across files in filename order.
    Raises ``FileExistsError`` if the path contains anything other than an export.
    """
    _write_csv(
        (unified.orderBy(order) if order else unified).select(format_csv_columns()),
        output,
    )


def export_with_positions(unified: DataFrame, output: str, order: str) -> DataFrame:
    """Export the rows in order, and return each record as ``line`` with its 1-based ``position``.

    Rows are sorted and formatted once, then persisted for both the files and the result. An empty
    table leaves existing output unchanged.
    """
    if not _has_rows(unified, output):
        return create_empty_df(unified.sparkSession, "position bigint, line string")
    formatted = (
        unified.orderBy(order)
        .select(format_csv_columns())
        .persist(StorageLevel.DISK_ONLY)
    )
    indexed_lines = formatted.select(
        spark_partition_id().alias("part"),
        monotonically_increasing_id().alias("place"),
        to_csv(struct("*"), CSV_OPTIONS).alias("line"),
    )
    try:
        _, records = run_concurrently(
            formatted.sparkSession,
            lambda: _write_csv(formatted, output),
            lambda: materialize(indexed_lines),
        )
    finally:
        formatted.unpersist()
    # One row per part file, so the size is bounded by the number of shuffle partitions.
    partition_stats = records.groupBy("part").agg(
        count("*").alias("size"), F.max("place").alias("last")
    )
    offsets = partition_stats.selectExpr(
        "part", "sum(size) OVER (ORDER BY part) - last AS shift"
    )
    return records.join(broadcast(offsets), "part").selectExpr(
        "place + shift AS position", "line"
    )


def export_unless_empty(
    unified: DataFrame | None, output: str, order: str | None = None
) -> bool:
    """Call ``write_unified_csv`` unless the table is ``None`` or empty; return whether it ran."""
    if has_rows := _has_rows(unified, output):
        write_unified_csv(unified, output, order)
    return has_rows


def read_unified_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export. Empty strings and NaN are written as empty fields and read as null."""
    return spark.read.csv(
        files.escape_glob(path),
        schema=UNIFIED_SCHEMA,
        header=True,
        enforceSchema=False,
        escape='"',
        multiLine=True,
        positiveInf="inf",
        negativeInf="-inf",
        mode="FAILFAST",
    )


def require_replaceable(spark: SparkSession, output: str) -> None:
    """Raise ``FileExistsError`` unless the path is absent, empty or a previous export."""
    entries = files.glob_paths(spark, output, "*")
    export_entries = files.glob_paths(
        spark, output, "{part-*.csv,.*.crc,_SUCCESS,_temporary}"
    )
    if files.is_file(spark, output) or set(entries) - set(export_entries):
        raise FileExistsError(
            f"{output} holds something other than an earlier CSV export"
        )


def _has_rows(unified: DataFrame | None, output: str) -> bool:
    if unified is None or unified.isEmpty():
        logger.warning(
            "There are no consolidated payments; %s is left as it was", output
        )
        return False
    return True


def _write_csv(df: DataFrame, output: str) -> None:
    require_replaceable(df.sparkSession, output)
    df.write.options(**CSV_OPTIONS).csv(output, "overwrite", header=True)
