"""Read CSV feeds with header rows, resolving columns by name.

Senders reorder and add columns, so files are grouped by header and each group is scanned with its
own column mapping. Large files are read in parallel; see ``csv_records``.
"""

import csv
from collections import defaultdict
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    get,
    lit,
    nvl,
    raise_error,
    replace,
    struct,
    when,
)

from payweave.feeds import (
    DOUBLE_TYPE,
    RISK,
    RISK_BATCH_PREFIX,
    STRING_TYPE,
    Feed,
    require_columns,
)
from payweave.functions.csv_text import split_record
from payweave.functions.parsing import (
    NULL_MARKERS,
    nullify_markers,
    parse_number,
    parse_time,
    parse_time_with_format,
)
from payweave.operators.joins import union_all
from payweave.sources.csv_records import raise_line_error, read_records
from payweave.storage import files

CSV_EXTENSIONS = (".csv", ".csv.gz", ".csv.bz2")
CSV_EXTENSION_GLOB = f"{{{','.join(CSV_EXTENSIONS)}}}"
RISK_BATCH_PATTERN = f"{RISK_BATCH_PREFIX}*{CSV_EXTENSION_GLOB}"
LINE_NO_TYPE = "struct<file_path: string, file_block_start: bigint, record: bigint>"

_HEADER_READER_THREADS = 32


@dataclass(frozen=True)
class CsvDialect:
    """Sender-specific CSV parsing options.

    ``time_format`` is a fallback Spark datetime pattern for non-ISO timestamps, and
    ``time_formats`` overrides it per feed name. ``null_marks`` lists the field values that are
    read as null.
    """

    time_format: str | None = None
    time_formats: Mapping[str, str] = field(default_factory=dict)
    null_marks: Sequence[str] = NULL_MARKERS


STANDARD_DIALECT = CsvDialect()


def read_csv_feed(
    spark: SparkSession,
    feed: Feed,
    paths: Sequence[str],
    dialect: CsvDialect = STANDARD_DIALECT,
) -> DataFrame:
    """Read CSV files, or directories of part files, into the feed's typed columns.

    Adds a ``line_no`` column that orders rows by file name, then by position in the file. A missing
    path, missing column or unclosed quote raises immediately. Other quoting errors, extra fields
    and malformed timestamps or amounts fail the job that reads them. Short rows are null-padded.
    """
    file_paths = [file for path in paths for file in files.list_data_files(spark, path)]
    if not file_paths:
        raise FileNotFoundError(
            f"no files of the {feed.name} feed in: {', '.join(paths)}"
        )
    with ThreadPoolExecutor(_HEADER_READER_THREADS) as pool:
        header_lines = list(
            pool.map(lambda file: files.read_first_line(spark, file), file_paths)
        )

    paths_by_header: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for file, line in zip(file_paths, header_lines):
        header = tuple(next(csv.reader([line]), ()))
        require_columns(header, feed.columns, file)
        paths_by_header[header].append(file)
    raw_df = union_all(
        _scan(spark, feed, *group, dialect) for group in paths_by_header.items()
    )
    return cast_feed_columns(
        raw_df, feed, dialect.time_formats.get(feed.name, dialect.time_format)
    )


def cast_feed_columns(
    df: DataFrame, feed: Feed, time_format: str | None = None
) -> DataFrame:
    """Cast a feed's timestamp and amount columns from strings, failing on malformed values."""

    def cast_column(name: str, dtype: str) -> Column:
        raw_col = col(name)
        if dtype == DOUBLE_TYPE:
            candidates = [parse_number(raw_col, allow_infinite=True)]
        else:
            candidates = [
                parse_time(raw_col),
                parse_time(replace(raw_col, lit("T"), lit(" "))),
            ]
            if time_format:
                candidates.append(parse_time_with_format(raw_col, time_format))
        error_message = concat(
            lit(f"malformed {name} in the {feed.name} feed: "), raw_col
        )
        return when(
            raw_col.isNotNull(), coalesce(*candidates, raise_error(error_message))
        )

    return df.withColumns(
        {
            name: cast_column(name, dtype)
            for name, dtype in feed.columns.items()
            if dtype != STRING_TYPE
        }
    )


def resolve_feed_path(spark: SparkSession, data_dir: str, feed: Feed) -> str:
    """Return the path of a feed's main file (possibly compressed), or its default path if absent."""
    matches = files.glob_paths(spark, data_dir, f"{feed.file_stem}{CSV_EXTENSION_GLOB}")
    return next(iter(matches), f"{data_dir}/{feed.file_name}")


def resolve_risk_paths(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the risk batch file paths, falling back to the main risk file if there are none."""
    return files.glob_paths(spark, data_dir, RISK_BATCH_PATTERN) or [
        resolve_feed_path(spark, data_dir, RISK)
    ]


def _scan(
    spark: SparkSession,
    feed: Feed,
    header: tuple[str, ...],
    paths: list[str],
    dialect: CsvDialect,
) -> DataFrame:
    def extract_field(name: str) -> Column:
        raw_value = nvl(get("fields", header.index(name)), lit(""))
        return nullify_markers(raw_value, dialect.null_marks).alias(name)

    # Validate in a filter so that the check runs even if the job reads none of the fields.
    num_fields = nvl(array_size("fields"), raise_line_error("bad quoting"))
    is_valid = when(num_fields <= len(header), True).otherwise(
        raise_line_error("more fields than the header")
    )
    line_no = struct("file_path", "file_block_start", col("line").alias("record"))
    return (
        read_records(spark, paths)
        # explode() stops the optimizer from inlining the split into the filter and running it twice.
        .withColumn("fields", explode(array(split_record(col("text")))))
        .filter(is_valid)
        .select(line_no.alias("line_no"), *map(extract_field, feed.columns))
    )
