"""Parse CSV deliveries from the landing tables: one of files and headers, one of raw lines.

Headers are resolved to column positions once per file. Lines are then parsed independently, so a
large file is spread across many tasks and a malformed line never affects other lines.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    expr,
    get,
    isnull,
    lit,
    regexp_replace,
    transform,
    when,
)

from payweave.feeds import (
    COLUMN_TYPES,
    FEEDS,
    DOUBLE_TYPE,
    STRING_TYPE,
    TIMESTAMP_TYPE,
    Feed,
)
from payweave.functions.csv_text import split_record
from payweave.functions.parsing import (
    ascii_lower,
    nullify_markers,
    parse_number,
    parse_time,
    parse_time_with_format,
    year_first,
)
from payweave.operators.joins import join_lookup

NOT_BLANK_SQL = "line_text <> ''"
REJECTED_SCHEMA = (
    "line_id bigint, file_id bigint, feed string, reason string, line_text string"
)

_PARSE_ERROR_REASONS = {TIMESTAMP_TYPE: "bad_time", DOUBLE_TYPE: "bad_amount"}


def parse_headers(files_df: DataFrame, repair: bool = False) -> DataFrame:
    """Add the arrays ``names`` (header columns), ``required`` (feed columns) and ``missing``.

    ``names`` is empty for a null, empty or badly quoted header. ``required`` and ``missing`` are
    null for an unknown feed. With ``repair``, names are lowercased and a ``_v2`` suffix is removed.
    """
    header = col("header")
    header_names = when(header != "", split_record(header))
    if repair:
        header_names = transform(
            header_names, lambda name: regexp_replace(ascii_lower(name), r"_v2\z", "")
        )
    required_columns = coalesce(
        *(when(col("feed") == feed.name, lit(list(feed.columns))) for feed in FEEDS)
    )
    return files_df.withColumns(
        {
            "names": coalesce(header_names, array().cast("array<string>")),
            "required": required_columns,
        }
    ).withColumn("missing", array_except("required", "names"))


def extract_line_fields(
    headers_df: DataFrame,
    lines_df: DataFrame,
    columns: Sequence[str],
    keep_strays: bool = True,
) -> DataFrame:
    """Return each non-blank line with its file's ``feed`` and the given columns as strings.

    ``headers_df`` is the output of ``parse_headers``. ``keep_strays`` retains lines with no
    matching file in it. A field is null if it holds a null marker or the column does not belong to
    the feed. ``header_fault`` and ``line_fault`` report structural errors, if any.
    """
    position_exprs = [
        f"IF(array_contains(required, '{name}'), INT(array_position(names, '{name}')) - 1, NULL)"
        f" AS {name}_at"
        for name in columns
    ]
    layouts_df = headers_df.selectExpr(
        "file_id",
        "feed",
        "array_size(names) AS width",
        "array_size(missing) AS missing_count",
        *position_exprs,
    )
    header_error = """CASE WHEN missing_count IS NULL THEN 'unknown_feed'
                           WHEN missing_count > 0 THEN 'missing_column' END"""
    line_error = """CASE WHEN fields IS NULL THEN 'bad_quoting'
                         WHEN array_size(fields) <> width THEN 'field_count' END"""
    records_df = lines_df.select("line_id", "file_id", "line_text").filter(
        NOT_BLANK_SQL
    )
    return (
        join_lookup(
            records_df, layouts_df, ["file_id"], "left" if keep_strays else "inner"
        )
        .withColumn("fields", split_record(col("line_text")))
        .select(
            *records_df.columns,
            "feed",
            expr(header_error).alias("header_fault"),
            expr(line_error).alias("line_fault"),
            *(
                nullify_markers(get("fields", f"{name}_at")).alias(name)
                for name in columns
            ),
        )
    )


def parse_lines(
    files_df: DataFrame,
    lines_df: DataFrame,
    feed: Feed | None = None,
    repair: bool = False,
    time_formats: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse each non-blank line into its feed's typed columns, with a rejection reason if invalid.

    If ``feed`` is set, only lines from ``files_df`` are included, and all are parsed as that feed.

    ``reason`` is null for valid lines. Otherwise it is the first applicable of ``unknown_feed``,
    ``missing_column``, ``bad_quoting``, ``field_count``, ``bad_time`` and ``bad_amount``. Only
    rejected lines keep their ``line_text``. ``repair`` also accepts renamed headers and day-first
    timestamps. ``time_formats`` maps feed names to fallback Spark datetime patterns.

    Materialize the result before filtering it, or each filter will parse the lines again.
    """
    column_types = feed.columns if feed else COLUMN_TYPES
    if feed:
        files_df = files_df.withColumn("feed", lit(feed.name))

    def parse_column(name: str) -> Column:
        raw_col = col(name)
        if column_types[name] == DOUBLE_TYPE:
            return parse_number(raw_col)
        fallbacks = [
            when(
                col("feed") == source_feed.name,
                parse_time_with_format(raw_col, time_formats[source_feed.name]),
            )
            for source_feed in FEEDS
            if name in source_feed.columns and source_feed.name in (time_formats or {})
        ]
        return coalesce(
            parse_time(year_first(raw_col) if repair else raw_col), *fallbacks
        )

    parsed_names = {
        name: f"{name}_value"
        for name, dtype in column_types.items()
        if dtype != STRING_TYPE
    }
    parse_error_exprs = [
        f"IF(`{name}` IS NOT NULL AND {parsed_names[name]} IS NULL, '{reason}', NULL)"
        for dtype, reason in _PARSE_ERROR_REASONS.items()
        for name in parsed_names
        if column_types[name] == dtype
    ]
    return (
        extract_line_fields(
            parse_headers(files_df, repair),
            lines_df,
            list(column_types),
            keep_strays=not feed,
        )
        .withColumns(
            {
                parsed_name: parse_column(name)
                for name, parsed_name in parsed_names.items()
            }
        )
        .withColumn(
            "reason",
            coalesce("header_fault", "line_fault", *map(expr, parse_error_exprs)),
        )
        .selectExpr(
            "line_id",
            "file_id",
            "feed",
            "reason",
            "IF(reason IS NULL, NULL, line_text) AS line_text",
            *(f"`{parsed_names.get(name, name)}` AS `{name}`" for name in column_types),
        )
    )


def select_accepted_lines(parsed_df: DataFrame, feed: Feed) -> DataFrame:
    """Return a feed's valid lines, with the columns of ``accepted_schema``."""
    accepted_df = parsed_df.filter(isnull("reason") & (col("feed") == feed.name))
    return accepted_df.select("line_id", "file_id", *feed.columns)


def accepted_schema(feed: Feed) -> str:
    """Return the DDL schema of a feed's accepted lines."""
    return f"line_id bigint, file_id bigint, {feed.schema}"


def select_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with the columns of ``REJECTED_SCHEMA``."""
    rejected_df = parsed_df.filter("reason IS NOT NULL")
    return rejected_df.select("line_id", "file_id", "feed", "reason", "line_text")


def filter_files_by_feed(files_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the files delivered for the given feed."""
    return files_df.filter(col("feed") == feed.name)


def filter_lines_by_files(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return the lines that belong to the given files."""
    return join_lookup(lines_df, files_df.select("file_id"), ["file_id"], "semi")
