"""Detect schema drift in landing files."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    bool_or,
    coalesce,
    col,
    expr,
    isnull,
    lag,
    lit,
    sort_array,
    when,
)

from payweave.feeds import COLUMN_TYPES, TIMESTAMP_TYPE
from payweave.functions.parsing import parse_number, parse_time
from payweave.operators.joins import join_lookup
from payweave.sources.landing import parse_headers, extract_line_fields
from payweave.sources.tables import RawTables

_TIME_COLUMNS = [
    name for name, data_type in COLUMN_TYPES.items() if data_type == TIMESTAMP_TYPE
]
_PARSERS = {
    "amount": parse_number,
    "risk_flag": parse_number,
    **dict.fromkeys(_TIME_COLUMNS, parse_time),
}


def schema_change_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report missing, added, reordered and uncastable columns for each landing file.

    ``header_changed`` compares the file with the previous one of the same folder and feed.
    """
    tables = RawTables(spark, tables_dir)
    arrival_window = Window.partitionBy("folder", "feed").orderBy(
        "received_at", "file_id"
    )
    headers = (
        parse_headers(tables.landing_files)
        .filter("required IS NOT NULL")
        .withColumn("previous_names", lag("names").over(arrival_window))
    )
    uncastable = _find_uncastable_columns(tables.landing_files, tables.landing_lines)
    is_reordered = array_intersect("names", "required") != array_intersect(
        "required", "names"
    )
    return join_lookup(headers, uncastable, ["file_id"]).select(
        "file_id",
        "feed",
        _to_sorted_csv(col("missing")).alias("missing_columns"),
        _to_sorted_csv(array_except("names", "required")).alias("added_columns"),
        coalesce(_to_sorted_csv(col("uncastable")), lit("")).alias(
            "uncastable_columns"
        ),
        is_reordered.alias("reordered"),
        expr("(names <> previous_names) IS TRUE AS header_changed"),
    )


def parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each landing line's raw and parsed timestamp; both are null for malformed lines."""
    tables = RawTables(spark, tables_dir)
    fields = extract_line_fields(
        parse_headers(tables.landing_files), tables.landing_lines, _TIME_COLUMNS
    )
    time_text = when(isnull("line_fault"), coalesce(*_TIME_COLUMNS)).alias("time_text")
    return fields.select(
        "line_id", "feed", time_text, parse_time(time_text).alias("parsed")
    )


def _find_uncastable_columns(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return, per file, the typed columns with an unparseable value in any well-formed line."""

    def name_if_uncastable(name: str) -> Column:
        raw_value = col(name)
        parse_failed = (
            isnull("line_fault")
            & raw_value.isNotNull()
            & _PARSERS[name](raw_value).isNull()
        )
        return when(bool_or(parse_failed), name)

    return (
        extract_line_fields(
            parse_headers(files), lines, list(_PARSERS), keep_strays=False
        )
        .groupBy("file_id")
        .agg(array(*map(name_if_uncastable, _PARSERS)).alias("uncastable"))
    )


def _to_sorted_csv(names: Column) -> Column:
    return array_join(sort_array(names), ",")
