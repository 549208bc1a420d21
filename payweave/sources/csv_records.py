"""Split CSV files into records in parallel, with support for line breaks in quoted fields.

Spark's multiline CSV reader uses one task per file, and an unclosed quote silently consumes the
rest of the file. This module scans files as plain text in input splits instead. A line with an odd
number of quotes is a boundary line (``is_turn``): within a file, boundary lines alternately open
and close a multiline record. Only the lines of multiline records are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    format_string,
    lit,
    raise_error,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    when,
)

from payweave.functions.csv_text import split_record
from payweave.operators.joins import union_all
from payweave.storage.files import escape_glob
from payweave.storage.scratch import materialize, materialize_observed

_SPLIT_KEYS = ["file_path", "file_block_start"]
_BLANK_LINES = ("", "\r")


class UnclosedQuoteError(ValueError):
    """Raised when a CSV file ends inside a quoted field."""


def read_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the ``text`` of each non-header record, without its line terminator.

    ``file_path`` and the 1-based ``line`` identify where the record starts. Blank lines are
    skipped. Line breaks inside a field are preserved, whether LF or CRLF.
    """
    scan_df = spark.read.text(
        [escape_glob(path) for path in paths], lineSep="\n"
    ).selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS line",
        "value AS text",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1 AS is_turn""",
    )
    # Split boundaries depend on cluster size, so a second scan could produce different splits.
    lines_df = materialize(scan_df)
    splits_df, metrics = materialize_observed(
        _compute_split_metadata(lines_df),
        expr("min(IF(all_turns % 2 = 1, file_path, NULL)) AS unclosed"),
        expr("max(all_turns) AS most_turns"),
    )
    if metrics["unclosed"]:
        raise UnclosedQuoteError(f"a quote is never closed in {metrics['unclosed']}")

    # With bare CR line endings, the entire file would be read as the header line.
    bare_cr_check = when(
        col("text").rlike(r"\r[^\r]"), raise_line_error("lines must end in LF or CRLF")
    )
    body_df = (
        lines_df.join(splits_df, _SPLIT_KEYS)
        .withColumn("line", expr("line + shift"))
        .filter(expr("line > header") | bare_cr_check.otherwise(False))
    )
    records_df = _merge_multiline_records(body_df) if metrics["most_turns"] else body_df
    return records_df.filter(~col("text").isin(*_BLANK_LINES)).selectExpr(
        *_SPLIT_KEYS,
        "line",
        r"IF(endswith(text, '\r'), left(text, length(text) - 1), text) AS text",
    )


def raise_line_error(message: str) -> Column:
    """Return an expression that fails the job, reporting the row's file and line number."""
    location = format_string(" in line %d of %s", "line", "file_path")
    return raise_error(concat(lit(message), location))


def _compute_split_metadata(lines_df: DataFrame) -> DataFrame:
    """Compute each split's line offset (``shift``), header line number and boundary line counts."""
    file_window = Window.partitionBy("file_path")
    cumulative_window = file_window.orderBy("file_block_start")
    return (
        lines_df.groupBy(_SPLIT_KEYS)
        .agg(
            count("*").alias("lines"),
            F.max("line").alias("last"),
            F.min(when(~col("text").isin(*_BLANK_LINES), col("line"))).alias(
                "first_filled"
            ),
            count_if("is_turn").alias("turns"),
        )
        .withColumn("shift", F.sum("lines").over(cumulative_window) - col("last"))
        .select(
            *_SPLIT_KEYS,
            "shift",
            F.min(col("first_filled") + col("shift")).over(file_window).alias("header"),
            (F.sum("turns").over(cumulative_window) - col("turns")).alias(
                "earlier_turns"
            ),
            F.sum("turns").over(file_window).alias("all_turns"),
        )
    )


def _merge_multiline_records(body_df: DataFrame) -> DataFrame:
    """Merge the lines of each multiline record into one row, passing other lines through."""
    index_in_split = (
        row_number().over(Window.partitionBy(_SPLIT_KEYS).orderBy("line")) - 1
    )
    quote = lit('"')
    # Validate boundary lines first so that two stray quotes cannot merge all lines between them.
    balanced_text = when(col("turn") % 2 == 0, concat("text", quote)).otherwise(
        concat(quote, regexp_replace("text", r"\r\z", ""))
    )
    is_valid = split_record(balanced_text).isNotNull()
    validated_text = when(is_valid, col("text")).otherwise(
        raise_line_error("bad quoting")
    )
    spans_df = materialize(
        body_df.filter("is_turn")
        .withColumn("turn", col("earlier_turns") + index_in_split)
        .groupBy("file_path", expr("turn DIV 2").alias("pair"))
        .agg(
            F.min("file_block_start").alias("file_block_start"),
            F.min("line").alias("first"),
            F.max("line").alias("last"),
            collect_list(struct("line", validated_text.alias("text"))).alias("ends"),
        )
    )
    interior_df = spans_df.filter("last > first + 1").selectExpr(
        *_SPLIT_KEYS, "first", "explode(sequence(first + 1, last - 1)) AS line"
    )
    non_boundary_df = body_df.filter("NOT is_turn").select(*_SPLIT_KEYS, "line", "text")
    join_keys = ["file_path", "line"]
    fragment_dfs = [
        spans_df.selectExpr(*_SPLIT_KEYS, "first", "inline(ends)"),
        non_boundary_df.drop("file_block_start").join(interior_df, join_keys),
    ]
    sorted_lines = sort_array(collect_list(struct("line", "text")))
    merged_df = (
        union_all(fragment_dfs)
        .groupBy(*_SPLIT_KEYS, "first")
        .agg(array_join(sorted_lines["text"], "\n").alias("text"))
        .withColumnRenamed("first", "line")
    )
    return non_boundary_df.join(interior_df, join_keys, "anti").unionByName(merged_df)
