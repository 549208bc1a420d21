"""The bronze layer: raw, unmodified file deliveries and a delivery ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    count_if,
    explode,
    expr,
    to_date,
    xxhash64,
)

from payweave.functions.measures import row_count
from payweave.operators.joins import join_lookup, union_all
from payweave.operators.running import with_row_number
from payweave.operators.unseen import find_new_rows
from payweave.sources.landing import NOT_BLANK_SQL, filter_lines_by_files
from payweave.sources.tables import TABLE_SCHEMAS, RawTables, column_names
from payweave.storage.scratch import (
    materialize,
    materialize_with_count,
    new_scratch_path,
)
from payweave.storage.tables import AppendTable

_FILE_SCHEMA = TABLE_SCHEMAS["landing_files"]
_SCHEMA = f"{_FILE_SCHEMA}, line_id bigint, line_text string, arrival_date date"
_PARTITION_COLUMNS = ("feed", "arrival_date")


class BronzeTable:
    """Raw lines with file name, header and arrival time, partitioned by feed and arrival date.

    Every file also has a metadata row with a null ``line_id``, so that empty files are recorded.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = AppendTable(spark, path, _SCHEMA, _PARTITION_COLUMNS)

    def files(self, version: int | None = None) -> DataFrame:
        """Return one row per file ingested as of ``version``, which defaults to the latest."""
        ingested = self._table.read(None if version is None else version + 1)
        return ingested.filter("line_id IS NULL").select(column_names(_FILE_SCHEMA))

    def lines(self) -> DataFrame:
        """Return all ingested lines, including blank ones.

        Lines that arrived before their file's metadata row have null file metadata columns.
        """
        return self._table.read().filter("line_id IS NOT NULL")

    def lines_added(self, version: int) -> DataFrame:
        """Return the lines added by the given version."""
        return self._table.read_commit(version).filter("line_id IS NOT NULL")

    def land(self, files: DataFrame, lines: DataFrame) -> int:
        """Append the files and lines not yet ingested, and return the table version.

        A file's lines may arrive in several batches, before or after its metadata row.
        """
        version = self._table.last_number()
        new_files = files
        if version >= 0:
            new_files = join_lookup(
                files, self.files().select("file_id"), ["file_id"], "anti"
            )
            lines = find_new_rows(lines, self.lines(), "file_id", "line_id")
        new_rows = union_all([new_files, join_lookup(lines, files, ["file_id"])])
        if version >= 0 and new_rows.isEmpty():
            return version
        output_df = new_rows.withColumn("arrival_date", to_date("received_at"))
        return self._table.append(output_df.hint("rebalance", *_PARTITION_COLUMNS))


def build_delivery_ledger(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each file's line counts and, for duplicate deliveries, the original file's ID.

    Files are duplicates if they have the same feed, header and sequence of non-blank lines.
    """
    line_counts = lines.groupBy("file_id").agg(
        row_count().alias("line_count"),
        (row_count() - count_if(expr(NOT_BLANK_SQL))).alias("blank_count"),
    )
    annotated_files = join_lookup(
        files, _find_duplicate_files(files, lines), ["file_id"]
    )
    return join_lookup(annotated_files, line_counts, ["file_id"]).selectExpr(
        "file_id",
        "folder",
        "file_name",
        "feed",
        "coalesce(line_count, 0) AS line_count",
        "coalesce(blank_count, 0) AS blank_count",
        "duplicate_of",
    )


def bronze_delivery_ledger(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest delivered files unchanged, and return a ledger of line counts and duplicates."""
    tables = RawTables(spark, tables_dir)
    bronze = BronzeTable(spark, store_dir or new_scratch_path(spark, "bronze"))
    bronze.land(tables.landing_files, tables.landing_lines)
    return build_delivery_ledger(tables.landing_files, tables.landing_lines)


def _find_duplicate_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each duplicate ``file_id``, with the first identical file as ``duplicate_of``.

    Fingerprints can collide, so each candidate is compared line by line with the first file in its
    group. Mismatched files may still duplicate each other and become the next round's candidates.
    """
    content_keys = ["feed", "header", "fingerprint"]
    fingerprinted = _fingerprints(lines).join(files, "file_id")
    candidates = materialize(fingerprinted.select("file_id", *content_keys))
    confirmed = []
    while True:
        originals = candidates.groupBy(content_keys).agg(
            F.min("file_id").alias("duplicate_of")
        )
        joined = join_lookup(candidates, originals, content_keys, match_nulls=True)
        candidate_pairs = materialize(joined.filter("file_id <> duplicate_of"))
        mismatched, mismatch_count = materialize_with_count(
            _find_mismatched_candidates(candidate_pairs, lines)
        )
        confirmed.append(join_lookup(candidate_pairs, mismatched, ["file_id"], "anti"))
        if mismatch_count < 2:
            return union_all(confirmed).select("file_id", "duplicate_of")
        candidates = join_lookup(candidate_pairs, mismatched, ["file_id"], "semi").drop(
            "duplicate_of"
        )


def _find_mismatched_candidates(
    candidate_pairs: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return candidate duplicates with a line that differs from the original at that position."""
    pairs = candidate_pairs.select("file_id", "duplicate_of")
    file_ids = pairs.select(explode(array("file_id", "duplicate_of")).alias("file_id"))
    numbered_lines = materialize(
        _with_line_positions(materialize(filter_lines_by_files(lines, file_ids)))
    )
    candidate_lines = join_lookup(numbered_lines, pairs, ["file_id"], "inner")
    original_lines = numbered_lines.withColumnRenamed("file_id", "duplicate_of")
    return (
        join_lookup(candidate_lines, original_lines, original_lines.columns, "anti")
        .select("file_id")
        .distinct()
    )


def _fingerprints(lines: DataFrame) -> DataFrame:
    """Compute the count and an order-sensitive checksum of each file's non-blank lines.

    Each line is hashed with its position, so the hashes can be combined in any order and no file
    has to be collected into a single task.
    """
    fingerprint = array(row_count(), bit_xor(xxhash64("place", "line_text")))
    return (
        _with_line_positions(lines)
        .groupBy("file_id")
        .agg(fingerprint.alias("fingerprint"))
    )


def _with_line_positions(lines: DataFrame) -> DataFrame:
    numbered_lines = with_row_number(
        lines.filter(NOT_BLANK_SQL), ["file_id"], ["line_id"], "place"
    )
    return numbered_lines.select("file_id", "place", "line_text")
