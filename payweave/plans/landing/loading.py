"""Load landing files strictly: any validation error rejects the entire file."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from payweave.feeds import ACCOUNTS, FRAUD, PAYMENTS, RISK, RISK_BATCH_PREFIX, Feed
from payweave.operators.joins import join_lookup, union_all
from payweave.operators.lookups import highest_risk, deduplicate_accounts, latest_labels
from payweave.operators.unseen import find_complete_groups
from payweave.reporting import ReportStore
from payweave.sources.landing import (
    NOT_BLANK_SQL,
    select_accepted_lines,
    accepted_schema,
    parse_headers,
    filter_files_by_feed,
    filter_lines_by_files,
    parse_lines,
)
from payweave.sources.tables import RawTables
from payweave.storage.scratch import materialize, new_scratch_path
from payweave.storage.tables import UpsertTable


@dataclass(frozen=True)
class FileLoadResult:
    """The typed rows of the accepted files, and a report with one row per file."""

    rows: DataFrame
    report: DataFrame


def load_files(
    files: DataFrame, lines: DataFrame, feed: Feed, reports: ReportStore
) -> FileLoadResult:
    """Load files using the given feed's schema and publish a ``file_report`` with one row per file.

    For a rejected file, the report lists all missing columns, or else the first invalid line.
    """
    parsed = materialize(parse_lines(files, lines, feed))
    headers = parse_headers(files.withColumn("feed", lit(feed.name)))
    report = reports.publish("file_report", _build_file_report(headers, parsed))
    reports.warn(
        f"Rejected {feed.name} files", "file_report", report.filter("NOT accepted")
    )
    return FileLoadResult(
        filter_lines_by_files(
            select_accepted_lines(parsed, feed), report.filter("accepted")
        ),
        report,
    )


def load_payment_files(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert payment files that are not yet fully loaded into a single typed table.

    A file with new lines is revalidated in full, and its rows are deleted if any line is invalid.
    """
    tables = RawTables(spark, tables_dir)
    reports = _reports(spark, store_dir)
    path = f"{reports.folder}/payments"
    schema = accepted_schema(PAYMENTS)
    table = UpsertTable(spark, path, schema, ["line_id"])
    lines = tables.landing_lines.filter(NOT_BLANK_SQL)
    existing_rows = table.read()
    loaded_files = find_complete_groups(lines, existing_rows, "file_id", "line_id")
    pending_files = join_lookup(
        filter_files_by_feed(tables.landing_files, PAYMENTS),
        loaded_files,
        ["file_id"],
        "anti",
    )
    result = load_files(pending_files, lines, PAYMENTS, reports)
    table.upsert(
        result.rows,
        remove=filter_lines_by_files(
            existing_rows, result.report.filter("NOT accepted")
        ),
    )
    return table.read()


def load_account_files(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load account files, keeping the last row per account within each file."""
    reports = _reports(spark, store_dir)
    rows = _load_feed(RawTables(spark, tables_dir), ACCOUNTS, reports)
    accounts = materialize(
        deduplicate_accounts(rows, within=["file_id"], order="line_id")
    )
    reports.publish("accounts_per_file", accounts.groupBy("file_id").count())
    return accounts


def load_risk_files(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load risk files, keeping the highest normalised risk flag per account within each file."""
    reports = _reports(spark, store_dir)
    rows = _load_feed(RawTables(spark, tables_dir), RISK, reports)
    reports.warn_of_invalid_flags(rows)
    return highest_risk(rows, within=["file_id"])


def load_fraud_files(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load fraud report files, keeping the latest report per payment within each file."""
    rows = _load_feed(RawTables(spark, tables_dir), FRAUD, _reports(spark, store_dir))
    return latest_labels(rows, within=["file_id"])


def select_risk_files(files: DataFrame) -> DataFrame:
    """Select each folder's risk batch files, falling back to its main risk files if it has none.

    Files are selected by name only. The added ``source`` column is ``batches`` or ``main``.
    """
    file_name = col("file_name")
    batch_files = files.filter(
        file_name.startswith(RISK_BATCH_PREFIX) & file_name.endswith(".csv")
    )
    main_files = files.filter(file_name == RISK.file_name)
    fallback_files = join_lookup(
        main_files, batch_files.select("folder").distinct(), ["folder"], "anti"
    )
    return union_all(
        [
            batch_files.withColumn("source", lit("batches")),
            fallback_files.withColumn("source", lit("main")),
        ]
    )


def risk_batch_discovery(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build one risk table per data folder, from its batch files or else from its main file.

    A rejected batch file does not trigger a fallback to the main file.
    """
    tables = RawTables(spark, tables_dir)
    risk_files = materialize(select_risk_files(tables.landing_files))
    rows = load_files(
        risk_files, tables.landing_lines, RISK, _reports(spark, store_dir)
    ).rows
    rows_with_source = join_lookup(
        rows, risk_files.select("file_id", "folder", "source"), ["file_id"]
    )
    risk_flags = highest_risk(rows_with_source, within=["folder", "source"])
    return risk_flags.select("folder", "account_id", "risk_flag", "source")


def _reports(spark: SparkSession, store_dir: str | None) -> ReportStore:
    return ReportStore(spark, store_dir or new_scratch_path(spark, "load"))


def _load_feed(tables: RawTables, feed: Feed, reports: ReportStore) -> DataFrame:
    files = filter_files_by_feed(tables.landing_files, feed)
    return load_files(files, tables.landing_lines, feed, reports).rows


def _build_file_report(headers: DataFrame, parsed: DataFrame) -> DataFrame:
    reason_stats = parsed.groupBy("file_id", "reason").agg(
        expr("count(*) AS line_count"), expr("min(line_id) AS line_id")
    )
    file_stats = reason_stats.groupBy("file_id").agg(
        expr("sum(line_count) AS line_count"),
        expr(
            "min(IF(reason <> 'missing_column', struct(line_id, reason), NULL)) AS bad_line"
        ),
    )
    return join_lookup(headers, file_stats, ["file_id"]).selectExpr(
        "file_id",
        "folder",
        "file_name",
        "coalesce(line_count, 0) AS line_count",
        "array_size(missing) = 0 AND bad_line IS NULL AS accepted",
        "missing AS missing_columns",
        "bad_line.line_id AS bad_line_id",
        "bad_line.reason AS bad_line_reason",
    )
