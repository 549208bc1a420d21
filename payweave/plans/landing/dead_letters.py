"""Load landing files permissively, routing invalid lines to a dead-letter table for replay."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from payweave.concurrency import run_concurrently
from payweave.feeds import FEEDS, PAYMENTS, Feed
from payweave.operators.joins import union_all
from payweave.operators.unseen import find_new_rows
from payweave.sources.landing import (
    NOT_BLANK_SQL,
    REJECTED_SCHEMA,
    select_accepted_lines,
    accepted_schema,
    filter_files_by_feed,
    filter_lines_by_files,
    parse_lines,
    select_rejected_lines,
)
from payweave.sources.tables import RawTables
from payweave.storage.scratch import (
    materialize,
    materialize_with_count,
    new_scratch_path,
)
from payweave.storage.tables import UpsertTable


class ParsedLineStore:
    """One typed table per feed and a dead-letter table, all keyed by ``line_id``.

    Every non-blank line is in exactly one table. A line is written to its typed table before it
    is deleted from the dead-letter table, so an interrupted run loses no data.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.dead_letters = UpsertTable(
            spark, f"{path}/dead_letters", REJECTED_SCHEMA, ["line_id"]
        )
        self.typed = {
            feed.name: UpsertTable(
                spark, f"{path}/{feed.name}", accepted_schema(feed), ["line_id"]
            )
            for feed in FEEDS
        }

    def route(
        self, files: DataFrame, lines: DataFrame, feed: Feed | None = None
    ) -> None:
        """Upsert each new line into its feed's table, or into the dead-letter table with a reason.

        Lines that arrived before their file record are reprocessed once it is available. If
        ``feed`` is given, only lines from that feed's files are processed.
        """
        feeds = [feed] if feed else FEEDS
        files = filter_files_by_feed(files, feed) if feed else files
        lines = (filter_lines_by_files(lines, files) if feed else lines).filter(
            NOT_BLANK_SQL
        )
        retry_lines = filter_lines_by_files(
            self.dead_letters.read().filter("feed IS NULL"), files
        )
        if self.dead_letters.last_number() >= 0:
            tables = [self.dead_letters, *(self.typed[f.name] for f in feeds)]
            existing_keys = union_all(
                table.read().select("file_id", "line_id") for table in tables
            )
            new_lines = find_new_rows(lines, existing_keys, "file_id", "line_id")
            lines = new_lines.unionByName(retry_lines.select(lines.columns))

        parsed, line_count = materialize_with_count(parse_lines(files, lines, feed))
        if line_count:
            run_concurrently(
                self.spark,
                *(
                    partial(self.typed[f.name].upsert, select_accepted_lines(parsed, f))
                    for f in feeds
                ),
            )
            self.dead_letters.upsert(select_rejected_lines(parsed), remove=retry_lines)

    def replay(self, files: DataFrame, feed: Feed = PAYMENTS) -> DataFrame:
        """Reprocess a feed's dead letters, accepting renamed headers and day-first timestamps.

        Lines that now parse are moved to the feed's table. Returns all lines recovered so far.
        """
        path = f"{self.path}/recovered_{feed.name}"
        recovered_table = UpsertTable(
            self.spark, path, accepted_schema(feed), ["line_id"]
        )
        rejected_lines = self.dead_letters.read().filter(col("feed") == feed.name)
        parsed = materialize(parse_lines(files, rejected_lines, feed, repair=True))
        recovered = select_accepted_lines(parsed, feed)
        if not recovered.isEmpty():
            targets = (self.typed[feed.name], recovered_table)
            run_concurrently(
                self.spark, *(partial(table.upsert, recovered) for table in targets)
            )
            self.dead_letters.remove(recovered)
        return recovered_table.read()


def dead_letter_lines(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load all valid landing lines and return the rejected lines with their rejection reasons."""
    tables = RawTables(spark, tables_dir)
    store = ParsedLineStore(spark, store_dir or new_scratch_path(spark, "lines"))
    store.route(tables.landing_files, tables.landing_lines)
    return store.dead_letters.read()


def dead_letter_replay(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Recover the payment lines that were rejected for renamed columns or day-first timestamps."""
    tables = RawTables(spark, tables_dir)
    store = ParsedLineStore(spark, store_dir or new_scratch_path(spark, "lines"))
    store.route(tables.landing_files, tables.landing_lines, PAYMENTS)
    return store.replay(tables.landing_files)
