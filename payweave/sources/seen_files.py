"""Detect new and modified files, since Spark's file streams do not detect modifications."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, max_by

from payweave.operators.joins import join_lookup
from payweave.sources.tables import RawTables
from payweave.storage import files
from payweave.storage.scratch import materialize
from payweave.storage.tables import AppendTable, schema_to_ddl

# Limits the number of file paths processed in one batch.
MAX_FILES_PER_BATCH = 10_000


class ProcessedFileLog:
    """A persistent log of the path, size and modification time of each file a job has processed."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._seen = AppendTable(
            spark, path, "path string, size bigint, modified bigint"
        )

    def changes(self, base_dir: str, pattern: str) -> Iterator[list[Row]]:
        """Yield batches of new or modified files at or under the matching paths, oldest first.

        Each row has the file's ``path``, ``url`` (as reported by scans), ``size``, ``modified``
        time and ``earlier_size`` (null for new files). A batch is marked as processed only when
        the caller requests the next one.
        """
        if not files.glob_paths(self.spark, base_dir, pattern):
            return
        listing_df = (
            self.spark.read.format("binaryFile")
            .load(f"{files.escape_glob(base_dir)}/{pattern}", recursiveFileLookup=True)
            .selectExpr(
                "path",
                "_metadata.file_path AS url",
                "length AS size",
                "unix_micros(modificationTime) AS modified",
            )
        )
        while True:
            processed_df = self._seen.read()
            sizes_df = processed_df.groupBy("path").agg(
                max_by("size", "modified").alias("earlier_size")
            )
            pending_df = join_lookup(
                join_lookup(listing_df, processed_df, processed_df.columns, "anti"),
                sizes_df,
                ["path"],
            )
            batch_df = materialize(
                pending_df.orderBy("modified", "path").limit(MAX_FILES_PER_BATCH)
            )
            batch_files = sorted(
                batch_df.collect(), key=lambda file: (file.modified, file.path)
            )
            if batch_files:
                yield batch_files
                self._seen.append(batch_df.select(processed_df.columns))
            if len(batch_files) < MAX_FILES_PER_BATCH:
                return


def reduce_table_incrementally(
    tables: RawTables,
    table_name: str,
    reduce_fn: Callable[[DataFrame], DataFrame],
    state_path: str,
) -> DataFrame:
    """Update and return a raw table's reduction at ``state_path``, reading only new files.

    ``reduce_fn`` must be idempotent and unaffected by duplicate rows. The returned rows are only
    partially reduced, so callers can filter them before applying the final reduction.
    """
    raw_df = tables.read(table_name)
    state_table = AppendTable(
        tables.spark,
        f"{state_path}/rows",
        schema_to_ddl(reduce_fn(raw_df)),
        compact=reduce_fn,
    )
    file_log = ProcessedFileLog(tables.spark, f"{state_path}/files")
    for batch in file_log.changes(tables.folder, f"{table_name}.parquet"):
        # Reopen the table after listing so that the scan includes every listed file.
        is_in_batch = col("_metadata.file_path").isin([file.url for file in batch])
        state_table.append(reduce_fn(tables.read(table_name).filter(is_in_batch)))
    return state_table.read()
