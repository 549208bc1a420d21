"""Parquet tables with idempotent writes, safe to use from a job that may be retried.

Every write goes to a new numbered directory and is committed by its ``_SUCCESS`` marker.
Readers therefore never see a partial write, a duplicate commit number is ignored, and files that a
reader may be using are never modified or deleted. Opening a table lists only its latest
directories, so the cost does not grow with the number of commits.
"""

import math
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import datetime
from itertools import groupby, islice
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct, xxhash64

from payweave.operators.joins import join_lookup, join_sparse, union_all
from payweave.session import get_parquet_codec
from payweave.storage import files

Check = Callable[[DataFrame], None]

# Commits after the first shard are grouped into subdirectories of this size to keep listings short.
_COMMITS_PER_SHARD = 256
# Tiered compaction of append-only tables: commits merged per compaction, and the number of levels.
WRITES_PER_FOLD, _FOLD_LEVELS = 16, 3


def schema_to_ddl(df: DataFrame) -> str:
    """Return a DataFrame's schema as the DDL string that the table classes accept."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return spark.sql(f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>)) LIMIT 0")


def cutoff_path(base_dir: str, cutoff: datetime) -> str:
    """Return the table path for a cutoff under ``base_dir``."""
    return f"{base_dir}/cutoff={cutoff.isoformat().replace(':', '')}"


class _CommitLog:
    """A log of commit directories named ``[shelf=<first number>/]commit=<number>-<attempt>``.

    ``stride`` is the typical gap between consecutive commit numbers.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, stride: int = 1):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._numbers_per_shelf = _COMMITS_PER_SHARD * stride

    def writes(
        self, after: int = -1, until: int | None = None
    ) -> Iterator[tuple[int, str]]:
        """Yield the number and path of each completed commit in (after, until], newest first."""
        max_number = math.inf if until is None else until
        for commit_dir in self._attempts(max_number):
            number = _parse_folder_number(commit_dir)
            if number <= after:
                return
            if number <= max_number and files.exists(
                self.spark, f"{commit_dir}/_SUCCESS"
            ):
                max_number = number - 1
                yield number, commit_dir

    def has(self, number: int) -> bool:
        """Return whether a completed commit with this number exists."""
        return any(self.writes(number - 1, number))

    def last_number(self, until: int | None = None) -> int:
        """Return the latest completed commit number, or -1 if there is none."""
        return next((number for number, _ in self.writes(until=until)), -1)

    def next_number(self) -> int:
        """Return the number after the latest completed commit, starting at 1."""
        return max(self.last_number(), 0) + 1

    def _attempts(self, max_number: float) -> Iterator[str]:
        for entry in files.glob_paths_reversed(
            self.spark, self.path, "{commit,shelf}=*"
        ):
            if entry.rpartition("/")[2].startswith("commit="):
                yield entry
            elif _parse_folder_number(entry) <= max_number:
                yield from files.glob_paths_reversed(self.spark, entry, "commit=*")

    def _write(
        self,
        df: DataFrame,
        number: int,
        partition_by: Sequence[str] = (),
        check: Check | None = None,
    ) -> None:
        shard_start = number - number % self._numbers_per_shelf
        shard_dir = (
            f"{self.path}/shelf={shard_start:019d}" if shard_start else self.path
        )
        attempt_dir = f"{shard_dir}/commit={number:019d}-{uuid4().hex[:8]}"
        writer = df.write.option(files.SUCCESS_MARKER_OPTION, False)
        codec = get_parquet_codec(self.spark)
        writer.parquet(attempt_dir, partitionBy=list(partition_by), compression=codec)
        if check:
            check(self._scan([attempt_dir]).drop("commit"))
        files.create_empty_file(self.spark, f"{attempt_dir}/_SUCCESS")

    def _scan(self, commit_dirs: Iterable[str]) -> DataFrame:
        schema = f"{self.schema}, commit string"
        shard_dfs = [
            self.spark.read.schema(schema)
            .option("basePath", shard_dir)
            .parquet(*map(files.escape_glob, paths))
            for shard_dir, paths in groupby(
                sorted(commit_dirs), lambda path: path.rpartition("/")[0]
            )
        ]
        return (
            union_all(shard_dfs) if shard_dfs else create_empty_df(self.spark, schema)
        )


def _parse_folder_number(path: str) -> int:
    return int(re.search(r"=(\d+)[^/]*$", path)[1])


class AppendTable(_CommitLog):
    """An append-only table whose contents are the union of all its commits.

    Older commits are compacted into larger ones, which reads then use instead. ``compact`` sets the
    layout of the compacted rows or aggregates them. The original commits are retained because a
    reader may still be using them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        compact: Callable[[DataFrame], DataFrame] | None = None,
    ):
        super().__init__(spark, path, schema)
        self._partition_by = partition_by
        self._compact = compact or (lambda df: df.hint("rebalance", *partition_by))
        self._folds = [
            _CommitLog(spark, f"{path}/_fold{level}", schema, WRITES_PER_FOLD**level)
            for level in range(1, _FOLD_LEVELS + 1)
        ]

    def append(self, df: DataFrame, number: int | None = None) -> int:
        """Append ``df`` as commit ``number`` (default: the next), unless that commit exists."""
        number = self.next_number() if number is None else number
        if not self.has(number):
            if number <= self._folds[0].last_number():
                raise ValueError(f"{self.path} is already folded beyond write {number}")
            self._fold(number - 1)
            self._write(df, number, self._partition_by)
        return number

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only those from commits numbered below ``before``."""
        levels = self._unfolded(None if before is None else before - 1)
        return self._scan(path for level in levels for path in level.values()).drop(
            "commit"
        )

    def read_range(self, after: int, until: int) -> DataFrame:
        """Read the commits from ``after`` (exclusive) to ``until`` (inclusive)."""
        return self._scan(path for _, path in self.writes(after, until)).drop("commit")

    def read_commit(self, number: int) -> DataFrame:
        """Read a single completed commit."""
        return self.read_range(number - 1, number)

    def _unfolded(self, until: int | None) -> list[dict[int, str]]:
        """Return each level's commits not yet compacted into a higher level, lowest level first."""
        levels, compacted_until = [], -1
        for level in [*reversed(self._folds), self]:
            levels.insert(0, dict(level.writes(compacted_until, until)))
            compacted_until = max(levels[0], default=compacted_until)
        return levels

    def _fold(self, until: int) -> None:
        for level, target in enumerate(self._folds):
            commits = self._unfolded(until)[level]
            if len(commits) < WRITES_PER_FOLD:
                return
            compacted_df = self._compact(self._scan(commits.values()).drop("commit"))
            target._write(compacted_df, max(commits), self._partition_by)


def sorted_by(column: str) -> Callable[[DataFrame], DataFrame]:
    """Return a compaction function that sorts by ``column`` to enable min/max file skipping."""
    return lambda df: df.orderBy(column, xxhash64(*df.columns))


class VersionedTable(_CommitLog):
    """A table in which each commit is a full snapshot that supersedes the previous one."""

    def publish(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as ``version`` (default: the next), unless that version exists."""
        version = self.next_number() if version is None else version
        if not self.has(version):
            self._write(df, version)
        return version

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (default: latest); empty before the first commit."""
        latest_commit = islice(self.writes(until=version), 1)
        return self._scan(path for _, path in latest_commit).drop("commit")


class UpsertTable:
    """A merge-on-read table with one row per key, where write cost scales with the changed rows.

    Changes are appended to a log and compacted into a new base version every ``compact_every``
    commits. The latest row for each key is kept, unless ``merge`` is given: a function that
    reduces any number of the table's rows to one per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame] | None = None,
        compact_every: int = 32,
    ):
        self.keys = list(keys)
        self._merge = merge
        self._compact_every = compact_every
        self._base = VersionedTable(spark, f"{path}/base", schema)
        self._changes = _CommitLog(
            spark, f"{path}/changes", f"{schema}, is_removal boolean"
        )

    def last_number(self) -> int:
        """Return the latest completed commit number, or -1 if there is none."""
        return max(self._base.last_number(), self._changes.last_number())

    def upsert(
        self,
        df: DataFrame,
        number: int | None = None,
        remove: DataFrame | None = None,
        check: Check | None = None,
    ) -> None:
        """Atomically delete the keys in ``remove`` and upsert ``df``, which has one row per key.

        Commit numbers must increase; one at or below the latest is treated as a retry and ignored.
        ``check`` validates the rows after they are written, and aborts the commit by raising.
        """
        if remove is not None and self._merge:
            raise ValueError(
                "rows cannot be removed from a table that has a merge function"
            )
        base_version, pending_commits = self._layout()
        last_number = max(pending_commits, default=base_version)
        number = last_number + 1 if number is None else number
        if number <= last_number:
            return
        if last_number < 0:
            self._base._write(df, number, check=check)
            return
        changes_df = df.withColumn("is_removal", lit(False))
        if remove is not None:
            tombstones_df = remove.select(*self.keys, lit(True).alias("is_removal"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._changes._write(changes_df, number, check=check)
        if len(pending_commits) + 1 >= self._compact_every:
            self._base.publish(self.read(), number)

    def remove(self, keys: DataFrame) -> None:
        """Delete the rows with the given keys."""
        self.upsert(self._base.read().limit(0), remove=keys)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (default: latest); empty before the first commit."""
        base_version, pending_commits = self._layout(version)
        base_df = self._base.read(base_version)
        if not pending_commits:
            return base_df
        changes_df = self._changes._scan(pending_commits.values())
        if self._merge:
            return self._merge(
                base_df.unionByName(changes_df.select(base_df.columns))
            ).select(base_df.columns)
        changed_keys_df = changes_df.select(self.keys)
        unchanged_df = join_sparse(
            base_df,
            {self.keys[0]: changed_keys_df},
            lambda df: join_lookup(
                df, changed_keys_df, self.keys, "anti", match_nulls=True
            ),
        )
        if len(pending_commits) > 1:
            row = struct(
                "is_removal",
                *(name for name in base_df.columns if name not in self.keys),
            )
            latest_row = max_by(row, struct("commit", ~col("is_removal"))).alias("row")
            changes_df = (
                changes_df.groupBy(self.keys)
                .agg(latest_row)
                .select(*self.keys, "row.*")
            )
        return unchanged_df.unionByName(
            changes_df.filter("NOT is_removal").select(base_df.columns)
        )

    def _layout(self, until: int | None = None) -> tuple[int, dict[int, str]]:
        """Return the latest base version and the change commits not yet compacted into it."""
        base_version = self._base.last_number(until)
        return base_version, dict(self._changes.writes(base_version, until))
