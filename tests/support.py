"""Helpers for writing small test tables and comparing results."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from payweave.plans.specs import load_spec_sql
from payweave.session import MAX_JOIN_FANOUT_KEY, MIN_SLICE_ROWS_KEY
from payweave.sources.tables import TABLE_SCHEMAS

# Trigger the hot-key code paths with only a few thousand rows, and use a time zone with daylight
# saving transitions.
STRESS_SETTINGS = {
    MIN_SLICE_ROWS_KEY: "1",
    MAX_JOIN_FANOUT_KEY: "3",
    "spark.sql.session.timeZone": "America/New_York",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(text: str) -> datetime:
    """Parse an ISO 8601 string into a datetime."""
    return datetime.fromisoformat(text)


def make_payment(
    seq: int,
    src: str | None = "A",
    dest: str | None = "B",
    amount: float | None = 10.0,
    time: datetime | str | None = "2025-01-01",
    received: datetime | str | None = None,
    payment_id: str | None = "",
    chunk: int = 1,
) -> tuple:
    """Build a payment row; the ID defaults to ``P<seq>`` and the arrival time to the event time."""
    payment_id = f"P{seq}" if payment_id == "" else payment_id
    received = received or time or "2025-01-01"
    return (seq, payment_id, src, dest, "ref", amount, time, chunk, received)


def write_csv_files(directory: Path, **contents: str) -> str:
    """Write one CSV file per keyword argument, using the keyword as the file stem."""
    directory.mkdir(parents=True, exist_ok=True)
    for stem, text in contents.items():
        (directory / f"{stem}.csv").write_bytes(text.encode())
    return str(directory)


def list_data_files(directory: Path) -> set[Path]:
    """List part files recursively, to check whether a job wrote to the directory."""
    return set(directory.rglob("part-*"))


def count_parquet_rows(files: Iterable[Path]) -> int:
    """Return the total row count of the given Parquet files."""
    return sum(pq.read_metadata(file).num_rows for file in files)


def make_landing_tables(*files: tuple) -> dict[str, list[tuple]]:
    """Build both landing tables from (folder, name, feed, header, *lines) tuples.

    Files arrive one day apart. File IDs start at 1, and line numbers at ``1000 * file_id``.
    """
    tables = {"landing_files": [], "landing_lines": []}
    for file_id, (folder, name, feed, header, *lines) in enumerate(files, start=1):
        received_at = datetime(2025, 1, 1) + timedelta(days=file_id)
        tables["landing_files"].append(
            (file_id, folder, name, feed, header, received_at)
        )
        tables["landing_lines"] += [
            (n, file_id, line) for n, line in enumerate(lines, 1000 * file_id)
        ]
    return tables


def make_arrow_table(schema: str, rows: Sequence[Sequence]) -> pa.Table:
    """Build an Arrow table from a DDL schema and rows; timestamps may be ISO 8601 strings."""
    fields = [field.split() for field in schema.split(",")]

    def build_column(index: int, dtype: str) -> pa.Array:
        values = [row[index] for row in rows]
        if dtype == "timestamp_ntz":
            values = [
                at(value) if isinstance(value, str) else value for value in values
            ]
        return pa.array(values, _ARROW_TYPES[dtype])

    return pa.table(
        {name: build_column(index, dtype) for index, (name, dtype) in enumerate(fields)}
    )


def make_df(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    """Build a DataFrame from a DDL schema and rows."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(directory: Path, **tables: Sequence[Sequence]) -> str:
    """Write every raw table as Parquet; omitted tables are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            directory / f"{name}.parquet",
        )
    return str(directory)


def run_sql(tables_dir: str, sql: str) -> pa.Table:
    """Run a query in DuckDB, with the raw tables registered as views."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{tables_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the result as tuples in a canonical order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(result: DataFrame | pa.Table, expected: Sequence[Sequence]) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a tolerance."""
    actual_rows = to_sorted_rows(result)
    expected_rows = _sort_rows(map(tuple, expected))
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} != {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, tables_dir: str, sql: str) -> None:
    """Assert that the result has the same columns, types and rows as the reference query."""
    actual = result.toArrow()
    expected = run_sql(tables_dir, sql)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_rows(actual, to_sorted_rows(expected))


def compare_with_sql(
    spark: SparkSession, jobs: Mapping[str, Callable], tables_dir: str
) -> dict[str, Future]:
    """Compare each job with its SQL spec; each future's ``result()`` raises on a mismatch.

    Jobs run concurrently because query planning dominates Spark's runtime on small tables.
    """

    def check_job(job: Callable) -> None:
        assert_matches_sql(job(spark, tables_dir), tables_dir, load_spec_sql(job))

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check_job, job) for name, job in jobs.items()}


def get_selected_jobs(
    request: pytest.FixtureRequest, jobs: Mapping[str, Callable]
) -> dict[str, Callable]:
    """Return the jobs referenced by the ``name`` parameter of any test in this session."""
    tests = [item for item in request.session.items if hasattr(item, "callspec")]
    selected_names = {test.callspec.params.get("name") for test in tests}
    return {name: job for name, job in jobs.items() if name in selected_names}


def area_under_roc(scores: Sequence[float], labels: Sequence[bool]) -> float:
    """Compute ROC AUC: the probability that a positive outscores a negative, ties counting half."""
    scores_pdf = pa.table({"score": scores, "label": labels}).to_pandas()
    num_positives = scores_pdf.label.sum()
    rank_sum = scores_pdf.score.rank()[scores_pdf.label].sum()
    return (
        (rank_sum - num_positives * (num_positives + 1) / 2)
        / num_positives
        / (len(scores_pdf) - num_positives)
    )


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
