"""Run Python UDFs over Arrow batches of bounded size."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from payweave.llm.documents import unique_column_name

# Maximum input size per function call, unless a single row is larger.
SLICE_BYTES = 4 << 20
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def with_batch_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], pa.StructArray],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to Arrow batches of ``input_col``.

    Only ``input_col`` is serialized to Python; the other columns stay in the JVM.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, _split_batch(batch))

    configure_workers(df.sparkSession)
    result_schema = StructType.fromDDL(schema)
    # Mark the UDF nondeterministic so the optimizer won't re-evaluate it to filter on its result.
    batch_udf = arrow_udf(process_batches, result_schema).asNondeterministic()
    result_col = unique_column_name(df, "result")
    new_columns = {name: col(result_col)[name] for name in result_schema.names}
    return (
        df.withColumn(result_col, batch_udf(input_col))
        .withColumns(new_columns)
        .drop(result_col)
    )


def with_row_columns(
    df: DataFrame, input_col: Column, func: Callable[[Any], tuple], schema: str
) -> DataFrame:
    """Like ``with_batch_columns``, but for a row-wise function that maps a value to a tuple."""
    result_type = to_arrow_type(StructType.fromDDL(schema))

    def compute_batch(values: pa.Array) -> pa.StructArray:
        return pa.array([func(value) for value in values.to_pylist()], result_type)

    return with_batch_columns(df, input_col, compute_batch, schema)


def configure_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already set, and make the package importable on workers.

    Local workers import the package from the same path as the driver. Remote workers need it
    installed or shipped with ``--py-files``.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, str(SLICE_BYTES * 3 // 4))
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if spark.sparkContext.master.startswith("local") and root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit each value."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a buffer and byte offsets; inverse of ``flatten_binary_array``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _split_batch(batch: pa.Array) -> Iterator[pa.Array]:
    if len(batch) > 1 and batch.nbytes > SLICE_BYTES:
        yield from _split_batch(batch[: len(batch) // 2])
        yield from _split_batch(batch[len(batch) // 2 :])
    else:
        yield batch
