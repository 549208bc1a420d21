"""Intermediate results, kept on the shared storage that ``spark.checkpoint.dir`` names.

A written table cuts lineage in a way that survives the loss of executors. Unlike an RDD checkpoint
it also keeps column pruning and tells the optimizer the true size of the result.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from payweave.functions.measures import row_count
from payweave.session import get_parquet_codec
from payweave.storage.files import SUCCESS_MARKER_OPTION, ManagedFolder, escape_glob

_application_folders: dict[str, ManagedFolder] = {}
_materialized_folders: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()
_scoped_folder: ContextVar[ManagedFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="payweave-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, cleaned up when the enclosing ``scratch_scope`` or application exits."""
    folder = _scoped_folder.get() or _get_application_folder(spark)
    return f"{folder.path}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch data on exit, so that streaming jobs do not accumulate it."""
    folder = ManagedFolder(spark, new_scratch_path(spark, "scope"))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def materialize(rows: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to scratch space and read them back in ``session`` (by default, their own)."""
    spark = session or rows.sparkSession
    folder = ManagedFolder(spark, new_scratch_path(spark, "step"))
    writer = rows.write.option(SUCCESS_MARKER_OPTION, False)
    writer.parquet(folder.path, mode="append", compression=get_parquet_codec(spark))
    materialized_df = spark.read.schema(rows.schema).parquet(escape_glob(folder.path))
    _materialized_folders[materialized_df] = folder
    return materialized_df


def release_materialized(materialized_df: DataFrame) -> None:
    """Delete the files backing a ``materialize`` result, which must not be read afterwards."""
    _materialized_folders.pop(materialized_df).remove()


def materialize_observed(
    rows: DataFrame, *metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also return the named metrics observed during the write."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, *metrics))
    return materialized_df, observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also return the row count."""
    materialized_df, metrics = materialize_observed(rows, row_count().alias("rows"))
    return materialized_df, metrics["rows"]


def _get_application_folder(spark: SparkSession) -> ManagedFolder:
    checkpoint_dir = get_checkpoint_dir(spark)
    if checkpoint_dir not in _application_folders:
        folder = ManagedFolder(spark, f"{checkpoint_dir}/payweave-{uuid4().hex}")
        folder.remove_at_exit()
        _application_folders[checkpoint_dir] = folder
    return _application_folders[checkpoint_dir]
