"""Recommended Spark configuration for the jobs, and library-specific tuning settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Skew is measured in compressed bytes, and the rows of a hot key compress unusually well.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "96m",
    # Use a shuffled hash join when the lookup partitions are small, to avoid sorting the payments.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Above 2,000 shuffle partitions Spark averages block sizes, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

MIN_SLICE_ROWS_KEY = "spark.payweave.minSliceRows"
MAX_JOIN_FANOUT_KEY = "spark.payweave.maxJoinPartners"


def session_builder(app_name: str = "payweave") -> SparkSession.Builder:
    """Return a builder with the recommended settings; the caller sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the codec for the library's tables: the session's if set, otherwise Zstandard."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def get_min_slice_rows(spark: SparkSession) -> int:
    """Return the row count below which a group is not worth splitting across tasks."""
    return int(spark.conf.get(MIN_SLICE_ROWS_KEY, "250000"))


def get_max_join_fanout(spark: SparkSession) -> int:
    """Return the maximum rows per key and time bucket that a range join handles directly.

    Hot keys above this limit fall back to a sort-based search that gives the same result.
    """
    return int(spark.conf.get(MAX_JOIN_FANOUT_KEY, "128"))
