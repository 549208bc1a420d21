"""File utilities built on the Hadoop FileSystem API, for local, HDFS and object store paths."""

import re
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Write option that controls whether a ``_SUCCESS`` marker is added to the output directory.
SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under ``folder`` that match a glob pattern, sorted by name."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def glob_paths_reversed(
    spark: SparkSession, folder: str, pattern: str
) -> Iterator[str]:
    """Yield matching paths in reverse name order, fetching each lazily from the JVM."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    for status in reversed(fs.globStatus(hadoop_path) or []):
        yield status.getPath().toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """Return ``[path]`` for a file, or the part files sorted by name for a directory."""
    if not exists(spark, path):
        raise FileNotFoundError(f"no file or folder at {path}")
    return [path] if is_file(spark, path) else glob_paths(spark, path, "[!_.]*")


def create_empty_file(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def read_first_line(spark: SparkSession, path: str) -> str:
    """Return a UTF-8 file's first non-empty line, or ``""`` if none, without running a Spark job."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    codec_factory_cls = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = (
        None
        if path.endswith(".csv")
        else codec_factory_cls(fs.getConf()).getCodec(hadoop_path)
    )
    stream = (
        codec.createInputStream(fs.open(hadoop_path)) if codec else fs.open(hadoop_path)
    )
    java_io = spark._jvm.java.io
    reader = java_io.BufferedReader(java_io.InputStreamReader(stream, "UTF-8"))
    try:
        while (line := reader.readLine()) == "":
            pass
    finally:
        reader.close()
    return (line or "").removeprefix("\N{BYTE ORDER MARK}")


class ManagedFolder:
    """A directory created and owned by this process, which never deletes any other path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._system, self._location = _resolve_hadoop_path(spark, path)
        if self._system.exists(self._location):
            raise FileExistsError(path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._location)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
