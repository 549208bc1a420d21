"""Persist full job reports as tables and log their locations."""

import logging

from pyspark.sql import DataFrame, SparkSession

from payweave.operators.lookups import count_invalid_flags
from payweave.storage.files import escape_glob
from payweave.storage.tables import VersionedTable, schema_to_ddl

logger = logging.getLogger(__name__)

_EXAMPLES_PER_WARNING = 5


class ReportStore:
    """A directory of named reports. Each run adds a new version of every report it publishes."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new report version, log its row count and path, and return the stored copy."""
        table = VersionedTable(self.spark, f"{self.folder}/{name}", schema_to_ddl(df))
        stored = table.read(table.publish(df))
        if logger.isEnabledFor(logging.INFO):
            logger.info(
                "Report %s has %d rows: %s", name, stored.count(), self.location(name)
            )
        return stored

    def warn(self, message: str, name: str, df: DataFrame) -> None:
        """Log a warning with the row count, report path and sample rows, unless ``df`` is empty."""
        if count := df.count():
            examples = [row.asDict() for row in df.take(_EXAMPLES_PER_WARNING)]
            logger.warning(
                "%s: %d, all listed in %s. Examples: %s",
                *(message, count, self.location(name), examples),
            )

    def warn_of_invalid_flags(self, risk: DataFrame) -> None:
        """Publish and warn about invalid risk flag values, which will be coerced to 0."""
        name = "invalid_risk_flags"
        self.warn(
            "Invalid risk flags, counted as 0",
            name,
            self.publish(name, count_invalid_flags(risk)),
        )

    def location(self, name: str) -> str:
        """Return the Parquet directory of a report's latest version."""
        for _, path in VersionedTable(self.spark, f"{self.folder}/{name}", "").writes():
            return path
        raise FileNotFoundError(f"there is no report {name} in {self.folder}")

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a report."""
        return self.spark.read.parquet(escape_glob(self.location(name)))
