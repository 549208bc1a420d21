"""Export the unified table as CSV for downstream systems."""

from pyspark.sql import DataFrame, SparkSession

from payweave.operators.enrich import select_unified_columns
from payweave.plans.consolidation.unified import (
    build_enriched_payments,
    unified_payments,
)
from payweave.sinks.csv_export import (
    export_with_positions,
    export_unless_empty,
    read_unified_csv,
    write_unified_csv,
)
from payweave.sources.tables import RawTables
from payweave.storage.scratch import materialize, new_scratch_path


def unified_csv_export(
    spark: SparkSession, tables_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export the unified table in arrival order and return each written record and its position."""
    output_path = export_dir or new_scratch_path(spark, "export")
    enriched_df = build_enriched_payments(RawTables(spark, tables_dir))
    unified_df = materialize(select_unified_columns(enriched_df, "arrival_seq"))
    return export_with_positions(unified_df, output_path, "arrival_seq")


def sink_unified_csv(
    spark: SparkSession, tables_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export the unified table unsorted, even if it is empty, and return the written rows."""
    output_path = export_dir or new_scratch_path(spark, "export")
    write_unified_csv(unified_payments(spark, tables_dir), output_path)
    return read_unified_csv(spark, output_path)


def sink_unified_snapshot(
    spark: SparkSession, tables_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export like ``sink_unified_csv``, but keep the previous export if the table is empty."""
    output_path = export_dir or new_scratch_path(spark, "export")
    unified_df = materialize(unified_payments(spark, tables_dir))
    return (
        read_unified_csv(spark, output_path)
        if export_unless_empty(unified_df, output_path)
        else unified_df
    )
