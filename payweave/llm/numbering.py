"""Assign consecutive row numbers within groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, spark_partition_id, struct

from payweave.llm.documents import unique_column_name
from payweave.storage.scratch import materialize


def with_group_row_number(
    df: DataFrame, group_col: str, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add ``output_col``, the zero-based row number within each group.

    ``group_col`` must be non-null and have low cardinality.

    Rows are globally sorted and materialized, so each group forms a contiguous run in one or more
    files. A row's number is its index in the file plus a per-run offset. The number of runs is at
    most the number of files plus groups, which bounds the broadcast size. The source partition id
    breaks ties, so that even many identical rows are spread across tasks.
    """
    key_col, file_col, index_col, offset_col = (
        unique_column_name(df, hint) for hint in ("origin", "file", "index", "shift")
    )
    sorted_df = df.withColumn(key_col, spark_partition_id()).orderBy(
        group_col, *order_by, key_col
    )
    materialized_df = materialize(sorted_df.drop(key_col))
    metadata = materialized_df.metadataColumn("_metadata")
    indexed_df = materialized_df.withColumns(
        {file_col: metadata["file_name"], index_col: metadata["row_index"]}
    )

    runs_df = indexed_df.groupBy(group_col, file_col).agg(
        F.min(index_col).alias(index_col), count("*").alias(offset_col)
    )
    preceding_count = F.sum(offset_col).over(
        Window.partitionBy(group_col).orderBy(file_col)
    ) - col(offset_col)
    offsets_df = runs_df.select(
        struct(group_col, file_col).alias(key_col),
        (preceding_count - col(index_col)).alias(offset_col),
    )
    return (
        indexed_df.withColumn(key_col, struct(group_col, file_col))
        .join(broadcast(offsets_df), key_col)
        .withColumn(output_col, col(index_col) + col(offset_col))
        .drop(key_col, file_col, index_col, offset_col)
    )
