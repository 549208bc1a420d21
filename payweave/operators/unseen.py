"""Detect rows that are not yet stored, for groups of rows that may arrive in several batches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, xxhash64

from payweave.functions.measures import row_count
from payweave.operators.joins import join_lookup
from payweave.storage.scratch import materialize


def find_complete_groups(
    incoming_df: DataFrame, stored_df: DataFrame, group_col: str, id_col: str
) -> DataFrame:
    """Return the groups whose ID count and checksum match on both sides, with those two values."""
    return _compute_group_checksums(incoming_df, group_col, id_col).intersect(
        _compute_group_checksums(stored_df, group_col, id_col)
    )


def find_new_rows(
    incoming_df: DataFrame, stored_df: DataFrame, group_col: str, id_col: str
) -> DataFrame:
    """Return rows whose (group, ID) is not stored. Only incomplete groups are compared by ID."""
    # Compare on all checksum columns so that both uses of the input share one scan and shuffle.
    checksums_df = _compute_group_checksums(incoming_df, group_col, id_col)
    complete_df = find_complete_groups(incoming_df, stored_df, group_col, id_col)
    incomplete_df = materialize(checksums_df.subtract(complete_df).select(group_col))
    candidates_df, existing_df = (
        join_lookup(df, incomplete_df, [group_col], "semi")
        for df in (incoming_df, stored_df)
    )
    return join_lookup(
        candidates_df,
        existing_df.select(group_col, id_col),
        [group_col, id_col],
        "anti",
    )


def _compute_group_checksums(df: DataFrame, group_col: str, id_col: str) -> DataFrame:
    checksum = bit_xor(xxhash64(id_col))
    return df.groupBy(group_col).agg(
        row_count().alias("id_count"), checksum.alias("id_checksum")
    )
