"""Column helpers shared by the operators that process document tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

KEY_TYPE = "struct<unnamed: boolean, doc_id: long, digest: long>"


def text_or_empty() -> Column:
    """Return the ``text`` column, replacing null with an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def document_key() -> Column:
    """Build a composite key of id and text hash, which tolerates null or duplicate ids.

    Keys sort by id with nulls last, and are null-safe when used as join keys.
    """
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        xxhash64(text_or_empty()).alias("digest"),
    ).cast(KEY_TYPE)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name += "_"
    return name
