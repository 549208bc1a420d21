"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the input table
directory. All stages except the last return the ``documents`` schema.

The first stage drops null, empty and letterless texts, and the second deduplicates rows. Ties are
broken by the lowest id, with nulls last. Other nulls and extra columns of any name pass through,
texts are never truncated, and an empty input produces an empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when, xxhash64

from payweave.llm.documents import unique_column_name
from payweave.llm.language import fit_language_model, filter_by_language_score
from payweave.llm.packing import split_into_pieces, pack_pieces
from payweave.llm.queries import END_OF_DOCUMENT_ID, SEQUENCE_TOKENS, read_documents
from payweave.llm.secrets import redact_secrets
from payweave.llm.simhash import drop_near_duplicates
from payweave.llm.substrings import remove_repeated_passages
from payweave.storage.scratch import materialize


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language model on the corpus labels and drop texts that match no known language."""
    return filter_by_language_score(docs, fit_language_model(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per group of near-duplicates (SimHash Hamming distance of at most 3)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop texts that end up empty."""
    return _apply_text_transform(docs, remove_repeated_passages)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder, without dropping any documents."""
    return _apply_text_transform(docs, redact_secrets)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces and assign each a position in a 1,024-token sequence.

    The pieces retain their ``tokens`` column, so ``assemble_sequences`` needs no other input.
    """
    pieces = split_into_pieces(docs, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("tokens")), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", language_id),
    ("simhash_near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("secret_scan", secret_scan),
    ("best_fit_packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a text transform and recompute ``n_chars`` for the rows whose text changed."""
    hash_col = unique_column_name(docs, "before")
    text_hash = xxhash64("text")
    n_chars = when(col(hash_col) == text_hash, col("n_chars")).otherwise(length("text"))
    return (
        transform(docs.withColumn(hash_col, text_hash))
        .withColumn("n_chars", n_chars)
        .drop(hash_col)
    )
