"""Queries that run each operator on a full table with production settings and digest its output.

Each query takes the directory containing ``documents.parquet`` or ``embeddings.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from payweave.llm import (
    bpe,
    embeddings,
    language,
    licenses,
    packing,
    quality,
    secrets,
    sharding,
    simhash,
    substrings,
)
from payweave.llm.documents import text_bytes
from payweave.storage.scratch import materialize

SHARD_COUNT = 16
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the documents table from ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's shard and slot with 16 shards, and its shard after scaling to 17."""
    digests_df = read_documents(spark, tables_dir).select(
        "doc_id",
        (length(text_bytes()).cast("long") + 1).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded_df = sharding.assign_shards(
        materialize(digests_df), sharding.build_uniform_tree(SHARD_COUNT)
    )
    return sharding.with_shard(
        sharded_df, sharding.build_uniform_tree(SHARD_COUNT + 1), name="grown_shard"
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, plus base-kind counts and a digest."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        items = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(items, ",")

    base_kinds = [rule.kind for rule in secrets.BASE_RULES]
    return secrets.find_secrets(read_documents(spark, tables_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return bpe.decode(bpe.encode(read_documents(spark, tables_dir))).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 1,024-token sequences."""
    return packing_layout(read_documents(spark, tables_dir))


def packing_layout(docs_df: DataFrame) -> DataFrame:
    """Split and pack documents, replacing each piece's tokens with a CRC32 checksum."""
    pieces_df = packing.split_into_pieces(docs_df, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)
    digests_df = pieces_df.withColumn("ids_crc32", crc32("tokens")).drop("tokens")
    return packing.pack_pieces(digests_df, SEQUENCE_TOKENS)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    return substrings.find_repeated_passages(read_documents(spark, tables_dir)).select(
        "doc_id",
        col("deduped_text").alias("text"),
        size("passages").cast("long").alias("n_passages"),
        "removed_words",
        "passages",
    )


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each vector's link count and duplicate group within its label, at cosine >= 0.98."""
    vectors_df = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return embeddings.find_near_duplicate_vectors(vectors_df, min_cosine=0.98)


def simhash_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its group at Hamming distance <= 3."""
    docs_df = read_documents(spark, tables_dir)
    groups_df = simhash.find_near_duplicate_groups(
        docs_df, shingle_words=3, max_distance=3
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` fold."""
    docs_df = read_documents(spark, tables_dir)
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 4
    model = language.fit_language_model(docs_df.filter(fold != 2))
    return language.identify_languages(docs_df, model).select(
        "doc_id", fold.eqNullSafe(2).alias("held_out"), "lang_pred", "score"
    )


def license_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's licenses and terms, with match positions for the four base phrases."""
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*licenses.BASE_PHRASES)
    )
    return licenses.scan_licenses(read_documents(spark, tables_dir)).select(
        "doc_id",
        "n_words",
        size(base_notices).cast("long").alias("n_base"),
        array_min(base_notices["word"]).alias("first_word"),
        array_max(base_notices["word"]).alias("last_word"),
        array_join(sort_array(array_distinct(base_notices["label"])), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
        "terms",
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's quality. Very short or mostly repetitive texts are always rejected."""
    docs_df = read_documents(spark, tables_dir)
    signals_df = materialize(
        quality.with_signals(docs_df).select("doc_id", *quality.SIGNALS)
    )
    base_failed = expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return quality.with_quality(signals_df, quality.fit_label_model(signals_df)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & col("kept")).alias("kept"),
        "quality",
    )
