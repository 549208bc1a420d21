"""Remove passages that are exact or near duplicates of text in an earlier document.

1. Every k-mer of a text is a seed. Seeds are short enough that every passage contains an unedited
   one: 4 words for passages of 50 words at an identity of 0.8.
2. Each text is aligned to the documents where its seeds first occur. This resolves most duplicates
   with one alignment each, regardless of how many documents share a passage.
3. All of a passage's seeds may have occurred earlier in unrelated fragments. The seeds of windows
   that are still uncovered are therefore joined to all their distinct contexts in earlier documents.
   Each window is aligned to the nearest one and, if still uncovered, to all that are close enough.
4. Two texts are aligned by chaining their shared runs and extending each chain until the alignment
   is abandoned or a text ends.

Every exact duplicate of ``min_words`` is found. The source of a fuzzy duplicate is found, wherever
its seeds first occur, if two shared seeds span one to two times ``min_words`` and the ``min_words``
inward of each meet the identity threshold, unless both seeds are already covered. Step 3 compares
each distinct uncovered window of a text with each distinct context of its seed. The pairs are never
stored, but comparing them and aligning their texts takes quadratic time when frequent lines, or
long runs of one word, appear in many different contexts.
"""

from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    first,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from payweave.llm.batches import sizes_to_offsets, with_batch_columns, with_row_columns
from payweave.llm.chaining import (
    Alignment,
    find_long_alignments,
    hash_rows,
    hash_short_windows,
)
from payweave.llm.contexts import (
    BITSET_COLUMNS,
    TEXT_NUMBER_LIMIT,
    find_candidate_sources,
)
from payweave.llm.documents import (
    KEY_TYPE,
    document_key,
    text_bytes,
    unique_column_name,
)
from payweave.llm.seeds import (
    MAX_TEXTS,
    WORD_HASH_DTYPE,
    group_by_key,
    pack_binary_column,
    find_repeated_seeds_by_block,
    locate_repeated_seeds,
    unpack_binary_column,
)
from payweave.llm.word_hashes import hash_words
from payweave.operators.joins import join_lookup, prefilter_by_keys, union_all
from payweave.session import settings
from payweave.storage.scratch import materialize, release_materialized

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))

# Number of windows per batch when computing hashes and bitsets.
_WINDOW_BATCH_SIZE = 1024
# Windows up to this length are faster to gather word by word than as rows.
_SHORT_WINDOW_WORDS = 8
# Seeds are counted in this many sequential parts to bound the size of the shuffle files.
_SEED_PARTS = 3
# Approximate bytes of text per block.
_BLOCK_BYTES = 3 << 20
# Size in 64-bit words of the Bloom filter of uncovered windows' seeds, regardless of seed count.
_FILTER_WORDS = 1 << 20
# Seeds are hash-partitioned into this many slices; each pass over the contexts handles a subset.
_SEED_SLICES = 256
# Approximate disk bytes per window or context, including storage and shuffle.
_CONTEXT_BYTES = 70
# Lower bound on the target rows per pass; above it, a pass uses about as much disk as the texts.
_LEAST_PASS_ROWS = 1 << 21

_PASSAGES_TYPE = (
    "array<struct<first_word: int, n_words: int, source_id: long, edits: int>>"
)
_STEP_SETTINGS = {
    # Each step is materialized, so its shuffle files can be deleted as soon as it finishes.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Use a shuffled hash join when a lookup's partitions are small, to avoid sorting the seeds.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A few bytes of pairs can mean a lot of alignment work, so avoid coalescing small partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # The data is mostly hashes, which gain nothing from dictionaries or higher compression levels.
    "parquet.enable.dictionary": "false",
    "parquet.compression.codec.zstd.level": "1",
}


class _Passage(NamedTuple):
    first_word: int
    n_words: int
    source_id: int | None
    edits: int

    @property
    def end(self) -> int:
        return self.first_word + self.n_words


def find_repeated_passages(
    docs: DataFrame, min_words: int = 50, min_identity: float = 0.8
) -> DataFrame:
    """Find repeated passages and add ``passages``, ``removed_words`` and ``deduped_text`` columns.

    Words are split on ASCII whitespace and compared case-insensitively for A-Z. A passage has at
    least ``min_words``, and at most ``1 - min_identity`` edits per word relative to the document
    ``source_id``, which sorts earlier by ``document_key`` (by id, nulls last). The first occurrence
    is kept, as are repeats within one document. Rows with the same id and text count as one
    document and get the same result. Null, empty and short texts are left unchanged, and empty
    input produces an empty result.
    """
    if min_words < 23 or not 0 < min_identity < 1:
        raise ValueError(
            "passages need 23 words or more, and an identity between 0 and 1"
        )
    with settings(docs.sparkSession, _STEP_SETTINGS):
        texts, n_blocks = _index_texts(docs)
        seeded_parts = _find_shared_seeds(texts, n_blocks, min_words, min_identity)
        release_materialized(texts)
        seeded_texts = union_all(seeded_parts)
        initial_pairs = seeded_texts.selectExpr("number", "explode(tried) AS source")
        null_starts = lit(None).cast("array<long>")
        initial_alignments = _align_pairs(
            seeded_texts,
            initial_pairs.withColumn("starts", null_starts),
            min_words,
            min_identity,
        )
        rows_per_pass = max(n_blocks * _BLOCK_BYTES // _CONTEXT_BYTES, _LEAST_PASS_ROWS)
        pass_results = list(
            _iter_context_matches(
                seeded_texts, initial_alignments, rows_per_pass, min_words, min_identity
            )
        )
        matched_windows, source_contexts = (
            union_all(dfs) for dfs in zip(*pass_results)
        )
        windows = _explode_windows(matched_windows)
        nearest_pairs = windows.selectExpr(
            "number", "nearest AS source", "start AS low", "start AS high"
        )
        nearest_pairs = materialize(_group_by_pair(nearest_pairs))
        nearest_alignments = _align_pairs(
            seeded_texts, nearest_pairs, min_words, min_identity
        )
        uncovered_windows = _filter_uncovered_windows(
            matched_windows,
            initial_alignments.unionByName(nearest_alignments),
            min_words,
        )
        remaining_pairs = _find_remaining_sources(
            uncovered_windows,
            source_contexts,
            _compute_max_edits(min_words, min_identity),
        )
        for intermediate in (
            nearest_pairs,
            *(df for dfs in pass_results for df in dfs),
        ):
            release_materialized(intermediate)
        remaining_alignments = _align_pairs(
            seeded_texts, remaining_pairs, min_words, min_identity
        )
        alignments = materialize(
            union_all([initial_alignments, nearest_alignments, remaining_alignments])
            .groupBy("key")
            .agg(sort_array(collect_list(struct("source", "passage")))["passage"])
            .toDF("key", "passages")
        )
        for intermediate in (
            *seeded_parts,
            initial_alignments,
            nearest_alignments,
            remaining_pairs,
            remaining_alignments,
        ):
            release_materialized(intermediate)

    def deduplicate_text(row: dict | None) -> tuple[list[_Passage], int, bytes | None]:
        if row is None:
            return [], 0, None
        passages = _drop_contained_passages(
            _Passage(**passage) for passage in row["passages"]
        )
        return passages, *_remove_passages(row["bytes"], passages)

    key_col = unique_column_name(docs, "key")
    passages_col = unique_column_name(docs, "found")
    joined = docs.withColumn(key_col, document_key()).join(
        alignments.toDF(key_col, passages_col), key_col, "left"
    )
    udf_input = struct(text_bytes().alias("bytes"), col(passages_col).alias("passages"))
    schema = f"passages {_PASSAGES_TYPE}, removed_words long, deduped_text binary"
    return (
        with_row_columns(
            joined,
            when(col(passages_col).isNotNull(), udf_input),
            deduplicate_text,
            schema,
        )
        .withColumn(
            "deduped_text", coalesce(col("deduped_text").cast("string"), "text")
        )
        .drop(key_col, passages_col)
    )


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, min_identity: float = 0.8
) -> DataFrame:
    """Remove repeated passages from ``text``, keeping all columns; drop rows that lose every word."""
    rows = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )
    return (
        find_repeated_passages(rows, min_words, min_identity)
        .filter((col("removed_words") == 0) | col("deduped_text").rlike(r"\S"))
        .select(col("row").withField("text", col("deduped_text")).alias("row"))
        .select("row.*")
    )


def _index_texts(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return the indexed texts and the block count. Each row has a document's ``key``, a ``number``
    that increases with the key, its hashed ``words`` and its ``block``."""
    texts = docs.select(document_key().alias("key"), text_bytes().alias("bytes"))
    hashed = with_batch_columns(
        texts, col("bytes"), _build_word_hash_struct, "words binary"
    )
    keys = materialize(texts.select("key", length("bytes").alias("size")).distinct())
    n_blocks = (keys.agg(F.sum("size")).first()[0] or 0) // _BLOCK_BYTES + 1
    numbered_keys = materialize(
        keys.select("key")
        .orderBy("key")
        .withColumn("number", monotonically_increasing_id())
    )
    indexed_texts = materialize(
        hashed.drop("bytes")
        .unionByName(numbered_keys, allowMissingColumns=True)
        .withColumn("block", pmod(xxhash64("key"), lit(n_blocks)))
        .repartition("block")
        .groupBy("block", "key")
        .agg(
            F.max("number").alias("number"),
            first("words", ignorenulls=True).alias("words"),
        )
        .sortWithinPartitions("block")
    )
    release_materialized(keys)
    release_materialized(numbered_keys)
    return indexed_texts, n_blocks


def _find_shared_seeds(
    texts: DataFrame, n_blocks: int, min_words: int, min_identity: float
) -> list[DataFrame]:
    """Return the texts that share seeds, with the seed positions (``places``), the number of texts
    containing each seed (``counts``, 0 if none is earlier) and the initial sources (``tried``).

    The result is materialized in parts, so shuffle files hold only one part of the texts at a time.
    """
    seed_length = _compute_seed_length(min_words, min_identity)

    def annotate_block(block: pa.Table, repeated_seeds: pa.Table) -> pa.Table:
        rows, positions, counts, first_sources = locate_repeated_seeds(
            block, repeated_seeds, seed_length
        )
        has_earlier = first_sources < block["number"].to_numpy()[rows]
        row_bounds = np.arange(len(block) + 1)
        offsets = np.searchsorted(rows, row_bounds)
        annotated = block.select(["key", "number", "words"])
        annotated = annotated.append_column("n_places", pa.array(np.diff(offsets)))
        counts = (counts * has_earlier).astype(np.uint32)
        for name, values in {"places": positions, "counts": counts}.items():
            annotated = annotated.append_column(
                name, pack_binary_column(values, offsets)
            )
        target_rows, sources = _find_initial_sources(
            block["words"],
            rows[has_earlier],
            positions[has_earlier],
            first_sources[has_earlier],
            min_words,
            min_identity,
        )
        initial_sources = pa.ListArray.from_arrays(
            np.searchsorted(target_rows, row_bounds), sources
        )
        return annotated.append_column("tried", initial_sources).filter(
            np.diff(offsets) > 0
        )

    part_size = -(-n_blocks // _SEED_PARTS)
    n_buckets = part_size * _SEED_PARTS
    repeat_parts = [
        materialize(
            find_repeated_seeds_by_block(
                texts, seed_length, range(start, start + part_size), n_buckets
            )
        )
        for start in range(0, n_buckets, part_size)
    ]
    schema = (
        f"key {KEY_TYPE}, number long, words binary, n_places long, "
        "places binary, counts binary, tried array<long>"
    )
    seeded_parts = []
    for start in range(0, n_blocks, part_size):
        in_part = col("block").between(start, start + part_size - 1)
        texts_by_block = texts.filter(in_part).groupBy("block")
        seeds_by_block = union_all(repeat_parts).filter(in_part).groupBy("block")
        seeded_parts.append(
            materialize(
                texts_by_block.cogroup(seeds_by_block).applyInArrow(
                    annotate_block, schema
                )
            )
        )
    for part in repeat_parts:
        release_materialized(part)
    return seeded_parts


def _find_initial_sources(
    texts: pa.ChunkedArray,
    rows: np.ndarray,
    places: np.ndarray,
    firsts: np.ndarray,
    min_words: int,
    min_identity: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each text's row with every source where enough of its seeds for a passage first occur.

    These are only the most likely sources; ``_iter_context_matches`` finds those with fewer first
    occurrences.
    """
    if not len(rows):
        return rows, firsts
    seed_length = _compute_seed_length(min_words, min_identity)
    span = min_words - seed_length
    min_intact_seeds = (
        span + 1 - seed_length * _compute_max_edits(min_words, min_identity)
    )
    words, sizes = unpack_binary_column(texts, WORD_HASH_DTYPE)
    seeds = _hash_windows_at(words, sizes_to_offsets(sizes)[rows] + places, seed_length)
    order, starts = group_by_key(seeds + rows)
    distinct_indices = np.sort(order[starts])
    # The sort is stable, so each source's seeds remain ordered by row and position.
    order, starts = group_by_key(firsts[distinct_indices])
    order = distinct_indices[order]
    rows, places = rows[order], places[order]
    is_group_start = np.diff(rows, prepend=-1) != 0
    is_group_start[starts] = True
    starts = np.flatnonzero(is_group_start)
    ends = np.append(starts[1:], len(rows))
    candidates = starts[
        (ends - starts >= min_intact_seeds)
        & (places[ends - 1] - places[starts] >= span)
    ]
    rows = rows[candidates]
    sources = firsts[order[candidates]]
    row_order = np.lexsort([sources, rows])
    return rows[row_order], sources[row_order]


def _iter_context_matches(
    seeded_texts: DataFrame,
    alignments: DataFrame,
    rows_per_pass: int,
    min_words: int,
    min_identity: float,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield, per pass, the uncovered windows that have a candidate source, with the minimum
    candidate ``rank``, and the source contexts for their seeds.

    A context is the window that starts or ends with a seed. Larger corpora have more seeds that
    repeat by chance, so they need more passes of about ``rows_per_pass`` windows and contexts. The
    first pass is sized for the worst case, and later passes from the row counts observed so far.
    """
    seed_length = _compute_seed_length(min_words, min_identity)
    max_edits = _compute_max_edits(min_words, min_identity)

    def build_contexts(slices: range, wanted: Broadcast | None) -> DataFrame:
        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _generate_contexts(
                    batch, min_words, seed_length, slices, wanted and wanted.value
                )

        schema = ", ".join(
            f"{name} long" for name in ("number", "seed", *BITSET_COLUMNS)
        )
        if wanted is None:
            schema += ", leader long, starts array<long>, tried array<long>"
            return annotated_texts.drop("key").mapInArrow(process_batches, schema)
        contexts = annotated_texts.drop("key", "counts", "tried").mapInArrow(
            process_batches, schema
        )
        return contexts.toDF(
            "source", "seed", *(f"source_{name}" for name in BITSET_COLUMNS)
        )

    passages = alignments.groupBy("number").agg(
        collect_list("passage").alias("passages")
    )
    aligned_texts = materialize(
        seeded_texts.filter("size(tried) > 0").join(passages, "number", "left")
    )
    annotated_texts = union_all([aligned_texts, seeded_texts.filter("size(tried) = 0")])
    # A seed starts one window and ends another, and each can be both a query and a source context.
    n_rows = 0
    remaining_rows = 4 * (seeded_texts.agg(F.sum("n_places")).first()[0] or 0)
    remaining_slices = range(_SEED_SLICES)
    window_key = ["number", "seed", "leader"]
    while remaining_slices:
        n_passes = max(round(remaining_rows / rows_per_pass), 1)
        slices = remaining_slices[: -(-len(remaining_slices) // n_passes)]
        query_windows = materialize(build_contexts(slices, wanted=None))
        seed_filter = seeded_texts.sparkSession.sparkContext.broadcast(
            _build_seed_bloom_filter(query_windows)
        )
        source_contexts = materialize(build_contexts(slices, seed_filter))
        seed_filter.destroy()
        best_matches = find_candidate_sources(
            query_windows, source_contexts, max_edits, window_key, {"rank": "min"}, True
        )
        matched_windows = materialize(
            prefilter_by_keys(query_windows, best_matches, "number").join(
                best_matches, window_key
            )
        )
        yield matched_windows, materialize(
            prefilter_by_keys(source_contexts, best_matches, "seed")
        )
        remaining_slices = remaining_slices[len(slices) :]
        n_rows = n_rows + query_windows.count() + source_contexts.count()
        remaining_rows = n_rows * len(remaining_slices) // slices.stop
        for intermediate in (query_windows, source_contexts, best_matches):
            release_materialized(intermediate)
    release_materialized(aligned_texts)


def _explode_windows(matched_windows: DataFrame) -> DataFrame:
    """Explode matched windows to one row per ``start``, with the ``nearest`` source for each."""
    nearest_source = (
        F.min("rank").over(Window.partitionBy("number", "start")) % TEXT_NUMBER_LIMIT
    )
    windows = matched_windows.repartition("number").withColumn(
        "start", explode("starts")
    )
    return windows.drop("starts").withColumn("nearest", nearest_source)


def _build_seed_bloom_filter(windows: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the windows' seeds for ``_passes``; each sets two bits of one word."""
    bits_expr = "bit_or(shiftleft(1L, shiftright(seed, 52)) | shiftleft(1L, shiftright(seed, 58)))"
    word_index = expr(f"shiftright(seed, 24) & {_FILTER_WORDS - 1} AS place")
    nonzero_words = (
        windows.groupBy(word_index).agg(expr(f"{bits_expr} AS bits")).toArrow()
    )
    bloom_filter = np.zeros(_FILTER_WORDS, np.int64)
    bloom_filter[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom_filter


def _passes(seeds: np.ndarray, seed_filter: np.ndarray) -> np.ndarray:
    bits = 1 << (seeds >> 52 & 63) | 1 << (seeds >> 58 & 63)
    return seed_filter[seeds >> 24 & (_FILTER_WORDS - 1)] & bits == bits


def _find_remaining_sources(
    windows: DataFrame, source_contexts: DataFrame, max_edits: int
) -> DataFrame:
    """Pair each text with every candidate source of its windows, excluding their nearest source."""
    tried_sources = array_append("tried", col("nearest")).alias("tried")
    distinct_windows = materialize(
        windows.groupBy("number", tried_sources, "seed", *BITSET_COLUMNS).agg(
            F.min("start").alias("low"), F.max("start").alias("high")
        )
    )
    source_contexts = prefilter_by_keys(source_contexts, distinct_windows, "seed")
    range_aggs = {"low": "min", "high": "max"}
    candidates = find_candidate_sources(
        distinct_windows,
        source_contexts,
        max_edits,
        ["number", "source"],
        range_aggs,
        True,
    )
    pairs = materialize(_group_by_pair(candidates))
    release_materialized(distinct_windows)
    release_materialized(candidates)
    return pairs


def _group_by_pair(matches: DataFrame) -> DataFrame:
    starts = array(F.min("low"), F.max("high"))
    return matches.groupBy("number", "source").agg(starts.alias("starts"))


def _filter_uncovered_windows(
    matched_windows: DataFrame, alignments: DataFrame, min_words: int
) -> DataFrame:
    """Return the matched windows with at least one word outside all aligned passages."""

    def merge_passages(passages: list[dict]) -> tuple[list[tuple[int, int]]]:
        return (
            _merge_spans(
                (p["first_word"], p["first_word"] + p["n_words"]) for p in passages
            ),
        )

    alignments = prefilter_by_keys(alignments, matched_windows, "number")
    passages = alignments.groupBy("number").agg(
        collect_list("passage").alias("passages")
    )
    schema = "cuts array<struct<start: int, end: int>>"
    covered_spans = with_row_columns(
        passages, col("passages"), merge_passages, schema
    ).drop("passages")
    is_covered = expr(
        f"exists(cuts, cut -> cut.start <= start AND start + {min_words} <= cut.end)"
    )
    covered_spans = covered_spans.withColumnRenamed("number", "cut_number")
    return _explode_windows(matched_windows).join(
        covered_spans, expr("number = cut_number") & is_covered, "anti"
    )


def _generate_contexts(
    texts: pa.RecordBatch,
    min_words: int,
    seed_length: int,
    slices: range,
    wanted: np.ndarray | None,
) -> Iterator[pa.RecordBatch]:
    """Yield the seed and bitset of each text's distinct contexts for seeds in the ``wanted`` Bloom
    filter or, without a filter, of its distinct uncovered windows. Only seeds in ``slices`` are used.

    Uncovered windows also include their ``starts`` and the first of these, their ``leader``. A
    source contains the seeds at both ends of a span, so only one needs to be queried: the one that
    is not yet covered, or otherwise the less frequent one.
    """

    def filter_to_slices(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        seeds = _hash_windows_at(words, places, seed_length)
        slice_ids = seeds >> 44 & (_SEED_SLICES - 1)
        selected = np.flatnonzero(
            (slices.start <= slice_ids) & (slice_ids < slices.stop)
        )
        return places[selected], seeds[selected]

    span = min_words - seed_length
    padding = span + min_words
    words, text_offsets = _pad_texts(
        *unpack_binary_column(texts["words"], WORD_HASH_DTYPE), padding
    )
    positions, sizes = unpack_binary_column(texts["places"], np.int32)
    positions = positions + text_offsets.repeat(sizes)
    passages = texts["passages"].flatten()
    passage_starts = text_offsets[
        texts["passages"].value_parent_indices()
    ] + passages.field("first_word")
    passage_spans = np.column_stack(
        [passage_starts, passage_starts + passages.field("n_words")]
    )

    if wanted is None:
        doc_counts = unpack_binary_column(texts["counts"], np.uint32)[0]
        covered_spans = _merge_spans(passage_spans.tolist())
        counts = np.zeros(len(words), np.uint32)
        counts[positions], positions = doc_counts, positions[doc_counts > 0]
        # Give covered seeds a higher count than even the most frequent seed.
        for start, end in covered_spans:
            counts[start : end - seed_length + 1] += MAX_TEXTS + 1
        max_counts, (positions, _) = _sliding_maximum(
            counts, min_words + 1
        ), filter_to_slices(positions)
        leading = positions[counts[positions] <= max_counts[positions + span]]
        trailing = positions[counts[positions] <= max_counts[positions - padding]]
    else:
        # Skip the windows of an exact duplicate, since its source already emits them.
        covered_spans = passage_spans[passages.field("edits").to_numpy() == 0].tolist()
        positions, seeds = filter_to_slices(positions)
        leading = positions[_passes(seeds, wanted)]
        trailing = positions[_passes(~seeds, wanted)]
    is_uncovered = np.ones(len(words), bool)
    for start, end in covered_spans:
        is_uncovered[start : end - min_words + 1] = False
    leading = leading[is_uncovered[leading]]
    trailing = trailing[is_uncovered[trailing - span]]

    positions = np.concatenate([leading, trailing])
    starts = np.concatenate([leading, trailing - span])
    if not len(starts):
        return
    rows = np.searchsorted(text_offsets, positions, "right") - 1
    is_trailing = starts < positions
    seeds = _hash_windows_at(words, positions, seed_length)
    seeds[is_trailing] = ~seeds[is_trailing]
    first_indices, inverse = _find_first_occurrences(
        _hash_windows_at(words, starts, min_words), 2 * rows + is_trailing
    )
    first_starts = starts[first_indices]
    bitsets = np.concatenate(
        [
            _build_word_bitsets(batch)
            for batch in _iter_window_batches(words, first_starts, min_words)
        ]
    )
    text_rows = rows[first_indices]
    columns = {"number": texts["number"].take(text_rows), "seed": seeds[first_indices]}
    columns |= dict(zip(BITSET_COLUMNS, bitsets.T.copy()))
    if wanted is None:
        grouped_starts = (starts - text_offsets[rows])[inverse.argsort(kind="stable")]
        columns["leader"] = first_starts - text_offsets[text_rows]
        columns["starts"] = pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(inverse)), grouped_starts
        )
        columns["tried"] = texts["tried"].take(text_rows)
    yield pa.record_batch(columns)


def _pad_texts(
    words: np.ndarray, sizes: np.ndarray, padding: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the words with ``padding`` zeros around each text, and each text's start offset."""
    lengths = np.full(2 * len(sizes) + 1, padding)
    lengths[1::2] = sizes
    padded = np.zeros(lengths.sum(), words.dtype)
    padded[(np.arange(len(lengths)) % 2 == 1).repeat(lengths)] = words
    return padded, lengths.cumsum()[:-1:2]


def _iter_window_batches(
    words: np.ndarray, starts: np.ndarray, width: int
) -> Iterator[np.ndarray]:
    windows = sliding_window_view(words, width)
    for offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
        yield windows[starts[offset : offset + _WINDOW_BATCH_SIZE]]


def _hash_windows_at(words: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    if width <= _SHORT_WINDOW_WORDS:
        return hash_short_windows(words, starts, width)
    hashes = (hash_rows(batch) for batch in _iter_window_batches(words, starts, width))
    return np.concatenate([np.empty(0, np.int64), *hashes])


def _find_first_occurrences(
    hashes: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct (hash, group) pair, and the inverse indices."""
    order, starts = group_by_key(hashes + groups)
    inverse = np.empty_like(order)
    inverse[order] = np.arange(len(starts)).repeat(np.diff(starts, append=len(order)))
    return order[starts], inverse


def _build_word_bitsets(windows: np.ndarray) -> np.ndarray:
    """Build a bitset per window with one bit per word; each repeat of a word sets a new bit."""
    width = windows.shape[1]
    words = np.sort(windows).ravel()
    repeats = np.zeros(len(words), np.min_scalar_type(width))
    repeats[1:] = words[1:] == words[:-1]
    repeats[::width] = 0
    # Count the preceding equal words, doubling the lookback distance on each iteration.
    lookback = 1
    while (is_longer_run := repeats[lookback:] == lookback).any():
        repeats[lookback:] += repeats[:-lookback] * is_longer_run.view(np.uint8)
        lookback *= 2
    # A byte indexes one of the 256 bits, so overflow can safely wrap around.
    strides = (words >> 16).astype(np.uint8) | 1
    bit_indices = words.astype(np.uint8) + strides * repeats.astype(
        np.uint8, copy=False
    )
    bits = np.zeros((len(windows), 64 * len(BITSET_COLUMNS)), bool)
    flat_indices = bit_indices.astype(np.intp).reshape(-1, width)
    flat_indices += bits.shape[1] * np.arange(len(bits))[:, None]
    bits.ravel()[flat_indices.ravel()] = True
    return np.packbits(bits).view(np.int64).reshape(len(bits), -1)


def _sliding_maximum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the maximum of every ``width`` consecutive values, computed by window doubling."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.maximum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _align_pairs(
    texts: DataFrame, pairs: DataFrame, min_words: int, min_identity: float
) -> DataFrame:
    """Align each text ``number`` to its paired ``source`` and return one row per ``passage``.

    If a pair's ``starts`` is not null, the search starts from the range those windows span.
    """

    def align_pair(row: dict) -> tuple[list[_Passage]]:
        target, source = (
            np.frombuffer(row[name], WORD_HASH_DTYPE) for name in ("words", "theirs")
        )
        alignments = _align_to_source(
            target, source, row["starts"], min_words, min_identity
        )
        return (
            [
                _Passage(a.start, a.end - a.start, row["source_id"], a.edits)
                for a in alignments
            ],
        )

    sources = texts.selectExpr(
        "number AS source", "key.doc_id AS source_id", "words AS theirs"
    )
    paired = join_lookup(
        pairs, prefilter_by_keys(sources, pairs, "source"), ["source"], "inner"
    )
    paired = join_lookup(
        paired, prefilter_by_keys(texts, pairs, "number"), ["number"], "inner"
    )
    udf_input = struct("words", "theirs", "source_id", "starts")
    aligned = with_row_columns(
        paired, udf_input, align_pair, f"passages {_PASSAGES_TYPE}"
    )
    return materialize(
        aligned.selectExpr("key", "number", "source", "explode(passages) AS passage")
    )


def _align_to_source(
    target: np.ndarray,
    source: np.ndarray,
    starts: list[int] | None,
    min_words: int,
    min_identity: float,
) -> list[Alignment]:
    """Find long alignments to one source, anchored in the given windows or else the whole text."""
    low, high = (min(starts), max(starts) + min_words) if starts else (0, len(target))
    anchor_range = (max(low, 0), high)
    seed_length = _compute_seed_length(min_words, min_identity)
    return find_long_alignments(
        target, source, anchor_range, seed_length, min_words, min_identity
    )


def _drop_contained_passages(candidates: Iterable[_Passage]) -> list[_Passage]:
    """Drop passages contained in another; for equal spans, keep the first with the fewest edits."""
    passages: list[_Passage] = []
    for passage in sorted(
        candidates, key=lambda p: (p.first_word, -p.n_words, p.edits)
    ):
        if not passages or passage.end > passages[-1].end:
            passages.append(passage)
    return passages


def _remove_passages(text: bytes, passages: list[_Passage]) -> tuple[int, bytes | None]:
    """Remove the passages and their trailing whitespace; return the removed word count and text."""
    if not passages:
        return 0, None
    is_space = _IS_SPACE.take(np.frombuffer(b" " + text, np.uint8))
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    spans = _merge_spans((passage.first_word, passage.end) for passage in passages)
    boundaries = [0, *word_starts[np.ravel(spans)], len(text)]
    deduped_text = b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return sum(end - start for start, end in spans), deduped_text


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping and adjacent spans."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


@cache
def _compute_seed_length(min_words: int, min_identity: float) -> int:
    """Return an unedited run length that every passage contains, wherever its edits fall."""
    lengths = range(min_words, 2 * min_words + 1)
    return min(
        min_words // 2,
        *(n // (_compute_max_edits(n, min_identity) + 1) or 1 for n in lengths),
    )


def _compute_max_edits(n_words: int, min_identity: float) -> int:
    return int(n_words * (1 - min_identity) + 1e-9)


def _build_word_hash_struct(texts: pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays([hash_words(texts)], ["words"])
