"""Compute the document frequency of each k-mer (seed) without creating a row per k-mer.

Texts are partitioned into blocks and seeds into buckets, both of bounded size. Each block
pre-aggregates its seeds and sends one packed row to each bucket, so a seed's shuffle size does not
depend on how many texts in the block contain it. Each bucket sums the partial counts and returns
to every block those of its seeds that occur in more than one text.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from payweave.llm.batches import (
    build_binary_array,
    flatten_binary_array,
    sizes_to_offsets,
    configure_workers,
)
from payweave.llm.chaining import mix_hash64, top_bits, rolling_hashes

WORD_HASH_DTYPE = np.dtype("<u4")
# Document frequencies are capped here, so seeds at or above the cap count as equally common.
MAX_TEXTS = (1 << 31) - 1

_FIELD_DTYPES = {"hashes": np.int64, "counts": np.int32, "firsts": np.int64}
_PACKED_SCHEMA = ", ".join(f"{name} binary" for name in _FIELD_DTYPES)


def find_repeated_seeds_by_block(
    texts: DataFrame, seed_words: int, buckets: range, n_buckets: int
) -> DataFrame:
    """Return the repeated seeds of each ``block``: their ``hashes``, document frequencies
    (``counts``) and the lowest ``number`` of any text containing them (``firsts``).

    ``texts`` needs ``block``, ``number`` and ``words`` columns and should be clustered by block.
    The hash space is split into ``n_buckets`` equal ranges, of which only the consecutive
    ``buckets`` are counted.
    """
    bounds = [
        (bucket << 64) // n_buckets - (1 << 63) for bucket in (*buckets, buckets.stop)
    ]
    lower_bounds = np.array(bounds[:-1], np.int64)
    max_hash = bounds[-1] - 1

    def aggregate_block(block: pa.RecordBatch) -> pa.RecordBatch:
        block = block.sort_by("number")
        hashes, is_seed, offsets = _hash_all_seeds(block["words"], seed_words)
        positions = np.flatnonzero(
            is_seed & (lower_bounds[0] <= hashes) & (hashes <= max_hash)
        )
        order, hashes = sort_hashes(hashes.take(positions))
        rows = _positions_to_rows(positions, offsets).take(order)
        is_new = _changes(hashes)
        pair_starts = np.flatnonzero(is_new | _changes(rows))
        starts = np.flatnonzero(is_new.take(pair_starts))
        counts = np.diff(starts, append=len(pair_starts))
        first_idx = pair_starts.take(starts)
        hashes = hashes.take(first_idx)
        firsts = block["number"].to_numpy().take(rows.take(first_idx))
        bucket_offsets = np.append(hashes.searchsorted(lower_bounds), len(hashes))
        nonempty = np.flatnonzero(np.diff(bucket_offsets))
        packed = _pack_fields(bucket_offsets[nonempty], hashes, counts, firsts)
        keys = [nonempty + buckets.start, pa.repeat(block["block"][0], len(nonempty))]
        return pa.record_batch([*keys, *packed], ["bucket", "block", *_FIELD_DTYPES])

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_offsets = np.flatnonzero(
                np.diff(batch["block"].to_numpy(), prepend=-1, append=-1)
            )
            yield from (
                aggregate_block(batch[start:end])
                for start, end in pairwise(block_offsets)
            )

    def merge_bucket_counts(bucket: pa.Table) -> pa.Table:
        (hashes, sizes), (counts, _), (firsts, _) = _fields(bucket)
        order, sorted_hashes = sort_hashes(hashes)
        is_new = _changes(sorted_hashes)
        repeated = np.flatnonzero(
            ~(is_new & np.roll(is_new, -1)) | (counts > 1).take(order)
        )
        order = order.take(repeated)
        starts = np.flatnonzero(is_new.take(repeated))
        counts = np.minimum(
            np.add.reduceat(counts.take(order), starts, dtype=np.int64), MAX_TEXTS
        )
        firsts = np.minimum.reduceat(firsts.take(order), starts)
        # Restore the input order, in which the seeds are already grouped by block.
        ranks = np.full(len(hashes), -1, np.int32)
        ranks[order] = np.arange(len(starts)).repeat(np.diff(starts, append=len(order)))
        selected = np.flatnonzero(ranks >= 0)
        ranks = ranks.take(selected)
        block_offsets = selected.searchsorted(sizes_to_offsets(sizes))
        nonempty = np.flatnonzero(np.diff(block_offsets))
        packed = _pack_fields(
            block_offsets[nonempty],
            hashes.take(selected),
            counts.take(ranks),
            firsts.take(ranks),
        )
        return pa.table(
            [bucket["block"].take(nonempty), *packed], ["block", *_FIELD_DTYPES]
        )

    configure_workers(texts.sparkSession)
    return (
        texts.select("block", "number", "words")
        .mapInArrow(aggregate_partition, f"bucket long, block long, {_PACKED_SCHEMA}")
        .groupBy("bucket")
        .applyInArrow(merge_bucket_counts, f"block long, {_PACKED_SCHEMA}")
    )


def locate_repeated_seeds(
    texts: pa.Table, repeated_seeds: pa.Table, seed_words: int
) -> tuple[np.ndarray, ...]:
    """Return the row, word offset, count and first text of each repeated seed in a block."""
    (known_hashes, _), (counts, _), (firsts, _) = _fields(repeated_seeds)
    hashes, is_seed, offsets = _hash_all_seeds(texts["words"], seed_words)
    known_order, known_hashes = sort_hashes(known_hashes)
    # Prefilter on the top bits of the known hashes so most other seeds skip the binary search.
    prefix_filter = np.zeros(1 << 20, bool)
    prefix_filter[top_bits(known_hashes, 20)] = True
    candidates = np.flatnonzero(is_seed & prefix_filter.take(top_bits(hashes, 20)))
    order, hashes = sort_hashes(hashes.take(candidates))
    insert_idx = known_hashes.searchsorted(hashes)
    seed_idx = np.full(len(candidates), -1)
    matches = np.flatnonzero(known_hashes.take(insert_idx, mode="clip") == hashes)
    seed_idx[order.take(matches)] = known_order.take(insert_idx.take(matches))
    selected = np.flatnonzero(seed_idx >= 0)
    positions = candidates.take(selected)
    seed_idx = seed_idx.take(selected)
    rows = _positions_to_rows(positions, offsets)
    word_offsets = (positions - offsets.take(rows)).astype(np.int32)
    return rows, word_offsets, counts.take(seed_idx), firsts.take(seed_idx)


def unpack_binary_column(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type = np.int64
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into a flat numeric array and the number of values in each row."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    data, offsets = flatten_binary_array(column)
    return data.view(dtype), np.diff(offsets) // np.dtype(dtype).itemsize


def pack_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack ``values`` into a binary column, with one row per pair of consecutive offsets."""
    return build_binary_array(values, offsets * values.itemsize).cast(pa.binary())


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order of 64-bit hashes and the sorted hashes.

    Sorting values is much faster than argsort, so the low bits of each hash are replaced with its
    index. A fallback argsort fixes the rare hashes that differ only in those bits.
    """
    index_mask = (1 << len(hashes).bit_length()) - 1
    order = hashes & ~index_mask
    order |= np.arange(len(hashes))
    order.sort()
    order &= index_mask
    hashes = hashes.take(order)
    if (hashes[1:] < hashes[:-1]).any():
        fixup_order = hashes.argsort(kind="stable")
        return order[fixup_order], hashes[fixup_order]
    return order, hashes


def group_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a stable order that groups equal int64 keys, and the start index of each group."""
    order, hashes = sort_hashes(mix_hash64(keys))
    return order, np.flatnonzero(_changes(hashes))


def _hash_all_seeds(
    texts: pa.Array, seed_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every k-mer of the concatenated texts.

    Returns the hashes, a mask of the k-mers that lie within a single text, and the text offsets.
    """
    words, sizes = unpack_binary_column(texts, WORD_HASH_DTYPE)
    hashes = rolling_hashes(words, seed_words)
    offsets = sizes_to_offsets(sizes)
    is_seed = np.ones(len(hashes), bool)
    cross_boundary = (offsets[:, None] - np.arange(1, seed_words)).ravel()
    is_seed[cross_boundary[(cross_boundary >= 0) & (cross_boundary < len(hashes))]] = (
        False
    )
    return hashes, is_seed, offsets


def _positions_to_rows(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Map positions, sorted in ascending order, to the row index of the text containing each."""
    return np.arange(len(offsets) - 1, dtype=np.int32).repeat(
        np.diff(positions.searchsorted(offsets))
    )


def _changes(values: np.ndarray) -> np.ndarray:
    is_new = np.ones(len(values), bool)
    is_new[1:] = values[1:] != values[:-1]
    return is_new


def _fields(packed: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    return [
        unpack_binary_column(packed[name], dtype)
        for name, dtype in _FIELD_DTYPES.items()
    ]


def _pack_fields(starts: np.ndarray, *fields: np.ndarray) -> list[pa.Array]:
    """Pack each field into a binary column, with one row per start offset."""
    offsets = np.append(starts, len(fields[0]))
    return [
        pack_binary_column(values, offsets)
        for values in map(np.asarray, fields, _FIELD_DTYPES.values())
    ]
