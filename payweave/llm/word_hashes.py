"""Vectorized CRC-32 of every word in a text column, without creating a Python object per word."""

from functools import cache
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa

from payweave.llm.batches import flatten_binary_array
from payweave.llm.seeds import WORD_HASH_DTYPE, pack_binary_column

# Approximate bytes of text hashed per batch, sized so the arrays fit in the CPU cache.
_BATCH_BYTES = 1 << 17
# Words longer than this are faster to hash individually.
_SHORT_WORD_BYTES = 32
_CRC_OF_ZEROS = np.array([crc32(bytes(size)) for size in range(9)], WORD_HASH_DTYPE)


def hash_words(texts: pa.Array) -> pa.Array:
    """Return each text's packed word hashes, splitting on ASCII whitespace and lowercasing A-Z."""
    data, offsets = flatten_binary_array(texts)
    batch_bounds = np.flatnonzero(
        np.diff(offsets[:-1] // _BATCH_BYTES, prepend=-1, append=-1)
    )
    batches = (
        _hash_word_batch(data, offsets[start : end + 1])
        for start, end in pairwise(batch_bounds)
    )
    return pa.concat_arrays([pa.array([], pa.binary()), *batches])


def _hash_word_batch(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    texts = (data[start:end] for start, end in pairwise(offsets.tolist()))
    # Pad with trailing spaces so an 8-byte read from any position in a word stays in bounds.
    joined = np.frombuffer(b" ".join([b"", *texts, b" " * 7]), np.uint8)
    lowercased = joined + (joined - ord("A") < 26).view(np.uint8) * (
        ord("a") - ord("A")
    )
    is_space = (joined == ord(" ")) | (joined - ord("\t") < 5)
    word_bounds = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = word_bounds[::2] + 1
    sizes = word_bounds[1::2] - word_bounds[::2]
    text_starts = offsets - offsets[0] + np.arange(len(offsets))
    return pack_binary_column(
        _compute_crc32(lowercased, starts, sizes), starts.searchsorted(text_starts)
    )


def _compute_crc32(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute the CRC-32 of each byte range: the first 1 to 8 bytes, then 8 bytes at a time."""
    chunks = np.ndarray(len(data) - 7, "<i8", data, strides=1)
    head_sizes = (sizes - 1 & 7) + 1
    checksums = _crc_deltas(chunks[starts] << 64 - 8 * head_sizes) ^ _CRC_OF_ZEROS.take(
        head_sizes
    )
    pending = np.flatnonzero((sizes > 8) & (sizes <= _SHORT_WORD_BYTES))
    positions = starts[pending] + head_sizes[pending]
    bytes_left = sizes[pending] - head_sizes[pending]
    while len(pending):
        checksums[pending] = (
            _crc_deltas(chunks[positions] ^ checksums[pending]) ^ _CRC_OF_ZEROS[8]
        )
        still_pending = np.flatnonzero(bytes_left > 8)
        pending = pending[still_pending]
        positions = positions[still_pending] + 8
        bytes_left = bytes_left[still_pending] - 8
    long_indices = np.flatnonzero(sizes > _SHORT_WORD_BYTES)
    buffer = data.data
    byte_ranges = zip(starts[long_indices].tolist(), sizes[long_indices].tolist())
    checksums[long_indices] = [
        crc32(buffer[start : start + size]) for start, size in byte_ranges
    ]
    return checksums


def _crc_deltas(chunks: np.ndarray) -> np.ndarray:
    """Return each 8-byte chunk's CRC XOR the CRC of zeros; each set bit flips a fixed pattern."""
    deltas = np.zeros(len(chunks), WORD_HASH_DTYPE)
    lanes = chunks.astype("<i8", copy=False).view("<u2")
    for lane, table in enumerate(_build_crc_tables()):
        deltas ^= table.take(lanes[lane::4])
    return deltas


@cache
def _build_crc_tables() -> np.ndarray:
    """Build a lookup table of CRC deltas for each 16-bit lane of an 8-byte chunk."""
    tables = np.zeros((4, 1 << 16), WORD_HASH_DTYPE)
    for lane, bit in np.ndindex(4, 16):
        delta = crc32((1 << 16 * lane + bit).to_bytes(8, "little")) ^ _CRC_OF_ZEROS[8]
        tables[lane, 1 << bit : 2 << bit] = tables[lane, : 1 << bit] ^ delta
    return tables
