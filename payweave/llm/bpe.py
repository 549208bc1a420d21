"""Byte-level BPE encoding and decoding, with merges vectorized over a contiguous rank array."""

import json
import os
import string
import sys
import unicodedata
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers.pre_tokenizers import ByteLevel

from payweave.llm.batches import (
    build_binary_array,
    flatten_binary_array,
    sizes_to_offsets,
    with_batch_columns,
)
from payweave.llm.documents import text_bytes

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Separates texts that are pre-tokenized in one call. This code point never occurs in decoded text.
_SEPARATOR_CHAR = "\ud800"
# Byte-level pre-tokenization regex that splits text into words. Merges never cross word boundaries.
_PRETOKENIZE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}\ud800]+|\s+(?![^\s\ud800])|\s+"
# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"
_BEFORE, _BETWEEN = 1, 2

_NO_MERGE = np.iinfo(np.uint32).max
_TOKEN_ID_DTYPE = np.dtype("<i4")
_CACHE_BYTES = 96 << 20
_CACHE_ENTRY_OVERHEAD = 130


def encode(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full text. Requires no shuffle.

    Null and empty texts produce no tokens, and special token strings map to their token ids. Rows
    are encoded independently, so document ids, duplicates and empty input need no special handling.
    The vocabulary defaults to ``byte_bpe_50k.json`` in the ``TOKENIZER_DIR`` directory.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        Vocabulary(vocabulary_path)
    )

    def encode_batch(texts: pa.Array) -> pa.StructArray:
        ids, offsets = broadcast_vocab.value.encode(texts)
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(offsets, ids)], ["ids"]
        )

    return with_batch_columns(docs, text_bytes(), encode_batch, "ids array<int>")


def decode(df: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from ``ids``, including special tokens.

    A null list decodes to an empty string, and null or unknown ids are skipped. Invalid UTF-8,
    such as at the boundary of a truncated list, is replaced with U+FFFD.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(
        Vocabulary(vocabulary_path)
    )

    def decode_batch(id_lists: pa.Array) -> pa.StructArray:
        return pa.StructArray.from_arrays(
            [broadcast_vocab.value.decode(id_lists)], ["decoded"]
        )

    return with_batch_columns(df, col("ids"), decode_batch, "decoded string")


class Vocabulary:
    """Byte-level BPE tokens and merges, loaded from a Hugging Face ``tokenizers`` JSON file."""

    def __init__(self, path: str | None = None):
        vocab_path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        spec = json.loads(vocab_path.read_text(encoding="utf-8"))
        pre_tokenizer = spec["pre_tokenizer"] or {}
        is_plain_byte_level = (
            pre_tokenizer.get("type") == "ByteLevel"
            and not pre_tokenizer["add_prefix_space"]
        )
        if spec["normalizer"] or not is_plain_byte_level:
            raise ValueError(f"{vocab_path} is not a plain byte-level BPE vocabulary")
        vocab = spec["model"]["vocab"]
        symbols = _build_byte_to_unicode()
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]

        self._byte_ids = np.array(
            [vocab[symbol] for symbol in symbols], _TOKEN_ID_DTYPE
        )
        self._merged_ids = np.array(
            [vocab[left + right] for left, right in merges], _TOKEN_ID_DTYPE
        )
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], "int64"
        )

        self._specials = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        special_tokens = sorted(
            (token.decode() for token in self._specials), key=len, reverse=True
        )
        self._special = regex.compile(
            "|".join(map(regex.escape, special_tokens)) or "(?!)"
        )
        self._word = regex.compile(f"{self._special.pattern}|{_PRETOKENIZE_PATTERN}")
        self._stand_ins = _build_unicode_substitutions()
        self._word_edges = _build_word_boundary_table(self._specials)

        unicode_to_byte = {ord(symbol): byte for byte, symbol in enumerate(symbols)}
        self._can_join = np.zeros((256, 256), bool)
        for left, right in merges:
            self._can_join[
                unicode_to_byte[ord(left[-1])], unicode_to_byte[ord(right[0])]
            ] = True

        id_to_bytes = {
            token_id: token.translate(unicode_to_byte).encode("latin-1")
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {token_id: token for token, token_id in self._specials.items()}
        # Append an empty sentinel entry that all unknown ids map to.
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)]
        )
        self._cache: dict[bytes, bytes] = {}
        self._cached_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text.

        Texts are split wherever a byte pair guarantees a word boundary. The resulting chunks are
        short and mostly duplicates, so only distinct, uncached ones are pre-tokenized and merged.
        """
        data, text_offsets = flatten_binary_array(texts)
        is_boundary = np.zeros(len(data) + 2, bool)
        boundary_types = self._word_edges.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[: len(boundary_types)] = boundary_types == _BEFORE
        is_boundary[1 : len(boundary_types) + 1] |= boundary_types == _BETWEEN
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = build_binary_array(data, boundaries).dictionary_encode()
        distinct_chunks = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = pa.array(self._cached_ids(distinct_chunks), pa.large_binary())
        packed, chunk_offsets = flatten_binary_array(encoded.take(chunks.indices))
        return (
            packed.view(_TOKEN_ID_DTYPE),
            chunk_offsets[np.searchsorted(boundaries, text_offsets)]
            // _TOKEN_ID_DTYPE.itemsize,
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to a string."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        lookup_ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        data, token_offsets = flatten_binary_array(self._spellings.take(lookup_ids))
        list_offsets = sizes_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        texts = build_binary_array(data, token_offsets[list_offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _cached_ids(self, chunks: list[bytes]) -> list[bytes]:
        if self._cached_bytes > _CACHE_BYTES:
            self._cache, self._cached_bytes = {}, 0
        results = list(map(self._cache.get, chunks))
        miss_indices = [i for i, ids in enumerate(results) if ids is None]
        for i, ids in zip(
            miss_indices, self._chunk_ids([chunks[i] for i in miss_indices])
        ):
            results[i] = self._cache[chunks[i]] = ids
            self._cached_bytes += len(chunks[i]) + len(ids) + _CACHE_ENTRY_OVERHEAD
        return results

    def _chunk_ids(self, chunks: list[bytes]) -> list[bytes]:
        """Return the token ids of each chunk, packed into bytes."""
        words = self._words(chunks)
        word_offsets = sizes_to_offsets(np.fromiter(map(len, words), np.int64))
        ids_by_offset = self._merge(
            np.frombuffer(b"".join(chunks), np.uint8), word_offsets
        )
        for i, word in enumerate(words):
            if word in self._specials:
                ids_by_offset[word_offsets[i] : word_offsets[i + 1]] = -1
                ids_by_offset[word_offsets[i]] = self._specials[word]
        token_starts = np.flatnonzero(ids_by_offset >= 0)
        chunk_offsets = sizes_to_offsets(np.fromiter(map(len, chunks), np.int64))
        packed = build_binary_array(
            ids_by_offset[token_starts],
            np.searchsorted(token_starts, chunk_offsets) * _TOKEN_ID_DTYPE.itemsize,
        )
        return packed.to_numpy(zero_copy_only=False).tolist()

    def _words(self, chunks: list[bytes]) -> list[bytes]:
        text = _SEPARATOR_CHAR.join(
            [chunk.decode("utf-8", "surrogateescape") for chunk in chunks]
        )
        if not self._stand_ins.keys().isdisjoint(set(text)):
            text = text.translate(str.maketrans(self._stand_ins))
        text = self._special.sub(
            lambda match: f"{_SEPARATOR_CHAR}{match[0]}{_SEPARATOR_CHAR}", text
        )
        return [
            word.encode("utf-8", "surrogateescape") for word in self._word.findall(text)
        ]

    def _merge(self, data: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        """Apply BPE merges and return, per byte offset, the id of the token starting there or -1.

        The tokens of all words are stored contiguously: ``starts`` holds each token's byte offset,
        and ``ranks`` the rank of merging it with the next. Each iteration merges the lowest-ranked
        pairs in every word, recomputes the adjacent ranks and drops fully merged words.

        Words are also split between bytes that no merge can join, which shortens most long words.
        """
        ids_by_offset = np.full(len(data), -1, _TOKEN_ID_DTYPE)
        starts, tokens = np.arange(len(data)), self._byte_ids[data]
        is_word_end = np.zeros(len(data), bool)
        is_word_end[:-1] = ~self._can_join[data[:-1], data[1:]]
        is_word_end[word_offsets[1:] - 1] = True
        ranks, stale_idx = np.empty(len(data), np.uint32), starts
        while len(tokens):
            new_ranks = self._rank(
                tokens[stale_idx], tokens[(stale_idx + 1) % len(tokens)]
            )
            ranks[stale_idx] = np.where(is_word_end[stale_idx], _NO_MERGE, new_ranks)
            word_sizes = np.diff(np.flatnonzero(is_word_end), prepend=-1)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, sizes_to_offsets(word_sizes)[:-1]),
                word_sizes,
            )
            is_active = min_ranks != _NO_MERGE
            ids_by_offset[starts[~is_active]] = tokens[~is_active]

            pair_idx = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            tokens[pair_idx], is_word_end[pair_idx] = (
                self._merged_ids[ranks[pair_idx]],
                is_word_end[pair_idx + 1],
            )
            is_active[pair_idx + 1] = False
            active_idx = np.flatnonzero(is_active)
            starts, tokens, ranks, is_word_end = (
                a[active_idx] for a in (starts, tokens, ranks, is_word_end)
            )
            merged_idx = np.searchsorted(active_idx, pair_idx)
            stale_idx = np.concatenate([merged_idx - 1, merged_idx])
        return ids_by_offset

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        return np.where(ranks < 0, _NO_MERGE, ranks)


def _build_word_boundary_table(special_tokens: Iterable[bytes]) -> np.ndarray:
    """Build a lookup table of guaranteed word boundaries before or between each pair of bytes.

    A word starts at the last whitespace before other text, and at punctuation after a letter.
    """
    table = np.zeros((256, 256), np.uint8)
    table[
        np.ix_(list(b" \n"), np.setdiff1d(range(256), list(_WHITESPACE_LEAD_BYTES)))
    ] = _BEFORE
    table[
        np.ix_(list(string.ascii_letters.encode()), list(string.punctuation.encode()))
    ] = _BETWEEN
    for token in special_tokens:
        table[:, token[0]] = table[list(token[:-1]), list(token[1:])] = 0
    return table.ravel()


def _drop_overlapping_pairs(places: np.ndarray) -> np.ndarray:
    """Keep every other position in a run of overlapping pairs (as in ``aaaa``), leftmost first."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(places, prepend=-2) > 1, places, 0)
    )
    return places[(places - run_starts) % 2 == 0]


def _build_byte_to_unicode() -> list[str]:
    """Map bytes to vocabulary characters: visible ones to themselves, others to U+0100 onward."""
    substitutes = map(chr, range(256, 512))
    visible_mask = (chr(byte).isprintable() and byte != ord(" ") for byte in range(256))
    return [
        chr(byte) if is_visible else next(substitutes)
        for byte, is_visible in enumerate(visible_mask)
    ]


@cache
def _build_unicode_substitutions() -> dict[str, str]:
    """Map letters and digits too new for ``tokenizers`` to symbols of the same UTF-8 length.

    That library pre-tokenizes such characters as symbols, and token ids must not depend on whether
    ``regex`` or ``tokenizers`` supports the newer Unicode version.
    """
    symbols_by_length = {len(symbol.encode()): symbol for symbol in "¤€😀"}
    alnum_chars = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    unassigned_chars = (
        char for char in alnum_chars if unicodedata.category(char) == "Cn"
    )
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    return {
        char: symbols_by_length[len(char.encode())]
        for char in unassigned_chars
        if len(pre_tokenizer.pre_tokenize_str(f"!{char}")) == 1
    }
