"""Pack tokenized documents into as few training sequences as possible.

Only the histogram of piece lengths is collected to the driver. The resulting packing plan maps the
n-th piece of each length to a sequence and offset, so placement takes one sort and a broadcast join.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_list,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from payweave.llm.batches import (
    build_binary_array,
    sizes_to_offsets,
    with_batch_columns,
)
from payweave.llm.bpe import Vocabulary
from payweave.llm.configurations import Configuration, plan_sequences
from payweave.llm.documents import text_bytes, unique_column_name
from payweave.llm.numbering import with_group_row_number
from payweave.storage.scratch import materialize

_PIECES_SCHEMA = (
    "pieces array<struct<piece: int, start: long, length: long, tokens: binary>>"
)
_RUN_FIELDS = (
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def split_into_pieces(
    docs_df: DataFrame, capacity: int, eos_id: int, vocabulary_path: str | None = None
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and return one row per piece.

    Only documents longer than ``capacity`` are split: the first piece holds the remainder and the
    rest are full. The columns are ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and
    ``tokens`` (token ids as little-endian 32-bit integers). A null or empty text yields only
    ``eos_id``. Rows with null or duplicate ids each get their own pieces.
    """
    broadcast_vocab = docs_df.sparkSession.sparkContext.broadcast(
        Vocabulary(vocabulary_path)
    )

    def tokenize_and_split(texts: pa.Array) -> pa.StructArray:
        token_ids, offsets = broadcast_vocab.value.encode(texts)
        pieces = _build_piece_array(
            np.insert(token_ids, offsets[1:], eos_id), np.diff(offsets) + 1, capacity
        )
        return pa.StructArray.from_arrays([pieces], ["pieces"])

    split_df = with_batch_columns(
        docs_df.select("doc_id", "text"),
        text_bytes(),
        tokenize_and_split,
        _PIECES_SCHEMA,
    )
    return split_df.select("doc_id", inline("pieces"))


def pack_pieces(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, with no gaps between pieces.

    Pieces of equal ``length`` are assigned in order of a hash of ``doc_id`` and ``piece``;
    duplicate rows get distinct positions. Empty input returns an empty result.
    """
    pieces_df = materialize(pieces_df)
    # Clamp out-of-range lengths so that at most capacity + 2 rows are collected.
    clamped_length = least(greatest("length", lit(0)), lit(capacity + 1))
    plan = plan_sequences(
        dict(pieces_df.groupBy(clamped_length).count().collect()), capacity
    )

    rank_col = unique_column_name(pieces_df, "rank")
    run_col = unique_column_name(pieces_df, "run")
    order_by = [xxhash64("doc_id", "piece"), col("doc_id"), col("piece")]
    ranked_df = with_group_row_number(pieces_df, "length", order_by, rank_col)
    runs_df = pieces_df.sparkSession.createDataFrame(
        _build_placement_runs(plan)
    ).select(struct("*").alias(run_col))
    run = col(run_col)
    index_in_run = col(rank_col) - run["first_rank"]
    join_condition = (
        (col("length") == run["length"])
        & (index_in_run >= 0)
        & (col(rank_col) < run["end_rank"])
    )
    placement = {
        "sequence_id": run["first_sequence"]
        + call_function("div", index_in_run, run["copies"]),
        "offset": run["first_offset"] + index_in_run % run["copies"] * run["length"],
    }
    return (
        ranked_df.join(broadcast(runs_df), join_condition)
        .withColumns(placement)
        .drop(rank_col, run_col)
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``: ``tokens``, ``doc_ids`` and ``offsets``.

    The number of pieces collected per group is bounded by the sequence capacity in tokens.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "tokens")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.tokens, X'', (head, tail) -> concat(head, tail)) AS tokens",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _build_piece_array(
    token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.ListArray:
    piece_counts = -(-doc_lengths // capacity)
    list_offsets = sizes_to_offsets(piece_counts)
    piece_indices = np.arange(list_offsets[-1]) - np.repeat(
        list_offsets[:-1], piece_counts
    )
    ends = (
        np.repeat(doc_lengths - (piece_counts - 1) * capacity, piece_counts)
        + piece_indices * capacity
    )
    lengths = np.minimum(ends, capacity)
    tokens = build_binary_array(
        token_ids, sizes_to_offsets(lengths) * token_ids.itemsize
    ).cast(pa.binary())
    fields = [
        pa.array(piece_indices, pa.int32()),
        pa.array(ends - lengths),
        pa.array(lengths),
        tokens,
    ]
    pieces = pa.StructArray.from_arrays(fields, ["piece", "start", "length", "tokens"])
    return pa.ListArray.from_arrays(list_offsets, pieces)


def _build_placement_runs(plan: dict[Configuration, int]) -> pa.Table:
    """Build a lookup table of the rank range assigned to each configuration and piece length."""
    runs, next_rank, sequence_id = [], Counter(), 0
    for configuration, count in sorted(plan.items()):
        offset = 0
        for length, copies in Counter(configuration).items():
            first_rank = next_rank[length]
            next_rank[length] += count * copies
            runs.append(
                (length, first_rank, next_rank[length], copies, sequence_id, offset)
            )
            offset += length * copies
        sequence_id += count
    columns = np.array(runs, np.int64).reshape(-1, len(_RUN_FIELDS)).T
    return pa.table(dict(zip(_RUN_FIELDS, columns)))
