"""Compare text windows with the contexts of the same seed in earlier texts.

The words on both sides are encoded as bitsets. Each bit set in a window but missing from a context
requires at least one edit, so the bitset filter only rejects contexts beyond the edit limit.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from payweave.llm.batches import configure_workers
from payweave.operators.joins import (
    is_small,
    join_lookup,
    join_sparse,
    prefilter_by_keys,
)
from payweave.session import settings
from payweave.storage.scratch import materialize, release_materialized

# A bitset is stored across these 64-bit columns.
BITSET_COLUMNS = ("bits0", "bits1", "bits2", "bits3")
# Text numbers stay below this, so one bigint can rank sources by missing bits and then by number.
TEXT_NUMBER_LIMIT = 1 << 54

_SOURCE_BITSET_COLUMNS = tuple(f"source_{name}" for name in BITSET_COLUMNS)
_MISSING_BITS_EXPR = " + ".join(
    f"bit_count({name} & ~source_{name})" for name in BITSET_COLUMNS
)
# A seed is skewed if it exceeds both of these thresholds, or has more rows than fit in a tile.
_FEW_WINDOWS, _FEW_CONTEXTS = 32, 256
# Approximate number of windows and contexts in each tile of a skewed seed.
_TILE_WINDOWS, _TILE_CONTEXTS = 512, 4096
_PAIRS_AT_ONCE = 1 << 16
# Sample one in this many rows to detect skewed seeds. This affects partitioning, not results.
_COUNT_SAMPLE_INTERVAL = 8
# Number of salt buckets (lanes) per core, shared among all skewed seeds.
_SALTS_PER_CORE = 8
# Shuffling a row takes about as long as comparing this many pairs.
_ROW_COST = 256
# A sort-merge join buffers this many rows per key on the heap, and may spill the rest.
_JOIN_SETTINGS = {"spark.sql.sortMergeJoinExec.buffer.in.memory.threshold": "1024"}


def find_candidate_sources(
    windows: DataFrame,
    contexts: DataFrame,
    max_edits: int,
    keys: list[str],
    aggregations: Mapping[str, str],
    deduplicate_contexts: bool = False,
) -> DataFrame:
    """Match each window to earlier, untried sources that have its seed in a similar context, and
    materialize the ``"min"`` or ``"max"`` of bigint columns, grouped by ``keys``.

    Windows have ``number``, ``seed``, ``BITSET_COLUMNS`` and the sources already ``tried``.
    Contexts have ``source``, ``seed`` and the bitset columns prefixed with ``source_``. A match
    adds ``source`` and ``rank`` to its window. With ``deduplicate_contexts``, a context shared by
    several sources is kept only for the earliest one.

    Seeds with few windows or few contexts use a regular join, whose fan-out is bounded per row of
    the other side. Skewed seeds are compared in tiles, which emit only partial aggregates.
    """
    columns = [*keys, *aggregations]
    passthrough = [name for name in columns if name not in ("source", "rank")]
    windows = windows.select(
        *dict.fromkeys(["seed", "number", "tried", *BITSET_COLUMNS, *passthrough])
    )

    def compare_tile(tile_windows: pa.Table, tile_contexts: pa.Table) -> pa.Table:
        matches = np.hstack(
            [
                np.empty((3, 0), np.int64),
                *_match_tile(tile_windows, tile_contexts, max_edits),
            ]
        )
        rows, sources, ranks = matches
        values = {name: tile_windows[name].take(rows) for name in passthrough}
        groups = pa.table(values | {"source": sources, "rank": ranks}).group_by(
            keys, False
        )
        names = [*keys, *(f"{name}_{func}" for name, func in aggregations.items())]
        return (
            groups.aggregate(list(aggregations.items()))
            .select(names)
            .rename_columns(columns)
        )

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in zip(batch["windows"], batch["contexts"]):
                strips = (pa.Table.from_struct_array(strip.values) for strip in tile)
                yield from compare_tile(*strips).to_batches()

    def select_skewed(df: DataFrame) -> DataFrame:
        candidates = (
            df
            if is_small(skewed_seeds)
            else prefilter_by_keys(df, skewed_seeds, "seed")
        )
        return join_lookup(candidates, skewed_seeds, ["seed"], "inner")

    def exclude_skewed(df: DataFrame) -> DataFrame:
        return join_sparse(
            df,
            {"seed": skewed_seeds},
            lambda subset: join_lookup(subset, skewed_seeds, ["seed"], "anti"),
        )

    def repartition_contexts(df: DataFrame, *join_keys: str) -> DataFrame:
        """Repartition by the join keys, reusing that shuffle for the optional deduplication."""
        df = df.repartition(*join_keys)
        grouped = df.groupBy(df.drop("source").columns)
        return (
            grouped.agg(F.min("source").alias("source")) if deduplicate_contexts else df
        )

    configure_workers(windows.sparkSession)
    skewed_seeds = _find_skewed_seeds(windows, contexts)
    # A tile pairs a strip of windows with a strip of contexts. The join builds it in the task that
    # compares it, so a strip is shuffled once per salt bucket (lane) rather than once per tile.
    window_strips = (
        select_skewed(windows)
        .groupBy("seed", "lanes", pmod(xxhash64(*windows.columns), "down"))
        .agg(collect_list(struct(windows.columns)).alias("windows"))
        .selectExpr("seed", "explode(sequence(0, lanes - 1)) AS lane", "windows")
    )
    salted_contexts = (
        select_skewed(contexts)
        .withColumn("strip", pmod(xxhash64(*_SOURCE_BITSET_COLUMNS), "across"))
        .selectExpr(*contexts.columns, "strip", "strip % lanes AS lane")
    )
    skewed_matches = (
        repartition_contexts(salted_contexts, "seed", "lane")
        .groupBy("seed", "lane", "strip")
        .agg(collect_list(struct("source", *_SOURCE_BITSET_COLUMNS)).alias("contexts"))
        .join(window_strips.hint("merge"), ["seed", "lane"])
        .mapInArrow(compare_batches, ", ".join(f"{name} long" for name in columns))
    )
    regular_matches = (
        repartition_contexts(exclude_skewed(contexts), "seed")
        .join(exclude_skewed(windows), "seed")
        .filter(f"source < number AND {_MISSING_BITS_EXPR} <= {max_edits}")
        .filter("NOT array_contains(tried, source)")
        .withColumn(
            "rank", expr(f"({_MISSING_BITS_EXPR}) * {TEXT_NUMBER_LIMIT} + source")
        )
    )
    with settings(windows.sparkSession, _JOIN_SETTINGS):
        result = materialize(
            skewed_matches.unionByName(regular_matches.select(columns))
            .groupBy(keys)
            .agg(
                *(
                    expr(f"{func}({name}) AS {name}")
                    for name, func in aggregations.items()
                )
            )
        )
    release_materialized(skewed_seeds)
    return result


def _find_skewed_seeds(windows: DataFrame, contexts: DataFrame) -> DataFrame:
    """Return each skewed ``seed`` with its tile grid size (``down``, ``across``) and ``lanes``.

    A lane is a salt bucket: the part of a seed that one task processes. The number of lanes is
    proportional to the seed's share of the total work, so it does not grow with the input.
    """

    def sample_seeds(df: DataFrame, is_window: bool) -> DataFrame:
        return df.select("seed", lit(is_window).alias("is_window")).sample(
            1 / _COUNT_SAMPLE_INTERVAL, 0
        )

    is_dense = f"windows > {_FEW_WINDOWS} AND contexts > {_FEW_CONTEXTS}"
    seed_counts = materialize(
        sample_seeds(windows, True)
        .union(sample_seeds(contexts, False))
        .groupBy("seed")
        .agg(
            expr(f"count_if(is_window) * {_COUNT_SAMPLE_INTERVAL} + 1 AS windows"),
            expr(f"count_if(NOT is_window) * {_COUNT_SAMPLE_INTERVAL} + 1 AS contexts"),
        )
        .filter(f"{is_dense} OR windows + contexts > {_TILE_WINDOWS + _TILE_CONTEXTS}")
        .withColumn(
            "work", expr(f"double(windows + {_ROW_COST}) * (contexts + {_ROW_COST})")
        )
    )
    n_salts = _SALTS_PER_CORE * windows.sparkSession.sparkContext.defaultParallelism
    total_work = seed_counts.agg(F.sum("work")).first()[0] or 1
    skewed_seeds = materialize(
        seed_counts.withColumn(
            "lanes", ceil(col("work") / total_work * n_salts)
        ).selectExpr(
            "seed",
            "lanes",
            f"ceil(windows / {_TILE_WINDOWS}) AS down",
            f"ceil(contexts / {_TILE_CONTEXTS} / lanes) * lanes AS across",
        )
    )
    release_materialized(seed_counts)
    return skewed_seeds


def _match_tile(
    windows: pa.Table, contexts: pa.Table, max_edits: int
) -> Iterator[np.ndarray]:
    """Yield the window row index, source and minimum rank of each match in a tile, in batches."""
    if not len(windows) or not len(contexts):
        return
    contexts = contexts.sort_by("source")
    numbers = windows["number"].to_numpy()
    sources = contexts["source"].to_numpy()
    present = [windows[name].to_numpy().view(np.uint64) for name in BITSET_COLUMNS]
    absent = [
        ~contexts[f"source_{name}"].to_numpy().view(np.uint64)
        for name in BITSET_COLUMNS
    ]
    # A cell encodes a (window, source) pair as the window's row and the source's first context.
    source_starts = sources.searchsorted(sources)
    tried = windows["tried"].combine_chunks()
    rows, source_ids = (
        tried.value_parent_indices().to_numpy(),
        tried.flatten().to_numpy(),
    )
    tried_cells = (rows * len(sources) + sources.searchsorted(source_ids))[
        np.isin(source_ids, sources)
    ]

    order = numbers.argsort()
    batch_size = _PAIRS_AT_ONCE // len(sources) + 1
    for offset in range(0, len(order), batch_size):
        rows = order[offset : offset + batch_size]
        width = sources.searchsorted(numbers[rows[-1]])
        counts = [
            np.bitwise_count(a[rows, None] & b[:width]) for a, b in zip(present, absent)
        ]
        # The bit counts of three columns fit in a uint8, so only the last addition needs uint16.
        missing_bits = np.add(counts[0], sum(counts[2:], counts[1]), dtype=np.uint16)
        matches = np.flatnonzero(missing_bits <= max_edits)
        if len(matches):
            n_matches = np.diff(matches.searchsorted(width * np.arange(len(rows) + 1)))
            columns = matches - (width * np.arange(len(rows))).repeat(n_matches)
            cells = (rows * len(sources)).repeat(n_matches) + source_starts.take(
                columns
            )
            starts = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
            min_missing = np.minimum.reduceat(
                missing_bits.take(matches), starts
            ).astype(np.int64)
            rows, source_ids = cells[starts] // len(sources), sources.take(
                columns[starts]
            )
            is_new = (source_ids < numbers[rows]) & ~np.isin(cells[starts], tried_cells)
            yield np.stack(
                [rows, source_ids, min_missing * TEXT_NUMBER_LIMIT + source_ids]
            )[:, is_new]
