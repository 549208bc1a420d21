"""Join and union helpers shared by the jobs."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

# Size of the Bloom filter used by ``prefilter_by_keys``, in 64-bit words.
_FILTER_WORDS = 1 << 21
# Per-row overhead that the optimizer adds to the field sizes when estimating row size.
_ROW_OVERHEAD_BYTES = 8


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
    match_nulls: bool = False,
) -> DataFrame:
    """Join a potentially skewed fact table to a lookup that has few rows per key.

    No broadcast is forced: Spark broadcasts the lookup if it measures it as small. Otherwise
    adaptive query execution (AQE) splits skewed partitions over many tasks, but only if both sides
    come directly from a shuffle. A lookup just aggregated on the join key would keep its
    partitioning and disable skew handling, so null-safe equality is used to give the join its own
    shuffles. Two consecutive joins on the same hot key would share those shuffles; merge their
    lookups instead.

    Null keys match only if ``match_nulls`` is set. ``condition`` is an additional join predicate.
    """
    if not match_nulls:
        lookup = filter_not_null(lookup, *keys)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    predicates = [expr(f"`{key}` <=> `{alias}`") for key, alias in key_aliases.items()]
    if condition is not None:
        predicates.append(condition)
    return facts.join(lookup.withColumnsRenamed(key_aliases), predicates, how).drop(
        *key_aliases.values()
    )


def prefilter_by_keys(df: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Filter a large table to the keys in ``wanted`` without shuffling it, allowing false positives.

    The keys are encoded in a fixed-size Bloom filter, which can be broadcast regardless of their
    number. A subsequent exact join only has to process the remaining rows.
    """
    return df.join(*_build_bloom_filter(wanted, key), "semi")


def split_by_keys(
    df: DataFrame, wanted: Mapping[str, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that pass ``prefilter_by_keys`` on any key column, and the rest.

    Each output re-evaluates the inputs, so they must be deterministic.
    """
    if len(wanted) == 1:
        # The optimizer may push a later anti join below an outer join, but not below a semi join.
        ((key, keys),) = wanted.items()
        bloom_filter = _build_bloom_filter(keys, key)
        return df.join(*bloom_filter, "semi"), df.join(*bloom_filter, "anti")
    flagged = df.withColumn("_passes", lit(False))
    for key, keys in wanted.items():
        flagged = (
            flagged.join(*_build_bloom_filter(keys, key), "left")
            .withColumn("_passes", expr("_passes OR _word IS NOT NULL"))
            .drop("_word", "_bits")
        )
    return flagged.filter("_passes").drop("_passes"), flagged.filter(
        "NOT _passes"
    ).drop("_passes")


def join_sparse(
    facts: DataFrame,
    lookups: Mapping[str, DataFrame],
    join_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute ``join_fn(facts)``, optimized for left or anti joins in which few fact rows match.

    ``lookups`` maps a join column to its lookup table. Rows that cannot match any lookup bypass the
    join and are not shuffled. The optimization is skipped if all lookups can be broadcast anyway,
    if broadcasts are disabled, or if a key's types, and therefore its hashes, differ between sides.
    """
    if (
        _get_broadcast_threshold(facts) < 0
        or all(map(is_small, lookups.values()))
        or any(
            facts.select(key).dtypes != lookups[key].select(key).dtypes
            for key in lookups
        )
    ):
        return join_fn(facts)
    candidates, unmatched = split_by_keys(facts, lookups)
    return union_all([join_fn(candidates), unmatched])


def is_small(lookup: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the broadcast threshold."""
    size = lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size)) <= _get_broadcast_threshold(lookup)


def is_estimated_larger(df: DataFrame, other: DataFrame) -> bool:
    """Return whether the optimizer estimates ``df`` to be larger than ``other``."""
    plans = (side._jdf.queryExecution().optimizedPlan() for side in (df, other))
    size, other_size = (int(str(plan.stats().sizeInBytes())) for plan in plans)
    return size > other_size


def with_row_based_size_estimate(df: DataFrame, num_rows: int) -> DataFrame:
    """Hint a sort-merge join if a stored lookup's files are broadcastable but its rows are not."""
    uncompressed_bytes = num_rows * (
        _ROW_OVERHEAD_BYTES + df._jdf.schema().defaultSize()
    )
    is_underestimated = is_small(df) and uncompressed_bytes > _get_broadcast_threshold(
        df
    )
    return df.hint("merge") if is_underestimated else df


def filter_not_null(df: DataFrame, *names: str) -> DataFrame:
    """Keep the rows that are non-null in all the named columns.

    Unlike ``dropna``, this keeps NaN and supports predicate pushdown to Parquet scans.
    """
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in names))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def _build_bloom_filter(wanted: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """Return a broadcast table of Bloom filter words and the join condition for key membership."""
    word_index = pmod(xxhash64(key), lit(_FILTER_WORDS))
    bitmask = expr(
        f"shiftleft(1L, hash(`{key}`)) | shiftleft(1L, shiftright(hash(`{key}`), 6))"
    )
    words = wanted.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        bitmask.bitwiseAND(col("_bits")) == bitmask
    )
    return broadcast(words), might_contain


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
