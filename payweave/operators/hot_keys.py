"""Lookup joins that salt hot keys based on row counts, regardless of Spark's skew settings.

Adaptive query execution (AQE) detects skew by compressed partition size, so it misses hot keys
whose rows are duplicates. This module instead counts rows per hash bucket of each join key in one
pass. Rows in a hot bucket, such as the one holding null keys, are spread over several salt values,
and the few lookup rows in that bucket are replicated for each salt.
"""

import math
from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from payweave.operators.joins import is_small, join_lookup, join_sparse

_NUM_BUCKETS = 1 << 16
# Aim for this many salts per shuffle partition's worth of rows, so that partitions stay balanced.
_SALTS_PER_PARTITION = 16
# Minimum fraction of rows for a bucket to be hot. This bounds how many are collected to the driver.
_HOT_KEY_SHARE = 0.001
_ORDER_PRESERVING_NODES = {
    "Filter",
    "LocalRelation",
    "LogicalRelation",
    "Project",
    "Range",
    "Union",
}


def join_lookups(
    facts: DataFrame,
    lookups: Mapping[str, DataFrame],
    conditions: Mapping[str, Column] | None = None,
    sparse: Collection[str] = (),
) -> DataFrame:
    """Left-join each lookup with ``join_lookup``, using its key in ``lookups`` as the join column.

    Unless all lookups are small enough to broadcast, this takes an extra scan of the facts' join
    keys. ``sparse`` lists the join keys on which few fact rows match; see ``join_sparse``.
    """
    added_columns = [
        name for key, lookup in lookups.items() for name in lookup.drop(key).columns
    ]
    output_columns = [f"`{name}`" for name in (*facts.columns, *added_columns)]
    salt_counts = _compute_salts_per_bucket(
        facts, [key for key in lookups if not is_small(lookups[key])]
    )
    if salt_counts:
        # A retried task must assign the same salts, so use row ids only if row order is stable.
        has_stable_order = _preserves_order(facts._jdf.queryExecution().optimizedPlan())
        salt_seed = (
            monotonically_increasing_id() if has_stable_order else spark_partition_id()
        )
        facts = facts.withColumn("_turn", xxhash64(salt_seed, *lookups))
        # Salts are mostly 0 and compress well in a shuffle; the raw hash would not compress at all.
        for key in salt_counts:
            salt = pmod("_turn", _salt_count(key, salt_counts[key])).cast("int")
            facts = facts.withColumn(f"_lane_{key}", salt)

    def apply_joins(df: DataFrame, keys: Iterable[str]) -> DataFrame:
        for key in keys:
            lookup, join_keys = lookups[key], [key]
            if key in salt_counts:
                salt_col = f"_lane_{key}"
                num_salts = _salt_count(key, salt_counts[key])
                lookup = lookup.withColumn(
                    salt_col, explode(sequence(lit(0), num_salts - 1))
                )
                join_keys.append(salt_col)
            df = join_lookup(
                df, lookup, join_keys, condition=(conditions or {}).get(key)
            )
        return df

    sparse_lookups = {key: lookup for key, lookup in lookups.items() if key in sparse}
    facts = join_sparse(
        facts, sparse_lookups, lambda df: apply_joins(df, sparse_lookups)
    )
    return apply_joins(
        facts, [key for key in lookups if key not in sparse_lookups]
    ).select(output_columns)


def _compute_salts_per_bucket(
    facts: DataFrame, keys: Iterable[str]
) -> dict[str, dict[int, int]]:
    key_buckets = [
        struct(lit(key).alias("key"), _hash_bucket(key).alias("bucket")) for key in keys
    ]
    if not key_buckets:
        return {}
    share = col("count") / F.sum("count").over(Window.partitionBy("key"))
    bucket_sizes = (
        facts.select(inline(array(*key_buckets))).groupBy("key", "bucket").count()
    )
    hot_buckets = bucket_sizes.withColumn("share", share).filter(
        col("share") >= _HOT_KEY_SHARE
    )
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt_counts: dict[str, dict[int, int]] = {}
    for key, bucket, num_rows, share in hot_buckets.collect():
        if (
            num_salts := min(
                num_rows, math.ceil(share * num_partitions * _SALTS_PER_PARTITION)
            )
        ) > 1:
            salt_counts.setdefault(key, {})[bucket] = num_salts
    return salt_counts


def _hash_bucket(key: str) -> Column:
    return pmod(xxhash64(key), lit(_NUM_BUCKETS)).cast("int")


def _salt_count(key: str, salts_per_bucket: dict[int, int]) -> Column:
    counts = expr(
        f"map({', '.join(f'{bucket}, {count}' for bucket, count in salts_per_bucket.items())})"
    )
    return when(
        _hash_bucket(key).isin(list(salts_per_bucket)), counts[_hash_bucket(key)]
    ).otherwise(1)


def _preserves_order(plan) -> bool:
    children = (plan.children().apply(index) for index in range(plan.children().size()))
    return plan.nodeName() in _ORDER_PRESERVING_NODES and all(
        map(_preserves_order, children)
    )
