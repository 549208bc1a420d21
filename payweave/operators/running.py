"""Running aggregates that stay parallel under key skew.

``Window.partitionBy(key)`` sorts all rows of a key in one task. Here a hot key is split into slices
of consecutive rows. Each slice gets its own window, and is then offset by the totals of the
preceding slices. Sampling only determines the slice boundaries, so the results are always exact.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from payweave.functions.measures import row_count
from payweave.operators.joins import join_lookup, union_all
from payweave.session import get_min_slice_rows
from payweave.storage.scratch import materialize, materialize_observed

# Bounds the size of the sample and of the two broadcast tables (boundaries and offsets) for any
# input. Once the limit is reached, slices get larger instead.
MAX_SLICES = 100_000
_TARGET_SLICE_ROWS = 5_000_000
_SAMPLES_PER_SLICE = 32
_SORTED_ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class Accumulator:
    """An input column, its aggregate function, and a function to combine two partial aggregates."""

    column: str
    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(column: str) -> Accumulator:
    """Return a running sum accumulator, which is 0 until the first non-null value."""
    zero = lit(0)
    return Accumulator(
        column, F.sum, lambda a, b: coalesce(a, zero) + coalesce(b, zero)
    )


def running_max(column: str) -> Accumulator:
    """Return a running maximum accumulator, which is null until the first non-null value."""
    return Accumulator(column, F.max, greatest)


def running_min(column: str) -> Accumulator:
    """Return a running minimum accumulator, which is null until the first non-null value."""
    return Accumulator(column, F.min, least)


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **accumulators: Accumulator,
) -> DataFrame:
    """Add one running aggregate column per keyword, computed per key and including the current row.

    With no ``keys`` the whole table is one group. Rows that tie on ``order`` are processed in
    arbitrary order and stay in one slice. The input is read several times, so it must be
    deterministic and should be cheap to evaluate, such as a scan or a materialized result.
    """
    # A literal would be constant-folded, turning the hash joins on the key into nested loop joins.
    constant_key = F.hash(order[0]).bitwiseAND(0)
    df = df.withColumn("_key", xxhash64(*keys) if keys else constant_key)
    total_rows = df.count()
    sliced_df = _with_slices(df, order, total_rows)
    if sliced_df is None:
        group_cols, offsets = ["_key", *keys], dict.fromkeys(accumulators, lit(None))
    else:
        group_cols = ["_key", "_slice", *keys]
        offsets = {name: col(f"_offset.{name}") for name in accumulators}
        offsets_df = broadcast(_compute_slice_offsets(sliced_df, keys, accumulators))
        df = join_lookup(sliced_df, offsets_df, group_cols, match_nulls=True)

    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_cols = {
        name: acc.combine(acc.aggregate(acc.column).over(window), offsets[name])
        for name, acc in accumulators.items()
    }
    df = repartition_for_window(df, group_cols, total_rows)
    return df.withColumns(running_cols).drop("_key", "_cuts", "_slice", "_offset")


def repartition_for_window(
    df: DataFrame, keys: Sequence[str], total_rows: int
) -> DataFrame:
    """Repartition by the window keys, scaling the partition count with ``total_rows``.

    Adaptive query execution sizes partitions by compressed bytes, so highly compressible data can
    leave a single task with millions of rows to sort.
    """
    if total_rows <= _SORTED_ROWS_PER_TASK:
        return df
    num_tasks = min(MAX_SLICES, total_rows // _SORTED_ROWS_PER_TASK + 1)
    return df.repartition(
        max(num_tasks, df.sparkSession.sparkContext.defaultParallelism), *keys
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per key, like ``row_number``."""
    ones_df = df.withColumn(output_col, lit(1).cast("bigint"))
    return running(ones_df, keys, order, **{output_col: running_sum(output_col)})


def aggregate_as_of(
    probes_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    time: str,
    inclusive: bool,
    row_id: str | None = None,
    **accumulators: Accumulator,
) -> DataFrame:
    """For each probe row, aggregate the preceding events with the same key.

    This as-of join unions and sorts both sides instead of generating row pairs. Events with the
    same timestamp as the probe count only if ``inclusive``. Both sides need the ``keys`` and
    ``time`` columns. If many rows may tie on those, pass a tiebreaker column as ``row_id`` so they
    can be distributed across tasks. Both inputs are read several times, as in ``running``.
    """
    probe_order = 1 if inclusive else -1
    combined_df = union_all(
        [
            probes_df.withColumn("_turn", lit(probe_order)),
            events_df.withColumn("_turn", lit(0)),
        ]
    )
    order = [time, "_turn", row_id] if row_id else [time, "_turn"]
    aggregated_df = running(combined_df, keys, order, **accumulators)
    return aggregated_df.filter(col("_turn") == probe_order).select(
        *probes_df.columns, *accumulators
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, **levels: Fraction
) -> DataFrame:
    """Return the non-null values at the 1-based ascending ranks ``ceil(level * n)`` per key."""
    histogram_df = materialize(
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(row_count().alias("_rows"))
    )
    sizes_df = histogram_df.groupBy(*keys).agg(F.sum("_rows").alias("_size"))
    ranked_df = running(histogram_df, keys, [value_col], _rank=running_sum("_rows"))

    def quantile_expr(level: Fraction) -> Column:
        reaches_rank = expr(f"_rank * {level.denominator} >= _size * {level.numerator}")
        return F.min(when(reaches_rank, col(value_col)))

    return (
        join_lookup(ranked_df, sizes_df, keys, "inner", match_nulls=True)
        .groupBy(*keys)
        .agg(*(quantile_expr(level).alias(name) for name, level in levels.items()))
    )


def _compute_slice_size(df: DataFrame, total_rows: int) -> int:
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_slices = min(
        MAX_SLICES, max(4 * shuffle_partitions, total_rows // _TARGET_SLICE_ROWS)
    )
    return max(total_rows // num_slices + 1, get_min_slice_rows(spark))


def _with_slices(
    df: DataFrame, order: Sequence[str], total_rows: int
) -> DataFrame | None:
    """Add ``_slice`` and the key's boundaries (``_cuts``), or return ``None`` if no key is split."""
    slice_size = _compute_slice_size(df, total_rows)
    if total_rows <= slice_size:
        return None

    sort_key = struct(*order)
    stride = min(_SAMPLES_PER_SLICE, slice_size)
    sample_df = df.select("_key", sort_key.alias("_place")).sample(
        stride / slice_size, seed=0
    )
    sample_rank = row_number().over(Window.partitionBy("_key").orderBy("_place"))
    boundaries_df, metrics = materialize_observed(
        sample_df.withColumn("_slice", floor((sample_rank - 1) / stride))
        .filter("_slice > 0")
        .groupBy("_key", "_slice")
        .agg(F.min("_place").alias("_place"))
        .limit(MAX_SLICES)
        .groupBy("_key")
        .agg(sort_array(collect_list("_place")).alias("_cuts")),
        F.max(size("_cuts")).alias("most_cuts"),
    )
    if not metrics["most_cuts"]:
        return None

    # The slice index is the number of boundaries <= the sort key, found by unrolled binary search.
    sliced_df = df.join(broadcast(boundaries_df), "_key", "left").withColumn(
        "_slice", lit(0)
    )
    for bit in reversed(range(metrics["most_cuts"].bit_length())):
        step = 1 << bit
        reaches_boundary = get("_cuts", col("_slice") + (step - 1)) <= sort_key
        sliced_df = sliced_df.withColumn(
            "_slice", col("_slice") + when(reaches_boundary, step).otherwise(0)
        )
    return sliced_df


def _compute_slice_offsets(
    sliced_df: DataFrame, keys: Sequence[str], accumulators: dict[str, Accumulator]
) -> DataFrame:
    """For each slice of a split key, compute the aggregates over all preceding slices."""
    slice_window = Window.partitionBy("_key", *keys).orderBy("_slice")
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    totals_df = (
        sliced_df.filter(col("_cuts").isNotNull())
        .groupBy("_key", *keys, "_slice")
        .agg(
            *(
                acc.aggregate(acc.column).alias(name)
                for name, acc in accumulators.items()
            )
        )
    )
    offsets = [
        acc.aggregate(name).over(preceding_window).alias(name)
        for name, acc in accumulators.items()
    ]
    return totals_df.select("_key", *keys, "_slice", struct(*offsets).alias("_offset"))
