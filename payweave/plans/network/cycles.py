"""Detect round-trip payment cycles, in which money returns to its sender.

Triangles are first found in the account graph, with one edge per payer and payee. Each triangle's
timing is then checked starting from the edge with the fewest payments, using as-of joins on the
other two. This avoids a quadratic self-join of payments for high-volume accounts or pairs.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct, when, xxhash64

from payweave.functions.measures import row_count
from payweave.functions.times import MICROSECOND, epoch_micros
from payweave.operators.graph import find_directed_triangles
from payweave.operators.joins import join_lookup
from payweave.operators.running import aggregate_as_of, running_min
from payweave.sources.tables import RawTables
from payweave.storage.scratch import materialize

CYCLE_WINDOW = timedelta(hours=72)

_EDGE_KEYS = ["src", "dst"]


def round_trip_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find account triples with payments from A to B to C and back to A within three days."""
    payments = (
        RawTables(spark, tables_dir)
        .payments.selectExpr(
            "src_account_id AS src", "dest_account_id AS dst", "timestamp"
        )
        .filter("src <> dst AND timestamp IS NOT NULL")
    )
    triangles = materialize(_find_triangles(payments))
    triangle_edges = triangles.selectExpr(
        "stack(3, x, y, y, z, z, x) AS (src, dst)"
    ).distinct()
    payment_times = materialize(
        join_lookup(payments, triangle_edges, _EDGE_KEYS, "semi").distinct()
    )

    # A payment from x to y at time xy may be the first, second or third leg of a cycle.
    candidates = join_lookup(
        triangles, payment_times.toDF("x", "y", "xy"), ["x", "y"], "inner"
    ).withColumn("leg", explode(lit([1, 2, 3])))
    leg = col("leg")
    xy = col("xy")
    yz = col("yz")
    # The second and third legs are each the next payment after the previous leg. The first leg is
    # the earliest payment no more than CYCLE_WINDOW before the third.
    candidates = _join_next_payment_time(
        candidates,
        payment_times,
        "y",
        "z",
        _earliest_next_hop_time(xy, opens_trip=leg == 3),
    )
    candidates = materialize(candidates)
    candidates = _join_next_payment_time(
        candidates,
        payment_times,
        "z",
        "x",
        _earliest_next_hop_time(yz, opens_trip=leg == 2),
    )

    def build_cycle_struct(*columns: str) -> Column:
        field_names = (
            "account_a",
            "account_b",
            "account_c",
            "first",
            "second",
            "third",
        )
        return struct(
            *(col(column).alias(name) for column, name in zip(columns, field_names))
        )

    ordered_cycle = (
        when(leg == 1, build_cycle_struct("x", "y", "z", "xy", "yz", "zx"))
        .when(leg == 2, build_cycle_struct("z", "x", "y", "zx", "xy", "yz"))
        .otherwise(build_cycle_struct("y", "z", "x", "yz", "zx", "xy"))
    )
    return (
        candidates.select(ordered_cycle.alias("trip"))
        .select("trip.*")
        .filter("first < second AND second < third")
        .filter(col("third") <= col("first") + CYCLE_WINDOW)
        .groupBy("account_a", "account_b", "account_c")
        .agg(F.min("first").alias("first_started_at"))
    )


def _find_triangles(payments: DataFrame) -> DataFrame:
    """Find triangles x, y, z whose edges overlap in time; x to y has the fewest payments."""
    edges = materialize(
        payments.groupBy(_EDGE_KEYS).agg(
            row_count().alias("payments"),
            F.min("timestamp").alias("since"),
            (F.max("timestamp") + CYCLE_WINDOW).alias("until"),
        )
    )

    def intervals_overlap(a: Column, b: Column) -> Column:
        return (a["since"] <= b["until"]) & (b["since"] <= a["until"])

    return (
        find_directed_triangles(edges, intervals_overlap)
        .selectExpr(
            "concat(edges.src, edges.src) AS nodes",
            "INT(array_position(edges.payments, array_min(edges.payments))) - 1 AS quietest",
        )
        .selectExpr(
            "nodes[quietest] AS x",
            "nodes[quietest + 1] AS y",
            "nodes[quietest + 2] AS z",
        )
    )


def _earliest_next_hop_time(previous_time: Column, opens_trip: Column) -> Column:
    return when(opens_trip, previous_time - CYCLE_WINDOW).otherwise(
        previous_time + MICROSECOND
    )


def _join_next_payment_time(
    candidates: DataFrame,
    payment_times: DataFrame,
    payer_col: str,
    payee_col: str,
    earliest_time: Column,
) -> DataFrame:
    """Add the time of the first payer-to-payee payment at or after ``earliest_time``.

    Candidates with no such payment within ``CYCLE_WINDOW`` are dropped.
    """
    # Negate the timestamps to turn the backward as-of join into a forward one.
    probes = candidates.withColumns(
        {
            "src": col(payer_col),
            "dst": col(payee_col),
            "backwards": -epoch_micros(earliest_time),
            "trip_hash": xxhash64(*candidates.columns),
        }
    )
    output_col = payer_col + payee_col
    joined = aggregate_as_of(
        probes,
        payment_times.withColumn("backwards", -epoch_micros(col("timestamp"))),
        keys=_EDGE_KEYS,
        time="backwards",
        row_id="trip_hash",
        inclusive=True,
        **{output_col: running_min("timestamp")},
    )
    return joined.filter(col(output_col) <= earliest_time + CYCLE_WINDOW).select(
        *candidates.columns, output_col
    )
