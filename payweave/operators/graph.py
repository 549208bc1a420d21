"""Graph algorithms over an edge table with ``src`` and ``dst`` columns.

Every step is an aggregation or a join against a table with one row per node. Adjacency lists are
never built, so high-degree nodes are spread over many tasks. Intermediate results are materialized
between iterations.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, struct, zeroifnull

from payweave.functions.measures import row_count
from payweave.operators.joins import join_lookup, union_all
from payweave.storage.scratch import (
    materialize,
    materialize_with_count,
    release_materialized,
)

# BFS prunes edges to visited nodes after this many hops, or when the frontier size reaches this
# fraction of the remaining edge count.
_PRUNE_AFTER_HOPS = 10
_PRUNE_FROM_SHARE = 0.3

_STEPS_PER_PLAN = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, the smallest node connected to it.

    Edges are treated as undirected. This alternates the large-star and small-star steps of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014), so the number of iterations grows
    with the logarithm of the graph's size rather than with its diameter.
    """
    links = edges.filter("src <> dst").selectExpr(
        "greatest(src, dst) AS high", "least(src, dst) AS low"
    )
    links = materialize(_small_star(_large_star(links)))
    while not _is_star_forest(links):
        previous_links = links
        links = materialize(_small_star(_large_star(links)))
        release_materialized(previous_links)
    roots = links.selectExpr("low AS node", "low AS component").distinct()
    return links.selectExpr("high AS node", "low AS component").unionByName(roots)


def _min_neighbours(links: DataFrame, key: str) -> DataFrame:
    return links.groupBy(col("high").alias(key)).agg(F.min("low").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = join_lookup(links, _min_neighbours(links, "low"), ["low"])
    return joined.selectExpr("high", "coalesce(least, low) AS low").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_lookup(links, _min_neighbours(links, "high"), ["high"])
    return joined.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node is either a star's root or a leaf with a single link."""
    endpoints = links.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(is_leaf) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()


def breadth_first_search(
    seeds: DataFrame,
    edges: DataFrame,
    key: str,
    expand: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Return one row per node reachable from the seeds, with its minimum number of ``hops``.

    The ``key`` column of ``edges`` identifies each edge's target. ``expand(frontier, edges)`` must
    return the frontier's successors, with one row per key and the same columns as ``seeds``. The
    search runs until the frontier is empty. Edges to visited nodes are pruned periodically, so a
    long tail of hops does not rescan the whole graph.
    """
    frontier, frontier_size = materialize_with_count(seeds)
    edges, edge_count = materialize_with_count(edges)
    compacted_levels = []
    recent_levels = [frontier.withColumn("hops", lit(0))]
    hops = 0
    while frontier_size:
        visited = union_all(recent_levels)
        if (
            len(recent_levels) >= _PRUNE_AFTER_HOPS
            or frontier_size >= _PRUNE_FROM_SHARE * edge_count
        ):
            compacted_levels.append(materialize(visited))
            remaining_edges = join_lookup(
                edges, compacted_levels[-1].select(key), [key], "anti"
            )
            previous_edges, (edges, edge_count) = edges, materialize_with_count(
                remaining_edges
            )
            release_materialized(previous_edges)
            successors = expand(frontier, edges)
            recent_levels = []
        else:
            successors = join_lookup(
                expand(frontier, edges), visited.select(key), [key], "anti"
            )
        frontier, frontier_size = materialize_with_count(successors)
        hops += 1
        recent_levels.append(frontier.withColumn("hops", lit(hops)))
    return union_all(compacted_levels + recent_levels)


def personalized_page_rank(
    edges: DataFrame, personalization: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute each node's personalized PageRank ``score`` over a fixed number of ``iterations``.

    ``edges`` must have a ``weight`` column. ``personalization`` lists every ``node`` with its
    ``start_weight``, and these weights must sum to 1. Score from restarts and dangling nodes is
    redistributed in proportion to them.
    """
    transitions = materialize(_build_transitions(edges, personalization, damping))
    scores = (
        transitions.filter("src IS NULL").selectExpr("src", "1.0D AS score").distinct()
    )
    for iteration in range(1, iterations + 1):
        scores = (
            join_lookup(transitions, scores, ["src"], "inner", match_nulls=True)
            .groupBy(col("dst").alias("src"))
            .agg(expr("sum(score * share) AS score"))
        )
        # Iterations within one query plan reuse a single shuffle of the edges.
        if iteration % _STEPS_PER_PLAN == 0 or iteration == iterations:
            scores = materialize(scores)

    restart_mass = scores.filter("src IS NULL").agg(F.sum("score")).scalar()
    score = zeroifnull("score") + restart_mass * col("start_weight")
    propagated_scores = scores.withColumnRenamed("src", "node")
    return join_lookup(personalization, propagated_scores, ["node"]).withColumn(
        "score", score
    )


def _build_transitions(
    edges: DataFrame, personalization: DataFrame, damping: float
) -> DataFrame:
    """Compute the transition probability (``share``) from each ``src`` to each ``dst``.

    A virtual null node holds the score to be redistributed by start weight. Giving it edges like
    any other node makes each iteration one join and one aggregation, with no global sum in between.
    """
    # Add an edge from every node to the null node.
    all_edges = union_all(
        [edges, personalization.selectExpr("node AS src", "start_weight AS own_weight")]
    )
    node_weights = all_edges.groupBy("src").agg(
        F.sum("weight").alias("out_weight"), F.max("own_weight").alias("start_weight")
    )
    share = f"""CASE WHEN dst IS NOT NULL THEN {damping}D * weight / out_weight
                     WHEN out_weight IS NOT NULL THEN 1 - {damping}D
                     ELSE 1 END"""
    transitions = materialize(
        join_lookup(all_edges, node_weights, ["src"]).selectExpr(
            "src", "dst", f"{share} AS share", "start_weight"
        )
    )
    restart_transitions = (
        transitions.filter("start_weight > 0")
        .groupBy("dst")
        .agg(expr("sum(start_weight * share) AS share"))
    )
    return union_all([transitions.drop("start_weight"), restart_transitions])


def find_directed_triangles(
    edges: DataFrame, are_compatible: Callable[[Column, Column], Column]
) -> DataFrame:
    """Return each directed 3-cycle once, as an ``edges`` array of its edge rows in cycle order.

    The input must have no duplicate edges or self-loops. A cycle is kept only if every pair of its
    edges satisfies ``are_compatible``. Each cycle is enumerated from its lowest-degree node. A node
    has at most ``sqrt(2 * edges)`` neighbours of higher degree, so paths through a hub are never
    enumerated.
    """
    degrees = (
        edges.select(explode(array("src", "dst")).alias("node"))
        .groupBy("node")
        .agg(row_count().alias("degree"))
    )
    edge_structs = edges.select("src", "dst", struct(*edges.columns).alias("edge"))
    ranked = edge_structs
    for endpoint in ("src", "dst"):
        ranked = join_lookup(
            ranked, degrees.toDF(endpoint, f"{endpoint}_degree"), [endpoint]
        )
    is_ascending = (
        "src_degree < dst_degree OR (src_degree = dst_degree AND src < dst) AS uphill"
    )
    ranked = materialize(ranked.selectExpr("edge", is_ascending))

    incoming = ranked.filter("NOT uphill").selectExpr(
        "edge.dst AS pivot", "edge AS arriving"
    )
    outgoing = ranked.filter("uphill").selectExpr(
        "edge.src AS pivot", "edge AS leaving"
    )
    first = col("arriving")
    second = col("leaving")
    third = col("edge")
    paths = join_lookup(
        incoming, outgoing, ["pivot"], "inner", condition=are_compatible(first, second)
    ).selectExpr("arriving", "leaving", "leaving.dst AS src", "arriving.src AS dst")
    closing_condition = are_compatible(first, third) & are_compatible(second, third)
    cycles = join_lookup(
        paths, edge_structs, ["src", "dst"], "inner", condition=closing_condition
    )
    return cycles.select(array(first, second, third).alias("edges"))
