"""Test graph algorithms against brute-force results on adversarial topologies."""

import itertools
import random

import pytest
from pyspark.sql.functions import lit

from payweave.operators.graph import (
    breadth_first_search,
    connected_components,
    find_directed_triangles,
    personalized_page_rank,
)
from payweave.plans.network.spread import risk_propagation_rank
from tests.support import (
    assert_rows,
    make_df,
    make_payment,
    to_sorted_rows,
    write_tables,
)

EDGE_SCHEMA = "src bigint, dst bigint"


def test_connected_components_with_long_chain_hub_and_random_edges(spark):
    rng = random.Random(0)
    chain = rng.sample(range(400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        *((rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(170)),
        (2000, 2000),
    ]
    components = {}
    for src, dst in edges:
        if src != dst:
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components.update(dict.fromkeys(merged, merged))
    expected = [(node, min(component)) for node, component in components.items()]
    assert_rows(
        connected_components(make_df(spark, EDGE_SCHEMA, edges + [(None, 1)])), expected
    )


def test_bfs_visits_all_reachable_nodes_in_cyclic_graph(spark):
    def get_successors(frontier_df, edges_df):
        return edges_df.join(frontier_df.toDF("src"), "src").select("node").distinct()

    edges = [(node, node + 1) for node in range(11)] + [(11, 0), (9, 3), (10, 9)]
    unreachable = [(node, node + 1) for node in range(100, 200)]
    edges_df = make_df(spark, "src bigint, node bigint", edges + unreachable)
    visited_df = breadth_first_search(
        make_df(spark, "node bigint", [(0,)]), edges_df, "node", get_successors
    )
    assert_rows(visited_df, [(node, node) for node in range(12)])


@pytest.mark.parametrize("steps", [0, 7])
def test_page_rank_with_dangling_nodes(spark, steps):
    edges = [(0, 1, 3), (0, 2, 1), (1, 0, 1), (1, 3, 1), (4, 0, 2)]
    start_weights = dict(enumerate([0.25, 0.0, 0.5, 0.0, 0.25]))
    out_weights = {
        node: sum(weight for src, _, weight in edges if src == node)
        for node in start_weights
    }
    scores = start_weights
    for _ in range(steps):
        dangling_mass = sum(
            scores[node] for node in start_weights if not out_weights[node]
        )
        contributions = {
            node: dangling_mass * start_weights[node] for node in start_weights
        }
        for src, dst, weight in edges:
            contributions[dst] += scores[src] * weight / out_weights[src]
        scores = {
            node: 0.85 * contributions[node] + 0.15 * start_weights[node]
            for node in start_weights
        }

    result = personalized_page_rank(
        make_df(spark, f"{EDGE_SCHEMA}, weight bigint", edges),
        make_df(spark, "node bigint, start_weight double", list(start_weights.items())),
        steps,
        damping=0.85,
    )
    assert dict(result.select("node", "score").collect()) == pytest.approx(
        scores, abs=1e-12
    )


def test_initial_risk_is_uniform_without_flagged_accounts(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, payments=[make_payment(1, "A", "B"), make_payment(2, "B", "A")]
    )
    assert_rows(
        risk_propagation_rank(spark, input_dir, steps=2), [("A", 0, 0.5), ("B", 0, 0.5)]
    )


def test_each_triangle_is_found_once_in_graph_with_hub(spark):
    rng = random.Random(1)
    edges = {tuple(rng.sample(range(25), 2)) for _ in range(90)}
    edges |= {pair for node in range(1, 25) for pair in ((0, node), (node, 0))}
    expected = [
        (a, b, c)
        for a, b, c in itertools.permutations(range(25), 3)
        if a < min(b, c) and {(a, b), (b, c), (c, a)} <= edges
    ]
    triangles_df = find_directed_triangles(
        make_df(spark, EDGE_SCHEMA, list(edges)), lambda a, b: lit(True)
    )
    cycles = [
        nodes * 2 for (nodes,) in to_sorted_rows(triangles_df.select("edges.src"))
    ]
    assert (
        sorted(tuple(nodes[nodes.index(min(nodes)) :][:3]) for nodes in cycles)
        == expected
    )
