"""Tests comparing graph algorithms with brute-force results on pathological graphs."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shoptide.operators import graphs, navigation
from tests.support import make_dataframe, collect_sorted_rows, make_action


def make_edges_dataframe(spark, edges, *columns):
    arrays = {
        name: pa.array([edge[index] for edge in edges], pa.int64())
        for index, name in enumerate(columns)
    }
    return spark.createDataFrame(pa.table(arrays))


def compute_reference_pagerank(nodes, edges, damping=0.85):
    node_index = {node: index for index, node in enumerate(nodes)}
    sources, targets = (
        np.array([node_index[edge[endpoint]] for edge in edges]) for endpoint in (0, 1)
    )
    weights = np.array([edge[2] for edge in edges], dtype=float)
    out_weights = np.bincount(sources, weights, len(nodes))
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(300):
        contributions = np.bincount(
            targets, scores[sources] * weights / out_weights[sources], len(nodes)
        )
        scores = (1 - damping + damping * scores[out_weights == 0].sum()) / len(
            nodes
        ) + damping * contributions
    return dict(zip(nodes, scores))


def test_pagerank_with_hub_dangling_nodes_rank_sink_and_isolated_nodes(spark):
    rng = random.Random(1)
    nodes = list(range(3000))
    edges = [(0, node, 1) for node in range(1, 2990)]
    edges += [(node, rng.randrange(node), rng.randint(1, 5)) for node in range(1, 2000)]
    edges += [(5, 2991, 3), (2991, 2992, 1), (2992, 2991, 1)]
    edges_df = make_edges_dataframe(
        spark, edges + [(node, None, 1) for node in nodes], "source", "target", "weight"
    )
    assert dict(collect_sorted_rows(graphs.pagerank(edges_df))) == pytest.approx(
        compute_reference_pagerank(nodes, edges), rel=1e-6
    )


def test_product_scores_use_distinct_clicks_ordered_by_time_then_id(spark):
    clicks = [
        ("a", 0, 2),
        ("a", 0, 1),
        ("a", 0, 1),
        ("a", 5, 2),
        ("a", 7, 0),
        ("a", 9000, 3),
        ("b", 0, 4),
    ]
    clicks += [
        ("c", 0, 1),
        ("c", 1, None),
        ("c", 2, 3),
        ("d", 0, 1),
        ("d", 1, 2),
        ("null", 0, 9),
        (None, 1, 8),
    ]
    rows = [
        make_action(second, session, click_product_id=product)
        for session, second, product in clicks
    ]
    rows.append(make_action(1, "a", click_product_id=7, action_time="soon"))
    scores = dict(
        collect_sorted_rows(
            navigation.product_scores(make_dataframe(spark, "user_visits", rows))
        )
    )
    assert scores == pytest.approx(
        compute_reference_pagerank([1, 2, 3, 4], [(1, 2, 2), (2, 3, 1), (1, 3, 1)]),
        rel=1e-6,
    )


def test_hop_distances_along_a_long_chain_with_a_shortcut(spark):
    edges = [(node, node + 1) for node in range(24)] + [
        (24, None),
        (2, 6),
        (9, 0),
        (99, 0),
    ]
    start_nodes = make_edges_dataframe(spark, [(0,)], "node")
    distances = dict(
        collect_sorted_rows(
            graphs.hop_distances(
                make_edges_dataframe(spark, edges, "source", "target"), start_nodes
            )
        )
    )
    assert distances == {node: node if node < 6 else node - 3 for node in range(25)}


@pytest.mark.parametrize("edges_per_task", [10**6, 40])
def test_connected_components_of_long_chain_star_and_pairs(spark, edges_per_task):
    expected_components = [
        list(range(-50, 100)),
        list(range(1000, 4000)),
        [5000, 5001],
        [2**62, 2**62 + 1],
    ]
    edges = (
        list(zip(expected_components[0], expected_components[0][1:]))
        + [(node, 2500) for node in expected_components[1]]
        + expected_components[2:] * 2
    )
    nodes_by_component = {}
    for node, component in collect_sorted_rows(
        graphs.connected_components(
            make_edges_dataframe(spark, edges, "a", "b"), edges_per_task
        )
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == expected_components
