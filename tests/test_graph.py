"""Test the graph algorithms against brute-force reference implementations."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from cellmeter.analytics import mobility
from cellmeter.operators import graph
from cellmeter.plans.network import antenna_importance, antenna_tracking_areas
from cellmeter.schemas import LONG, TEXT, schema
from cellmeter.sources.dataset import Dataset
from tests.support import assert_rows_equal, make_df, collect_tuples

EDGE = schema(a=TEXT, b=TEXT)
WEIGHTED_EDGE = schema(EDGE, weight=LONG)


def make_path_graph(num_nodes):
    return [(f"n{n:03}", f"n{n + 1:03}") for n in range(num_nodes - 1)]


def shortest_distances(source, edges):
    adjacency = defaultdict(set)
    for a, b, *_ in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in adjacency[node] - set(distances):
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def exact_page_rank(nodes, edges):
    transitions = np.zeros((len(nodes), len(nodes)))
    for a, b, weight in edges:
        transitions[nodes.index(a), nodes.index(b)] += weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    return list(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - 0.85 * transitions.T, teleport
            ).tolist(),
        )
    )


def assert_valid_clusters(cluster_by_node, edges, max_size):
    sizes = Counter(cluster_by_node.values())
    assert max(sizes.values()) <= max_size
    internal_edges = [
        edge for edge in edges if cluster_by_node[edge[0]] == cluster_by_node[edge[1]]
    ]
    for cluster_id, size in sizes.items():
        members = shortest_distances(cluster_id, internal_edges)
        assert (len(members), min(members)) == (size, cluster_id)
    for a, b, _ in set(edges) - set(internal_edges):
        assert sizes[cluster_by_node[a]] + sizes[cluster_by_node[b]] > max_size


def count_handovers(spark, data_dir):
    handovers = mobility.detect_handovers(Dataset(spark, data_dir).messages())
    return collect_tuples(handovers.groupBy("from_antenna", "to_antenna").count())


def test_connected_components_on_path_and_star_graphs(spark):
    edges = (
        make_path_graph(40)
        + [("star", f"ray{n}") for n in range(30)]
        + [("", "é"), ("", "é")]
    )
    result = graph.connected_components(
        make_df(spark, EDGE, edges + [("alone", "alone")])
    )
    nodes = {node for edge in edges for node in edge}
    assert_rows_equal(
        result, [(node, min(shortest_distances(node, edges))) for node in nodes]
    )


def test_hops_are_counted_from_highest_priority_node(spark, no_broadcast):
    edges = make_path_graph(14) + [("n002", "n005")]
    priorities = {f"n{n:03}": 5 if n in (11, 12) else 1 for n in range(14)} | {
        "alone": 0
    }
    nodes_df = make_df(spark, schema(node=TEXT, priority=LONG), priorities.items())
    result = graph.hops_from_hubs(
        nodes_df, graph.symmetrize_edges(make_df(spark, EDGE, edges))
    )
    expected = [
        (node, "n011", hops) for node, hops in shortest_distances("n011", edges).items()
    ]
    assert_rows_equal(result, expected + [("alone", "alone", 0)])


def test_page_rank_converges_with_directed_cycles_and_dangling_nodes(spark):
    edges = [
        ("a", "b", 1),
        ("b", "c", 1),
        ("c", "a", 1),
        ("d", "a", 3),
        ("d", "end", 1),
    ]
    nodes = ["a", "b", "c", "d", "end", "alone"]
    nodes_df = make_df(spark, schema(node=TEXT), [(node,) for node in nodes])
    scores = graph.page_rank(nodes_df, make_df(spark, WEIGHTED_EDGE, edges))
    assert_rows_equal(scores, exact_page_rank(nodes, edges))


def test_page_rank_is_exact_when_hub_edges_are_split_into_chunks(spark, no_broadcast):
    leaves = [f"ray{n}" for n in range(900)]
    edges = [("hub", leaf, 1 + n % 7) for n, leaf in enumerate(leaves)] + [
        ("ray0", "hub", 1)
    ]
    nodes_df = make_df(spark, schema(node=TEXT), [(node,) for node in ["hub", *leaves]])
    scores = graph.page_rank(nodes_df, make_df(spark, WEIGHTED_EDGE, edges))
    assert_rows_equal(scores, exact_page_rank(["hub", *leaves], edges))


def test_clusters_respect_size_limit_on_star_and_equal_weight_path(spark, no_broadcast):
    edges = [("hub", f"ray{n}", n + 1) for n in range(9)] + [
        (*edge, 1) for edge in make_path_graph(20)
    ]
    cluster_by_node = dict(
        collect_tuples(
            graph.cluster_with_size_limit(make_df(spark, WEIGHTED_EDGE, edges), 4)
        )
    )
    assert_valid_clusters(cluster_by_node, edges, 4)
    hub_cluster = {
        node for node, cluster in cluster_by_node.items() if cluster == "hub"
    }
    assert hub_cluster == {"hub", "ray6", "ray7", "ray8"}


@pytest.mark.parametrize("data", ["odd_dir", "sample_dir"])
def test_antenna_importance_matches_handover_page_rank(spark, request, data):
    data_dir = request.getfixturevalue(data)
    edges = count_handovers(spark, data_dir)
    result = antenna_importance(spark, data_dir)
    valid_messages = (
        Dataset(spark, data_dir)
        .messages()
        .dropna(subset=["id", "timestamp", "antenna_id"])
    )
    antennas = [
        antenna
        for (antenna,) in collect_tuples(valid_messages.select("antenna_id").distinct())
    ]
    expected = [
        (
            antenna,
            score,
            *(
                sum(edge[2] for edge in edges if edge[endpoint] == antenna)
                for endpoint in (1, 0)
            ),
        )
        for antenna, score in exact_page_rank(antennas, edges)
    ]
    assert_rows_equal(result, expected)


def test_most_handovers_stay_within_tracking_areas(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    edges = count_handovers(spark, data_dir)
    rows = collect_tuples(antenna_tracking_areas(spark, data_dir))
    area_by_antenna = {antenna: area for antenna, area, _, _ in rows}
    assert_valid_clusters(area_by_antenna, edges, 12)
    for antenna, _, handovers, internal_handovers in rows:
        incident_edges = [edge for edge in edges if antenna in edge[:2]]
        assert handovers == sum(weight for _, _, weight in incident_edges)
        assert internal_handovers == sum(
            weight
            for a, b, weight in incident_edges
            if area_by_antenna[a] == area_by_antenna[b]
        )
    assert sum(row[3] for row in rows) >= 0.8 * sum(row[2] for row in rows)
