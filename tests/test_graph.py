"""Tests for graph algorithms, compared against single-machine reference implementations."""

from __future__ import annotations

import itertools
import random
from pathlib import Path

import numpy as np
import pytest

from kerbside.operators.graph.communities import louvain
from kerbside.operators.graph.components import strongly_connected_components
from kerbside.operators.graph.pagerank import pagerank
from kerbside.operators.graph.paths import shortest_paths
from kerbside.plans.network.queries import zone_communities
from kerbside.plans.shared_sql import CLEANED_CTES
from kerbside.sources.frames import create_small_df
from tests.comparison import run_sql

NODES = range(24)


@pytest.fixture(scope="module")
def edges() -> dict[tuple[int, int], int]:
    """Return a weighted graph with linked cycles, a long cycle, a sink and an isolated node."""
    rng = random.Random(3)
    cycles = [[5, 9, 2], [7, 0], [12, 1, 14], [3, 22, 4, 21, 6, 20, 8, 19, 10, 18]]
    pairs = [
        pair for cycle in cycles for pair in itertools.pairwise([*cycle, cycle[0]])
    ]
    pairs += [
        (9, 7),
        (7, 12),
        (14, 11),
        (11, 3),
        (13, 5),
        (18, 15),
        (15, 16),
        (5, 12),
        (17, 13),
    ]
    return {pair: rng.randint(1, 4) for pair in pairs}


def create_graph_dfs(spark, edges, weight_col):
    rows = [(*pair, value) for pair, value in edges.items()]
    return (
        create_small_df(spark, zip(NODES), "node bigint"),
        create_small_df(spark, rows, f"src bigint, dst bigint, {weight_col} bigint"),
    )


def floyd_warshall(edges) -> dict[tuple[int, int], tuple[int, int]]:
    shortest = {pair: (cost, 1) for pair, cost in edges.items()}
    for via, src, dst in itertools.product(NODES, repeat=3):
        if src != dst and (src, via) in shortest and (via, dst) in shortest:
            candidate = tuple(map(sum, zip(shortest[src, via], shortest[via, dst])))
            shortest[src, dst] = min(candidate, shortest.get((src, dst), candidate))
    return shortest


def test_pagerank_matches_linear_system_solution(spark, edges):
    num_nodes = len(NODES)
    transitions = np.zeros((num_nodes, num_nodes))
    for (src, dst), weight in edges.items():
        transitions[src, dst] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transitions.T, np.full(num_nodes, 0.15 / num_nodes)
    )

    scores = dict(pagerank(*create_graph_dfs(spark, edges, "weight")).collect())
    assert [scores[node] for node in NODES] == pytest.approx(expected, abs=1e-9)


def test_shortest_paths_prefer_fewer_hops_at_equal_cost(spark, edges):
    edges = edges | {(5, 2): edges[5, 9] + edges[9, 2], (3, 6): 100}
    paths = shortest_paths(create_graph_dfs(spark, edges, "cost")[1]).collect()
    assert {
        (row.src, row.dst): (row.cost, row.legs) for row in paths
    } == floyd_warshall(edges)
    assert {(row.src, row.dst): row.direct for row in paths if row.direct} == edges


def test_strongly_connected_components_group_mutually_reachable_nodes(spark, edges):
    reachable = {*floyd_warshall(edges), *zip(NODES, NODES)}
    expected = {
        node: min(
            other for other in NODES if {(node, other), (other, node)} <= reachable
        )
        for node in NODES
    }
    assert (
        dict(
            strongly_connected_components(
                *create_graph_dfs(spark, edges, "weight")
            ).collect()
        )
        == expected
    )


def test_louvain_finds_cliques_and_separates_disconnected_components(spark):
    cliques = [range(0, 6), range(6, 12), range(12, 18)]
    edges = {
        pair: 5 for clique in cliques for pair in itertools.combinations(clique, 2)
    }
    edges |= {(0, 6): 1, (12, 7): 1, (20, 21): 1, (22, 22): 9}
    communities_df = louvain(create_graph_dfs(spark, edges, "weight")[1])
    actual = dict(communities_df.select("node", "community").collect())
    assert actual == {node: clique[0] for clique in cliques for node in clique} | {
        20: 20,
        21: 20,
    }


def test_louvain_finds_communities_with_near_uniform_edge_weights(spark):
    pairs = itertools.combinations(range(120), 2)
    edges = {(src, dst): 110 if src % 2 == dst % 2 else 100 for src, dst in pairs}
    communities_df = louvain(create_graph_dfs(spark, edges, "weight")[1], trials=2)
    assert all(row.community == row.node % 2 for row in communities_df.collect())


def modularity(weights: np.ndarray, communities: np.ndarray) -> float:
    degrees = weights.sum(axis=1)
    modularity_matrix = weights - np.outer(degrees, degrees) / degrees.sum()
    return (
        modularity_matrix * (communities[:, None] == communities)
    ).sum() / degrees.sum()


def sequential_louvain(weights: np.ndarray, seed: int) -> np.ndarray:
    num_nodes = len(weights)
    degrees = weights.sum(axis=1)
    modularity_matrix = weights - np.outer(degrees, degrees) / degrees.sum()
    np.fill_diagonal(modularity_matrix, 0)
    communities, moved = np.arange(num_nodes), True
    while moved:
        moved = False
        for node in np.random.default_rng(seed).permutation(num_nodes):
            gains = np.bincount(communities, modularity_matrix[node], num_nodes)
            if gains.max() > gains[communities[node]] + 1e-9:
                communities[node], moved = gains.argmax(), True
    labels, communities = np.unique(communities, return_inverse=True)
    if len(labels) == num_nodes:
        return communities
    membership = np.eye(len(labels))[communities]
    return sequential_louvain(membership.T @ weights @ membership, seed)[communities]


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir"])
def test_zone_communities_match_sequential_louvain_modularity(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    zone_rows = sorted(zone_communities(spark, data_dir).collect())
    index = {row.location_id: position for position, row in enumerate(zone_rows)}
    weights = np.zeros((len(zone_rows), len(zone_rows)))
    routes_sql = f"WITH {CLEANED_CTES} SELECT PULocationID a, DOLocationID b FROM valid WHERE a <> b"
    for route in run_sql(data_dir, routes_sql).to_pylist():
        weights[index[route["a"]], index[route["b"]]] += 1
    weights += weights.T

    actual_modularity = modularity(
        weights, np.array([row.community_id for row in zone_rows])
    )
    assert [row.trip_count for row in zone_rows] == weights.sum(axis=1).tolist()
    assert [row.modularity for row in zone_rows] == pytest.approx(
        [actual_modularity] * len(zone_rows)
    )
    assert all(row.community_id <= row.location_id for row in zone_rows)
    assert all(
        zone_rows[index[row.community_id]].community_id == row.community_id
        for row in zone_rows
    )
    baselines = [
        modularity(weights, sequential_louvain(weights, seed)) for seed in range(5)
    ]
    assert actual_modularity >= max(baselines) - 0.01


def test_louvain_partitions_low_weight_chain_alongside_high_weight_pairs(spark):
    edges = {(0, 1): 2000, (2, 3): 1940} | {
        (node, node + 1): 1 for node in range(4, 64)
    }
    weights = np.zeros((65, 65))
    for pair, weight in edges.items():
        weights[pair] = weights[pair[::-1]] = weight
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("step-*"))
    assignments = sorted(louvain(create_graph_dfs(spark, edges, "weight")[1]).collect())
    actual_modularity = modularity(
        weights, np.array([row.community for row in assignments])
    )
    assert (
        actual_modularity >= modularity(weights, sequential_louvain(weights, 0)) - 2e-4
    )
    assert len(set(checkpoint_dir.glob("step-*")) - checkpoints_before) == 1


def test_zone_communities_are_empty_for_empty_input(spark, empty_dir):
    assert zone_communities(spark, empty_dir).collect() == []
