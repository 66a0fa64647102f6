"""Graph jobs against brute-force answers computed in plain Python."""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np
import pytest

from taxilens.operators import graph
from taxilens.plans import jobs
from taxilens.plans.sql import with_trip_relations
from tests.support import data_dir, duckdb_result


def _edges(folder: str):
    rows = duckdb_result(
        with_trip_relations(
            "SELECT PULocationID, DOLocationID, count(*) FROM valid "
            "WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL GROUP BY ALL"
        ),
        folder,
    ).rows
    nodes = duckdb_result(
        with_trip_relations(
            "SELECT PULocationID FROM valid WHERE PULocationID IS NOT NULL "
            "UNION SELECT DOLocationID FROM valid WHERE DOLocationID IS NOT NULL"
        ),
        folder,
    ).rows
    return [r[0] for r in nodes], rows


def _pagerank(nodes, edges, d=0.85, steps=3000):
    idx = {v: i for i, v in enumerate(sorted(nodes))}
    n = len(idx)
    w = np.zeros((n, n))
    for a, b, c in edges:
        w[idx[a], idx[b]] += c
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(steps):
        flow = (r[out > 0] / out[out > 0]) @ w[out > 0]
        r = (1 - d) / n + d * (flow + r[out == 0].sum() / n)
    return {v: r[i] for v, i in idx.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_pagerank(spark, scale):
    folder = data_dir(scale)
    nodes, edges = _edges(folder)
    expected = _pagerank(nodes, edges)
    got = {r[0]: r[1] for r in jobs.zone_flow_rank(spark, folder).collect()}
    assert set(got) == set(expected)
    assert abs(sum(got.values()) - 1) < 1e-9
    for node, rank in expected.items():
        assert abs(got[node] - rank) <= 1e-8 * rank


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_connected_components(spark, scale):
    folder = data_dir(scale)
    nodes, edges = _edges(folder)
    parent = {v: v for v in nodes}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b, _ in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for v in nodes:
        members[find(v)].append(v)
    expected = {v: min(group) for group in members.values() for v in group}
    got = {r[0]: r[1] for r in jobs.zone_connected_components(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_hop_distance(spark, scale):
    folder = data_dir(scale)
    nodes, edges = _edges(folder)
    out = defaultdict(set)
    for a, b, _ in edges:
        out[a].add(b)
    source = 140
    expected = {}
    if source in nodes:
        expected[source] = 0
        queue = deque([source])
        while queue:
            u = queue.popleft()
            for v in out[u]:
                if v not in expected:
                    expected[v] = expected[u] + 1
                    queue.append(v)
    got = {r[0]: r[1] for r in jobs.zone_hop_distance(spark, folder).collect()}
    assert got == expected


def test_small_graph_shapes(spark):
    # A made-up graph: a self-loop, a dangling node, two components.
    trips = spark.createDataFrame(
        [(1, 2), (2, 3), (3, 1), (1, 1), (4, 5), (5, None), (None, 6), (2, 7)],
        "PULocationID long, DOLocationID long",
    )
    pairs = graph.trip_pairs(trips)
    nodes, edges = graph.trip_nodes(pairs), graph.trip_edges(pairs)
    labels = {r[0]: r[1] for r in graph.connected_components(nodes, edges).collect()}
    assert labels == {1: 1, 2: 1, 3: 1, 7: 1, 4: 4, 5: 4, 6: 6}
    hops = {r[0]: r[1] for r in graph.hop_distances(nodes, edges, 1).collect()}
    assert hops == {1: 0, 2: 1, 3: 2, 7: 2}
    assert graph.hop_distances(nodes, edges, 99).count() == 0
    ranks = {r[0]: r[1] for r in graph.pagerank(nodes, edges).collect()}
    expected = _pagerank(list(labels), [(1, 2, 1), (2, 3, 1), (3, 1, 1), (1, 1, 1), (4, 5, 1), (2, 7, 1)])
    for node, rank in expected.items():
        assert abs(ranks[node] - rank) <= 1e-8 * rank
