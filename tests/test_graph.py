"""Graph queries against plain-Python solutions on the collected edges."""

from collections import defaultdict, deque

import numpy as np
import pytest

from freightlanes.operators import graph
from freightlanes.sources.tables import load_dataset
from tests.conftest import dataset_dir


@pytest.fixture(scope="module")
def ds(spark):
    return load_dataset(spark, dataset_dir("sf0.001"), with_order_lines=False)


@pytest.fixture(scope="module")
def edges(ds):
    return [(r.src, r.dst, r.weight) for r in graph.route_edges(ds).collect()]


def test_components(ds, edges):
    adj = defaultdict(set)
    for s, d, _ in edges:
        adj[s].add(d)
        adj[d].add(s)
    expected = {}
    for v in adj:
        seen, todo = {v}, [v]
        while todo:
            for w in adj[todo.pop()]:
                if w not in seen:
                    seen.add(w)
                    todo.append(w)
        expected[v] = min(seen)
    got = {r.region: r.component for r in graph.region_components(ds).collect()}
    assert got == expected


def test_hop_distances(ds, edges):
    out = defaultdict(set)
    for s, d, _ in edges:
        if s != d:
            out[s].add(d)
    expected = {}
    for src in {s for s, _, _ in edges} | {d for _, d, _ in edges}:
        dist, todo = {src: 0}, deque([src])
        while todo:
            u = todo.popleft()
            for w in out[u]:
                if w not in dist:
                    dist[w] = dist[u] + 1
                    todo.append(w)
        expected.update({(src, t): h for t, h in dist.items() if t != src})
    got = {(r.source, r.target): r.hops for r in graph.region_hop_distances(ds).collect()}
    assert got == expected


def test_pagerank_matches_linear_solve(ds, edges):
    nodes = sorted({s for s, _, _ in edges} | {d for _, d, _ in edges})
    ix = {v: i for i, v in enumerate(nodes)}
    n, d = len(nodes), 0.85
    w = np.zeros((n, n))
    for s, t, wt in edges:
        if s != t and wt > 0:
            w[ix[s], ix[t]] += wt
    out = w.sum(axis=1)
    p = np.where(out[:, None] > 0, w / np.where(out[:, None] > 0, out[:, None], 1), 1.0 / n)
    exact = np.linalg.solve(np.eye(n) - d * p.T, np.full(n, (1 - d) / n))
    got = {r.region: r.rank for r in graph.region_pagerank(ds).collect()}
    for v, i in ix.items():
        assert abs(got[v] - exact[i]) <= 1e-6 * exact[i]
    assert abs(sum(got.values()) - 1) < 1e-9
