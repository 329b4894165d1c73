"""Graph jobs against plain Python versions (union-find, dense power iteration)."""

from __future__ import annotations

import os
from unittest import mock

import model

from quietwire.operators import graph
from quietwire.operators.graph import connected_components, pagerank
from quietwire.plans.graphs import block_graph_components, sender_block_rank
from quietwire.session import materialize


def _edges(odd_dir):
    snap = model.snapshot(model.load(os.path.join(odd_dir, "block_log.parquet")))
    out = []
    for key in snap:
        if ":" in key:
            r, s = key.split(":", 1)
            if r and s:
                out.append((r, s))
    return out


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb, key=lambda s: s.encode())] = min(ra, rb, key=lambda s: s.encode())
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g, key=lambda s: s.encode()), len(g)) for g in groups.values() for x in g}


def _pagerank(edges, d=0.85):
    links = sorted(set(edges))
    nodes = sorted({x for e in links for x in e})
    n = len(nodes)
    out = {v: [] for v in nodes}
    for a, b in links:
        out[a].append(b)
    rank = {v: 1.0 / n for v in nodes}
    for _ in range(400):
        dangling = sum(rank[v] for v in nodes if not out[v])
        new = {v: (1 - d) / n + d * dangling / n for v in nodes}
        for a in nodes:
            for b in out[a]:
                new[b] += d * rank[a] / len(out[a])
        rank = new
    return rank


def test_components_chain_and_star(spark):
    # A long chain, a star, a self edge and a separate pair.
    chain = [(f"c{i:02d}", f"c{i + 1:02d}") for i in range(20)]
    star = [("hub", f"s{i}") for i in range(6)]
    df = spark.createDataFrame(chain + star + [("solo", "solo"), ("x", "y")], "src STRING, dst STRING")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    want = _components(chain + star + [("x", "y")])
    want["solo"] = ("solo", 1)
    assert got == {k: v[0] for k, v in want.items()}


def test_block_graph_components_match_union_find(spark, odd_dir):
    want = _components(_edges(odd_dir))
    for a, b in _edges(odd_dir):
        if a == b:
            want.setdefault(a, (a, 1))
    got = {r["user"]: (r["component"], r["size"]) for r in block_graph_components(spark, odd_dir).collect()}
    assert got == want


def test_sender_block_rank_matches_power_iteration(spark, odd_dir):
    want = _pagerank(_edges(odd_dir))
    got = {r["user"]: r["rank"] for r in sender_block_rank(spark, odd_dir).collect()}
    assert got.keys() == want.keys()
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for k, v in want.items():
        assert abs(got[k] - v) <= 1e-4 * v, k


def test_pagerank_dangling_mass(spark):
    df = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("a", "d")], "src STRING, dst STRING")
    got = {r["node"]: r["rank"] for r in pagerank(df).collect()}
    want = _pagerank([("a", "b"), ("b", "c"), ("c", "a"), ("a", "d")])
    for k, v in want.items():
        assert abs(got[k] - v) <= 1e-4 * v


def test_ranks_are_not_broadcast(spark):
    plans = []

    def stored(df, *purpose):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, *purpose)

    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("a", "d")], "src string, dst string")
    with mock.patch.object(graph, "materialize", stored):
        assert graph.pagerank(edges).count() == 4
    rounds = [plan for plan in plans if "inflow" in plan]
    assert rounds and not any("Broadcast" in plan for plan in rounds)
