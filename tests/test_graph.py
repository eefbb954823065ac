"""Graph operators against small brute-force references."""

import random

import numpy as np
import pytest

from marquee.operators.graph import connected_components, pagerank
from marquee.plans import people
from marquee.plans.catalog_queries import load_clean


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_on_chains_and_stars(spark):
    rnd = random.Random(11)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(nodes[i], nodes[i + 1]) for i in range(0, 40)]  # a long chain
    edges += [(nodes[60], nodes[j]) for j in range(61, 80)]  # a star
    edges += [(rnd.choice(nodes[80:110]), rnd.choice(nodes[80:110])) for _ in range(25)]
    edges += [(nodes[5], nodes[5])]
    nd = spark.createDataFrame([(n,) for n in nodes], "id string")
    ed = spark.createDataFrame(edges, "src string, dst string")
    got = {r.id: r.component for r in connected_components(nd, ed).collect()}
    assert got == union_find(nodes, edges)


def _people_graph(spark, tables):
    clean = load_clean(spark, tables)
    credits = [r.people for r in people._credits(clean).collect()]
    nodes = sorted({p for ps in credits for p in ps})
    pairs = {(min(a, b), max(a, b)) for ps in credits for a in ps for b in ps if a != b}
    return nodes, sorted(pairs)


def test_collaboration_components(spark, sf0001):
    nodes, pairs = _people_graph(spark, sf0001)
    comp = union_find(nodes, pairs)
    sizes = {}
    for n, c in comp.items():
        sizes[c] = sizes.get(c, 0) + 1
    got = {r.person: (r.component, r.size) for r in people.collaboration_components(load_clean(spark, sf0001)).collect()}
    assert got == {n: (c, sizes[c]) for n, c in comp.items()}


def _power_iteration(nodes, pairs, d=0.85, iters=500):
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    deg = np.zeros(n)
    for a, b in pairs:
        deg[idx[a]] += 1
        deg[idx[b]] += 1
    r = np.full(n, 1.0 / n)
    for _ in range(iters):
        contrib = np.zeros(n)
        for a, b in pairs:
            contrib[idx[b]] += r[idx[a]] / deg[idx[a]]
            contrib[idx[a]] += r[idx[b]] / deg[idx[b]]
        dangling = r[deg == 0].sum()
        r = (1 - d) / n + d * (contrib + dangling / n)
    return {nodes[i]: r[i] for i in range(n)}


def test_pagerank_matches_power_iteration(spark):
    nodes = [f"p{i}" for i in range(30)]
    rnd = random.Random(5)
    pairs = sorted({tuple(sorted(rnd.sample(nodes[:25], 2))) for _ in range(60)})
    expected = _power_iteration(nodes, pairs)
    nd = spark.createDataFrame([(n,) for n in nodes], "id string")
    ed = spark.createDataFrame(pairs, "src string, dst string")
    got = {r.id: r.rank for r in pagerank(nd, ed, tol=1e-9).collect()}
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-9)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-6)


def test_collaboration_pagerank(spark, sf0001):
    nodes, pairs = _people_graph(spark, sf0001)
    expected = _power_iteration(nodes, pairs, iters=200)
    got = {r.person: r.rank for r in people.collaboration_pagerank(load_clean(spark, sf0001)).collect()}
    assert set(got) == set(expected)
    assert max(abs(got[k] - v) / v for k, v in expected.items()) < 1e-4


def test_components_of_graphs_that_stars_reach_late(spark):
    """The five-node chain that first looks settled, and many small graphs."""
    rng = random.Random(11)
    graphs = [[("A", "D"), ("C", "D"), ("C", "E"), ("B", "E")]]
    graphs += [[tuple(rng.sample("ABCDEFGHIJ", 2)) for _ in range(rng.randint(1, 9))] for _ in range(300)]
    edges = [(f"{k:03d}{a}", f"{k:03d}{b}") for k, g in enumerate(graphs) for a, b in g]
    parent = {x: x for e in edges for x in e}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    nodes = spark.createDataFrame([(x,) for x in parent], "id string")
    got = connected_components(nodes, spark.createDataFrame(edges, "src string, dst string")).collect()
    assert len(got) == len(parent) and {r["id"]: r["component"] for r in got} == {x: root(x) for x in parent}
