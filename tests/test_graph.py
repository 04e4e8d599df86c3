"""Connected components against a brute-force union-find on random graphs."""

from __future__ import annotations

import random

from sluice.operators.graph import connected_components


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
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    return {n: min(members) for members in comp.values() for n in members}


def test_matches_union_find(spark):
    rng = random.Random(7)
    names = [f"s{i:03d}" for i in range(120)]
    edges = [(rng.choice(names), rng.choice(names)) for _ in range(90)]
    # a long chain, the worst case for label propagation
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]
    nodes = sorted(set(names) | {x for e in edges for x in e})
    want = union_find(nodes, edges)
    e = spark.createDataFrame(edges, "src string, dst string")
    n = spark.createDataFrame([(x,) for x in nodes], "node string")
    got = {r["node"]: r["component"] for r in connected_components(e, n).collect()}
    assert got == want
