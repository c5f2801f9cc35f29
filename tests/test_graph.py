"""Connected components: long chains settle to one component, whatever the id order."""

from __future__ import annotations

import random

from skyledger.operators.graph import connected_components


def test_long_falling_chain_is_one_component(spark):
    n = 300
    edges = spark.createDataFrame([(i, i - 1) for i in range(n, 1, -1)], "src long, dst long")
    nodes = spark.createDataFrame([(i,) for i in range(1, n + 2)], "node long")
    rows = {r["node"]: (r["component"], r["size"]) for r in connected_components(nodes, edges).collect()}
    assert all(rows[i] == (1, n) for i in range(1, n + 1))
    assert rows[n + 1] == (n + 1, 1)


def test_random_graph_matches_union_find(spark):
    rng = random.Random(5)
    pairs = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    parent = list(range(400))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    nodes = spark.createDataFrame([(i,) for i in range(400)], "node long")
    got = connected_components(nodes, spark.createDataFrame(pairs, "src long, dst long")).collect()
    assert {r["node"]: r["component"] for r in got} == {i: find(i) for i in range(400)}
