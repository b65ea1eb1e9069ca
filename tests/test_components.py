"""Connected components against a union-find, a long chain, and edge lists without links."""

from __future__ import annotations

import random

from sprintlake.operators.components import connected_components


def _expected(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            a, b = find(a), find(b)
            parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(parent)}


def _found(spark, edges):
    frame = spark.createDataFrame(edges, "x long, y long")
    rows = connected_components(frame, "x", "y").collect()
    assert len(rows) == len({r["node"] for r in rows})
    return {r["node"]: r["component"] for r in rows}


def test_random_graph_matches_union_find(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(300)] + [(None, 3), (7, 7), (1, 2), (2, 1), (1, 2)]
    assert _found(spark, edges) == _expected(edges)


def test_chain_of_500_nodes_is_one_component(spark):
    nodes = list(range(500))
    random.Random(1).shuffle(nodes)
    assert set(_found(spark, list(zip(nodes, nodes[1:]))).values()) == {0}


def test_no_links(spark):
    assert _found(spark, []) == {}
    assert _found(spark, [(5, 5), (None, None)]) == {}
