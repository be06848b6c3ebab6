"""Connected components against a plain union-find on small graphs."""

from __future__ import annotations

import random

import pytest

from ledgerspark.operators.components import connected_components


def expected(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            low, high = sorted((find(a), find(b)))
            parent[high] = low
    return {x: find(x) for x in parent}


def result(spark, edges):
    rows = connected_components(spark.createDataFrame(edges, "x long, y long"), "x", "y").collect()
    found = {r.node: r.component for r in rows}
    assert len(found) == len(rows)
    return found


def test_random_graph_with_odd_edges(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(120), rng.randrange(120)) for _ in range(70)]
    edges += [(None, 3), (4, None), (7, 7), *edges[:5]]
    assert result(spark, edges) == expected(edges)


def test_chain_and_star(spark):
    ids = list(range(300))
    random.Random(1).shuffle(ids)
    edges = list(zip(ids, ids[1:])) + [(1000, 1000 + i) for i in range(1, 200)]
    assert result(spark, edges) == expected(edges)


@pytest.mark.parametrize("edges", [[], [(1, 1)], [(None, None)]])
def test_no_edges(spark, edges):
    assert result(spark, edges) == {}
