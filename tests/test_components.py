"""Connected components against hand cases and a union-find."""

from __future__ import annotations

import random

from reglens.operators.components import connected_components


def groups(df) -> list[list[int]]:
    by: dict[int, list[int]] = {}
    for r in df.collect():
        by.setdefault(r["component"], []).append(r["node"])
    assert all(root in members for root, members in by.items())
    return sorted(sorted(m) for m in by.values())


def test_chain_star_and_odd_edges(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)]
    edges += [(7, 7), (None, 3), (500, None), (1, 0), (1, 0), (900, 900)]
    df = spark.createDataFrame(edges, "src long, dst long")
    assert groups(connected_components(df)) == [list(range(41)), list(range(100, 130))]


def test_no_edges(spark):
    out = connected_components(spark.createDataFrame([], "src long, dst long"))
    assert out.columns == ["node", "component"] and out.count() == 0


def test_random_graph_matches_union_find(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    parent = list(range(300))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        parent[find(a)] = find(b)
    want: dict[int, list[int]] = {}
    for n in {x for a, b in edges if a != b for x in (a, b)}:
        want.setdefault(find(n), []).append(n)
    got = groups(connected_components(spark.createDataFrame(edges, "src long, dst long")))
    assert got == sorted(sorted(m) for m in want.values())
