"""Connected components against a union-find on small made-up graphs."""

import random

from depotkit.operators.graph import connected_components, link_components


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def test_random_graph_chain_and_star(spark):
    rnd = random.Random(3)
    edges = [(rnd.randrange(400), rnd.randrange(400)) for _ in range(230)]
    chain = list(range(1000, 1300))
    rnd.shuffle(chain)
    edges += list(zip(chain, chain[1:])) + [(i, i + 1) for i in range(2000, 2200)]
    edges += [(5000, i) for i in range(4900, 5400)] + [(9000, 9000), (9001, 9001), (9001, 9002)]
    got = link_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert len(got) == len({r["node"] for r in got})
    assert {r["node"]: r["component"] for r in got} == union_find(edges)


def test_names_nulls_and_no_edges(spark):
    df = spark.createDataFrame([("b", "a"), (None, "a"), ("c", None), ("b", "d")], "a string, b string")
    got = {r["node"]: r["component"] for r in link_components(df, "a", "b").collect()}
    assert got == {"a": "a", "b": "a", "d": "a"}
    assert link_components(df.limit(0), "a", "b").count() == 0


def test_linked_through_shared_values(spark):
    pairs = [(1, 10), (2, 10), (2, 11), (3, 11), (4, 12), (5, 13), (6, 13), (6, 13)]
    df = spark.createDataFrame(pairs, "item long, tare long")
    got = {r["item"]: r["component"] for r in connected_components(df, "item", "tare").collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5}
