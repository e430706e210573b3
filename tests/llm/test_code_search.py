"""Nearest codes against a comparison with every vector, on random vectors."""

import numpy as np
import pytest

from depotkit.llm import code_search
from depotkit.llm.code_search import nearest_codes


def brute_force(rows, asked, k):
    codes = {i: tuple(x > 0 for x in v) for i, v in rows if i is not None and v}
    out = {}
    for q in asked:
        near = sorted((sum(a != b for a, b in zip(codes[q], c)), i) for i, c in codes.items()
                      if i != q and len(c) == len(codes[q]))
        out[q] = near[:k]
    return out


@pytest.mark.parametrize("dims,shard,least", [(64, 1 << 20, 1 << 12), (20, 150, 1 << 12), (33, 1 << 20, 90)])
def test_matches_comparison_with_every_vector(spark, monkeypatch, dims, shard, least):
    monkeypatch.setattr(code_search, "SHARD_CODES", shard)
    monkeypatch.setattr(code_search, "LEAST_CODES", least)
    rnd = np.random.default_rng(dims)
    centres = rnd.normal(size=(8, dims))
    vectors = [(centres[k % 8] + rnd.normal(size=dims) * (0.3 if k % 3 else 2)).tolist() for k in range(600)]
    rows = list(enumerate(vectors)) + [(1000 + k, vectors[0]) for k in range(40)] + [(2000, vectors[1][:7]), (2001, vectors[1][:7])]
    odd = [(None, vectors[0]), (3000, None), (3001, []), (5, vectors[5])]
    df = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<float>, code string")
    got = {}
    for r in nearest_codes(df, df.where("vec_id % 20 = 0 OR vec_id IS NULL"), k=6).orderBy("vec_id", "rank").collect():
        got.setdefault(r["vec_id"], []).append((r["distance"], r["neighbour_id"]))
    assert got == brute_force(rows, [i for i, _ in rows if i % 20 == 0], 6)


def test_codes_are_sent_once_however_many_queries(spark):
    codes = spark.range(500).selectExpr("bin(id) AS code", "array(id) AS ids")
    for queries in (10, 3000):
        asked = spark.range(queries).selectExpr("bin(id) AS code", "id")
        rows = code_search._dealt(codes, asked, 4).groupBy("asks").count().collect()
        assert {r["asks"]: r["count"] for r in rows} == {False: 500, True: 4 * queries}


def test_no_rows(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_codes(df, df).count() == 0
