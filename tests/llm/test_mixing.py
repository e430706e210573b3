"""Weights, repeats and order of a temperature mix, on made-up sources."""

import math

import pytest

from depotkit.llm import mixing
from depotkit.llm.mixing import mix_documents, mixing_schedule


@pytest.fixture(scope="module")
def docs(spark):
    sizes = {"web": 600, "books": 150, "code": 40, None: 10}
    rows = [(1000 * n + k, "w " * (3 + k % 5), s, "x") for s, n in sizes.items() for k in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, tokens string").repartition(4).cache()


def by_source(rows):
    out = {}
    for r in rows:
        out.setdefault(r["source"], []).append(r)
    return out


def test_repeats_reach_the_limit_and_every_document_is_used(docs, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_TOKENS", 200)
    rows = by_source(mixing_schedule(docs, max_repeats=3).collect())
    total = {s: sum(r["tokens"] for r in x if r["pass_no"] == 0) for s, x in rows.items()}
    used = {s: sum(r["tokens"] for r in x) for s, x in rows.items()}
    assert {s: len({r["doc_id"] for r in x}) for s, x in rows.items()} == {"web": 600, "books": 150, "code": 40, None: 10}
    assert used["web"] == total["web"] and 3 <= used[None] / total[None] <= 3 + 8 / total[None]
    everything = sum(total.values())
    exponent = 1 - math.log(3) / math.log(total["web"] / total[None])
    powers = {s: (t / everything) ** exponent for s, t in total.items()}
    for s, x in rows.items():
        assert x[0]["weight"] == pytest.approx(powers[s] / sum(powers.values()), rel=1e-4)
        assert used[s] / sum(used.values()) == pytest.approx(x[0]["weight"], rel=0.03)
        early = sum(r["tokens"] for r in x if r["place"] < 0.5)
        assert early == pytest.approx(used[s] / 2, abs=8)
        seen = [(r["doc_id"], r["pass_no"]) for r in x]
        assert len(seen) == len(set(seen))


def test_entropy_and_budget(docs):
    rows = mixing_schedule(docs, entropy=1.2, budget=2000).collect()
    weights = {r["source"]: r["weight"] for r in rows}
    assert -sum(w * math.log(w) for w in weights.values()) == pytest.approx(1.2, abs=1e-4)
    assert sum(r["tokens"] for r in rows) == pytest.approx(2000, abs=4 * 7)
    with pytest.raises(ValueError):
        mixing_schedule(docs, max_repeats=2, budget=10 ** 6)


def test_rows_come_as_often_as_scheduled(docs):
    mixed = mix_documents(docs, max_repeats=2)
    assert mixed.columns == docs.columns
    assert mixed.count() == mixing_schedule(docs, max_repeats=2).count() > docs.count()


def test_rows_come_in_the_order_of_the_schedule(docs):
    uses = sorted(mixing_schedule(docs, max_repeats=4).collect(), key=lambda r: (r["place"], r["doc_id"]))
    ids = [r["doc_id"] for r in mix_documents(docs, max_repeats=4).collect()]
    assert ids == [r["doc_id"] for r in uses]
    assert sum(a == b for a, b in zip(ids, ids[1:])) < 5


def test_odd_rows_and_no_rows(spark):
    rows = [(1, None, "a"), (2, "", None), (None, "x y", "a"), (None, "z", "a"), (3, "one", "b"), (3, "one", "b")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert sorted(map(tuple, mix_documents(df, max_repeats=1).collect()), key=str) == sorted(rows, key=str)
    assert mix_documents(df.limit(0)).count() == 0
    assert mix_documents(df.where("text = ''")).count() == 1


def test_texts_are_shuffled_compressed_and_come_back_whole(spark):
    texts = {0: None, 1: "", 2: "\u00fc \U0001f600 \0", **{k: f"{k} " + "some words " * k for k in range(3, 90)}}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr("*", "'web' AS source")
    mixed = mix_documents(df)
    assert {r.doc_id: r.text for r in mixed.collect()} == texts
    plan = mixed._jdf.queryExecution().optimizedPlan().toString()
    steps = [plan.index(step) for step in ("Sort [", "Generate explode(", "Relation [")]
    assert steps == sorted(steps)  # from the result down to the stored texts
    assert "Join" not in plan and "compressed(" not in plan and "Python" not in plan
    assert all(f.endswith(".zstd.parquet") for f in mixed.inputFiles())
