"""Near-duplicate groups against a comparison of all pairs, on made-up texts."""

import random
import re

import numpy as np
import pytest

from depotkit.llm import near_duplicates as nd
from depotkit.llm.prefix_tree import similar_groups

FOLD = {i: i + 32 for i in range(65, 91)}


def shingle_set(text, size):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))
    return {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def brute_force(rows, size, percent):
    sets = [(i, shingle_set(t, size)) for i, t in rows]
    group = {i: i for i, _ in sets}

    def find(x):
        while group[x] != x:
            x = group[x]
        return x

    for i, a in sets:
        for j, b in sets:
            if i < j and a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = find(i), find(j)
                group[max(x, y)] = min(x, y)
    return {i: (len(s), find(i)) for i, s in sets}


def made_up_texts(seed, groups=25, shared_passage=True):
    rnd = random.Random(seed)
    word = lambda: rnd.choice("aeiouéñ") + str(rnd.randrange(300)) + rnd.choice(["", ",", "."])
    passage = [word() for _ in range(30)]
    rows = []
    for _ in range(groups):
        base = [word() for _ in range(rnd.choice([3, 8, 40, 150, 400]))]
        if shared_passage:
            base[len(base) // 2:len(base) // 2] = passage
        for _ in range(rnd.choice([1, 1, 2, 9])):
            copy = [word() if rnd.random() < rnd.choice([0, 0.01, 0.03, 0.05]) else w for w in base]
            rows.append((len(rows) * 3 + 1, rnd.choice([" ", "\n", "  "]).join(copy)))
    return rows


ODD = [(9001, None), (9002, ""), (9003, " \t\n"), (9004, "One"), (9005, "oNE "), (9006, "a b"), (9007, "A  B"),
       (9008, "É b"), (9009, "é b"), (9010, "x " * 3000), (9011, "X " * 50), (9012, "long" * 100000)]


@pytest.mark.parametrize("size,percent,seed", [(4, 85, 1), (5, 80, 2), (1, 60, 3), (3, 100, 4)])
def test_matches_all_pairs(spark, size, percent, seed):
    rows = made_up_texts(seed) + ODD
    random.Random(seed).shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = nd.near_duplicate_groups(df, size=size, percent=percent).collect()
    assert len(got) == len(rows)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == brute_force(rows, size, percent)


def test_blocks_dealt_into_parts_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_SETS", 7)
    rows = made_up_texts(11, groups=6) + made_up_texts(12, groups=1, shared_passage=False)[:0]
    rnd = random.Random(5)
    base = [str(rnd.randrange(10 ** 6)) for _ in range(120)]
    for k in range(60):
        copy = list(base)
        copy[rnd.randrange(120)] = f"edit{k}"
        rows.append((5000 + k, " ".join(copy)))
    got = nd.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), size=4, percent=85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == brute_force(rows, 4, 85)


@pytest.mark.parametrize("size,percent", [(4, 85), (1, 60), (3, 100)])
def test_crowded_blocks_lose_no_link(spark, monkeypatch, size, percent):
    monkeypatch.setattr(nd, "CROWD", 2)
    rows = made_up_texts(21) + ODD
    got = nd.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), size=size, percent=percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == brute_force(rows, size, percent)


def test_short_texts_around_one_passage_are_not_all_compared(spark, monkeypatch):
    tables = {}
    store = nd.stored
    monkeypatch.setattr(nd, "stored", lambda df, name: tables.setdefault(name, store(df, name)))
    passage = " ".join(f"common{k}" for k in range(14))
    rows = [(k, f"{passage} " + " ".join(f"w{k}x{i}" for i in range(16))) for k in range(600)]
    rows.append((600, rows[7][1] + " more"))
    got = nd.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), size=4, percent=85).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {k: 7 if k == 600 else k for k in range(601)}
    assert max(r["count"] for r in tables["near-blocks"].groupBy("block").count().collect()) < 10


def test_repeated_rows_missing_ids_other_columns_and_no_rows(spark):
    rows = [(1, "a b c d e f", "x"), (1, "a b c d e f", "x"), (None, "a b c d e f", None), (None, "z", None), (2, "q r", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, signature string")
    got = sorted((str(r["doc_id"]), r["n_shingles"], r["component_id"]) for r in nd.near_duplicate_groups(df).collect())
    assert got == [("1", 2, 1), ("1", 2, 1), ("2", 1, 2), ("None", 1, None), ("None", 2, 1)]
    assert nd.near_duplicate_groups(df.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    rows = [(5, "a b c d e f"), (3, "A b c d e f"), (7, "other text"), (8, None), (9, None)]
    kept = nd.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 7, 8, 9]


def test_tree_groups_sets_like_all_pairs():
    rnd = np.random.default_rng(4)
    for percent in (50, 70, 85, 100):
        bases = [rnd.choice(5000, n, replace=False) for n in (1, 4, 30, 200, 200)]
        sets = []
        for _ in range(60):
            own = bases[rnd.integers(5)]
            own = own[rnd.random(len(own)) > rnd.choice([0, 0.05, 0.2])]
            sets.append(np.unique(np.append(own, rnd.integers(0, 9000, rnd.integers(1, 12)))).astype(np.uint64))
        rows = [(k, set(s.tolist())) for k, s in enumerate(sets)]
        want = list(range(60))
        for _ in range(60):
            for i, a in rows:
                for j, b in rows:
                    if 100 * len(a & b) >= percent * len(a | b):
                        want[i] = want[j] = min(want[i], want[j])
        assert similar_groups(sets, percent) == want
