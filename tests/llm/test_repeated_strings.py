"""Removal of repeated strings against a plain count of every string, on
made-up texts."""

import random
from collections import defaultdict

import numpy as np
import pytest

from depotkit.llm import repeated_strings
from depotkit.llm.phrase_order import phrase_order
from depotkit.llm.repeated_strings import drop_repeated_strings

LENGTH = 160


def expected(texts):
    """Count every string of LENGTH bytes of the corpus."""
    texts = [(t or "").encode() for t in texts]
    places = defaultdict(list)
    for k, t in enumerate(texts):
        for i in range(len(t) - LENGTH + 1):
            places[t[i:i + LENGTH]].append((k, i))
    covered = [bytearray(len(t)) for t in texts]
    for found in places.values():
        if len(found) > 1:
            for k, i in found:
                covered[k][i:i + LENGTH] = b"\1" * LENGTH
    return [(len(t), sum(c), len([p for p in c.split(b"\0") if p]), bytes(x for x, y in zip(t, c) if not y))
            for t, c in zip(texts, covered)]


def corpus(seed):
    pick = random.Random(seed)

    def prose(n):
        return " ".join("".join(pick.choices("abcdefghij", k=pick.randint(1, 9))) for _ in range(n))

    shared = [prose(40), prose(90), "é" * 200, "ab" * 150]
    texts = [None, "", "short", "a" * 1000, prose(30), prose(400)]
    for _ in range(60):
        parts = [prose(pick.randint(1, 40))]
        for _ in range(pick.randint(0, 3)):
            passage = pick.choice(shared)
            cut = pick.randint(0, 60)
            parts += [passage[cut:cut + pick.randint(100, 500)], prose(pick.randint(0, 30))]
        texts.append(pick.choice(("", " ")).join(parts))
    near = prose(200)
    for _ in range(40):  # copies that differ in a few characters
        copy = list(near)
        for _ in range(4):
            copy[pick.randrange(len(copy))] = "X"
        texts.append("".join(copy))
    return texts + [texts[5], texts[4]]


@pytest.mark.parametrize("wide,held", [(4096, 1 << 25), (5, 1 << 12), (1, 1 << 25)])
def test_equals_plain_count(spark, monkeypatch, wide, held):
    monkeypatch.setattr(repeated_strings, "WIDE", wide)
    monkeypatch.setattr(repeated_strings, "HELD_BYTES", held)
    texts = corpus(wide)
    df = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, kept string").repartition(7)
    got = {r.doc_id: (r.n_bytes, sum(c.end - c.start for c in r.removed), len(r.removed), bytes(r.kept))
           for r in drop_repeated_strings(df, length=LENGTH).collect()}
    assert got == dict(enumerate(expected(texts)))


def test_row_given_twice_is_no_repeat(spark):
    text = corpus(3)[5]
    df = spark.createDataFrame([(1, text), (1, text), (None, text[:500] + "x" * 200)], "doc_id long, text string")
    got = drop_repeated_strings(df.where("doc_id = 1"), length=LENGTH).collect()
    assert [(r.doc_id, r.removed, len(r.kept)) for r in got] == [(1, [], len(text))] * 2
    assert all(len(r.removed) == 1 for r in drop_repeated_strings(df, length=LENGTH).collect())


def test_no_rows(spark):
    assert drop_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_order_of_places():
    texts = [t.encode() for t in corpus(8) if t]
    raw, at = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    places = np.concatenate([np.arange(a, b - LENGTH) for a, b in zip(at, at[1:]) if b - a > LENGTH])
    order = phrase_order(raw, at, places)
    strings = [raw[i:i + LENGTH].tobytes() for i in order]
    assert strings == sorted(strings)
