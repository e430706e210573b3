"""Repeated stretches of words against a plain search over all periods."""

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from depotkit.llm.periodic_runs import collapse_runs
from depotkit.llm.suffix_tree import SuffixTree, repetitions


def plain_runs(seq, least_words=0, least_repeats=2):
    """Start, length and smallest period, found by comparing all places."""
    found = {}
    for q in range(1, len(seq) // 2 + 1):
        i = 0
        while i + q < len(seq):
            j = i
            while j + q < len(seq) and seq[j] == seq[j + q]:
                j += 1
            if j - i >= q:
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((s, n, q) for (s, n), q in found.items() if n >= max(least_words, least_repeats * q))


def plain_collapse(text, least_words, least_repeats):
    seq = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = plain_runs(seq, least_words, least_repeats)
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    return sorted(runs, key=lambda r: (r[0], r[2])), " ".join(w for i, w in enumerate(seq) if i not in dropped)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 3), min_size=1, max_size=14), st.integers(1, 4), st.lists(st.integers(1, 3), max_size=6))
def test_repetitions(unit, times, tail):
    seq = unit * times + tail
    assert [(a, b - a, q) for a, b, q in repetitions(seq).tolist()] == sorted(plain_runs(seq), key=lambda r: (r[0], r[0] + r[1]))


def test_common_length_of_suffixes():
    seq = random.Random(1).choices((1, 2), k=40)
    tree = SuffixTree(seq)
    assert tree.order == sorted(range(41), key=lambda i: seq[i:])
    for a in range(40):
        for b in range(a + 1, 41):
            same = next((k for k in range(41 - b) if b + k == 40 or seq[a + k] != seq[b + k]), 0)
            assert tree.common(np.array([a]), np.array([b]))[0] == same


def test_texts_equal_plain_search(spark):
    pick = random.Random(5)
    texts = [None, "", " \n ", "a", "a a a a a", "a a a a a a", "A a A a A a A a", "é x " * 9, "no run in here at all"]
    for _ in range(400):
        part = [pick.choice("abcd") for _ in range(pick.randint(1, 40))]
        unit = [pick.choice("abcdefgh") for _ in range(pick.choice((1, 2, 3, 5, 9, 17, 40)))]
        text = part + unit * pick.randint(1, 7) + unit[:pick.randint(0, len(unit))] + part[:pick.randint(0, 9)]
        texts.append(pick.choice((" ", "  ", "\n", "\t ")).join(text) + pick.choice(("", " ")))
    df = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)] + [(None, "b " * 7, "x"), (0, "c " * 7, "x")],
                               "doc_id int, text string, runs string")
    for least_words, least_repeats in ((6, 4), (4, 2)):
        rows = collapse_runs(df, least_words=least_words, least_repeats=least_repeats).collect()
        got = [(r.doc_id, ([tuple(x) for x in r.runs], r.text)) for r in rows]
        want = [(k, plain_collapse(t, least_words, least_repeats)) for k, t in [*enumerate(texts), (None, "b " * 7), (0, "c " * 7)]]
        assert sorted(got, key=str) == sorted(want, key=str)


def test_no_rows(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
