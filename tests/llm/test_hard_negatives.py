"""Hard negatives against a plain search over all pairs, on made-up vectors."""

import math
import random

import pytest
from pyspark.sql import functions as F

from depotkit.llm import hard_negatives
from depotkit.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, anchor string"


def expected(rows, is_anchor):
    """All pairs, compared one by one."""
    usable = {}
    for i, v, label, *_ in rows:
        if i is None or label is None or v is None or any(x is None or not math.isfinite(x) for x in v):
            continue
        row = (str(label), [math.floor(256 * x) for x in v])
        usable[i] = min(usable.get(i, row), row)
    out = set()
    for a, (label, v) in usable.items():
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other == label) for i, (other, w) in usable.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2]][:5]:
            fits = [(n, i) for n, i, same in scored if not same and 30 * -p <= 100 * -n <= 90 * -p]
            out |= {(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fits[:10], 1)}
    return out


def mined(spark, rows, is_anchor):
    df = spark.createDataFrame([r + ("clash",) for r in rows], SCHEMA)
    got = [tuple(r) for r in mine_hard_negatives(df, is_anchor(F.col("vec_id"))).collect()]
    assert len(got) == len(set(got))
    return set(got)


@pytest.mark.parametrize("held", [4096, 7])
def test_equals_all_pairs(spark, monkeypatch, held):
    monkeypatch.setattr(hard_negatives, "HELD_ANCHORS", held)
    pick = random.Random(held)
    # few distinct values, so many scores tie; a third of all rows are equal
    rows = [(i, [0.5, 0.25, -0.125] if i % 3 == 0 else [pick.choice((-0.5, 0.0, 0.25, 0.5)) for _ in range(3)], pick.randrange(3))
            for i in range(240)]
    rows += [rows[5], (9, [0.5, 0.5, 0.5], 0)]
    assert mined(spark, rows, lambda i: i % 10 == 0) == expected(rows, lambda i: i % 10 == 0)


def test_rows_that_take_no_part(spark):
    rows = [(0, [1.0, 0.5], 1), (1, [1.0, 0.0], 1), (2, [0.5, 0.0], 2), (None, [1.0, 0.0], 2), (4, None, 2), (5, [1.0, None], 2),
            (6, [float("nan"), 1.0], 2), (7, [float("inf"), 1.0], 2), (8, [0.5, 0.1], None), (9, [0.4], 2), (10, [], 1)]
    got = mined(spark, rows, lambda i: i == 0)
    assert got == expected(rows, lambda i: i == 0)
    assert {r[3] for r in got if r[1] == 1} == {2, 9}


def test_no_rows_and_no_anchors(spark):
    assert mined(spark, [], lambda i: i == 0) == set()
    assert mined(spark, [(1, [1.0], 1)], lambda i: i == 0) == set()
