"""Exact duplicates against grouping in Python, on made-up rows."""

import hashlib
import random
import tempfile

import pytest

from depotkit.llm.exact_duplicates import drop_exact_duplicates, exact_duplicates

FOLD = {i: i + 32 for i in range(65, 91)}


def made_up_rows():
    rnd = random.Random(1)
    texts = ["", None, "Hello World", "hello world", "HELLO\nworld", "É", "é", "ÉA", "Éa", "straße", "STRASSE", "x" * 200000]
    rows = [(i, rnd.choice(texts)) for i in range(60)] + [(i, f"Text {i // 2}") for i in range(60, 400)]
    rnd.shuffle(rows)
    return rows


def expected(rows):
    groups = {}
    for i, t in rows:
        groups.setdefault((t or "").translate(FOLD), []).append(i)
    return {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest())
            for t, ids in groups.items() for i in ids}


def result(df, **options):
    return {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"])
            for r in exact_duplicates(df, **options).collect()}


@pytest.mark.parametrize("digest_bytes", [32, 1])
def test_matches_grouping_also_when_digests_clash(spark, digest_bytes):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert result(df, digest_bytes=digest_bytes) == expected(rows)


def test_later_documents_are_compared_with_all_before(spark):
    rows, store = made_up_rows(), tempfile.mkdtemp(prefix="depotkit-store-")
    a, b = (spark.createDataFrame(x, "doc_id long, text string") for x in (rows[:250], rows[250:]))
    assert result(a, store=store) == expected(rows[:250])
    both = expected(rows)
    for _ in range(2):  # the second call repeats the job, as after a failure
        assert result(b, store=store, earlier=a, delivery="b") == {i: both[i] for i, _ in rows[250:]}


def test_repeated_rows_missing_ids_clashing_names_and_no_rows(spark):
    rows = [(1, "a", "k"), (1, "A", "k"), (1, "a", "k"), (None, "a", "k"), (None, "b", None), (None, "b", None), (2, None, "k")]
    df = spark.createDataFrame(rows, "doc_id long, text string, key string")
    got = exact_duplicates(df).collect()
    assert len(got) == 7 and sum(r["kept"] for r in got) == 3
    assert {(r["keep_id"], r["group_size"]) for r in got} == {(1, 4), (None, 2), (2, 1)}
    left = drop_exact_duplicates(df)
    assert left.columns == df.columns
    assert sorted((str(r["doc_id"]), (r["text"] or "").lower()) for r in left.collect()) == [("1", "a"), ("2", ""), ("None", "b")]
    assert exact_duplicates(df.limit(0)).count() == 0 and drop_exact_duplicates(df.limit(0)).count() == 0
