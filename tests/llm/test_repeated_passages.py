"""Repeated passages are cut out and other text stays, on made-up documents."""

import random

import pytest

from depotkit.llm.repeated_passages import drop_repeated_passages, units
from depotkit.llm.text import byte_slices


def made_up_words(rnd, n):
    return [rnd.choice(["ä", "b", "C", "d"]) + str(rnd.randrange(10 ** 5)) for _ in range(n)]


def test_passages_go_from_all_but_the_first_document(spark):
    rnd = random.Random(1)
    passage, short = made_up_words(rnd, 60), made_up_words(rnd, 10)
    rows, own = [], {}
    for k in range(40):
        own[k] = made_up_words(rnd, 30) + short + made_up_words(rnd, 30)
        space, glue = rnd.choice([" ", "  "]), rnd.choice([" ", "\n"])
        there = passage if k % 2 else []
        text = glue.join(space.join(x) for x in (own[k][:15], there, own[k][15:]) if x)
        text = text.replace("b", "B") if k == 5 else text
        rows.append((k, text, "x"))
    df = spark.createDataFrame(rows, "doc_id long, text string, words string").repartition(6)
    got = {r["doc_id"]: r for r in drop_repeated_passages(df).collect()}
    for k, text, _ in rows:
        left = got[k]["text"].split()
        if k == 1 or not k % 2:
            assert got[k]["text"] == text and not got[k]["removed"]
        else:
            assert [w for w in left if w.replace("B", "b") in own[k]] == text.split()[:15] + text.split()[75:]
            assert len(left) < len(own[k]) + 35
            raw, rest = text.encode(), b""
            at = 0
            for span in got[k]["removed"]:
                rest, at = rest + raw[at:span["start"]], span["end"]
            assert (rest + raw[at:]).decode() == got[k]["text"]


def test_a_passage_repeated_within_one_document(spark):
    line = " ".join(made_up_words(random.Random(3), 30))
    df = spark.createDataFrame([(1, f"{line}\nmiddle\n{line}\nend")], "doc_id long, text string")
    assert drop_repeated_passages(df).first()["text"] == f"{line}\nmiddle\n\nend"


def test_short_lines_go_wherever_they_stand(spark):
    rnd = random.Random(4)
    rows = [(k, "\n".join([" ".join(made_up_words(rnd, 20)), "Nine words.", " ".join(made_up_words(rnd, 20)) + " nine words."]))
            for k in range(20)]
    got = dict(drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "text").collect())
    assert got == {k: text.replace("Nine words.", "") if k else text for k, text in rows}


def test_headings_of_few_documents_stay(spark):
    """Which lines go, against a plain count; lines recur in one document, in two and in many."""
    rnd = random.Random(9)
    lines = {k: " ".join(made_up_words(rnd, 1 + k % 4)) for k in range(40)}
    docs = {d: [rnd.choice([lines[rnd.randrange(40)], lines[rnd.randrange(4)], " ".join(made_up_words(rnd, 5))]) for _ in range(9)]
            for d in range(30)}
    places = {}
    for d, own in docs.items():
        for k, line in enumerate(own):
            places.setdefault(line.lower(), []).append((d, k))
    want = {d: "\n".join("" if len({x for x, _ in places[line.lower()]}) >= 3 and places[line.lower()][0] != (d, k) else line
                         for k, line in enumerate(own)) for d, own in docs.items()}
    df = spark.createDataFrame([(d, "\n".join(own)) for d, own in docs.items()], "doc_id long, text string")
    for parts in (1, 8):
        assert dict(drop_repeated_passages(df.repartition(parts)).select("doc_id", "text").collect()) == want


def test_no_passage_of_over_fifty_words_is_missed(spark):
    rnd = random.Random(5)
    rows = []
    for k in range(0, 800, 2):
        passage = made_up_words(rnd, 51)
        rows += [(n, " ".join(made_up_words(rnd, rnd.randrange(1, 40)) + passage + made_up_words(rnd, rnd.randrange(1, 40)))) for n in (k, k + 1)]
    got = drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in got if r["removed"]} == set(range(1, 800, 2))


def test_odd_rows_and_no_rows(spark):
    long = "same words again " * 5000
    rows = [(None, long), (None, long), (1, None), (2, ""), (3, long), (3, long), (4, "\n \n")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(drop_repeated_passages(df).select("doc_id", "text").collect(), key=str)
    assert [r["text"] for r in got if r["doc_id"] is None] == [long] * 2
    assert [r["text"] for r in got if r["doc_id"] in (1, 2, 4)] == [None, "", "\n \n"]
    assert len({r["text"] for r in got if r["doc_id"] == 3}) == 1
    assert drop_repeated_passages(df.limit(0)).count() == 0
    with pytest.raises(ValueError):
        drop_repeated_passages(df.selectExpr("cast(doc_id AS string) doc_id", "text"))


def test_units_cover_every_word_once():
    import pyarrow as pa
    texts = ["a b c\nd e", "", None, " x ", "p q r s t u v w " * 20]
    for _, raw, at in byte_slices(pa.array(texts)):
        text, start, end, size, _ = units(raw, at)
        assert size.sum() == sum(len((t or "").split()) for t in texts)
        assert [bytes(raw[a:b]).split() for a, b in zip(start, end)][0][0] == b"a"
        assert all(len(bytes(raw[a:b]).split()) == n and b"\n" not in bytes(raw[a:b]) for a, b, n in zip(start, end, size))
        assert sorted(set(text)) == [0, 3, 4]
