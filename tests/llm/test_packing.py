"""Packed sequences give back every document's ids, on made-up texts."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from depotkit.llm.best_fit import best_fit, pack_documents
from depotkit.llm.fixed_windows import assemble, cut_into_windows
from depotkit.llm.tokens import encoder


@pytest.fixture(scope="module")
def reference():
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: t.encode(text or "", add_special_tokens=False).ids + [1]


def made_up_rows():
    rnd = random.Random(2)
    texts = [None, "", " ", "\n\n  \t", "<|endoftext|>", "ñandú 東京 🙂 it's 123,456", "a" * 5000, " " * 3000]
    texts += [" ".join(rnd.choice(["the", "Häuser", "x1", "...", "qu'il"]) for _ in range(rnd.randrange(1, 900))) for _ in range(60)]
    return [(k, t) for k, t in enumerate(texts)] + [(70, "twice"), (70, "twice"), (None, "no id")]


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=80) | st.text("ab1 \n\t.'é\x1c\x85\xa0\u180e\u2003", max_size=40) | st.lists(
    st.sampled_from(["<|endoftext|>", " ", "  ", "\n", "it's", "x1", "é"]), max_size=12).map("".join))
def test_ids_are_those_of_the_tokenizer_file(reference, text):
    assert encoder().encode(text).tolist() + [1] == reference(text)


def test_special_tokens_and_very_long_spaces():
    assert encoder().encode("a <|endoftext|> b").tolist().count(50256) == 1
    assert len(encoder().encode("a" + " " * 1_000_000 + "b"))


@pytest.mark.parametrize("length", [64, 2048])
def test_windows_cover_every_token_once(spark, reference, length):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit("x")).repartition(5)
    cut = cut_into_windows(df, length=length)
    pieces = cut.collect()
    by_doc = {}
    for p in pieces:
        assert len(p["ids"]) == 4 * p["length"]
        by_doc.setdefault(p["doc_id"], []).append(p)
    for key, text in rows:
        if key != 70:
            own = sorted(by_doc[key], key=lambda p: p["start"])
            assert [p["start"] for p in own] == np.cumsum([0] + [p["length"] for p in own])[:-1].tolist()
            assert np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist() == reference(text)
            assert {p["doc_tokens"] for p in own} == {len(reference(text))}
    total = sum(len(reference(t)) for _, t in rows)
    assert sorted(p["sequence_id"] * length + p["offset"] for p in pieces)[0] == 0
    place = 0
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert (p["sequence_id"], p["offset"]) == divmod(place, length)
        place += p["length"]
    assert place == total
    whole = {r["sequence_id"]: r["ids"] for r in assemble(cut, length).collect()}
    assert sorted(whole) == list(range(-(-total // length))) and {len(x) for x in whole.values()} == {4 * length}


def test_packed_matrices_give_back_every_document(spark, reference):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("id", F.lit(0)).repartition(2)
    got, used, filled = {}, 0, 0
    for m in pack_documents(df, length=256).collect():
        ids = np.frombuffer(m["ids"], "<u4").reshape(m["n_rows"], 256)
        positions = np.frombuffer(m["positions"], "<u4").reshape(ids.shape)
        lengths = np.diff(m["cu_seqlens"])
        at = dict.fromkeys(range(m["n_rows"]), 0)
        for row, doc, start, n in zip(m["segment_row"], m["segment_doc"], m["segment_start"], lengths):
            assert positions[row, at[row]:at[row] + n].tolist() == list(range(n))
            got.setdefault(doc, []).append((start, ids[row, at[row]:at[row] + n].tolist()))
            at[row] += n
        for row, n in at.items():
            assert not ids[row, n:].any()
        used, filled = used + ids.size, filled + int(lengths.sum())
    assert {k: sum((x for _, x in sorted(v)), []) for k, v in got.items() if k != 70} == {
        k: reference(t) for k, t in rows if k != 70}
    assert [x for _, x in got[70]] == [reference("twice")] * 2
    assert filled > 0.97 * used


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 100), max_size=60))
def test_best_fit_matches_a_plain_search(sizes):
    space, count = [], 0
    for s in sorted(sizes, reverse=True):
        fits = [x for x in space if x >= s]
        if fits:
            space.remove(min(fits))
            space.append(min(fits) - s)
        else:
            space.append(100 - s)
            count += 1
    got = best_fit(np.array(sizes, np.int64), 100)
    assert sorted(100 - sum(sizes[k] for k in seq) for seq in got) == sorted(space) and len(got) == count
    assert sorted(k for seq in got for k in seq) == list(range(len(sizes)))


def test_no_rows(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert cut_into_windows(df).count() == 0 and pack_documents(df).count() == 0
