"""Language identification on texts made up from two invented languages."""

import random

import numpy as np
import pytest

from depotkit.llm import byte_network
from depotkit.llm.language import identify_languages, keep_known_languages, learn_languages

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["schö", "ngt", "erf", "üb"]}


def made_up_text(rnd, lang, words):
    return " ".join("".join(rnd.choices(SYLLABLES[lang], k=rnd.randrange(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    rnd = random.Random(0)
    rows = [(k, made_up_text(rnd, lang, 30), lang) for k in range(300) for lang in SYLLABLES]
    rows += [(1, None, "aa"), (2, "kalo", None), (3, "", "bb")]
    return learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_held_out_accuracy_and_odd_texts(spark, model):
    rnd = random.Random(9)
    rows = [(k, made_up_text(rnd, lang, rnd.choice([3, 40, 4000])), lang) for k, lang in enumerate(["aa", "bb"] * 60)]
    odd = [(900, None), (901, ""), (902, "12 %% 3\n"), (903, "東"), (905, "ka"), (905, "ka")]
    df = spark.createDataFrame([(*r[:2], "x") for r in rows] + [(*r, None) for r in odd],
                               "doc_id long, text string, lang_pred string").repartition(3)
    got = identify_languages(df, model).collect()
    assert len(got) == len(rows) + len(odd)
    by_id = {r["doc_id"]: r for r in got}
    assert np.mean([by_id[k]["lang_pred"] == lang for k, _, lang in rows]) > 0.97
    assert {by_id[k]["lang_pred"] for k in (900, 901, 902)} == {"und"} and by_id[905]["lang_pred"] == "aa"
    assert all(0 <= r["score"] <= 1 for r in got)
    kept = keep_known_languages(df, model)
    assert kept.columns == df.columns
    assert kept.where("doc_id IN (900, 901, 902)").count() == 0 and kept.where("doc_id = 905").count() == 2
    assert kept.where("doc_id < 120").count() == 120


def test_without_labels_or_rows(spark, model):
    df = spark.createDataFrame([(1, "kalo", None)], "doc_id long, text string, lang string")
    assert learn_languages(df) is None
    assert [r["lang_pred"] for r in identify_languages(df, None).collect()] == ["und"]
    assert identify_languages(df.limit(0), model).count() == 0


def test_gradients_match_differences():
    rnd = np.random.default_rng(1)
    draw = lambda *shape: rnd.normal(0, 0.4, shape)
    layer = lambda: byte_network.Layer(draw(256, 9), draw(3, 9), draw(3, 2))
    net = byte_network.Network(["a", "b"], layer(), layer(), draw(2))
    text, label = rnd.integers(0, 4, (6, 5)).astype(np.uint8), np.array([0, 1, 1, 0, 1])
    weight = np.ones((6, 5))
    weight[4:, 0] = 0
    found = byte_network.gradients(net, text, label, weight)[1]
    for w, g in zip(net.weights(), found):
        at = tuple(x[0] for x in np.nonzero(np.abs(g) == np.abs(g).max()))
        before = w[at]
        w[at] = before + 1e-3
        above = byte_network.gradients(net, text, label, weight)[0]
        w[at] = before - 1e-3
        below = byte_network.gradients(net, text, label, weight)[0]
        w[at] = before
        assert (above - below) / 2e-3 == pytest.approx(g[at], rel=0.02)


def test_windows_read_like_whole_sequences(model):
    """Inside one window the fast reader gives what the training pass gives."""
    raw = np.frombuffer("kalomi schöngt üb tu".encode(), np.uint8)
    owner, begin, size = byte_network.windows(np.array([0, 8, 8, len(raw)]))
    share = byte_network.position_shares(model, raw, begin, size)
    for k, (b, n) in enumerate(zip(begin, size)):
        text = raw[b:b + n, None]
        ahead = byte_network._forward(model.ahead, text)[0]
        back = byte_network._forward(model.back, text[::-1])[0][::-1]
        want = byte_network._softmax(ahead @ model.ahead.score + back @ model.back.score + model.bias)[:, 0]
        assert np.allclose(share[:n, k], want, atol=1e-4) and not share[n:, k].any()
    assert sorted(owner) == [0, 2]
