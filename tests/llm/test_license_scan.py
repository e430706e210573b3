"""Licence phrases against a search in Python, on made-up texts."""

import math
import random
import re

from depotkit.llm.license_scan import LEAST_SHARE, NOTICES, PHRASES, RARE_WORDS, scan_licenses

FOLD = {i: i + 32 for i in range(65, 91)}


def expected(text):
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(FOLD))
    at = {p: [k for k in range(len(w)) if w[k:k + len(p.split())] == p.split()] for p in PHRASES}
    every = sum(at.values(), [])
    return (len(w), len(every), min(every, default=None), max(every, default=None),
            ",".join(sorted(PHRASES[p] for p in at if at[p])))


def test_phrases_and_notices(spark):
    rnd = random.Random(1)
    words = ["cc", "by", "BY", "General", "public", "license", "all", "rights", "reserved", "é", "x1", "by\u212a"]
    texts = [rnd.choice([" ", "-", ", "]).join(rnd.choices(words, k=rnd.randrange(60))) for _ in range(300)]
    texts += [None, "", "CC-BY cc by", "All rights reserved.", "ÀLL rights reserved", "all " * 20000 + "rights reserved", "_cc_by_"]
    notices = [(f"Some prose here. {text.title()}. More of it {k}.", label) for k, (label, text, _) in enumerate(NOTICES)]
    rows = list(enumerate(texts + [t for t, _ in notices] + ["the license of mit is here under the released", "plain prose"]))
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, words string").repartition(3)
    got = {r["doc_id"]: r for r in scan_licenses(df).collect()}
    for k, text in rows:
        r = got[k]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == expected(text), text
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1
    for k, (_, label) in enumerate(notices, len(texts)):
        assert label in got[k]["labels"].split(",") and got[k]["score"] > 0.9
    assert [got[len(rows) - k]["labels"] for k in (1, 2)] == ["", ""]


def test_every_notice_of_a_file_is_found(spark):
    files = [[0, 1, 6], [1, 7, 8], range(len(NOTICES))]  # made-up licence files that hold several notices
    texts = [(k, "\n\nand further\n".join(NOTICES[n][1] for n in held)) for k, held in enumerate(files)]
    got = {r["doc_id"]: r for r in scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    for k, held in enumerate(files):
        labels = set(got[k]["labels"].split(",")) - set(got[k]["base_labels"].split(","))
        assert labels == {NOTICES[n][0] for n in held}


def aligned_labels(texts, notices):
    """Labels of each text and its best share, by laying every notice on every place."""
    texts = [t.split() for t in texts]
    weight = lambda w: math.log((2 + len(texts)) / (1 + sum(w in t for t in texts)))
    rare = {}
    for label, text, _ in notices:
        own = text.split()
        by_weight = sorted(range(len(own)), key=lambda k: (-weight(own[k]), k))[:min(RARE_WORDS, -(-len(own) // 2))]
        rare[label] = {k: (own[k], weight(own[k])) for k in by_weight}
    out = []
    for t in texts:
        best = {}
        for label, text, phrase in notices:
            at, p = text[:text.index(phrase)].count(" "), phrase.split()
            for start in range(-len(text.split()), len(t)):
                if start + at < 0 or t[start + at:start + at + len(p)] != p:
                    continue
                agree = sum(v for k, (w, v) in rare[label].items() if 0 <= start + k < len(t) and t[start + k] == w)
                best[label] = max(best.get(label, 0), agree / sum(v for _, v in rare[label].values()))
        found = {k: v for k, v in best.items() if v >= LEAST_SHARE}
        out.append((",".join(sorted(found)), round(max(found.values(), default=0), 6)))
    return out


def test_own_notices_match_laying_them_on_every_place(spark):
    rnd = random.Random(4)  # made-up licences, several in a file, some with words changed
    words = [f"w{k}" for k in range(150)]
    notices = []
    for k in range(8):
        text = rnd.choices(words, k=rnd.randrange(5, 60))
        at = rnd.randrange(len(text) - 2)
        notices.append((f"own-{k}", " ".join(text), " ".join(text[at:at + 3])))
    texts = []
    for _ in range(120):
        held = [w for _, text, _ in rnd.sample(notices, rnd.randrange(4)) for w in [*text.split(), *rnd.choices(words, k=5)]]
        changed = rnd.choice([0, 0.03, 0.1])
        texts.append(" ".join(rnd.choice(words) if rnd.random() < changed else w for w in rnd.choices(words, k=9) + held))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    table = spark.createDataFrame([*notices, (None, "w1 w2", "w1"), ("no phrase", "w1 w2", None)], "label string, text string, phrase string")
    got = [(r["labels"], round(r["score"], 6)) for r in scan_licenses(docs, notices=table).orderBy("doc_id").collect()]
    assert got == aligned_labels(texts, notices)
    assert sum("," in labels for labels, _ in got) > 20


def test_repeated_rows_missing_ids_and_no_rows(spark):
    df = spark.createDataFrame([(1, "cc by"), (1, "cc by"), (None, "cc by"), (None, None)], "doc_id long, text string")
    assert sorted(r["n_base"] for r in scan_licenses(df).collect()) == [0, 1, 1, 1]
    assert scan_licenses(df.limit(0)).count() == 0
