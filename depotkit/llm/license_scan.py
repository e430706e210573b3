"""Find licence notices in documents by the places of their rare words.

Known notices are indexed by those of their words that are rarest over the
whole corpus: which notice has it, and where. The words of each document are
looked up in this index. If a notice is there, its words stand at one distance
from their places in the notice, so places are intersected by that distance. A
notice counts if enough of its rare words agree on a distance and its key
phrase stands where that distance puts it. Phrases are found by their rarest
word, too.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotkit.llm.text import ascii_lower
from depotkit.session import stored

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that label a document wherever they stand.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Notices in common use: label, text, and the phrase that must be there.
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "redistribution and use in source and binary forms"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     "permission is hereby granted free of charge"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
]

# Indexed words of a notice: its rarer half, but no more than these
RARE_WORDS = 6
LEAST_SHARE = 0.6


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices: DataFrame | None = None) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_words``, ``n_base`` (places of
    the phrases in PHRASES), ``first_word`` and ``last_word`` (their smallest
    and largest start), ``base_labels``, ``labels`` (with those of notices)
    and ``score``.

    ``notices`` holds licence texts as ``label``, ``text`` and ``phrase``, a
    part of the text that must be there; by default those in NOTICES. They
    are kept in the driver's memory. Rows without a label or phrase are left out.

    Words are runs of ASCII digits, letters (A-Z lower-cased) and characters
    beyond ASCII. ``score`` is 1 with a base label, else the largest weighted
    share of a found notice's rare words, 0 if there is none. A NULL text is
    empty. Repeated rows and rows without an id are scanned each on its own;
    other columns are ignored.
    """
    spark = docs.sparkSession
    if notices is None:
        notices = spark.createDataFrame(NOTICES, "label string, text string, phrase string")
    known = [tuple(r) for r in notices.select("label", _words("text").alias("text"), _words("phrase").alias("phrase"))
                                      .where("label IS NOT NULL AND size(phrase) > 0").collect()]
    weight = _weights(docs.select(_words(text_col).alias("words")),
                      {w for _, text, phrase in known for w in text + phrase} | {w for p in PHRASES for w in p.split()})
    postings = _postings(known, weight)
    # word to look a phrase up by, and the words before it
    leads = []
    for phrase in sorted({tuple(phrase) for *_, phrase in known} | {tuple(p.split()) for p in PHRASES}):
        place = _rarest(phrase, weight)[0]
        leads.append((phrase[place], place, " ".join(phrase), len(phrase)))

    index = sorted({p[-2] for p in postings} | {lead[0] for lead in leads})
    hits = F.filter(F.transform("words", lambda w, k: F.struct(w.alias("word"), k.alias("at"))),
                    lambda x: F.array_contains(F.col("seen"), x["word"]))
    # used twice, `seen` is computed once a text; Spark would else repeat it for every word
    hits = F.when(F.size("seen") > 0, hits).otherwise(F.array().cast("array<struct<word: string, at: int>>"))
    scanned = stored(
        docs.select(F.col(id_col).alias("id"), _words(text_col).alias("words"))
            .withColumn("seen", F.array_intersect("words", F.lit(index))).withColumn("hits", hits)
            .select("id", F.size("words").cast("long").alias("n_words"), "hits", _phrases(leads).alias("phrases"))
            .withColumn("row", F.monotonically_increasing_id()), "license-words")

    table = stored(spark.createDataFrame(postings, "notice int, label string, phrase string, phrase_place int, whole double, "
                                                   "place int, word string, weight double"), "license-postings")
    found = stored(_notices(scanned, table), "license-found")
    label_of = F.create_map(*[F.lit(x) for pair in PHRASES.items() for x in pair])
    base = F.filter("phrases", lambda p: p["phrase"].isin(list(PHRASES)))
    labels = lambda c: F.array_join(F.array_sort(F.array_distinct(c)), ",")
    return (scanned.join(found, "row", "left")
                   .withColumn("places", F.transform(base, lambda p: p["start"].cast("long")))
                   .withColumn("base", F.transform(base, lambda p: label_of[p["phrase"]]))
                   .select(F.col("id").alias(id_col), "n_words", F.size("places").cast("long").alias("n_base"),
                           F.array_min("places").alias("first_word"), F.array_max("places").alias("last_word"),
                           labels(F.col("base")).alias("base_labels"),
                           labels(F.concat("base", F.coalesce("notices", F.array().cast("array<string>")))).alias("labels"),
                           F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score")))


def _words(text: str) -> Column:
    return F.regexp_extract_all(ascii_lower(F.coalesce(F.col(text), F.lit(""))), F.lit(WORD), F.lit(0))


def _weights(texts: DataFrame, words: set[str]) -> dict[str, float]:
    """How rare each of the ``words`` is among all texts: its inverse document frequency."""
    held = F.explode(F.array_intersect("words", F.lit(sorted(words))))
    counts = {r["word"]: r["count"] for r in texts.select(held.alias("word")).groupBy("word").count().collect()}
    total = texts.count()
    return {w: math.log((2 + total) / (1 + counts.get(w, 0))) for w in words}


def _rarest(words: list[str] | tuple[str, ...], weight: dict[str, float]) -> list[int]:
    """Places of the words, the rarest word's first."""
    return sorted(range(len(words)), key=lambda k: (-weight[words[k]], k))


def _postings(known: list[tuple], weight: dict[str, float]) -> list[tuple]:
    """Places of every notice's rare words, with the notice's label, its key
    phrase and that phrase's place, and the weight of all its rare words."""
    out = []
    for n, (label, text, phrase) in enumerate(known):
        at = next((k for k in range(len(text)) if text[k:k + len(phrase)] == phrase), None)
        if at is None:
            raise ValueError(f"the text of notice {label} lacks its phrase: {' '.join(phrase)}")
        rare = _rarest(text, weight)[:min(RARE_WORDS, -(-len(text) // 2))]
        whole = sum(weight[text[k]] for k in rare)
        out += [(n, label, " ".join(phrase), at, whole, k, text[k], weight[text[k]]) for k in rare]
    return out


def _phrases(leads: list[tuple]) -> Column:
    """Phrases of a document and their ``start``, checked word by word wherever
    ``hits`` has the word that leads to them."""
    listed = F.array(*[F.struct(F.lit(word).alias("word"), F.lit(before).alias("before"), F.lit(phrase).alias("phrase"),
                                F.lit(size).alias("size")) for word, before, phrase, size in leads])

    def standing(hit: Column) -> Column:
        start = lambda p: hit["at"] - p["before"]
        stands = lambda p: ((p["word"] == hit["word"]) & (start(p) >= 0)
                            & (F.array_join(F.slice("words", F.greatest(start(p), F.lit(0)) + 1, p["size"]), " ") == p["phrase"]))
        return F.transform(F.filter(listed, stands), lambda p: F.struct(p["phrase"].alias("phrase"), start(p).alias("start")))

    return F.flatten(F.transform("hits", standing))


def _notices(scanned: DataFrame, postings: DataFrame) -> DataFrame:
    """``row``, the labels of the ``notices`` found and the best ``share``."""
    looked_up = scanned.where("size(phrases) > 0").select("row", "phrases", F.explode("hits").alias("hit")).select("row", "phrases", "hit.*")
    aligned = (looked_up.join(postings, "word").withColumn("start", F.col("at") - F.col("place"))
                        .where("exists(phrases, p -> p.phrase = phrase AND p.start = start + phrase_place)")
                        .groupBy("row", "notice", "label", "whole", "start").agg(F.sum("weight").alias("agree"))
                        .withColumn("share", F.least(F.col("agree") / F.col("whole"), F.lit(1.0)))
                        .where(F.col("share") >= LEAST_SHARE))
    return aligned.groupBy("row").agg(F.collect_set("label").alias("notices"), F.max("share").alias("share"))
