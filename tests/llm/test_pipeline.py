"""The whole way from documents to training sequences, on made-up documents."""

import random
import tempfile

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from depotkit.llm.fixed_windows import assemble
from depotkit.llm.tokens import DEFAULT_VOCABULARY

WORDS = {"en": "the house stands near an old river and nobody knows who built it first".split(),
         "de": "das alte Haus steht am Fluss und niemand weiß wer es zuerst gebaut hat".split()}


@pytest.fixture(scope="module")
def data(spark):
    rnd = random.Random(6)
    rows = [(k, " ".join(rnd.choices(WORDS[lang], k=80)) + f" {k}", lang, f"s{k % 2}") for k in range(200) for lang in ["en" if k % 3 else "de"]]
    rows += [(300, rows[7][1].upper(), "en", "s0"), (301, rows[8][1] + " indeed", "en", "s0"), (302, "123 !!", None, "s0"), (303, None, None, "s1")]
    root = tempfile.mkdtemp(prefix="depotkit-pipeline-")
    spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{root}/documents.parquet")
    return root, dict((r[0], r[1]) for r in rows)


def test_stages_keep_clean_documents(spark, data):
    root, texts = data
    docs, kept = spark.read.parquet(f"{root}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r.doc_id for r in docs.collect()}
    assert kept["known_language"] == set(texts) - {302, 303}
    assert kept["without_copies"] == kept["known_language"] - {7}
    assert kept["without_near_copies"] == kept["without_copies"] - {301}
    assert kept["mixed"] == kept["without_near_copies"]


def test_sequences_hold_whole_documents(spark, data):
    import os
    root, texts = data
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    pieces = corpus_pipeline.run(spark, root)
    stream = np.concatenate([np.frombuffer(r.ids, "<u4") for r in assemble(pieces).orderBy("sequence_id").collect()])
    found = {tokenizer.decode(part.tolist()) for part in np.split(stream, np.flatnonzero(stream == 1) + 1) if len(part) > 1}
    assert {t for k, t in texts.items() if k not in (7, 301, 302, 303)} <= {f.removesuffix('"') for f in found}
