"""Language of every document, from a recurrent network over its bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotkit.llm import byte_network
from depotkit.llm.byte_network import Network
from depotkit.llm.text import bound_batches, byte_slices

UNKNOWN = "und"


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", texts: int = 1500,
                    excerpts: int = 3, length: int = 96) -> Network | None:
    """Fit the network to a sample of the labelled documents: about ``texts``
    of each language, drawn at random, and from each ``excerpts`` of
    ``length`` characters. The sample is of the same size for any corpus.
    Rows without text or label are left out; None if no others exist.
    """
    known = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "text != '' AND lang IS NOT NULL")
    share = {r["lang"]: min(1.0, texts / r["count"]) for r in known.groupBy("lang").count().collect()}
    if not share:
        return None
    drawn = F.rand(7) < F.create_map(*[F.lit(x) for pair in share.items() for x in pair])[F.col("lang")]
    place = lambda k: (F.abs(F.xxhash64(F.length("text"), F.substring("text", 1, 40), F.lit(k)))
                       % F.greatest(F.length("text") - length, F.lit(1)) + 1).cast("int")
    rows = known.where(drawn).select("lang", F.array(*[
        F.substring(F.col("text"), place(k), F.lit(length)) for k in range(excerpts)]).alias("parts")).collect()
    rows.sort()
    return byte_network.train([p.encode() for r in rows for p in r["parts"]],
                              [r["lang"] for r in rows for _ in r["parts"]], length=length)


def identify_languages(docs: DataFrame, model: Network | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``lang_pred``, ``score`` and ``lang_shares``.

    The network labels every byte of the whole text; ``lang_shares`` is the
    mean distribution over all of them, ``lang_pred`` its largest entry and
    ``score`` that entry's value. A text that is NULL or has no letter, or
    any text without a model, is ``und`` with score 0. Other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        lambda batches: _identify(batches, model),
        f"id {id_type}, lang_pred string, score double, lang_shares map<string, float>").withColumnRenamed("id", id_col)


def keep_known_languages(docs: DataFrame, model: Network | None, id_col: str = "doc_id", text_col: str = "text",
                         min_score: float = 0.35) -> DataFrame:
    """``docs`` without those whose text has no language: no letters at all,
    or no language with a share of ``min_score``. Without a model, as from
    documents without labels, all stay."""
    if model is None:
        return docs

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(text_col)
            found = _identify([pa.RecordBatch.from_arrays([text, text], ["id", "text"])], model)
            fits = [name != UNKNOWN and score >= min_score for part in found for name, score in
                    zip(part.column("lang_pred").to_pylist(), part.column("score").to_pylist())]
            yield batch.filter(pa.array(fits, pa.bool_()))

    bound_batches(docs.sparkSession)
    return docs.mapInArrow(keep, docs.schema)


def text_shares(model: Network, raw: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Mean label distribution over all positions of each text."""
    sums = np.zeros((len(at) - 1, len(model.labels)))
    owner, begin, size = byte_network.windows(at)
    for first in range(0, len(owner), byte_network.BLOCK):
        now = slice(first, first + byte_network.BLOCK)
        share = byte_network.position_shares(model, raw, begin[now], size[now]).sum(0)
        for k in range(len(model.labels)):
            sums[:, k] += np.bincount(owner[now], share[:, k], len(sums))
    return sums / np.maximum(np.diff(at), 1)[:, None]


def _identify(batches: Iterator[pa.RecordBatch], model: Network | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text")
        worded = np.asarray(pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False))
        for first, raw, at in byte_slices(texts):
            n = len(at) - 1
            names = model.labels if model else []
            share = text_shares(model, raw, at) if model else np.zeros((n, 0))
            known = worded[first:first + n] & bool(names)
            best = share.argmax(1) if names else np.zeros(n, int)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(first, n),
                 pa.array([names[k] if ok else UNKNOWN for k, ok in zip(best, known)]),
                 pa.array([min(float(share[i, k]), 1.0) if ok else 0.0 for i, (k, ok) in enumerate(zip(best, known))]),
                 pa.array([list(zip(names, s)) if ok else [] for s, ok in zip(share.tolist(), known)],
                          pa.map_(pa.string(), pa.float32()))],
                ["id", "lang_pred", "score", "lang_shares"])
