"""Training sequences of one length, cut from all documents laid end to end.

A first pass turns every text into token ids, stores them and sums the
tokens of each partition. Sums of the partitions before it give a partition,
and so each document, its place in the whole corpus. A second pass cuts
every document where a sequence ends, each on its own: no order has to be
kept and nothing is shuffled. Only the last sequence is not full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotkit.llm.tokens import document_ids
from depotkit.session import fresh_path


def cut_into_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 2048,
                     vocabulary: str | None = None, end: int = 1) -> DataFrame:
    """One row per piece of a document within one sequence: its id, ``start``
    (tokens of the document before it), ``length``, ``ids`` (little-endian
    unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` there.

    Every row of ``docs`` is a document, repeated ones too, closed by the
    ``end`` id; NULL and empty texts are that id alone. Other columns are
    ignored. ``vocabulary`` names the vocabulary file.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_col].dataType.simpleString()
    path = fresh_path(spark, "window-tokens")
    (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
         .mapInArrow(lambda batches: _tokenise(batches, vocabulary, end),
                     f"id {id_type}, part int, before long, doc_tokens long, ids binary")
         .write.option("compression", "zstd").parquet(path))
    tokens = spark.read.parquet(path)
    # one row per partition, however many documents there are
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total")).select(
        "part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    return (tokens.join(F.broadcast(parts), "part").select("id", (F.col("base") + F.col("before")).alias("place"), "doc_tokens", "ids")
                  .mapInArrow(lambda batches: _cut(batches, length),
                              f"id {id_type}, start long, length long, ids binary, doc_tokens long, "
                              "sequence_id long, offset long")
                  .withColumnRenamed("id", id_col))


def assemble(pieces: DataFrame, length: int = 2048, pad: int = 0) -> DataFrame:
    """``sequence_id`` and ``ids`` of whole sequences, the last one filled up
    with the ``pad`` id."""
    filler = F.lit(bytearray(np.uint32(pad).astype("<u4").tobytes()))
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(bytearray()), lambda all_, piece: F.concat(all_, piece["ids"]))
    return pieces.groupBy("sequence_id").agg(joined.alias("ids")).select(
        "sequence_id", F.rpad("ids", F.lit(4 * length), filler).alias("ids"))


def _tokenise(batches: Iterator[pa.RecordBatch], vocabulary: str | None, end: int) -> Iterator[pa.RecordBatch]:
    part, before = TaskContext.get().partitionId(), 0
    for keys, texts in document_ids(batches, vocabulary, end):
        length = np.array([len(ids) for ids in texts], np.int64)
        at = before + np.cumsum(length) - length
        before += int(length.sum())
        yield pa.RecordBatch.from_arrays(
            [keys, pa.array(np.full(len(keys), part, np.int32)), pa.array(at), pa.array(length),
             pa.array([_narrow(ids) for ids in texts], pa.binary())], ["id", "part", "before", "doc_tokens", "ids"])


def _narrow(ids: np.ndarray) -> bytes:
    """Two bytes an id where all fit, else four; the count tells which."""
    return (ids.astype("<u2") if ids.max() < 1 << 16 else ids).tobytes()


def _cut(batches: Iterator[pa.RecordBatch], length: int, rows: int = 1000) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for first in range(0, whole.num_rows, rows):
            batch = whole.slice(first, rows)
            place, total = (np.asarray(batch.column(c)) for c in ("place", "doc_tokens"))
            opens, closes = place // length, (place + total - 1) // length
            pieces = closes - opens + 1
            owner = np.repeat(np.arange(len(place)), pieces)
            sequence = opens[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = np.maximum(sequence * length - place[owner], 0)
            stop = np.minimum((sequence + 1) * length - place[owner], total[owner])
            ids = [np.frombuffer(x, "<u2" if len(x) == 2 * n else "<u4").astype("<u4")
                   for x, n in zip(batch.column("ids").to_pylist(), total)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(owner)), pa.array(start), pa.array(stop - start),
                 pa.array([ids[k][a:b].tobytes() for k, a, b in zip(owner, start, stop)], pa.binary()),
                 pa.array(total[owner]), pa.array(sequence), pa.array(place[owner] + start - sequence * length)],
                ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
