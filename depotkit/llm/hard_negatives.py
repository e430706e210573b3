"""Hard negatives for contrastive training: rows of another label that score
close below an anchor's positives.

1. Anchors are scored against all rows in tiles: a task holds a block of
   anchors and streams its share of the rows past them. Of each tile only the
   best positives leave, then only the first negatives of each positive's
   window, so the shuffle grows with the anchors, not with the pairs.
2. These scores are dealt out by anchor and sorted by anchor, descending score
   and id. One pass over the sorted rows opens a window at every positive and
   emits the negatives that fall into it. An anchor's rows are never gathered.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotkit.session import shuffle_partitions, stored

# Anchors that a task holds, and rows scored against them at once
HELD_ANCHORS = 4096
CHUNK_ROWS = 1024
MINED = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")


def mine_hard_negatives(vectors: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", positives: int = 5, negatives: int = 10,
                        least_percent: int = 30, most_percent: int = 90, scale: int = 256) -> DataFrame:
    """For each anchor and each of its first ``positives`` rows of the same
    label, the first ``negatives`` rows of other labels that score from
    ``least_percent`` to ``most_percent`` of that positive.

    ``anchors`` is a condition on ``vectors``. A component x counts as
    floor(``scale`` * x), and a score is the inner product of these whole
    numbers. Higher scores come first, ties by smaller id. An anchor is never
    its own positive. A positive below 0 has no negatives.

    Rows without an id, label or vector, or with a component that is NULL or
    not finite, take no part. Rows with the same id count once, as the one
    with the smallest label, then vector. A shorter vector counts as filled
    up with zeros. Other columns are ignored. Scores must fit 64 bits.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"),
                          F.coalesce(anchors, F.lit(False)).alias("anchor"))
    usable = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = (rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & usable)
                .select("id", "anchor", "label", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector")))
    rows = stored(rows.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*"),
                  "mining-rows")

    found = stored(_tiles(rows, rows.where("anchor").withColumn("positives", F.lit(None).cast("array<long>")))
                   .mapInArrow(functools.partial(_best_positives, count=positives), "anchor long, id long, score long"),
                   "mining-positives")
    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    found = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives).drop("place")
    goals = found.where("score >= 0").groupBy("anchor").agg(F.sort_array(F.collect_set("score")).alias("positives"))
    wanted = rows.where("anchor").join(goals.withColumnRenamed("anchor", "id"), "id")
    near = _tiles(rows, wanted).mapInArrow(
        functools.partial(_best_negatives, count=negatives, least=least_percent, most=most_percent),
        "anchor long, id long, score long")

    scores = found.withColumn("negative", F.lit(False)).unionByName(near.withColumn("negative", F.lit(True)))
    return (scores.repartition(shuffle_partitions(vectors.sparkSession), "anchor")
                  .sortWithinPartitions("anchor", F.desc("score"), "negative", "id")
                  .mapInArrow(functools.partial(_windows, count=negatives, least=least_percent, most=most_percent), MINED))


def _tiles(rows: DataFrame, anchors: DataFrame) -> DataFrame:
    """Every pair of a block of anchors and a share of the rows in a partition
    of its own: first the anchors, then the rows in order of id."""
    blocks = max(1, -(-anchors.count() // HELD_ANCHORS))
    shares = max(1, -(-shuffle_partitions(rows.sparkSession) // blocks))
    spread = F.xxhash64("id")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    held = anchors.select("id", "label", "vector", "positives", F.lit(False).alias("streamed"),
                          F.pmod(spread, F.lit(blocks)).alias("block"), every(shares).alias("share"))
    streamed = rows.select("id", "label", "vector", F.lit(None).cast("array<long>").alias("positives"),
                           F.lit(True).alias("streamed"), F.pmod(spread, F.lit(shares)).alias("share"),
                           every(blocks).alias("block"))
    return (held.unionByName(streamed)
                .withColumn("tile", (F.col("block") * shares + F.col("share")).cast("int"))
                .repartitionById(blocks * shares, "tile").sortWithinPartitions("streamed", "id")
                .select("id", "label", "vector", "positives", "streamed"))


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of whole numbers as rows of equal length."""
    length = np.diff(np.asarray(column.offsets))
    out = np.zeros((len(column), int(length.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < length[:, None]] = np.asarray(column.flatten())
    return out


def _products(rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Exact inner products, in the fastest type that holds every partial sum."""
    width = min(rows.shape[1], anchors.shape[1])
    rows, anchors = rows[:, :width], anchors[:, :width]
    most = width * int(np.abs(rows).max(initial=0)) * int(np.abs(anchors).max(initial=0))
    kind = np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64
    return (rows.astype(kind) @ anchors.astype(kind).T).astype(np.int64, copy=False)


class _Best:
    """The first ``count`` rows of each anchor by descending score, then id.
    Rows must be added in order of id, so a later tie never comes first."""

    def __init__(self, anchors: int, count: int):
        self.count = count
        self.floor = np.full(anchors, np.iinfo(np.int64).min)
        self.anchor = self.id = self.score = np.zeros(0, np.int64)

    def add(self, wanted: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        row, anchor = np.nonzero(wanted & (scores > self.floor))
        if not len(row):
            return
        self.anchor = np.concatenate((self.anchor, anchor))
        self.id = np.concatenate((self.id, ids[row]))
        self.score = np.concatenate((self.score, scores[row, anchor]))
        order = np.lexsort((self.id, -self.score, self.anchor))
        owner = self.anchor[order]
        place = np.arange(len(order)) - np.searchsorted(owner, owner)
        order = order[place < self.count]
        self.anchor, self.id, self.score = self.anchor[order], self.id[order], self.score[order]
        last = place[place < self.count] == self.count - 1
        self.floor[self.anchor[last]] = self.score[last]


def _scored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The held anchors with their labels and positives once, then chunks of
    rows with their ids, labels and scores."""
    held: list[pa.RecordBatch] = []
    size = 32  # small at first: until each anchor has its best rows, most rows are candidates
    for batch in batches:
        own = np.asarray(batch.column("streamed"))
        if not own.all():
            held.append(batch.slice(0, int(np.argmax(own)) if own.any() else len(own)))
        batch = batch.slice(int(np.argmax(own))) if own.any() else batch.slice(0, 0)
        if not held or not batch.num_rows:
            continue
        if isinstance(held, list):
            held = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            anchors = _matrix(held.column("vector"))
            yield np.asarray(held.column("id")), np.asarray(held.column("label")), held.column("positives")
        at = 0
        while at < batch.num_rows:
            part = batch.slice(at, size)
            at, size = at + size, min(2 * size, CHUNK_ROWS)
            yield np.asarray(part.column("id")), np.asarray(part.column("label")), _products(_matrix(part.column("vector")), anchors)


def _pairs(anchors: np.ndarray, best: list[_Best]) -> pa.RecordBatch:
    """What was found for the anchors, each pair once."""
    anchor, ids, score = (np.concatenate([getattr(b, c) for b in best]) for c in ("anchor", "id", "score"))
    _, once = np.unique(np.stack((anchor, ids)), axis=1, return_index=True)
    return pa.RecordBatch.from_arrays([pa.array(anchors[anchor[once]]), pa.array(ids[once]), pa.array(score[once])],
                                      ["anchor", "id", "score"])


def _best_positives(batches: Iterator[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
    scored = _scored(batches)
    anchors, labels, _ = next(scored, (None,) * 3)
    if anchors is not None:
        best = _Best(len(anchors), count)
        for ids, own, scores in scored:
            best.add((own[:, None] == labels) & (ids[:, None] != anchors), ids, scores)
        yield _pairs(anchors, [best])


def _best_negatives(batches: Iterator[pa.RecordBatch], count: int, least: int, most: int) -> Iterator[pa.RecordBatch]:
    scored = _scored(batches)
    anchors, labels, goals = next(scored, (None,) * 3)
    if anchors is not None:
        goal = _matrix(goals)
        goal[np.arange(goal.shape[1]) >= np.diff(np.asarray(goals.offsets))[:, None]] = -1  # no window
        best = [_Best(len(anchors), count) for _ in range(goal.shape[1])]
        for ids, own, scores in scored:
            other = own[:, None] != labels
            for k, window in enumerate(best):
                low, high = -(-least * goal[:, k] // 100), most * goal[:, k] // 100
                window.add(other & (goal[:, k] >= 0) & (scores >= low) & (scores <= high), ids, scores)
        yield _pairs(anchors, best)


def _windows(batches: Iterator[pa.RecordBatch], count: int, least: int, most: int) -> Iterator[pa.RecordBatch]:
    """Walk the sorted scores. Only the open windows of one anchor are held."""
    anchor, open_windows = None, []
    for batch in batches:
        out = []
        for now, other, score, negative in zip(*(batch.column(c).to_pylist() for c in ("anchor", "id", "score", "negative"))):
            if now != anchor:
                anchor, open_windows = now, []
            if not negative:
                open_windows.append([other, score, 0])
                continue
            for window in open_windows:
                positive, best, rank = window
                if rank < count and least * best <= 100 * score <= most * best:
                    window[2] += 1
                    out.append((anchor, positive, rank + 1, other, best, score))
        if out:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int32() if k == 2 else pa.int64()) for k, c in enumerate(zip(*out))],
                ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])
