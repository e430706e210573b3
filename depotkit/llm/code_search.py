"""Exact nearest neighbours among binary codes by multi-index hashing.

A code is cut into segments of 16 bits. Two codes that differ in ``d`` bits
agree in some segment to within ``d // segments`` bits, so a query looks its
segments up in one index per segment, first exactly and then with more and
more bits flipped. It stops once its k-th best distance is one that every
nearer code would have been found at.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotkit.session import shuffle_partitions, stored

SHARD_CODES = 1 << 20  # most codes in one index
LEAST_CODES = 1 << 12  # fewer aren't worth a task of their own


def nearest_codes(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                  k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries``, by
    Hamming distance of the signs of their numbers: query id, ``rank``,
    ``neighbour_id`` and ``distance``.

    Equal distances rank by the smaller id; a row is no neighbour of itself.
    Rows without id or vector, with an empty vector or a NULL in it take no part. Codes
    are compared with codes of the same length only. Repeated rows count
    once; other columns are ignored.
    """
    spark = vectors.sparkSession
    codes = _codes(vectors, id_col, vector_col)
    # of equal codes only the k + 1 smallest ids can be anyone's neighbours
    base = stored(codes.groupBy("code", (F.xxhash64("id") % 64).alias("salt"))
                       .agg(F.slice(F.sort_array(F.collect_set("id")), 1, k + 1).alias("ids"))
                       .groupBy("code").agg(F.slice(F.sort_array(F.flatten(F.collect_list("ids"))), 1, k + 1).alias("ids")),
                  "search-codes")
    asked = stored(_codes(queries, id_col, vector_col), "search-queries")
    count = base.count()
    shards = max(1, -(-count // SHARD_CODES), min(shuffle_partitions(spark), count // LEAST_CODES))
    id_type = vectors.schema[id_col].dataType.simpleString()
    found = (_dealt(base, asked, shards).repartitionById(shards, "shard").sortWithinPartitions("shard", "asks")
                 .mapInArrow(lambda batches: _search(batches, k), f"query {id_type}, neighbour_id {id_type}, distance int"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy("distance", "neighbour_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
                 .select(F.col("query").alias(id_col), "rank", "neighbour_id", "distance"))


def _dealt(base: DataFrame, asked: DataFrame, shards: int) -> DataFrame:
    """Every code in one shard, every query in each of them."""
    own = F.pmod(F.xxhash64("code"), F.lit(shards)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    return base.select(own.alias("shard"), F.lit(False).alias("asks"), "code", "ids").unionByName(
        asked.select(every.alias("shard"), F.lit(True).alias("asks"), "code", F.array("id").alias("ids")))


def _codes(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Distinct ids with their code: a string of one bit per number."""
    bits = F.array_join(F.transform("vector", lambda x: F.when(x > 0, F.lit("1")).otherwise("0")), "")
    return (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
                   .where("id IS NOT NULL AND size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)")
                   .select("id", bits.alias("code")).distinct())


@functools.lru_cache
def flips(bits: int) -> np.ndarray:
    """All 16-bit numbers with so many bits set."""
    return np.array([sum(1 << b for b in c) for c in itertools.combinations(range(16), bits)], np.uint16)


class SegmentIndex:
    """Codes (rows of 16-bit segments) by the value of each segment."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = [np.argsort(c, kind="stable") for c in codes.T]
        self.start = [np.searchsorted(c[o], np.arange((1 << 16) + 1)) for c, o in zip(codes.T, self.order)]

    def nearest(self, query: np.ndarray, enough) -> tuple[np.ndarray, np.ndarray]:
        """Codes (as row numbers) and distances, complete up to the first
        covered distance at which ``enough(rows, distances, covered)`` holds."""
        segments = self.codes.shape[1]
        seen = np.zeros(len(self.codes), bool)
        rows, distances = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for radius in range(17):
            for segment in range(segments):
                value = query[segment] ^ flips(radius)
                start, stop = self.start[segment][value], self.start[segment][value.astype(np.int64) + 1]
                hit = np.flatnonzero(stop > start)
                new = np.concatenate([self.order[segment][a:b] for a, b in zip(start[hit], stop[hit])] or [rows[:0]])
                new = new[~seen[new]]
                seen[new] = True
                rows = np.concatenate((rows, new))
                distances = np.concatenate((distances, np.bitwise_count(self.codes[new] ^ query).sum(1, dtype=np.int64)))
                # this segment is searched to `radius`, later ones to one bit less
                if enough(rows, distances, segments * radius + segment):
                    return rows, distances
        return rows, distances


def _segments(codes: list[str]) -> np.ndarray:
    bits = np.array([list(c.encode()) for c in codes], np.uint8) - ord("0")
    packed = np.packbits(np.pad(bits, ((0, 0), (0, -bits.shape[1] % 16))), axis=1)
    return packed.view(np.uint16)


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Answer the queries of each shard, whose codes come first."""
    shard, codes, ids, index = None, [], [], {}
    for batch in batches:
        found: list[tuple] = []
        for now, asks, code, own in zip(*(batch.column(c).to_pylist() for c in ("shard", "asks", "code", "ids"))):
            if now != shard:
                shard, codes, ids, index = now, [], [], {}
            if not asks:
                codes.append(code)
                ids.append(own)
                continue
            if codes:  # the first query of the shard: build an index per length
                for size in {len(c) for c in codes}:
                    rows = [r for r, c in enumerate(codes) if len(c) == size]
                    index[size] = SegmentIndex(_segments([codes[r] for r in rows])), [ids[r] for r in rows]
                codes = []
            if len(code) in index:
                found += _answer(*index[len(code)], code, own[0], k)
        if found:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*found), [batch.schema.field("ids").type.value_type] * 2 + [pa.int32()])],
                ["query", "neighbour_id", "distance"])


def _answer(index: SegmentIndex, ids: list[list], code: str, asked, k: int) -> list[tuple]:
    held = np.array([len(x) for x in ids])

    def enough(rows: np.ndarray, distances: np.ndarray, covered: int) -> bool:
        return held[rows[distances <= covered]].sum() > k  # one of them may be the query itself

    rows, distances = index.nearest(_segments([code])[0], enough)
    if len(rows) > k:  # leave out what can't be among the nearest before sorting
        near = distances <= np.partition(distances, k)[k]
        rows, distances = rows[near], distances[near]
    found = sorted((int(d), other) for r, d in zip(rows, distances) for other in ids[r] if other != asked)
    return [(asked, other, d) for d, other in found[:k]]
