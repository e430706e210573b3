"""Documents whose sets of word shingles nearly agree.

Two documents are linked when the Jaccard similarity of their distinct
shingles reaches a threshold; every document gets the group it is linked
into. No link is lost: blocks of candidates come from an exact prefix filter,
and the similarity within a block is computed by a prefix-tree join.

1. Each text becomes a set of 64-bit shingle hashes, read in ascending hash
   order. Equal sets share one 64-bit signature and count as one set from
   here on, so exact copies cost nothing further.
2. If two sets are similar, the first ``head`` hashes of each share at least
   ``common`` of them. The heads are counted over all documents: of each
   head, the ``common - 1`` most frequent hashes may be dropped and one
   shared hash still remains. This keeps passages that many documents quote
   out of the search, and most documents without a near copy leave here.
3. Sets that keep a common hash meet in the block of the hash's smallest
   holder. Near copies share most hashes, hence few blocks.
4. A hash that many short texts have in their heads makes a crowded block,
   though most of its sets have little else in common. The sets of such blocks
   are dealt again by all their hashes: of a whole set, only the few rarest
   ones are needed to meet every similar set.
5. Each block is joined with a prefix tree. A block of more than
   ``BLOCK_SETS`` sets is dealt into parts, and every two parts meet once.
6. Links become groups by connected components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotkit.llm.prefix_tree import similar_groups
from depotkit.llm.text import bound_batches, byte_slices, mix, shingles, words
from depotkit.operators.graph import link_components
from depotkit.session import passing_tables, shuffle_partitions, stored

BLOCK_SETS = 1000
CROWD = 100  # sets of a block that are joined without a closer look
PART_BYTES = 1 << 22  # of hashes that are counted in one task
DEALT = "part int, owners binary, sizes binary, tokens binary"


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          size: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` (size of its set)
    and ``component_id``, the smallest id among all documents reachable by
    links of at least ``percent`` / 100 similarity (50 to 100).

    Words are runs of characters other than ASCII white space, A-Z
    lower-cased. A text of fewer than ``size`` words is one shingle; a NULL
    text or one without words has none and is its own component. Rows without
    an id take the component of the others with the same text, NULL if there
    are none. Other columns are ignored.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must be from 50 to 100")
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema["id"].dataType
    sets = stored(docs.mapInArrow(lambda batches: _heads(batches, size, percent),
                                  f"id {id_type.simpleString()}, signature long, n_shingles long, head binary")
                      .drop("head"), "near-sets")  # heads are made again when they are dealt: they would fill the disk
    texts = stored(sets.where("n_shingles > 0").groupBy("signature").agg(F.min("id").alias("id")), "near-texts")
    tokens = sets.agg(F.sum("n_shingles")).first()[0] or 0
    # one function, so that a task needs one Python worker
    parts = _parts(docs.sparkSession, head(tokens, percent))
    heads = docs.mapInArrow(lambda batches: _deal(_heads(batches, size, percent), parts), DEALT)
    # the smallest similar set bounds what two heads have in common
    pairs = stored(_meeting(heads, parts, lambda n: common(-(-percent * n // 100), percent)), "near-candidates")
    met = stored(pairs.groupBy("leader").count().where("count > 1"), "near-leaders")

    wanted = (pairs.join(met, "leader").groupBy("signature").agg(F.max(F.col("count") > CROWD).alias("crowded"))
                   .join(texts, "signature").groupBy("id").agg(F.max("crowded").alias("crowded")))
    with passing_tables(docs.sparkSession) as passing:  # whole sets take far more disk than their groups
        whole = passing(docs.join(wanted, "id").select("text", "crowded")
                            .mapInArrow(lambda batches: _whole_sets(batches, size), "signature long, tokens binary, crowded boolean"), "near-members")
        blocks = stored(_blocks(_without_crowds(pairs, met, whole.where("crowded"), percent)), "near-blocks")
        members = whole.select("signature", "tokens").join(blocks, "signature")
        links = (members.repartition(shuffle_partitions(docs.sparkSession), "block").sortWithinPartitions("block")
                        .mapInArrow(lambda batches: _join_blocks(batches, percent), "a long, b long"))
        group = link_components(links, "a", "b").withColumnRenamed("node", "signature")

        named = texts.join(group, "signature", "left").select(
            "signature", "id", F.coalesce("component", "signature").alias("component"))
        first = named.groupBy("component").agg(F.min("id").alias("component_id"))
        label = stored(named.join(first, "component").select("signature", "component_id"), "near-labels")
    return (sets.where("n_shingles > 0").join(label, "signature", "left").select("id", "n_shingles", "component_id")
                .unionByName(sets.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id")))
                .withColumnRenamed("id", id_col))


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with
    the smallest id; rows without an id are kept."""
    bound_batches(docs.sparkSession)
    groups = near_duplicate_groups(docs, id_col, text_col, size, percent)
    dropped = groups.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    return docs.join(dropped, id_col, "left_anti").select(*docs.columns)


def spare(n: int, percent: int) -> int:
    """Tokens of a set of ``n`` that a similar set may lack."""
    return n - -(-percent * n // 100)


def common(n: int, percent: int) -> int:
    """Tokens that the heads of two similar sets share at least, if the
    smaller set has ``n``. Half of what may be missing balances the length of
    the heads against how few documents stay candidates."""
    return max(1, spare(n, percent) // 2)


def head(n: int, percent: int) -> int:
    return min(n, spare(n, percent) + common(n, percent))


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray, int]]:
    """Each text's batch, row, sorted distinct shingle hashes and signature."""
    for batch in batches:
        for first, raw, at in byte_slices(batch.column("text")):
            _, _, hashes, of = words(raw, at)
            every = shingles(hashes, size)
            for k in range(len(at) - 1):
                a, b = of[k], of[k + 1]
                own = np.unique(every[a:b - size + 1] if b - a >= size else shingles(hashes[a:b], size))
                yield batch, first + k, own, int(mix(own * np.uint64(3)).sum(dtype=np.uint64).view(np.int64))


def _heads(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Set size, signature and head of every text; copies within a task carry
    no head, as one is enough to count and find the set."""
    seen: set[int] = set()

    def out(batch: pa.RecordBatch, rows: list) -> pa.RecordBatch:
        at, signature, n, heads = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(at)), pa.array(signature, pa.int64()), pa.array(n, pa.int64()),
             pa.array(heads, pa.binary())], ["id", "signature", "n_shingles", "head"])

    last, rows = None, []
    for batch, row, own, signature in _sets(batches, size):
        if rows and (batch is not last or len(rows) >= 5000):
            yield out(last, rows)
            rows = []
        new = len(own) and signature not in seen
        if new:
            seen.add(signature)
        last = batch
        rows.append((row, signature, len(own), own[:head(len(own), percent)].tobytes() if new else None))
    if rows:
        yield out(last, rows)


def _whole_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    names, types = ["signature", "tokens", "crowded"], [pa.int64(), pa.binary(), pa.bool_()]
    rows: list[tuple[int, bytes, bool]] = []
    held = 0
    for batch, row, own, signature in _sets(batches, size):
        rows.append((signature, own.tobytes(), batch.column("crowded")[row].as_py()))
        held += own.nbytes
        if held > 1 << 24:
            yield _record(rows, names, types)
            rows, held = [], 0
    if rows:
        yield _record(rows, names, types)


def _record(rows: list, names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def _parts(spark: SparkSession, tokens: int) -> int:
    """Number of parts that so many hashes are dealt into."""
    return max(shuffle_partitions(spark), 8 * tokens // PART_BYTES)


def _meeting(dealt: DataFrame, parts: int, overlap: Callable[[int], int]) -> DataFrame:
    """``signature`` and ``leader``: the smallest holder of each hash that the
    set keeps and shares. Similar sets have ``overlap(n)`` of the dealt hashes
    in common at least, if one of them has ``n`` in all; so each may drop its
    most frequent ones but for the last of these."""
    holders = (dealt.repartitionById(parts, "part")
                    .mapInArrow(lambda batches: _count_holders(batches, overlap),
                                "signature long, token long, holders int, leader long, allowed int"))
    # `allowed`: how many of the hashes stay; those with one holder come first and need no block
    own = Window.partitionBy("signature")
    return (holders.withColumn("shared", F.count("*").over(own))
                   .withColumn("place", F.row_number().over(own.orderBy("holders", "token")))
                   .where("place <= allowed + shared").select("leader", "signature").distinct())


def _without_crowds(pairs: DataFrame, met: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` in which the ``sets`` of crowded blocks meet by the rarest of
    all their hashes instead. Two similar sets of such a block still meet."""
    tokens = sets.agg(F.sum(F.octet_length("tokens"))).first()[0]
    if not tokens:
        return pairs
    parts = _parts(pairs.sparkSession, tokens // 8)
    dealt = sets.mapInArrow(lambda batches: _deal(_small(batches), parts), DEALT)
    closer = stored(_meeting(dealt, parts, lambda n: -(-percent * n // 100)), "near-closer")
    return pairs.join(met.where(F.col("count") <= CROWD), "leader", "left_semi").unionByName(closer).distinct()


def _blocks(pairs: DataFrame) -> DataFrame:
    """``signature`` and ``block``: any two sets with one leader share a block."""
    parts = stored(pairs.groupBy("leader").count().where("count > 1")
                        .select("leader", F.ceil(F.col("count") / BLOCK_SETS).cast("int").alias("parts")), "near-parts")
    mine = F.pmod(F.xxhash64("signature"), F.col("parts")).cast("int")
    others = F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(
        F.array_except(F.sequence(F.lit(0), F.col("parts") - 1), F.array(mine)))
    return (pairs.join(parts, "leader").select("leader", "signature", mine.alias("mine"), F.explode(others).alias("other"))
                 .select("signature", F.xxhash64("leader", F.least("mine", "other"), F.greatest("mine", "other"))
                                       .alias("block")).distinct())


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole sets as heads, in batches of about PART_BYTES."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("tokens")).to_numpy(zero_copy_only=False), dtype=np.int64)
        edge = np.flatnonzero(np.diff(ends // PART_BYTES, prepend=-1, append=-1))
        for a, b in zip(edge, edge[1:]):
            own = batch.slice(a, b - a)
            n = pc.divide(pc.binary_length(own.column("tokens")), 8).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([own.column("signature"), n, own.column("tokens")], ["signature", "n_shingles", "head"])


def _deal(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Heads of many sets, cut by hash into ``parts`` packed columns, so that
    a row of the shuffle carries thousands of hashes."""
    for batch in batches:
        batch = batch.filter(batch.column("head").is_valid())
        if not batch.num_rows:
            continue
        heads = [np.frombuffer(h, np.uint64) for h in batch.column("head").to_pylist()]
        length = [len(h) for h in heads]
        tokens = np.concatenate(heads)
        owners = np.repeat(np.asarray(batch.column("signature")), length)
        sizes = np.repeat(np.asarray(batch.column("n_shingles")).astype(np.int32), length)
        part = (tokens % np.uint64(parts)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        owners, sizes, tokens, part = owners[order], sizes[order], tokens[order], part[order]
        edge = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1], [True])))
        yield _record([(int(part[a]), owners[a:b].tobytes(), sizes[a:b].tobytes(), tokens[a:b].tobytes())
                       for a, b in zip(edge, edge[1:])],
                      ["part", "owners", "sizes", "tokens"], [pa.int32(), pa.binary(), pa.binary(), pa.binary()])


def _grouped(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[int, list[dict]]]:
    """Rows of a sorted partition by key, one key in memory at a time."""
    now, rows = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if rows and row[key] != now:
                yield now, rows
                rows = []
            now = row[key]
            rows.append(row)
    if rows:
        yield now, rows


def _count_holders(batches: Iterator[pa.RecordBatch], overlap: Callable[[int], int]) -> Iterator[pa.RecordBatch]:
    """Hashes of one part that several sets hold, with their number and smallest holder."""
    packed = [[np.frombuffer(x.as_buffer(), t) for x in batch.column(c)] for batch in batches for c, t in
              (("owners", np.int64), ("sizes", np.int32), ("tokens", np.uint64))]
    if packed:
        owner, size, token = (np.concatenate(sum(packed[k::3], [])) for k in range(3))
        del packed
        order = np.lexsort((owner, token))
        owner, size, token = owner[order], size[order], token[order]
        new = np.concatenate(([True], (token[1:] != token[:-1]) | (owner[1:] != owner[:-1])))
        owner, size, token = owner[new], size[new], token[new]
        start = np.flatnonzero(np.concatenate(([True], token[1:] != token[:-1])))
        count = np.diff(np.append(start, len(token)))
        holders, leader = np.repeat(count, count), np.repeat(owner[start], count)
        shared = holders > 1
        allowed = {int(n): 1 - overlap(int(n)) for n in np.unique(size[shared])}
        yield pa.RecordBatch.from_arrays(
            [pa.array(owner[shared]), pa.array(token[shared].view(np.int64)), pa.array(holders[shared].astype(np.int32)),
             pa.array(leader[shared]), pa.array([allowed[int(n)] for n in size[shared]], pa.int32())],
            ["signature", "token", "holders", "leader", "allowed"])


def _join_blocks(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for _, rows in _grouped(batches, "block"):
        sets = {r["signature"]: r["tokens"] for r in rows}  # a repeated row is one set
        names = list(sets)
        if len(names) > 1:
            group = similar_groups([np.frombuffer(t, np.uint64) for t in sets.values()], percent)
            links = [(names[g], names[k]) for k, g in enumerate(group) if g != k]
            if links:
                yield _record(links, ["a", "b"], [pa.int64(), pa.int64()])
