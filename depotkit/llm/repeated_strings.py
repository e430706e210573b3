"""Remove every byte of a corpus that lies in a long string found elsewhere too.

1. The strings of ``length`` bytes that start in one phrase are taken in
   blocks of up to BLOCK neighbours. All strings of a block contain its core,
   and equal strings have equal cores, as phrases are cut by their content.
   Spark brings equal cores together. Most are unique, and so are their
   strings. Where whole blocks are equal, all their strings repeat.
2. What remains are blocks that agree on the core only: the edges of repeated
   passages, and near copies. Spark brings their texts together by core, a
   highly repetitive corpus, whose places are put in order through its phrases.
   Neighbours in this order are compared byte by byte.
3. A core with more than WIDE different blocks is not gathered: its strings
   are counted one by one, by hash.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotkit.llm.phrase_order import WINDOW, phrase_order, triggers
from depotkit.llm.text import byte_slices, run_hashes
from depotkit.session import shuffle_partitions, stored

BLOCK = 128
WIDE = 4096
HELD_BYTES = 1 << 25  # of blocks that a task holds before it settles them
# Hashes of core and whole block, document, first string, number of strings, whether the block is known to repeat
BLOCKS = np.dtype([("core", "<u8"), ("whole", "<u8"), ("doc", "<i8"), ("start", "<i4"), ("count", "<i4"), ("known", "?")])
REPEATED, ALIKE, CROWDED = 0, 1, 2  # what is known of a block's strings: all repeat; look at their texts; count each
FOUND = "doc long, start int, count int, kind int, core long"


def drop_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_bytes`` of its text in UTF-8,
    the ``removed`` stretches (``start`` and ``end`` in bytes) and the ``kept``
    bytes.

    A byte is removed if it lies in a string of ``length`` bytes that starts
    at another place too, in the same or another text; overlaps count. No copy
    stays. A cut may fall inside a character, so ``kept`` is binary. A NULL
    text is empty. Rows equal in id and text are one document; other columns
    are ignored. Strings shared by very many documents are told apart by 64-bit
    hashes. ``length`` is at least 160.
    """
    if length < BLOCK + 2 * WINDOW:
        raise ValueError("strings must be longer than a block")
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    docs = docs.withColumn("doc", F.xxhash64("id", "text"))
    long = docs.where(F.octet_length("text") >= length).select("doc", "text")
    total = long.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(shuffle_partitions(docs.sparkSession), total >> 25)

    def together(packed: DataFrame) -> DataFrame:
        return packed.repartitionById(parts, "part").sortWithinPartitions("part")

    found = stored(together(long.mapInArrow(functools.partial(_blocks, length=length, parts=parts), "part int, blocks binary"))
                   .mapInArrow(functools.partial(_settled, wide=WIDE, limit=HELD_BYTES), FOUND), "repeated-blocks")
    open_blocks = found.where(F.col("kind") != REPEATED).groupBy("doc").agg(
        F.collect_list(F.struct("start", "count", "kind", "core")).alias("open"))
    texts = together(long.join(open_blocks, "doc").mapInArrow(
        functools.partial(_open_texts, length=length, parts=parts), "part int, blocks binary, texts binary"))
    rest = texts.mapInArrow(functools.partial(_compared, length=length), FOUND)

    spans = (found.where(F.col("kind") == REPEATED).unionByName(rest).groupBy("doc")
                  .agg(F.collect_set(F.struct("start", "count")).alias("spans")))
    kind = docs.schema["id"].dataType.simpleString()
    return docs.join(spans, "doc", "left").mapInArrow(
        functools.partial(_without, length=length),
        f"id {kind}, n_bytes long, removed array<struct<start: bigint, end: bigint>>, kept binary").withColumnRenamed("id", id_col)


def _ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All numbers from each ``low`` to below each ``high``."""
    size = high - low
    return np.arange(size.sum()) + np.repeat(low - np.cumsum(size) + size, size)


def _cut(raw: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Blocks of the strings of several texts; ``doc`` is the text's number and
    ``start`` a place in ``raw``."""
    cuts = triggers(raw, at)
    # the end of each text closes the strings after its last trigger
    cut, inner = np.concatenate((cuts, at[1:])), np.arange(len(cuts) + len(at) - 1) < len(cuts)
    text = np.concatenate((np.searchsorted(at, cuts, "right") - 1, np.arange(len(at) - 1)))
    order = np.lexsort((cut, text))
    cut, text, inner = cut[order], text[order], inner[order]
    low = np.where(np.append(-1, text[:-1]) == text, np.append(0, cut[:-1]) + 1, at[text])
    last = at[text + 1] - length  # the last string of the text
    reach = length - WINDOW  # a string this far before a trigger doesn't contain it whole
    found = []
    for near in range(0, reach, BLOCK):
        first = np.maximum(low, cut - min(near + BLOCK - 1, reach))
        end = np.minimum(cut - near, last) + 1
        own = inner & (first < end)
        core = cut[own] - near
        found.append((first[own], end[own], core, core - BLOCK + 1 + length, text[own]))
    end = np.minimum(np.where(inner, cut - reach, cut), last + 1)
    alone = low < end
    place = _ranges(low[alone], end[alone])
    found.append((place, place + 1, place, place + length, np.repeat(text[alone], (end - low)[alone])))
    first, end, core, core_end, text = (np.concatenate(c) for c in zip(*found))
    return _hashed(raw, text, first, end, core, core_end, length)


def _hashed(raw: np.ndarray, text: np.ndarray, first: np.ndarray, end: np.ndarray, core: np.ndarray, core_end: np.ndarray,
            length: int) -> np.ndarray:
    values = raw.astype(np.uint64) + np.uint64(1)
    out = np.empty(len(first), BLOCKS)
    out["core"] = run_hashes(values, core, core_end)
    out["whole"] = run_hashes(values, first, end - 1 + length)
    out["doc"], out["start"], out["count"], out["known"] = text, first, end - first, False
    return out


def _dealt(blocks: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    part = (blocks["core"] % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    edge = [*np.flatnonzero(np.diff(part[order], prepend=-1)), len(order)]
    for a, b in zip(edge, edge[1:]):
        yield int(part[order[a]]), order[a:b]


def _blocks(batches: Iterator[pa.RecordBatch], length: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Blocks of all texts, packed by core."""
    for batch in batches:
        ids = np.asarray(batch.column("doc"))
        for first, raw, at in byte_slices(batch.column("text")):
            blocks = _cut(raw, at, length)
            blocks["start"] -= at[blocks["doc"]].astype(np.int32)
            blocks["doc"] = ids[first + blocks["doc"]]
            rows = [(part, blocks[own].tobytes()) for part, own in _dealt(blocks, parts)]
            if rows:
                part, packed = zip(*rows)
                yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(packed, pa.binary())], ["part", "blocks"])


def _verdicts(blocks: np.ndarray, kind: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [*(pa.array(np.ascontiguousarray(blocks[c])) for c in ("doc", "start", "count")),
         pa.array(np.full(len(blocks), kind, np.int32)), pa.array(np.ascontiguousarray(blocks["core"]).view(np.int64))],
        ["doc", "start", "count", "kind", "core"])


def _once(blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One block for each text of a block, marked if it repeats, and the
    blocks newly known to repeat."""
    blocks = blocks[np.lexsort((blocks["start"], blocks["doc"], ~blocks["known"], blocks["whole"], blocks["core"]))]
    same = np.concatenate(([False], (blocks["core"][1:] == blocks["core"][:-1]) & (blocks["whole"][1:] == blocks["whole"][:-1])))
    copy = same & np.concatenate(([False], (blocks["doc"][1:] == blocks["doc"][:-1]) & (blocks["start"][1:] == blocks["start"][:-1])))
    blocks, same = blocks[~copy], same[~copy]  # the same place of a row given twice
    first = np.flatnonzero(~same)
    many = np.diff(np.append(first, len(blocks))) > 1
    repeats = np.repeat(many, np.diff(np.append(first, len(blocks)))) & ~blocks["known"]
    kept = blocks[first]
    kept["known"] |= many
    return kept, blocks[repeats]


def _settled(batches: Iterator[pa.RecordBatch], wide: int, limit: int) -> Iterator[pa.RecordBatch]:
    """What becomes of the blocks of each part that share their core with others."""
    part, held, size = None, [], 0
    crowded = np.zeros(0, np.uint64)  # cores with too many blocks to hold

    def settle() -> Iterator[pa.RecordBatch]:
        nonlocal held, size, crowded
        blocks, repeats = _once(np.concatenate(held))
        _, of, count = np.unique(blocks["core"], return_inverse=True, return_counts=True)
        many = (count[of] > wide) | np.isin(blocks["core"], crowded)
        crowded = np.union1d(crowded, blocks["core"][many])
        yield _verdicts(repeats, REPEATED)
        yield _verdicts(blocks[many], CROWDED)
        held, size = [blocks[~many]], blocks[~many].nbytes

    def close() -> Iterator[pa.RecordBatch]:
        nonlocal held, size, crowded
        if held:
            yield from settle()
            _, of, count = np.unique(held[0]["core"], return_inverse=True, return_counts=True)
            yield _verdicts(held[0][count[of] > 1], ALIKE)
        held, size, crowded = [], 0, np.zeros(0, np.uint64)

    most = limit
    for batch in batches:
        for now, packed in zip(batch.column("part").to_pylist(), batch.column("blocks")):
            if now != part:
                yield from close()
                part, most = now, limit
            held.append(np.frombuffer(packed.as_buffer(), BLOCKS))
            size += held[-1].nbytes
            if size > most:
                yield from settle()
                most = max(limit, 2 * size)
    yield from close()


def _open_texts(batches: Iterator[pa.RecordBatch], length: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Texts of the blocks to be compared, by core; of crowded blocks the
    hashes of all their strings."""
    for batch in batches:
        for doc, text, blocks in zip(batch.column("doc").to_pylist(), batch.column("text"), batch.column("open")):
            raw, blocks = np.frombuffer(text.as_buffer(), np.uint8), blocks.values
            start, count, kind = (np.asarray(blocks.field(c)).astype(np.int64) for c in ("start", "count", "kind"))
            own = np.empty(len(start), BLOCKS)
            own["core"], own["whole"] = np.asarray(blocks.field("core")).view(np.uint64), 0
            own["doc"], own["start"], own["count"], own["known"] = doc, start, count, False
            alike = own[kind == ALIKE]
            rows = [(part, alike[k].tobytes(), b"".join(raw[a:a + n - 1 + length].tobytes() for a, n in
                                                        zip(alike["start"][k].tolist(), alike["count"][k].tolist())))
                    for part, k in _dealt(alike, parts)]
            if (kind == CROWDED).any():
                place = _ranges(start[kind == CROWDED], (start + count)[kind == CROWDED])
                single = _hashed(raw, np.full(len(place), doc), place, place + 1, place, place + length, length)
                rows += [(part, single[k].tobytes(), None) for part, k in _dealt(single, parts)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))],
                                             ["part", "blocks", "texts"])


def _compared(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Strings of each part's open blocks that start at several places."""
    part, blocks, texts, single = None, [], [], []

    def close() -> Iterator[pa.RecordBatch]:
        if blocks:
            yield _verdicts(_repeated(np.concatenate(blocks), np.frombuffer(b"".join(texts), np.uint8), length), REPEATED)
        if single:
            yield _verdicts(_once(np.concatenate(single))[1], REPEATED)

    for batch in batches:
        for now, packed, text in zip(batch.column("part").to_pylist(), *(batch.column(c).to_pylist() for c in ("blocks", "texts"))):
            if now != part:
                yield from close()
                part, blocks, texts, single = now, [], [], []
            if text is None:
                single.append(np.frombuffer(packed, BLOCKS))
                if len(single) > 64 and sum(s.nbytes for s in single[1:]) > max(HELD_BYTES, single[0].nbytes):
                    kept, repeats = _once(np.concatenate(single))
                    yield _verdicts(repeats, REPEATED)
                    single = [kept]
            else:
                blocks.append(np.frombuffer(packed, BLOCKS))
                texts.append(text)
    yield from close()


def _repeated(blocks: np.ndarray, raw: np.ndarray, length: int) -> np.ndarray:
    """The strings of ``blocks`` that equal another one's, as blocks. ``raw``
    holds the blocks' texts one after another."""
    count = blocks["count"].astype(np.int64)
    at = np.concatenate(([0], np.cumsum(count + length - 1)))
    order = phrase_order(raw, at, _ranges(at[:-1], at[:-1] + count))
    block = np.searchsorted(at, order, "right") - 1
    place = blocks["start"][block] + order - at[block]
    strings = np.lib.stride_tricks.sliding_window_view(raw, length)
    repeats = np.zeros(len(order), bool)
    for a in range(0, len(order) - 1, 4096):
        own = strings[order[a:a + 4097]]
        repeats[a:a + len(own) - 1] = (own[1:] == own[:-1]).all(axis=1)
    # a row given twice has equal strings at one place; they count once
    new = np.concatenate(([True], ~repeats[:-1]))
    group = np.cumsum(new) - 1
    here = np.stack((blocks["doc"][block], place), axis=1)
    first = np.flatnonzero(new)
    several = np.zeros(len(first), bool)
    several[group[(here != here[first[group]]).any(axis=1)]] = True
    out = blocks[block[several[group]]]
    out["start"], out["count"] = place[several[group]], 1
    out = out[np.lexsort((out["start"], out["doc"]))]  # neighbouring strings of a document become one block
    opens = np.concatenate(([True], (out["doc"][1:] != out["doc"][:-1]) | (np.diff(out["start"]) > 1)))[:len(out)]
    runs = out[opens]
    runs["count"] = np.append(out["start"][:-1][opens[1:]], out["start"][-1:]) - runs["start"] + 1
    return runs


def _without(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, kept, size = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            raw, cuts = text.as_buffer(), []
            if spans.is_valid:
                start, count = (np.asarray(spans.values.field(c)).astype(np.int64) for c in ("start", "count"))
                order = np.argsort(start)
                start, end = start[order], np.maximum.accumulate((start + count - 1 + length)[order])
                opens = np.flatnonzero(np.concatenate(([True], start[1:] > end[:-1])))
                cuts = [{"start": a, "end": b} for a, b in zip(start[opens].tolist(), end[np.append(opens[1:], len(end)) - 1].tolist())]
            edge = [0, *(x for c in cuts for x in (c["start"], c["end"])), len(raw)]
            raw = memoryview(raw)
            kept.append(b"".join(raw[a:b] for a, b in zip(edge[::2], edge[1::2])))
            removed.append(cuts)
            size.append(edge[-1])
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(size, pa.int64()),
             pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
            ["id", "n_bytes", "removed", "kept"])
