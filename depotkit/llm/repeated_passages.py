"""Remove lines and passages that an earlier document already has.

A line goes if all its words make up an earlier line. Short lines, such as
headings, recur by nature: they go only if enough documents have them.
For passages within lines, texts are cut into units: at line and sentence
ends, and at every word whose hash is the smallest of some window of words. A
passage is therefore cut the same way wherever it stands, and at least once a
window. Every two neighbouring units are compared over all documents by the
hash of their words. The first ones in order of document id and offset stay;
later ones go where they overlap to a run of at least ``min_words`` words, so
short phrases that recur by nature stay. No passage of twice as many words is
missed; up to half of ``min_words`` may stay at either end of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from depotkit.llm.text import byte_slices, run_hashes, words
from depotkit.session import shuffle_partitions

_SENTENCE_END = np.isin(np.arange(256), list(b".!?"))
# Packed columns of lines and pairs of units: hash, document, bytes and words where it starts and ends, whole line, known to repeat;
# documents that it stands for, if it is a short line
UNIT = np.dtype([("hash", "<u8"), ("doc", "<i8"), ("start", "<i4"), ("end", "<i4"), ("first", "<i4"), ("last", "<i4"),
                 ("line", "?"), ("repeat", "?"), ("docs", "<i4")])
PART_BYTES = 1 << 24  # of text whose lines and units are compared in one task
SPAN = ["start", "end", "first", "last", "line"]


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 25,
                           min_line_docs: int = 3) -> DataFrame:
    """``docs`` with repeated lines and passages of at least ``min_words``
    words cut out of the text, and repeated shorter lines that stand in at
    least ``min_line_docs`` documents. The column ``removed`` has their
    ``start`` and ``end`` in the original text, in bytes of UTF-8.

    Lines and passages are equal if their words are, whatever the white space between them
    and the case of A-Z. Ids must be whole numbers. Rows with the same id
    count as one document; those without an id and NULL texts stay as they
    are. A column of ``docs`` named ``removed`` is replaced.
    """
    if not isinstance(docs.schema[id_col].dataType, IntegralType):
        raise ValueError("ids must be whole numbers, as they rank the documents")
    docs = docs.drop("removed")
    window = max(1, (min_words + 1) // 2)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(shuffle_partitions(docs.sparkSession), total // PART_BYTES)
    repeats = (texts.where("id IS NOT NULL AND text IS NOT NULL")
                    .mapInArrow(lambda batches: _deal(batches, n, window, min_words, min_line_docs), "part int, units binary")
                    .repartitionById(n, "part")
                    .mapInArrow(lambda batches: _later(batches, min_line_docs), "_id long, start int, end int, first int, last int, line boolean"))
    spans = repeats.groupBy("_id").agg(F.sort_array(F.collect_set(F.struct(*SPAN))).alias("_units"))
    joined = docs.join(spans, F.col(id_col) == F.col("_id"), "left").drop("_id")
    schema = docs.select("*", F.expr("cast(array() as array<struct<start: int, end: int>>)").alias("removed")).schema
    return joined.mapInArrow(lambda batches: _remove(batches, text_col, min_words), schema)


def units(raw: np.ndarray, at: np.ndarray, window: int = 13,
          parsed: tuple | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, start, end, words and first word of every unit of several texts,
    whose words may be given as ``parsed``."""
    start, end, hashes, of = parsed or words(raw, at)
    if not len(start):
        return (np.zeros(0, np.int64),) * 5
    closes = _SENTENCE_END[raw[end - 1]] | _smallest(hashes, of, window)
    opens = _line_starts(raw, start, of)
    opens[1:] |= closes[:-1]
    first = np.flatnonzero(opens)
    last = np.append(first[1:], len(start))
    return np.searchsorted(at, start[first], "right") - 1, start[first], end[last - 1], last - first, first


def _line_starts(raw: np.ndarray, start: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Whether each word is the first of its line."""
    line = np.cumsum(raw == ord("\n"))[start]
    opens = np.concatenate(([True], line[1:] != line[:-1]))
    opens[of[:-1][of[:-1] < len(start)]] = True
    return opens


def _smallest(hashes: np.ndarray, of: np.ndarray, window: int) -> np.ndarray:
    """Whether each word has the smallest hash, and is the last to have it, in
    some ``window`` words of its text."""
    found = np.zeros(len(hashes), bool)
    if len(hashes) >= window:
        least = np.arange(window - 1, len(hashes)) - np.lib.stride_tricks.sliding_window_view(hashes, window)[:, ::-1].argmin(axis=1)
        text = np.repeat(np.arange(len(of) - 1), np.diff(of))
        found[least[text[window - 1:] == text[:len(least)]]] = True
    return found


def _deal(batches: Iterator[pa.RecordBatch], parts: int, window: int, min_words: int, min_docs: int) -> Iterator[pa.RecordBatch]:
    """Lines and pairs of units of a batch of documents, packed by hash. Of equal ones only the
    first can be the first of all, so the others are marked and a unit found
    everywhere adds one entry per batch to its part."""
    for batch in batches:
        ids, found = np.asarray(batch.column("id")), []
        for first, raw, at in byte_slices(batch.column("text")):
            start, end, hashes, of = parsed = words(raw, at)
            if not len(start):
                continue
            text, _, _, size, opens = units(raw, at, window, parsed)
            pair = np.flatnonzero(text[1:] == text[:-1])
            lines = np.append(np.flatnonzero(_line_starts(raw, start, of)), len(start))
            for line, a, b in ((False, opens[pair], (opens + size)[pair + 1]), (True, lines[:-1], lines[1:])):
                own, text = np.empty(len(a), UNIT), np.searchsorted(of, a, "right") - 1
                own["hash"] = run_hashes(hashes, a, b) ^ np.uint64(line)  # a line is compared with lines only
                own["doc"], own["line"], own["repeat"] = ids[first + text], line, False
                own["docs"] = line & (b - a < min_words)
                own["start"], own["end"] = start[a] - at[text], end[b - 1] - at[text]
                own["first"], own["last"] = a - of[text], b - of[text]
                found.append(own)
        if not found or not sum(map(len, found)):
            continue
        every = _mark_later(np.concatenate(found), min_docs)
        part = np.where(every["repeat"], every["doc"].astype(np.uint64), every["hash"]) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        every, part = every[order], part[order]
        edge = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1], [True])))
        yield pa.RecordBatch.from_arrays(
            [pa.array(part[edge[:-1]].astype(np.int32)), pa.array([every[a:b].tobytes() for a, b in zip(edge, edge[1:])], pa.binary())],
            ["part", "units"])


def _mark_later(every: np.ndarray, min_docs: int) -> np.ndarray:
    """Sort by hash and rank, and mark all but the first of each hash; of a
    short line only if enough documents have it. The first then stands for all
    of them. The same place of a repeated row is not later than itself."""
    every = every[np.lexsort((every["start"], every["doc"], every["hash"]))]
    new = np.concatenate(([True], every["hash"][1:] != every["hash"][:-1]))
    begins, group = np.flatnonzero(new), np.cumsum(new) - 1
    first, short = every[begins[group]], np.logical_or.reduceat(every["docs"] > 0, begins)
    again = ~new & np.concatenate(([False], every["doc"][1:] == every["doc"][:-1]))
    every["docs"] -= again & (every["docs"] > 0)  # a document counts once
    total = np.add.reduceat(every["docs"], begins)
    goes = ~short | (total >= min_docs)
    every["repeat"] = goes[group] & ((every["doc"] != first["doc"]) | (every["start"] != first["start"]))
    every["docs"][begins[short & goes]] = total[short & goes]
    return every


def _later(batches: Iterator[pa.RecordBatch], min_docs: int) -> Iterator[pa.RecordBatch]:
    """The units of a part that are not the first of their hash."""
    packed = [np.frombuffer(x.as_buffer(), UNIT) for batch in batches for x in batch.column("units")]
    if packed:
        every = np.concatenate(packed)
        del packed
        new = every[~every["repeat"]]
        new = _mark_later(new, min_docs) if len(new) else new
        later = np.concatenate((every[every["repeat"]], new[new["repeat"]]))
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(later[c])) for c in ("doc", *SPAN)], ["_id", *SPAN])


def repeated_spans(found: list[dict], min_words: int) -> list[tuple[int, int]]:
    """Start and end of repeated lines, and of runs of overlapping pairs with enough words."""
    runs: list[list[int]] = []
    for u in found:
        if not u["line"]:
            if runs and u["first"] < runs[-1][3]:
                runs[-1][1], runs[-1][3] = u["end"], u["last"]
            else:
                runs.append([u["start"], u["end"], u["first"], u["last"]])
    spans: list[tuple[int, int]] = []
    for start, end in sorted([(u["start"], u["end"]) for u in found if u["line"]]
                             + [(start, end) for start, end, first, last in runs if last - first >= min_words]):
        if spans and start < spans[-1][1]:
            spans[-1] = spans[-1][0], max(end, spans[-1][1])
        else:
            spans.append((start, end))
    return spans


def _remove(batches: Iterator[pa.RecordBatch], text_col: str, min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [repeated_spans(u or [], min_words) for u in batch.column("_units").to_pylist()]
        texts = []
        for text, cuts in zip(batch.column(text_col), spans):
            text = text.as_py()
            if cuts:
                raw, kept, at = text.encode(), [], 0
                for start, end in cuts:
                    kept.append(raw[at:start])
                    at = end
                text = b"".join([*kept, raw[at:]]).decode()
            texts.append(text)
        names = [c for c in batch.schema.names if c != "_units"]
        columns = [pa.array(texts, pa.string()) if c == text_col else batch.column(c) for c in names]
        removed = pa.array([[{"start": a, "end": b} for a, b in cuts] for cuts in spans],
                           pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
        yield pa.RecordBatch.from_arrays([*columns, removed], [*names, "removed"])
