"""Find stretches of text that repeat the same words over and over, as broken
crawls and looping generators leave them, and keep one round of each.

Whole texts are screened first: where a period repeats often enough, every
short sequence of words there comes back within one period. Only stretches in
which that holds for long enough can contain such a run; they are searched
with suffix trees, and the rest of the text cannot hold any.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotkit.llm.suffix_tree import repetitions
from depotkit.llm.text import byte_slices, shingles, words

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  least_words: int = 6, least_repeats: int = 4) -> DataFrame:
    """One row per row of ``docs``: its id, its ``runs`` by start and period,
    and its ``text`` without their repeats, words joined by one space.

    Words are what stands between ASCII white space, numbered from 0. A run is
    a longest stretch of words that are equal to those ``period`` words on,
    with the smallest such period. It has at least ``least_words`` words (4 or
    more) and ``least_repeats`` periods (2 or more). The text keeps the first
    period of each run, unless the words lie in another run's repeats. A NULL
    text or one without words has no runs and gives an empty text. Other
    columns are ignored.
    """
    if least_words < 4 or least_repeats < 2:
        raise ValueError("a run needs 4 words and 2 repeats at least")
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(lambda batches: _collapse(batches, least_words, least_repeats),
                           f"id {kind}, runs {RUNS}, text string").withColumnRenamed("id", id_col)


def repeating_stretches(hashes: np.ndarray, of: np.ndarray, least_words: int, least_repeats: int) -> np.ndarray:
    """Starts and ends of stretches of words, apart from each other, that
    together contain every run and the words next to it. ``of`` holds where
    each text begins, and the end."""
    found = [np.zeros((0, 2), np.int64)]
    longest = int(np.diff(of).max(initial=0))
    text = np.repeat(np.arange(len(of) - 1), np.diff(of))
    distances: dict[int, np.ndarray] = {}
    most = 1
    while most // 2 * least_repeats < longest:
        period = most // 2 + 1  # periods from here to `most` are sought together
        size = next(s for s in (8, 4, 2) if s <= max(2, (least_repeats - 1) * period // 2))
        if size not in distances:
            distances[size] = _distances(hashes, text, size)
        needed = max(least_words, least_repeats * period) - period - size + 1
        near = np.concatenate(([False], distances[size] <= most, [False]))
        edge = np.flatnonzero(near[1:] != near[:-1]).reshape(-1, 2)
        edge = edge[edge[:, 1] - edge[:, 0] >= needed]
        if len(edge):
            own = text[edge[:, 0]]
            found.append(np.stack((np.maximum(edge[:, 0] - 1, of[own]),
                                   np.minimum(edge[:, 1] + most + size + 1, of[own + 1])), axis=1))
        most *= 2
    edges = np.concatenate(found)
    edges = edges[np.argsort(edges[:, 0], kind="stable")]
    if not len(edges):
        return edges
    reach = np.maximum.accumulate(edges[:, 1])
    new = np.concatenate(([True], (edges[1:, 0] >= reach[:-1])))
    first = np.flatnonzero(new)
    return np.stack((edges[first, 0], reach[np.append(first[1:], len(edges)) - 1]), axis=1)


def _distances(hashes: np.ndarray, text: np.ndarray, size: int) -> np.ndarray:
    """Words from each sequence of ``size`` words to the next equal one of its text."""
    far = np.full(len(hashes), np.iinfo(np.int64).max)
    if len(hashes) >= size:
        keys = shingles(hashes, size)
        order = np.argsort(keys, kind="stable")
        here, there = order[:-1], order[1:]
        same = (keys[here] == keys[there]) & (text[here] == text[there + size - 1])
        far[here[same]] = (there - here)[same]
    return far


def _collapse(batches: Iterator[pa.RecordBatch], least_words: int, least_repeats: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, raw, at in byte_slices(batch.column("text")):
            start, end, hashes, of = words(raw, at)
            runs: list[list[dict]] = [[] for _ in at[1:]]
            kept = np.ones(len(start), bool)
            for a, b in repeating_stretches(hashes, of, least_words, least_repeats).tolist():
                known: dict[bytes, int] = {}
                own = [known.setdefault(raw[x:y].tobytes(), len(known) + 1) for x, y in zip(start[a:b], end[a:b])]
                doc = int(np.searchsorted(of, a, "right")) - 1
                for left, right, period in repetitions(own).tolist():
                    if right - left >= max(least_words, least_repeats * period):
                        kept[a + left + period:a + right] = False
                        runs[doc].append({"start": a + left - int(of[doc]), "length": right - left, "period": period})
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(first, len(runs)),
                 pa.array([sorted(r, key=lambda x: (x["start"], x["period"])) for r in runs],
                          pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))),
                 _joined(raw, start[kept], end[kept], np.searchsorted(start[kept], at))], ["id", "runs", "text"])


def _joined(raw: np.ndarray, start: np.ndarray, end: np.ndarray, of: np.ndarray) -> pa.Array:
    """The given words of each text, joined by one space."""
    more = np.ones(len(start), bool)  # all but the last word of a text take the white space after them along
    more[of[1:][of[1:] > of[:-1]] - 1] = False
    edge = np.zeros(len(raw) + 2, np.int8)
    edge[start] += 1
    edge[end + more] -= 1
    data = raw.copy()
    data[end[more]] = ord(" ")
    data = data[np.cumsum(edge[:len(raw)], dtype=np.int8).astype(bool)]
    offsets = np.concatenate(([0], np.cumsum(end - start + more)))[of]
    return pa.StringArray.from_buffers(len(of) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))
