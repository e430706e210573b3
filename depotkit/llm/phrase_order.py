"""Put the places of highly repetitive texts in order through their phrases
(prefix-free parsing).

A text is cut wherever a rolling hash of its next bytes hits a trigger value,
so equal passages are cut alike and most phrases recur. Only the distinct
phrases and the sequence of phrases are sorted; together they order all places.
"""

from __future__ import annotations

import numpy as np

from depotkit.llm.text import run_hashes

WINDOW = 16  # bytes that decide on a cut
RATE = 64  # one of so many places is a cut, on average


def triggers(raw: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Places of several texts where a phrase begins, as the WINDOW bytes from
    there on decide. ``at`` holds where each text begins, and the end."""
    first = np.arange(max(0, len(raw) - WINDOW + 1))
    hit = np.flatnonzero(run_hashes(raw.astype(np.uint64) + np.uint64(1), first, first + WINDOW) % np.uint64(RATE) == 0)
    return hit[hit + WINDOW <= at[np.searchsorted(at, hit, "right")]]


def suffix_ranks(symbols: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Rank from 1 on of the sequence from each place to its ``end``, a
    shorter one first and equal ones alike, by doubling the compared length."""
    place = np.arange(len(symbols))
    ranks = np.unique(symbols, return_inverse=True)[1] + 1
    step, longest = 1, int((end - place).max(initial=0))
    while step < longest:
        there = place + step
        more = there < end
        keys = ranks * (len(symbols) + 1)
        keys[more] += ranks[there[more]]
        distinct, ranks = np.unique(keys, return_inverse=True)
        ranks += 1
        if len(distinct) == len(symbols):
            break
        step *= 2
    return ranks


def phrase_order(raw: np.ndarray, at: np.ndarray, places: np.ndarray) -> np.ndarray:
    """``places`` of the texts ``raw``, cut at ``at``, sorted by what follows
    them in their text.

    A phrase reaches over the trigger of the next one, so no rest of a phrase
    begins with another. Places are therefore ordered by the rest of their own
    phrase first, and among equal rests by the phrases that follow.
    """
    start = np.union1d(triggers(raw, at), at[:-1][at[:-1] < at[1:]])
    text_end = at[np.searchsorted(at, start, "right")]
    end = np.minimum(np.append(start[1:], len(raw)) + WINDOW, text_end)

    known: dict[bytes, int] = {}
    data = raw.tobytes()
    parse = np.array([known.setdefault(data[a:b], len(known)) for a, b in zip(start.tolist(), end.tolist())], np.int64)
    dictionary = np.frombuffer(b"".join(known), np.uint8)
    length = np.fromiter(map(len, known), np.int64, len(known))
    offset = np.cumsum(length) - length
    rests = suffix_ranks(dictionary, np.repeat(offset + length, length))

    last = np.searchsorted(start, text_end)  # the phrases of a text end here
    following = np.append(suffix_ranks(rests[offset[parse]], last), 0)
    phrase = np.searchsorted(start, places, "right") - 1
    after = np.where(phrase + 1 < last[phrase], following[phrase + 1], 0)
    return places[np.argsort(rests[offset[parse[phrase]] + places - start[phrase]] * (len(start) + 2) + after, kind="stable")]
