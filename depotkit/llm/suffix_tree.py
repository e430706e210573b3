"""Suffix trees of word sequences, and common extensions read from them in
constant time."""

from __future__ import annotations

import numpy as np


class SuffixTree:
    """Ukkonen's tree of a sequence of numbers from 1 on, built left to right.

    ``order`` holds the places of all suffixes in ascending order, a shorter
    suffix first. On the way around the tree, the lowest node between two
    neighbouring leaves gives their common length; the least of these between
    any two leaves is the depth of their lowest common ancestor.
    """

    def __init__(self, sequence: list[int]):
        text = [*sequence, 0]
        starts, ends, children = self._grow(text)
        self.size = len(sequence)
        self.order, common = self._walk(text, starts, ends, children, False)
        self.opposite, _ = self._walk(text, starts, ends, children, True)
        self.place = np.empty(len(text), np.int64)
        self.place[self.order] = np.arange(len(text))
        self._least = [np.array(common, np.int32)]
        while len(self._least[-1]) > (step := 1 << (len(self._least) - 1)):
            last = self._least[-1]
            self._least.append(np.minimum(last[:-step], last[step:]))

    @staticmethod
    def _grow(text: list[int]) -> tuple[list[int], list[int], list[dict[int, int] | None]]:
        """Start and end of the edge into every node, and its children (None for a leaf)."""
        n = len(text)
        starts, ends, links, children = [0], [0], [0], [{}]
        node = edge = length = pending = 0
        for i, symbol in enumerate(text):
            pending += 1
            unlinked = 0
            while pending:
                if not length:
                    edge = i
                child = children[node].get(text[edge])
                if child is None:
                    children[node][text[edge]] = len(starts)
                    starts.append(i); ends.append(n); links.append(0); children.append(None)
                    if unlinked:
                        links[unlinked] = node
                        unlinked = 0
                else:
                    start, span = starts[child], ends[child] - starts[child]
                    if length >= span:
                        node, edge, length = child, edge + span, length - span
                        continue
                    if text[start + length] == symbol:
                        if unlinked:
                            links[unlinked] = node
                        length += 1
                        break
                    middle = len(starts)
                    children[node][text[edge]] = middle
                    starts[child] = start + length
                    starts += [start, i]; ends += [start + length, n]; links += [0, 0]
                    children += [{text[start + length]: child, symbol: middle + 1}, None]
                    if unlinked:
                        links[unlinked] = middle
                    unlinked = middle
                pending -= 1
                if node:
                    node = links[node]
                elif length:
                    length -= 1
                    edge = i - pending + 1
        return starts, ends, children

    @staticmethod
    def _walk(text: list[int], starts: list[int], ends: list[int], children: list[dict[int, int] | None],
              downwards: bool) -> tuple[list[int], list[int]]:
        """Leaves in order of the symbols or of their opposites (the end comes
        first in both), and the depth of the lowest node before each leaf."""
        n = len(text)
        order, common, low = [], [], 0
        stack = [(0, 0)]
        while stack:
            node, depth = stack.pop()
            if depth < low:
                low = depth
            own = children[node]
            below = depth + ends[node] - starts[node]
            if own is None:
                order.append(n - below)
                common.append(low)
                low = n
            else:
                symbols = sorted(own, reverse=not downwards)
                if 0 in own:
                    symbols.remove(0)
                    symbols.append(0)
                stack += [(own[s], below) for s in symbols]
        return order, common

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common length of the suffixes at ``a`` and at other places ``b``."""
        x, y = self.place[a], self.place[b]
        x, y = np.minimum(x, y) + 1, np.maximum(x, y) + 1
        level = np.frexp((y - x).astype(float))[1] - 1
        out = np.empty(len(x), np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self._least[k][x[at]], self._least[k][y[at] - (1 << int(k))])
        return out


def repetitions(sequence: list[int]) -> np.ndarray:
    """Start, end and smallest period of every maximal stretch that repeats
    its period at least once more.

    Such a stretch contains a Lyndon word as long as its period, which is the
    longest one that starts at its place, in one of two opposite orders of the
    symbols. Each of these words is extended as far as its period holds.
    """
    n = len(sequence)
    ahead, back = SuffixTree(sequence), SuffixTree(sequence[::-1])
    start = np.arange(n)
    found = []
    for order in (ahead.order, ahead.opposite):
        place = [0] * (n + 1)
        for k, i in enumerate(order):
            place[i] = k
        after = [n] * n  # the next smaller suffix ends the longest Lyndon word
        for i in range(n - 1, -1, -1):
            j = i + 1
            while place[j] > place[i]:
                j = after[j]
            after[i] = j
        end = np.array(after, np.int64)
        right = end + ahead.common(start, end)
        left = start - back.common(n - start, n - end)
        period = end - start
        long = right - left >= 2 * period
        found.append(np.stack((left, right, period), axis=1)[long])
    return np.unique(np.concatenate(found), axis=0)
