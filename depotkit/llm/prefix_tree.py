"""A prefix tree over ordered sets that finds similar sets without comparing
all pairs."""

from __future__ import annotations

import numpy as np


class _Node:
    """A run of tokens shared by every set below it."""

    __slots__ = ("run", "children", "ends", "low", "high", "groups")

    def __init__(self, run: np.ndarray, low: int, high: int, groups: set[int]):
        self.run, self.low, self.high, self.groups = run, low, high, groups
        self.children: dict[int, _Node] = {}
        self.ends: list[int] = []


class PrefixTree:
    """Groups sets whose Jaccard similarity is at least ``percent`` / 100,
    directly or through other sets.

    The sets hold the numbers 0..``vocabulary``-1 in ascending order. A set
    that is added first walks the tree: the overlap with a run counts once
    for all sets below it, and a subtree is left when the tokens that remain
    on either side cannot lift its overlap to the threshold for the smallest
    set in it. Subtrees that hold only sets of the walker's own group are
    skipped, as another link into the group changes nothing.
    """

    def __init__(self, vocabulary: int, percent: int):
        self.percent = percent
        self.root = _Node(np.zeros(0, np.int32), 1 << 62, 0, set())
        self.sizes: list[int] = []
        self.parent: list[int] = []
        self._present = np.zeros(vocabulary, bool)

    def group(self, k: int) -> int:
        """The first member of the group of the ``k``-th set."""
        while self.parent[k] != k:
            self.parent[k] = self.parent[self.parent[k]]
            k = self.parent[k]
        return k

    def add(self, tokens: np.ndarray) -> None:
        k = len(self.sizes)
        self.sizes.append(len(tokens))
        self.parent.append(k)
        self._link(k, tokens)
        self._insert(k, tokens)

    def _needed(self, together: int) -> int:
        """Least overlap of two sets with so many tokens ``together``."""
        return -(-self.percent * together // (100 + self.percent))

    def _link(self, k: int, tokens: np.ndarray) -> None:
        size = len(tokens)
        self._present[tokens] = True
        stack = [(self.root, 0, 0)]
        while stack:
            node, overlap, depth = stack.pop()
            own = self.group(k)
            node.groups = {self.group(g) for g in node.groups}
            if node.groups <= {own}:
                continue
            left = size
            if len(node.run):
                overlap += int(np.count_nonzero(self._present[node.run]))
                depth += len(node.run)
                left = size - int(np.searchsorted(tokens, node.run[-1], "right"))
            if overlap + min(left, node.high - depth) < self._needed(size + node.low):
                continue
            for other in node.ends:
                if overlap >= self._needed(size + self.sizes[other]):
                    a, b = self.group(k), self.group(other)
                    self.parent[max(a, b)] = min(a, b)
            # the last one pushed is walked first: prefer runs that start with a shared token
            stack += sorted(((c, overlap, depth) for c in node.children.values()),
                            key=lambda x: bool(self._present[x[0].run[0]]))
        self._present[tokens] = False

    def _insert(self, k: int, tokens: np.ndarray) -> None:
        node, at, size = self.root, 0, len(tokens)
        while True:
            node.low, node.high = min(node.low, size), max(node.high, size)
            node.groups.add(k)
            if at == size:
                node.ends.append(k)
                return
            child = node.children.get(int(tokens[at]))
            if child is None:
                leaf = _Node(tokens[at:], size, size, {k})
                leaf.ends.append(k)
                node.children[int(tokens[at])] = leaf
                return
            shared = min(len(child.run), size - at)
            differ = np.flatnonzero(child.run[:shared] != tokens[at:at + shared])
            if len(differ):
                shared = int(differ[0])
            if shared < len(child.run):
                upper = _Node(child.run[:shared], child.low, child.high, set(child.groups))
                child.run = child.run[shared:]
                upper.children[int(child.run[0])] = child
                node.children[int(tokens[at])] = upper
                child = upper
            node, at = child, at + shared


def similar_groups(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set of 64-bit tokens the index of the first set of its group.

    Tokens are ordered by how many of the sets hold them, most first, so that
    similar sets share long runs from the root.
    """
    _, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(count), np.int32)
    rank[np.argsort(-count, kind="stable")] = np.arange(len(count), dtype=np.int32)
    ordered = np.split(rank[place], np.cumsum([len(s) for s in sets])[:-1])
    tree = PrefixTree(len(count), percent)
    for tokens in ordered:
        tree.add(np.sort(tokens))
    return [tree.group(k) for k in range(len(sets))]
