"""Suffix trees over sequences of integers, and common extensions read from them."""

from __future__ import annotations

import numpy as np


class SuffixTree:
    """The suffix tree of ``items``, built left to right by Ukkonen's algorithm.

    ``order`` lists the suffixes as a depth-first walk meets them, smallest item
    first, so it is sorted.  The depth at which the walk turns between two leaves
    is kept as a sparse table of range minima: the longest common prefix of any
    two suffixes takes two look-ups.
    """

    def __init__(self, items: np.ndarray):
        self.size = len(items)
        self.items = [*(items - items.min() + 1).tolist(), 0]  # the end mark is smaller than any item
        self._grow()
        self.order, turns = self._walk(descending=False)
        self._table = [turns]
        while 2 << (len(self._table) - 1) <= len(turns):
            last, half = self._table[-1], 1 << (len(self._table) - 1)
            self._table.append(np.minimum(last[:-half], last[half:]))
        self.rank = np.empty(self.size + 1, np.int64)
        self.rank[self.order] = np.arange(self.size + 1)

    def _grow(self) -> None:
        items, total = self.items, len(self.items)
        spread = max(items) + 1
        start, end, link, edges = [0], [0], [0], {}
        node, edge, length, waiting = 0, 0, 0, 0
        self.suffixes = leaves = {}
        for i, item in enumerate(items):
            fresh, waiting = 0, waiting + 1
            while waiting:
                if not length:
                    edge = i
                key = node * spread + items[edge]
                below = edges.get(key)
                if below is None:
                    edges[key] = len(start)
                    leaves[len(start)] = len(leaves)
                    start.append(i), end.append(total), link.append(0)
                    if fresh:
                        link[fresh] = node
                        fresh = 0
                else:
                    along = end[below] - start[below]
                    if length >= along:  # end[below] is past i for leaves, so this never walks off one
                        node, edge, length = below, edge + along, length - along
                        continue
                    split = start[below] + length
                    if items[split] == item:
                        if fresh:
                            link[fresh] = node
                        length += 1
                        break
                    middle = len(start)
                    edges[key] = middle
                    start.append(start[below]), end.append(split), link.append(0)
                    start[below] = split
                    edges[middle * spread + items[split]] = below
                    edges[middle * spread + item] = middle + 1
                    leaves[middle + 1] = len(leaves)
                    start.append(i), end.append(total), link.append(0)
                    if fresh:
                        link[fresh] = middle
                    fresh = middle
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1
        keys = np.fromiter(edges, np.int64, len(edges))
        self._above, self._first = keys // spread, keys % spread
        self._below = np.fromiter(edges.values(), np.int64, len(edges))
        self._lengths = (np.array(end) - np.array(start)).tolist()

    def _walk(self, descending: bool) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes in the order of a depth-first walk, and the depth of the turn before each but the first."""
        first = np.where(self._first > 0, -self._first, -len(self.items) - self._first.max()) if descending else self._first
        by_parent = np.lexsort((-first, self._above))  # a stack takes the last child first
        below = self._below[by_parent].tolist()
        starts = np.searchsorted(self._above[by_parent], np.arange(len(self._lengths) + 1)).tolist()
        lengths, leaves = self._lengths, self.suffixes
        order, turns, turn = [], [], 0
        stack = [(0, 0, 0)]
        while stack:
            node, above, depth = stack.pop()
            turn = min(turn, above)
            leaf = leaves.get(node)
            if leaf is None:
                stack += [(child, depth, depth + lengths[child]) for child in below[starts[node]:starts[node + 1]]]
            else:
                order.append(leaf)
                turns.append(turn)
                turn = depth
        return np.array(order), np.array(turns[1:], np.int32)

    def ranks_descending(self) -> np.ndarray:
        """Ranks of the suffixes with the order of items turned round; a prefix still comes first."""
        ranks = np.empty(self.size + 1, np.int64)
        ranks[self._walk(descending=True)[0]] = np.arange(self.size + 1)
        return ranks

    def common_prefix(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the longest common prefix of the suffixes at ``a`` and ``b``, which must differ."""
        low, high = np.minimum(self.rank[a], self.rank[b]), np.maximum(self.rank[a], self.rank[b])
        level = np.frexp((high - low).astype(float))[1] - 1
        found = np.empty(len(low), np.int64)
        for k in np.unique(level):
            own = level == k
            found[own] = np.minimum(self._table[k][low[own]], self._table[k][high[own] - (1 << int(k))])
        return found
