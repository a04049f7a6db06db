"""R-trees packed by sort-tile-recursive order, searched by inner product.

Every box keeps the smallest and the largest value of each coordinate.  With a
query's own coordinates these give an interval for each product, and the
intervals' sum bounds the score of all vectors in the box.
"""

from __future__ import annotations

import heapq

import numpy as np


def tile(vectors: np.ndarray, leaf: int) -> list[np.ndarray]:
    """Row numbers of the leaves: sort by a coordinate, cut into equal slabs, and go on with the next one in each."""
    by_spread = np.argsort(-np.ptp(vectors, axis=0), kind="stable") if len(vectors) else []
    done, open_ = [], [(np.arange(len(vectors)), 0)]
    while open_:
        rows, level = open_.pop()
        leaves, left = -(-len(rows) // leaf), len(by_spread) - level
        if leaves <= 1 or left <= 0:
            done += np.array_split(rows, max(leaves, 1))
            continue
        slabs = next(s for s in range(1, leaves + 1) if s**left >= leaves)
        ordered = rows[np.argsort(vectors[rows, by_spread[level]], kind="stable")]
        open_ += [(part, level + 1) for part in reversed(np.array_split(ordered, slabs))]
    return [rows for rows in done if len(rows)]


class Tree:
    """Leaves of ``(ids, labels, vectors)`` in packed order, with boxes of ``fan_out`` boxes above them."""

    def __init__(self, leaves: list[tuple[np.ndarray, np.ndarray, np.ndarray]], fan_out: int = 16):
        self.fan_out, self.visited = fan_out, 0
        largest = max(float(np.abs(v).max(initial=0)) for _, _, v in leaves)
        width = leaves[0][2].shape[1]
        # doubles hold these products and their sums exactly, and multiply faster
        self.limit = 2.0**53 / max(largest * width, 1)
        self.leaves = []
        for ids, labels, vectors in leaves:
            order = np.argsort(ids, kind="stable")
            self.leaves.append((ids[order], labels[order], vectors[order], vectors[order].astype(float)))
        self.levels = [(np.array([v.min(axis=0) for _, _, v in leaves]), np.array([v.max(axis=0) for _, _, v in leaves]))]
        while len(self.levels[-1][0]) > 1:
            low, high = self.levels[-1]
            starts = np.arange(0, len(low), fan_out)
            self.levels.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))

    def search(self, query: np.ndarray, label: int, same: bool, windows: list[tuple[int | None, int | None]], k: int) -> list[list[tuple[int, int]]]:
        """For each window of scores, the best ``k`` pairs ``(-score, id)`` of the same label as the query's, or of any other.

        Boxes wait in a queue by their highest possible score.  One is skipped when its interval
        misses every window, or lies strictly below the k-th score that each of them has already.
        """
        exact = float(np.abs(query).max(initial=0)) < self.limit
        q = query.astype(float) if exact else query
        found: list[list[tuple[int, int]]] = [[] for _ in windows]
        up, down = np.maximum(query, 0), np.minimum(query, 0)

        def needed(w: int) -> float:
            low = -np.inf if windows[w][0] is None else windows[w][0]
            return max(low, -found[w][-1][0]) if len(found[w]) == k else low

        def enqueue(level: int, first: int, last: int) -> None:
            low, high = self.levels[level][0][first:last], self.levels[level][1][first:last]
            for box, (least, most) in enumerate(zip((low @ up + high @ down).tolist(), (high @ up + low @ down).tolist()), first):
                heapq.heappush(queue, (-most, least, level, box))

        queue: list[tuple[int, int, int, int]] = []
        enqueue(len(self.levels) - 1, 0, len(self.levels[-1][0]))
        while queue:
            most, least, level, box = heapq.heappop(queue)
            floors = [needed(w) for w in range(len(windows))]
            if -most < min(floors):
                break
            if not any(-most >= floor and (top is None or least <= top) for floor, (_, top) in zip(floors, windows)):
                continue
            if level:
                enqueue(level - 1, box * self.fan_out, (box + 1) * self.fan_out)
                continue
            self.visited += 1
            ids, labels, whole, doubles = self.leaves[box]
            scores = doubles @ q if exact else whole @ q
            rows = np.flatnonzero(((labels == label) == same) & (scores >= min(floors)))
            rows = rows[np.argsort(-scores[rows], kind="stable")]
            falling = -scores[rows]
            for w, (_, top) in enumerate(windows):
                first = 0 if top is None else int(np.searchsorted(falling, -top))
                last = min(first + k, int(np.searchsorted(falling, -floors[w], side="right")))
                if last > first:
                    some = rows[first:last]
                    found[w] = sorted(found[w] + [(-int(s), int(i)) for s, i in zip(scores[some], ids[some])])[:k]
        return found
