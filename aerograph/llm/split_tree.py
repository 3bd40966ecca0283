"""A multiway tree of split points that tells which leaves can hold rows within a window of scores.

Every node has several split points, and a row belongs to the nearest one.  For
each split point the tree keeps the least and greatest distance to the rows
below each of its siblings.  A window of inner products with a query is a ring
of distances around it; where ring and ranges can't meet, a sibling is ruled out
for the query without a look at its rows.
"""

from __future__ import annotations

import numpy as np


def distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Distance of every row to every point."""
    squares = (rows**2).sum(1)[:, None] + (points**2).sum(1) - 2 * rows @ points.T
    return np.sqrt(np.maximum(squares, 0))


def _far_apart(rows: np.ndarray, count: int, random: np.random.Generator) -> np.ndarray:
    """Up to ``count`` different rows, each far from those chosen before."""
    some = rows[random.permutation(len(rows))[:8 * count]]
    chosen = [0]
    gap = distances(some, some[:1])[:, 0]
    while len(chosen) < count and gap.max() > 0:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, distances(some, some[chosen[-1:]])[:, 0])
    return some[chosen]


class SplitTree:
    """Split points of all levels, fitted on a sample; ``ranges`` are filled in from all rows."""

    def __init__(self, sample: np.ndarray, ways: int = 8, depth: int = 2, seed: int = 1):
        self.width, self.ways, self.depth = sample.shape[1], ways, depth
        self.splits: list[dict[int, np.ndarray]] = []
        self.ranges: dict[tuple[int, int], np.ndarray] = {}
        random, members = np.random.default_rng(seed), {0: sample}
        for _ in range(depth):
            points = {node: _far_apart(rows, ways, random) for node, rows in members.items()}
            self.splits.append(points)
            below = {}
            for node, rows in members.items():
                nearest = distances(rows, points[node]).argmin(1)
                below |= {node * ways + i: rows[nearest == i] for i in np.unique(nearest).tolist()}
            members = below

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of every row: from each level the number of the nearest split point."""
        node = np.zeros(len(rows), np.int64)
        for points in self.splits:
            below = np.empty_like(node)
            for n in np.unique(node).tolist():
                at = np.flatnonzero(node == n)
                below[at] = n * self.ways + distances(rows[at], points[n]).argmin(1)
            node = below
        return node

    def path(self, leaf: int) -> list[tuple[int, int, np.ndarray]]:
        """``level, node below, split points`` from the root to the leaf."""
        steps = []
        for level in range(self.depth, 0, -1):
            steps.append((level, leaf, self.splits[level - 1][leaf // self.ways]))
            leaf //= self.ways
        return steps[::-1]

    def measure(self, leaf: int, rows: np.ndarray) -> list[tuple[int, int, int, float, float]]:
        """``level, node, point, least, greatest``: distances from the split points to rows of a leaf.

        The point after the last is the origin, so its distances are the rows' lengths.
        """
        found = []
        for level, node, points in self.path(leaf):
            gaps = distances(rows, np.vstack([points, np.zeros(self.width)]))
            found += [(level, node, i, low, high) for i, (low, high) in enumerate(
                zip(gaps.min(0).tolist(), gaps.max(0).tolist(), strict=True))]
        return found

    def add_ranges(self, ranges: list[tuple[int, int, int, float, float]]) -> None:
        """Take over the least and greatest distances of all rows."""
        for level, node, point, low, high in ranges:
            near = self.ranges.setdefault((level, node), np.zeros((2, self.ways + 1)))
            near[:, point] = low, high

    def may_hold(self, leaf: int, queries: np.ndarray, least: np.ndarray, greatest: np.ndarray) -> np.ndarray:
        """For which queries the leaf can hold rows with scores from ``least`` to ``greatest``."""
        possible = least <= greatest
        own = (queries**2).sum(1)
        for level, node, points in self.path(leaf):
            low, high = self.ranges[level, node][:, :len(points) + 1]
            slack = 1e-6 * (high[-1] + np.sqrt(own) + 1)
            outer = own + high[-1]**2 - 2 * least
            possible &= outer >= -slack**2
            outer = np.sqrt(np.maximum(outer, 0)) + slack
            inner = np.sqrt(np.maximum(own + low[-1]**2 - 2 * greatest, 0)) - slack
            gaps = distances(queries, points)
            possible &= ((high[:-1] >= np.maximum(inner[:, None] - gaps, gaps - outer[:, None]))
                         & (low[:-1] <= gaps + outer[:, None])).all(1)
        return possible
