"""Metric trees by the anchors hierarchy, and exact assignment of their points to the nearest entry.

A tree is built from the middle.  Anchors spread over the points: each new one is the
point farthest from all others and takes over the points that are nearer to it.  Upwards,
the two balls with the smallest common ball merge until one is left; downwards, large
anchors are divided the same way.  A ball caches the sum and number of its points.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LEAF_POINTS = 48


@dataclass
class Balls:
    """A tree over integer points, which are reordered so that each ball holds a run of them."""

    points: np.ndarray  # long [n, d]
    order: np.ndarray  # int [n]: the points' former places
    centres: np.ndarray  # double [m, d]
    radii: np.ndarray  # double [m]
    sums: np.ndarray  # long [m, d]
    runs: np.ndarray  # int [m, 2]: first point and the one after the last
    children: np.ndarray  # int [m, 2]: -1 in a leaf; the last ball is the root


def _anchors(points: np.ndarray, n_anchors: int) -> np.ndarray:
    """Number of the anchor that owns each point."""
    owner = np.zeros(len(points), np.int32)
    pivots = [points[0]]
    away = np.sqrt(((points - points[0]) ** 2).sum(1))
    while len(pivots) < n_anchors:
        farthest = int(away.argmax())
        if away[farthest] == 0:
            break
        pivot = points[farthest]
        between = np.sqrt(((np.array(pivots) - pivot) ** 2).sum(1))
        # A point nearer to its anchor than half the way to the new one stays.
        open_ = np.flatnonzero(away > between[owner] / 2)
        new = np.sqrt(((points[open_] - pivot) ** 2).sum(1))
        taken = new < away[open_]
        owner[open_[taken]], away[open_[taken]] = len(pivots), new[taken]
        pivots.append(pivot)
    return owner


def build_balls(points: np.ndarray) -> Balls:
    """The tree over integer points of shape [n, d], n at least 1."""
    real = points.astype(np.float64)
    order, balls, placed = [], [], 0  # a ball: centre, radius, sum, first, end, left, right

    def ball(rows: np.ndarray, first: int, left: int = -1, right: int = -1) -> int:
        centre = real[rows].mean(0)
        balls.append((centre, np.sqrt(((real[rows] - centre) ** 2).sum(1).max()), points[rows].sum(0), first, first + len(rows), left, right))
        return len(balls) - 1

    def divided(rows: np.ndarray) -> np.ndarray | tuple:
        """Nested pairs of rows; a leaf is an array."""
        owner = _anchors(real[rows], int(len(rows) ** 0.5)) if len(rows) > LEAF_POINTS else np.zeros(len(rows), np.int32)
        if not owner.any():
            return rows
        groups = [rows[owner == a] for a in range(owner.max() + 1)]
        groups = [g for g in groups if len(g)]
        parts = [divided(g) for g in groups]
        centres = np.array([real[g].mean(0) for g in groups])
        radii = np.array([np.sqrt(((real[g] - c) ** 2).sum(1).max()) for g, c in zip(groups, centres, strict=True)])
        counts = np.array([len(g) for g in groups], np.float64)
        size = np.sqrt(((centres[:, None] - centres[None]) ** 2).sum(2)) + radii[:, None] + radii[None]
        np.fill_diagonal(size, np.inf)
        for _ in range(len(parts) - 1):
            a, b = divmod(int(size.argmin()), len(parts))
            parts[a], parts[b] = (parts[a], parts[b]), None
            merged = size[a, b] / 2
            centres[a] = (centres[a] * counts[a] + centres[b] * counts[b]) / (counts[a] + counts[b])
            counts[a], radii[a] = counts[a] + counts[b], merged
            size[b], size[:, b] = np.inf, np.inf
            row = np.sqrt(((centres - centres[a]) ** 2).sum(1)) + radii + merged
            row[np.isinf(size[a])] = np.inf
            size[a], size[:, a] = row, row
        return next(p for p in parts if p is not None)

    def laid_out(part: np.ndarray | tuple) -> tuple[int, np.ndarray]:
        nonlocal placed
        first = placed
        if isinstance(part, tuple):
            (left, some), (right, others) = laid_out(part[0]), laid_out(part[1])
            rows = np.concatenate([some, others])
            return ball(rows, first, left, right), rows
        order.append(part)
        placed += len(part)
        return ball(part, first), part

    laid_out(divided(np.arange(len(points))))
    places = np.concatenate(order)
    columns = list(zip(*balls, strict=True))
    return Balls(points[places], places, np.array(columns[0]), np.array(columns[1]), np.array(columns[2]), np.array(columns[3:5]).T, np.array(columns[5:7]).T)


@dataclass
class Ownership:
    """Which entry is nearest to the points: whole balls, and single points of the other leaves."""

    balls: np.ndarray  # balls wholly owned by one entry
    ball_entries: np.ndarray
    places: np.ndarray  # points of the other leaves
    place_entries: np.ndarray

    def entries(self, tree: Balls) -> np.ndarray:
        """The nearest entry of each point, in the tree's order."""
        out = np.empty(len(tree.points), np.int64)
        out[self.places] = self.place_entries
        for (first, end), entry in zip(tree.runs[self.balls], self.ball_entries, strict=True):
            out[first:end] = entry
        return out

    def tally(self, tree: Balls, n_entries: int) -> np.ndarray:
        """Number and sum of each entry's points, long [entries, 1 + d]; owned balls give what they cache."""
        out = np.zeros((n_entries, 1 + tree.points.shape[1]), np.int64)
        np.add.at(out, self.ball_entries, np.column_stack([np.diff(tree.runs[self.balls], axis=1), tree.sums[self.balls]]))
        np.add.at(out, self.place_entries, np.column_stack([np.ones(len(self.places), np.int64), tree.points[self.places]]))
        return out


def owners(tree: Balls, entries: np.ndarray) -> Ownership:
    """The nearest of the integer ``entries`` for every point; of equally near ones the first.

    A ball inherits its parent's list of candidates.  An entry leaves the list if
    even the ball's point most in its favour is nearer to the best one; the rounding
    of doubles is allowed for, so the result is exact.
    """
    real = entries.astype(np.float64)
    between = np.sqrt(((real[:, None] - real[None]) ** 2).sum(2))
    front = np.array([len(tree.radii) - 1])
    lists = np.zeros((1, len(entries)), bool)
    lists[0, np.unique(entries, axis=0, return_index=True)[1]] = True  # the later of equal entries own nothing
    owned, leaves, leaf_lists = [], [], []
    while len(front):
        away = ((tree.centres[front][:, None] - real[None]) ** 2).sum(2)
        best = np.where(lists, away, np.inf).argmin(1)
        least, reach = away[np.arange(len(front)), best][:, None], 2 * tree.radii[front][:, None] * between[best]
        lists = lists & (away - least - reach <= 1e-9 * (away + least + reach) + 1e-6)
        alone = lists.sum(1) == 1
        owned.append(np.column_stack([front[alone], best[alone]]))
        leaf = tree.children[front, 0] < 0
        leaves.append(front[leaf & ~alone])
        leaf_lists.append(lists[leaf & ~alone])
        inner = ~leaf & ~alone
        front, lists = tree.children[front[inner]].ravel(), np.repeat(lists[inner], 2, axis=0)
    runs, lists = tree.runs[np.concatenate(leaves)], np.concatenate(leaf_lists)
    sizes = runs[:, 1] - runs[:, 0]
    places = np.arange(sizes.sum()) + np.repeat(runs[:, 0] - np.cumsum(sizes) + sizes, sizes)
    lists = np.repeat(lists, sizes, axis=0)
    nearest, least = np.zeros(len(places), np.int64), np.full(len(places), np.iinfo(np.int64).max)
    for entry in range(len(entries)):
        listed = np.flatnonzero(lists[:, entry])
        away = ((tree.points[places[listed]] - entries[entry]) ** 2).sum(1)
        nearer = away < least[listed]
        nearest[listed[nearer]], least[listed[nearer]] = entry, away[nearer]
    owned = np.concatenate(owned)
    return Ownership(owned[:, 0], owned[:, 1], places, nearest)
