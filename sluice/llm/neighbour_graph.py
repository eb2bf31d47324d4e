"""A robust-pruned directed graph over unit vectors, searched with a beam.

Vectors enter in batches.  A greedy search on the graph so far proposes neighbours for
each, and relaxed pruning keeps diverse ones: of the nearest still open, take the first and
close all that are clearly nearer to it than to the vector itself.  Edges lead back as well;
a list that overflows is pruned again.  All steps work on many vectors at once.
"""

from __future__ import annotations

import numpy as np

DEGREE = 32
_ROOM = 48  # longest list before it is pruned to DEGREE
RELAXED = 1.2
BUILD_BEAM = 64
_AT_ONCE = 4  # vectors whose lists a search step opens
_SEEN_BYTES = 1 << 26


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distance between unit vectors, row by row."""
    return 2 - 2 * np.einsum("ij,ij->i", a, b)


def beam_search(vectors: np.ndarray, lists: np.ndarray, start: int, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest vectors each query meets, nearest first, and their squared distances; -1 and infinity fill up."""
    at_once = max(16, _SEEN_BYTES // len(vectors))
    if len(queries) > at_once:
        parts = [beam_search(vectors, lists, start, queries[i:i + at_once], beam) for i in range(0, len(queries), at_once)]
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
    found = np.full((len(queries), beam), -1, np.int32)
    away = np.full((len(queries), beam), np.inf, np.float32)
    opened = np.ones((len(queries), beam), bool)
    seen = np.zeros((len(queries), len(vectors)), bool)
    found[:, 0], opened[:, 0], seen[:, start] = start, False, True
    away[:, 0] = _apart(queries, np.broadcast_to(vectors[start], queries.shape))
    active = np.arange(len(queries))
    while len(active):
        row = np.arange(len(active))[:, None]
        ids, far, done = found[active], away[active], opened[active]
        pick = np.argpartition(np.where(done, np.inf, far), _AT_ONCE, axis=1)[:, :_AT_ONCE]
        near = np.where(done[row, pick][:, :, None], -1, lists[ids[row, pick]]).reshape(len(active), -1)
        done[row, pick] = True
        near.sort(axis=1)
        fresh = near >= 0
        fresh[:, 1:] &= near[:, 1:] != near[:, :-1]
        fresh &= ~seen[active[:, None], near]
        i, j = np.nonzero(fresh)
        new = near[i, j]
        seen[active[i], new] = True
        distance = np.full(near.shape, np.inf, np.float32)
        distance[i, j] = _apart(vectors[new], queries[active[i]])
        ids, far, done = np.hstack([ids, near]), np.hstack([far, distance]), np.hstack([done, np.isinf(distance)])
        best = np.argpartition(far, beam - 1, axis=1)[:, :beam]
        found[active], away[active], opened[active] = ids[row, best], far[row, best], done[row, best]
        active = active[~opened[active].all(1)]
    order = np.argsort(away, axis=1, kind="stable")
    row = np.arange(len(queries))[:, None]
    return np.where(np.isinf(away[row, order]), -1, found[row, order]), away[row, order]


def _pruned(vectors: np.ndarray, near: np.ndarray, away: np.ndarray) -> np.ndarray:
    """Up to DEGREE diverse neighbours out of each row of candidates; -1 and infinity stand for none."""
    out = np.full((len(near), _ROOM), -1, np.int32)
    for at in range(0, len(near), 512):
        order = np.argsort(away[at:at + 512], axis=1, kind="stable")
        row = np.arange(len(order))
        ids, far = near[at:at + 512][row[:, None], order], away[at:at + 512][row[:, None], order]
        held = vectors[ids]
        between = (2 - 2 * (held @ held.transpose(0, 2, 1))) * np.float32(RELAXED**2)
        alive = np.isfinite(far)
        for k in range(DEGREE):
            first = alive.argmax(1)
            some = alive[row, first]
            if not some.any():
                break
            out[at + row[some], k] = ids[row, first][some]
            alive &= between[row, first] > far
            alive[row, first] = False
    return out


def _add_back_edges(vectors: np.ndarray, lists: np.ndarray, new: np.ndarray) -> None:
    """Let the neighbours of the ``new`` vectors point back at them."""
    sources, targets = np.repeat(new, _ROOM), lists[new].ravel()
    sources, targets = sources[targets >= 0], targets[targets >= 0]
    away = _apart(vectors[sources], vectors[targets])
    order = np.lexsort((away, targets))
    sources, targets, away = sources[order], targets[order], away[order]
    unique, first, counts = np.unique(targets, return_index=True, return_counts=True)
    place = np.arange(len(targets)) - np.repeat(first, counts)
    kept = place < DEGREE  # pruning would keep no more
    near = np.full((len(unique), _ROOM + DEGREE), -1, np.int32)
    near[:, :_ROOM] = lists[unique]
    near[np.repeat(np.arange(len(unique)), counts)[kept], _ROOM + place[kept]] = sources[kept]
    near = np.take_along_axis(near, np.argsort(near < 0, axis=1, kind="stable"), axis=1)
    full = near[:, _ROOM] >= 0
    lists[unique[~full]] = near[~full, :_ROOM]
    if full.any():
        rows = near[full]
        i, j = np.nonzero(rows >= 0)
        distance = np.full(rows.shape, np.inf, np.float32)
        distance[i, j] = _apart(vectors[rows[i, j]], vectors[unique[full][i]])
        lists[unique[full]] = _pruned(vectors, rows, distance)


def build_graph(vectors: np.ndarray) -> tuple[np.ndarray, int]:
    """Neighbour lists of float unit vectors, int [n, _ROOM] filled up with -1, and where to start a search."""
    n = len(vectors)
    lists = np.full((n, _ROOM), -1, np.int32)
    start = int((vectors @ vectors.mean(0)).argmax())
    order = np.random.default_rng(n).permutation(n)
    order = np.concatenate([[start], order[order != start]])
    at = 1
    while at < n:
        batch = order[at:at + min(1024, max(8, at // 4))]
        near, away = beam_search(vectors, lists, start, vectors[batch], BUILD_BEAM)
        # Vectors of one batch do not meet on the graph, so the nearest of them are proposed as well.
        peers = 2 - 2 * (vectors[batch] @ vectors[batch].T)
        np.fill_diagonal(peers, np.inf)
        closest = np.argsort(peers, axis=1)[:, :16]
        near = np.hstack([near, batch[closest].astype(np.int32)])
        away = np.hstack([away, np.take_along_axis(peers, closest, axis=1)])
        lists[batch] = _pruned(vectors, near, away)
        _add_back_edges(vectors, lists, batch)
        at += len(batch)
    return lists, start
