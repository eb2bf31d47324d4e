"""Vector codes against plain loops over all vectors and entries."""

from __future__ import annotations

import math

import numpy as np
import pytest

from sluice.llm.metric_trees import build_balls, owners
from sluice.llm.vector_codes import compress_vectors


@pytest.mark.parametrize("kind", ["spread", "clustered", "equal", "coarse"])
def test_trees_find_the_nearest_entry(kind):
    dice = np.random.default_rng(4)
    points = dice.integers(-4000, 4000, (1500, 6))
    if kind == "clustered":
        points = np.repeat(dice.integers(-4000, 4000, (12, 6)), 125, axis=0) + dice.integers(-40, 40, (1500, 6))
    if kind == "equal":
        points[:] = 7
    if kind == "coarse":
        points //= 2000
    tree = build_balls(points)
    assert (points[tree.order] == tree.points).all() and sorted(tree.order) == list(range(1500))
    entries = np.concatenate([points[::125], points[:2], points[-1:]])
    found = owners(tree, entries)
    want = ((tree.points[:, None] - entries[None]) ** 2).sum(2).argmin(1)
    assert (found.entries(tree) == want).all()
    tally = found.tally(tree, len(entries))
    assert all(tally[e].tolist() == [(want == e).sum(), *tree.points[want == e].sum(0)] for e in range(len(entries)))
    if kind in ("clustered", "equal"):
        assert len(found.places) < 300  # most balls are owned as a whole


def _codes_by_loops(rows, parts, n_entries, rounds):
    kept = sorted(((i is None, i or 0), v) for i, v in rows if v and len(v) == 4 and all(x is not None and math.isfinite(x) for x in v))
    whole = [[math.floor(4096 * x) for x in v] for _, v in kept]
    size = 4 // parts
    cut = [[tuple(v[p * size:(p + 1) * size]) for p in range(parts)] for v in whole]
    books = [[cut[e][p] for e in range(min(n_entries, len(cut)))] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda part, book: min(range(len(book)), key=lambda e: (far(part, book[e]), e))
    for _ in range(rounds):
        for p, book in enumerate(books):
            own = [nearest(v[p], book) for v in cut]
            for e in set(own):
                held = [v[p] for v, o in zip(cut, own, strict=True) if o == e]
                book[e] = tuple(sum(c) // len(held) for c in zip(*held, strict=True))
    coded = [[nearest(v[p], books[p]) for p in range(parts)] for v in cut]
    return books, sorted((k[0][1], c, sum(far(v[p], books[p][c[p]]) for p in range(parts))) for k, v, c in zip(kept, cut, coded, strict=True))


def test_codes_equal_plain_loops(spark):
    dice = np.random.default_rng(8)
    rows = [(i, [float(np.float32(x)) for x in dice.normal(size=4)]) for i in range(-3, 120)]
    rows += [(5, rows[8][1]), (5, rows[8][1]), (6, [0.0] * 4), (None, [0.5, -0.0, 0.1, 9.0]), (200, None), (201, []), (202, [1.0, None, 1.0, 1.0]), (203, [math.inf, 0.0, 0.0, 0.0]), (204, [math.nan] * 4), (205, [1.0, 2.0])]
    table = spark.createDataFrame([(i, v, "x", 3) for i, v in rows], "id long, v array<float>, row string, error int").repartition(3)
    coded, books = compress_vectors(table, "id", "v", ["id", "row"], parts=2, entries=5, rounds=4)
    want_books, want = _codes_by_loops(rows, 2, 5, 4)
    assert [[tuple(e) for e in b] for b in books.tolist()] == want_books
    assert sorted((r.row.id or 0, r.codes, r.error) for r in coded.collect()) == want


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, None)], "id long, v array<double>")
    coded, books = compress_vectors(table, "id", "v", ["id"], parts=2)
    assert [tuple(r) for r in coded.collect()] == [((1,), [0, 0], 0)] and books.shape == (2, 1, 1)
    coded, books = compress_vectors(table.where("id = 2"), "id", "v", ["id"], parts=2)
    assert coded.count() == 0 and books.shape == (2, 0, 1)
