"""Neighbour search against all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from sluice.llm.vector_search import build_index, search


def _nearest(rows, queries, most):
    out = {}
    for q, v in queries:
        cosines = {i: sum(a * b for a, b in zip(v, w, strict=True)) / math.hypot(*v) / math.hypot(*w) for i, w in rows if i != q and len(w) == len(v)}
        out[q] = sorted(((-round(c, 12), i) for i, c in cosines.items()))[:most]
    return out


def test_few_vectors_are_all_found(spark):
    dice = np.random.default_rng(2)
    rows = [(i, dice.integers(-3, 4, 3).astype(float).tolist()) for i in range(40)]
    rows += [(100 + i, [1.0, 2.0, 3.0]) for i in range(30)] + [(200, [1e-30, 0.0, 0.0]), (201, [3e38, 0.0, 1.0]), (202, [1.0, 1.0]), (203, [1.0, 0.5])]
    odd = [(300, None), (301, []), (302, [0.0] * 3), (303, [1.0, None, 1.0]), (304, [math.nan, 1.0, 1.0]), (305, [math.inf, 1.0, 1.0]), (None, [1.0, 0.0, 0.0]), rows[3], rows[3]]
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows + odd], "vec_id long, embedding array<double>, id int, dims string").repartition(3)
    usable = [(i, v) for i, v in rows if any(v)]
    want = _nearest(usable, usable, 5)
    got: dict[int, list] = {}
    for r in search(build_index(table), table).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((-round(r.score, 12), r.id))
        assert len(got[r.query_id]) == r["rank"]
    assert got.keys() == want.keys() and len(got[202]) == 1
    for q, found in got.items():
        assert [c for c, _ in found] == pytest.approx([c for c, _ in want[q]])
    assert [i for _, i in got[120]] == [100, 101, 102, 103, 104]
    assert search(build_index(table.limit(0)), table).count() == 0 and search(build_index(table), table.limit(0)).count() == 0


def test_most_neighbours_are_found_among_many(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    ids, units = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    found = {(r.query_id, r.id) for r in search(build_index(table), table.where("vec_id % 50 = 0")).collect()}
    best = {(int(ids[q]), int(ids[i])) for q in np.flatnonzero(ids % 50 == 0) for i in [i for i in np.argsort(-units @ units[q])[:6] if i != q][:5]}
    assert len(found) == len(best) and len(found & best) >= 0.95 * len(best)
