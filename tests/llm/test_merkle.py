"""Merkle proofs against a literal recursive version."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from sluice.llm.merkle import folded, leaf_digest, merkle_proofs, siblings

SCHEMA = "id long, text string, team string, tree string, rank long, page long"


def _hash(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _tree(leaves: list[str]) -> tuple[str, list[str]]:
    """Top of the tree and, for each leaf, its siblings as one text."""
    level, at, proofs = leaves, list(range(len(leaves))), [""] * len(leaves)
    while len(level) > 1:
        for i, place in enumerate(at):
            first = place // 3 * 3
            proofs[i] += "".join(level[k] for k in range(first, min(first + 3, len(level))) if k != place)
            at[i] = place // 3
        level = [_hash(*level[k:k + 3]) for k in range(0, len(level), 3)]
    return level[0], proofs


@pytest.mark.parametrize("page_levels", [1, 7])
def test_proofs_equal_a_recursive_version(spark, page_levels):
    rows = [(i, f"text {i}\né", "big") for i in range(61)] + [(i, None, "b") for i in range(4)] + [(7, "", None), (None, "x", None), (9, "lone", "é"), (3, "twice", "twice"), (3, "twice", "twice"), (4, "", "")]
    docs = spark.createDataFrame([(*r, "t", 1, 2) for r in rows], SCHEMA).repartition(4)
    leaves = {}
    for i, text, team in rows:
        parts = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, text, team)]
        leaves.setdefault(team, []).append((i is not None, i or 0, _hash(*parts)))
    teams = sorted(leaves, key=lambda t: (t is not None, (t or "").encode()))
    tops = {t: _tree([leaf for *_, leaf in sorted(leaves[t])]) for t in teams}
    root, ways = _tree([tops[t][0] for t in teams])
    want = sorted((leaf, tops[t][0], root, way + above) for t, above in zip(teams, ways, strict=True) for (*_, leaf), way in zip(sorted(leaves[t]), tops[t][1], strict=True))
    proven = merkle_proofs(docs, leaf_digest("id", "text", "team"), "team", "id", ["id", "rank"], page_levels)
    assert sorted(map(tuple, proven.select("leaf", "subroot", "root", siblings(F.col("proof"))).collect())) == want
    changed = proven.select((folded(F.col("leaf"), F.col("proof")) == F.col("root")).alias("same"), (folded(F.sha2(F.lit("y"), 256), F.col("proof")) == F.col("root")).alias("other"))
    assert {tuple(r) for r in changed.collect()} == {(True, False)}
    assert merkle_proofs(docs.limit(0), leaf_digest("id"), "team", "id", ["id"]).count() == 0
