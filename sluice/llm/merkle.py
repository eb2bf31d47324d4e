"""Merkle manifest of a table: one root digest for all rows, and an inclusion proof for each.

Each row is a leaf in the tree of its group, and the tops of the groups are the leaves
of one tree above them.  A node is the hash of up to three children:

* Rows are sorted across the cluster.  A row's rank follows from its place and the
  number of its group's rows in earlier partitions, so no group is sorted in one task.
* A page stores the records, from a digest to its children, of a few levels under one
  node.  The tops of a group's pages are the leaves of its next pages.
* A request for a leaf descends from the root by the digits of the leaf's rank and
  collects the children it does not choose.  The leaves of one page share the way down
  to it.  The segments found are reversed, as a proof leads upwards.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.sinks.work import stored

FAN = 3
_PROOF = "array<struct<before:string,after:string>>"
_RECORDS = pa.list_(pa.struct([("digest", pa.string()), ("children", pa.list_(pa.string()))]))
_PAGES = "tree string, page long, total long, digest string, records array<struct<digest:string,children:array<string>>>"


def leaf_digest(*fields: str | Column) -> Column:
    """Hash of a row's values in order: each led by its length in UTF-8 bytes, a null as a dash."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and the siblings in its proof."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof as one text, level by level upwards, each from left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def _ranked(rows: DataFrame, *order: str) -> DataFrame:
    """Add the rank of each row in its ``tree``, from 0, and the rows of that tree: rank and total."""
    placed = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("place", F.monotonically_increasing_id()), "ranked-leaves")
    placed = placed.withColumn("part", F.shiftright("place", 33))
    tree = Window.partitionBy("tree")
    runs = placed.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("n")).select(
        "tree", "part", (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("total"))
    return placed.join(runs, ["tree", "part"]).select("tree", (F.col("place") + F.col("shift")).alias("rank"), "total", "digest", "row")


def _height(total: int, page_levels: int) -> int:
    """Levels between the leaves of a page and its top, in a tree with that many leaves."""
    height = 0
    while height < page_levels and FAN**height < total:
        height += 1
    return height


def _page(members: pa.Table, page_levels: int) -> pa.Table:
    """The top of a page and its records."""
    members = members.sort_by("rank")
    total, level, records = members["total"][0].as_py(), members["digest"].to_pylist(), {}
    for _ in range(_height(total, page_levels)):
        runs = [level[i:i + FAN] for i in range(0, len(level), FAN)]
        level = [sha256("".join(run).encode()).hexdigest() for run in runs]
        records.update(zip(level, runs, strict=True))
    held = pa.array([[{"digest": d, "children": c} for d, c in records.items()]], _RECORDS)
    return pa.table({"tree": members["tree"][:1], "page": members["page"][:1], "total": members["total"][:1], "digest": level, "records": held})


def _descend(members: pa.Table, request: pa.Table, page_levels: int) -> pa.Table:
    """The proofs of a page's leaves, from the records of the page and the proof of its top."""
    asked = request.to_pylist()[0]
    records = {r["digest"]: r["children"] for r in asked["records"]}
    above = [(s["before"], s["after"]) for s in asked["above"]]
    before, after, ends = [], [], [0]
    for rank, leaf in zip(members["rank"].to_pylist(), members["digest"].to_pylist(), strict=True):
        digest, segment = asked["digest"], []
        for level in reversed(range(_height(asked["total"], page_levels))):
            children, chosen = records[digest], (rank - asked["page"] * FAN**page_levels) // FAN**level % FAN
            segment.append(("".join(children[:chosen]), "".join(children[chosen + 1:])))
            digest = children[chosen]
        if digest != leaf:
            raise ValueError(f"the stored records lead to {digest} instead of {leaf}")
        for left, right in [*reversed(segment), *above]:
            before.append(left)
            after.append(right)
        ends.append(len(before))
    steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
    subroot = pa.array([asked["subroot"]] * len(members), pa.string())
    proof = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps)
    return pa.table({"tree": members["tree"], "rank": members["rank"], "digest": members["digest"], "row": members["row"], "subroot": subroot, "proof": proof})


def _levels(members: DataFrame, page_levels: int) -> list[tuple[DataFrame, DataFrame]]:
    """Leaves and pages of every page level, from the ranked leaves up to one page a tree."""
    levels, size = [], FAN**page_levels
    while True:
        members = members.withColumn("page", F.floor(F.col("rank") / size))
        pages = stored(members.drop("row").groupBy("tree", "page").applyInArrow(lambda page: _page(page, page_levels), _PAGES), "manifest")
        levels.append((members, pages))
        if (pages.agg(F.max("total")).first()[0] or 0) <= size:
            return levels
        members = pages.select("tree", F.col("page").alias("rank"), F.ceil(F.col("total") / size).alias("total"), "digest", F.lit(None).cast("string").alias("row"))


def _proofs(levels: list[tuple[DataFrame, DataFrame]], ways: DataFrame, page_levels: int) -> DataFrame:
    """The proof of every leaf; ``ways`` holds the proof of each tree's top."""
    for members, pages in reversed(levels):
        row = members.schema["row"].dataType.simpleString()
        schema = f"tree string, rank long, digest string, row {row}, subroot string, proof {_PROOF}"
        requests = pages.join(ways, ["tree", "page"])
        leaves = members.groupBy("tree", "page").cogroup(requests.groupBy("tree", "page")).applyInArrow(lambda page, request: _descend(page, request, page_levels), schema)
        ways = leaves.select("tree", F.col("rank").alias("page"), "subroot", F.col("proof").alias("above"))
    return leaves


def merkle_proofs(rows: DataFrame, digest: Column, group_col: str, id_col: str, keep: list[str], page_levels: int = 7) -> DataFrame:
    """Prove that each row is part of the table: row, leaf, subroot, root and proof.

    ``digest`` gives a row's leaf, and ``row`` is a struct of the columns to ``keep``.
    The leaves of a group ascend by id (a null first), those with the same id by digest;
    groups ascend by the UTF-8 bytes of their name, rows without one first.  Every FAN nodes
    in a row have a parent, as have fewer at the end of a level, until one node is left.
    A group's top is its ``subroot``, and a lone leaf is its own.  Repeated rows are leaves
    of their own.  An empty table gives no rows.
    """
    group = F.col(group_col).cast("string")
    leaves = rows.select(F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree"), F.col(id_col).alias("id"), digest.alias("digest"), F.struct(*keep).alias("row"))
    levels = _levels(_ranked(leaves, "id", "digest"), page_levels)
    subroots = levels[-1][1].select(F.lit("").alias("tree"), "digest", F.struct(F.col("tree").alias("group")).alias("row"))
    above = _levels(_ranked(subroots, "row"), page_levels)
    top = above[-1][1].select("tree", "page", F.col("digest").alias("subroot"), F.array().cast(_PROOF).alias("above"))
    root = top.first()
    ways = _proofs(above, top, page_levels).select(F.col("row.group").alias("tree"), F.lit(0).cast("long").alias("page"), F.col("digest").alias("subroot"), F.col("proof").alias("above"))
    return _proofs(levels, ways, page_levels).select("row", F.col("digest").alias("leaf"), "subroot", F.lit(root.subroot if root else None).alias("root"), "proof")
