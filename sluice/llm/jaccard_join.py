"""Exact Jaccard join on word shingles by a token-group matrix.

Shingles are bundled into tokens so that two sets that are similar enough share a
known number of them, while sets with only a passage in common share hardly any:

* The hash range is cut into parts, and a token is the hash of all shingles of a
  set in one part.  Sets that differ in at most d shingles agree in all but d parts,
  so with d + s parts they share at least s tokens.  In small sets every shingle is a
  token of its own.
* How many shingles may differ depends on the size, so sizes fall into classes whose
  borders lie two similarity ratios apart.  A set is cut for its own class, and for the
  one below if a similar set can be that small; similar sets always meet in the lower
  class of the two.  In classes half as wide, every set would be cut twice.

Documents with common tokens are gathered into groups of similar ones.  The matrix
holds the union of each group's tokens.  A pair of groups is opened only if their
unions share enough tokens for any similar pair, and there each pair of documents is
compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.hashing import mixed, text_shingles
from sluice.llm.shared import row_key
from sluice.operators.components import connected_components
from sluice.sinks.work import discard, stored

SMALL_SET = 64
GROUP_SIZE = 1024
_COLUMNS_AT_ONCE = 1 << 13
_SHINGLES_AT_ONCE = 1 << 15


@cache
def _classes(percent: int, size: int) -> np.ndarray:
    """Lowest set size of each class, up to the one after ``size``."""
    starts = [1]
    while starts[-1] <= size:
        middle = starts[-1] * 100 // percent + 1
        starts.append(middle * 100 // percent + 1)
    return np.array(starts)


def sorted_set(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order; on short arrays a sort is several times faster than np.unique."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return values[new]


def set_tokens(sets: list[tuple[int, np.ndarray]], percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of sorted, non-empty sets with their keys: key, token, and how many of its class each similar set shares at least."""
    sizes = np.array([len(s) for _, s in sets])
    starts = _classes(percent, 1 << int(sizes.max()).bit_length())
    least = -(-sizes * percent // 100)
    own, lower = (np.searchsorted(starts, x, "right") - 1 for x in (sizes, least))
    shingles = np.concatenate([s for _, s in sets])
    spread, of = mixed(shingles), np.repeat(np.arange(len(sets)), sizes)
    found = []
    for classes, cut in ((own, np.ones(len(sets), bool)), (lower, lower < own)):
        largest = starts[classes + 1] - 1
        differing = largest * (100 - percent) // percent
        spare = np.maximum(6, differing // 8)
        parts = differing + spare
        bundled = cut & (largest > SMALL_SET)
        inside = bundled[of]
        owner, values = of[inside], spread[inside]
        part = (shingles[inside] >> np.uint64(32)) * parts[owner].astype(np.uint64) >> np.uint64(32)
        begins = np.ones(len(owner), bool)
        begins[1:] = (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])
        begins = np.flatnonzero(begins)
        owner, part = owner[begins], part[begins]
        need = np.where(bundled, spare - parts + np.bincount(owner, minlength=len(sets)), 0)
        if len(begins):
            kind = (classes[owner].astype(np.uint64) << np.uint64(32)) + part
            found.append((owner, mixed(np.add.reduceat(values, begins) ^ mixed(kind)), np.maximum(1, need)[owner]))
        # Small sets, and those whose shingles leave so many parts empty that two such sets may share no other.
        inside = (cut & (need < 1))[of]
        owner = of[inside]
        found.append((owner, mixed(shingles[inside] ^ mixed((classes[owner].astype(np.uint64) + np.uint64(1)) << np.uint64(40))), least[owner]))
    owners, tokens, needs = (np.concatenate(x) for x in zip(*found, strict=True))
    return np.array([key for key, _ in sets], np.int64)[owners], tokens, needs.astype(np.int32)


_TOKEN_ROWS = "slot long, key long, need int, token long, hub long, size long, has_id boolean"


def _token_rows(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """A row per document with its set size, and a row per token.

    Within an Arrow batch, the first document with a token stands for all
    others: only its row meets those of other batches under ``slot``, and the
    rest name it as ``hub``.  A token that a third of all documents share is so
    spread out, and a copy of an earlier set in the batch has no tokens at all.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, first, sizes, twins, found, held, n_held = batch.column(0).to_numpy(), {}, [], [], [], [], 0
            for key, runs in zip(keys.tolist(), text_shingles(batch.column(1), words, lower=True), strict=True):
                own = sorted_set(runs)
                sizes.append(len(own))
                twins.append(first.setdefault(hashlib.blake2b(own, digest_size=16).digest(), key) if len(own) else None)
                if twins[-1] == key:
                    held.append((key, own))
                    n_held += len(own)
                if n_held > _SHINGLES_AT_ONCE:
                    found.append(set_tokens(held, percent))
                    held, n_held = [], 0
            if held:
                found.append(set_tokens(held, percent))
            markers = {"slot": mixed(keys.astype(np.uint64)).view(np.int64), "key": keys, "need": pa.nulls(len(keys), pa.int32()), "token": pa.nulls(len(keys), pa.int64()), "hub": pa.array(twins, pa.int64()), "size": pa.array(sizes, pa.int64()), "has_id": batch.column(2)}
            yield pa.RecordBatch.from_pydict(markers)
            if not found:
                continue
            owners, tokens, needs = (np.concatenate(x) for x in zip(*found, strict=True))
            order = np.argsort(tokens, kind="stable")
            new = np.ones(len(order), bool)
            new[1:] = tokens[order[1:]] != tokens[order[:-1]]
            hubs = np.empty(len(order), np.int64)
            hubs[order] = owners[order][np.flatnonzero(new)[np.cumsum(new) - 1]]
            lone = np.empty(len(order), bool)
            lone[order] = new & np.append(new[1:], True)
            follows = np.empty(len(order), bool)
            follows[order] = ~new
            slots = np.where(follows, mixed(tokens ^ mixed(owners.view(np.uint64))), tokens)
            yield pa.RecordBatch.from_pydict({
                "slot": slots.view(np.int64), "key": owners, "need": needs, "token": pa.array(tokens.view(np.int64), mask=~follows),
                "hub": pa.array(hubs, mask=lone), "size": pa.nulls(len(order), pa.int64()), "has_id": pa.nulls(len(order), pa.bool_()),
            })

    return docs.mapInArrow(run, _TOKEN_ROWS)


def _families(shared: DataFrame) -> DataFrame:
    """Each document's family, named by its smallest key: every document is tied to the other one that is hub of most of its tokens."""
    ties = shared.where("hub <> key").groupBy("key", "hub").count().groupBy("key").agg(F.max(F.struct("count", "hub"))["hub"].alias("hub"))
    tied = connected_components(ties)
    return shared.select("key").distinct().join(tied.withColumnRenamed("node", "key"), "key", "left").select("key", F.coalesce("component", "key").alias("hub"))


def _in_blocks(members: DataFrame, of: str) -> DataFrame:
    """Deal the members of each ``of`` to blocks of about GROUP_SIZE: columns block and blocks, their number."""
    sizes = members.groupBy(of).agg(F.ceil(F.count("*") / GROUP_SIZE).alias("blocks"))
    return members.join(sizes, of).withColumn("block", F.pmod(F.xxhash64("key"), "blocks"))


def _settled_groups(families: DataFrame, classes: DataFrame) -> DataFrame:
    """Groups after each block was compared with itself: key, group and whether the group is still to be compared.

    A family of one block is a group.  Of a larger one, the documents that
    links already join with the hub go to the group of their class, and the rest
    forms groups anew.
    """
    known = classes.select(F.col("node").alias("key"), "component")
    hubs = classes.select(F.col("node").alias("hub"), F.col("component").alias("hub_component"))
    placed = families.join(known, "key", "left").join(hubs, "hub", "left").withColumn("joined", F.coalesce(F.col("component") == F.col("hub_component"), F.lit(False)))
    done = placed.where("blocks = 1 or joined").select("key", F.when(F.col("blocks") == 1, F.xxhash64("hub")).otherwise(F.xxhash64(F.lit("class"), "component")).alias("group"), F.lit(False).alias("open"))
    rest = _in_blocks(placed.where("blocks > 1 and not joined").select("key", "hub"), "hub")
    return done.unionByName(rest.select("key", F.xxhash64(F.lit("rest"), "hub", "block").alias("group"), F.lit(True).alias("open")))


def _qualifying_pairs(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of groups whose token unions overlap enough, and each group with itself that is still to be compared."""
    matrix = shared.join(groups, "key").groupBy("token", "group").agg(F.min("need").alias("need"))
    other = matrix.select("token", F.col("group").alias("other"), F.col("need").alias("other_need"))
    overlaps = matrix.join(other, "token").where("group < other").groupBy("group", "other").agg(F.sum(1 / F.greatest("need", "other_need")).alias("share"))
    alone = groups.where("open").groupBy("group").count().where("count > 1").select("group", F.col("group").alias("other"))
    return overlaps.where("share > 0.999").select("group", "other").unionByName(alone)


def _pair_members(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Documents to compare: columns pair and key.

    The smaller group of a pair visits the larger one.  All documents that visit a
    group are dealt to blocks, as are its own, and each block meets each of the other
    side.  So a large group is opened once for many small ones.
    """
    sizes = groups.groupBy("group").agg(F.count("*").alias("n"))
    sized = pairs.where("group <> other").join(sizes, "group").join(sizes.select(F.col("group").alias("other"), F.col("n").alias("m")), "other")
    larger = F.struct("n", "group") > F.struct(F.col("m").alias("n"), F.col("other").alias("group"))
    visits = sized.select(F.when(larger, F.col("group")).otherwise(F.col("other")).alias("host"), F.when(larger, F.col("other")).otherwise(F.col("group")).alias("group"), F.greatest("n", "m").alias("hosts"))
    guests = visits.join(groups, "group").select("host", "hosts", "key")
    hosts = guests.groupBy("host").agg(F.ceil(F.count("*") / GROUP_SIZE).alias("guest_blocks"), F.ceil(F.max("hosts") / GROUP_SIZE).alias("host_blocks"))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row with its own block of ``own`` and every block of ``other``."""
        sides = {own: F.pmod(F.xxhash64("key"), own), other: F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))}
        return rows.select("host", "key", *[c.alias(f"{n}_at") for n, c in sides.items()]).select(F.xxhash64("host", "host_blocks_at", "guest_blocks_at").alias("pair"), "key")

    at_home = hosts.join(groups, F.col("host") == F.col("group"))
    alone = pairs.where("group = other").join(groups, "group").select(F.xxhash64(F.lit("alone"), "group").alias("pair"), "key")
    return dealt(guests.join(hosts, "host"), "guest_blocks", "host_blocks").unionByName(dealt(at_home, "host_blocks", "guest_blocks")).unionByName(alone)


def linked_members(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all similar sets of an opened pair of groups, as few as suffice."""
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return [(0, 1)] if 100 * both >= percent * (sizes.sum() - both) else []
    values, columns = np.unique(np.concatenate(sets), return_inverse=True)
    rows = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(columns, kind="stable")
    columns, rows = columns[order], rows[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, len(values), _COLUMNS_AT_ONCE):
        a, b = np.searchsorted(columns, [at, at + _COLUMNS_AT_ONCE])
        block = np.zeros((len(sets), _COLUMNS_AT_ONCE), np.float32)
        block[rows[a:b], columns[a:b] - at] = 1
        both += block @ block.T
    linked = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
    links, left = [], np.ones(len(sets), bool)
    for i in range(len(sets)):
        if left[i]:
            reached = edge = np.arange(len(sets)) == i
            while edge.any():
                edge = linked[edge].any(0) & ~reached
                reached = reached | edge
            left &= ~reached
            links += [(i, int(j)) for j in np.flatnonzero(reached) if j != i]
    return links


def _opened(members: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links found by comparing the documents of each ``pair`` of groups."""
    # Members grow with the documents, so they are never broadcast and the plan is the same at every size.
    texts = members.hint("merge").join(docs, "key").select("pair", "key", "text").repartition("pair").sortWithinPartitions("pair")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, keys, sets = None, [], []

        def links() -> pa.RecordBatch:
            found = linked_members(sets, percent) if len(sets) > 1 else []
            return pa.RecordBatch.from_pydict({"a": pa.array([keys[i] for i, _ in found], pa.int64()), "b": pa.array([keys[j] for _, j in found], pa.int64())})

        for batch in batches:
            for p, key, runs in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), text_shingles(batch.column(2), words, lower=True), strict=True):
                if p != pair:
                    yield links()
                    pair, keys, sets = p, [], []
                keys.append(key)
                sets.append(sorted_set(runs))
        yield links()

    return texts.mapInArrow(run, "a long, b long")


def near_duplicate_classes(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Class of near duplicates of each document: doc_id, n_shingles and component_id.

    Two documents link when their sets of ``words``-word shingles, A to Z in
    lower case, have a Jaccard similarity of at least ``percent`` / 100.  The
    component is the smallest id that links reach.  A text with fewer words is
    one shingle; a null text or one without words has none and links with
    nothing.  Each row gives a result row.  Rows with the same id are one
    document whose texts may all link; rows without an id link like others, and
    their component is null if it holds no id at all.
    """
    slim = docs.select(row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"), F.col(id_col).isNotNull().alias("has_id"))
    met = Window.partitionBy("slot")
    rows = stored(
        _token_rows(slim, words, percent).withColumn("first", F.min("key").over(met)).withColumn("met", F.count("*").over(met))
        .where("met > 1 or hub is not null or size is not null")
        .select(F.coalesce("token", "slot").alias("token"), "key", "need", F.when(F.col("token").isNotNull() | F.col("size").isNotNull(), F.col("hub")).otherwise(F.col("first")).alias("hub"), "size", "has_id"),
        "set-tokens",
    )
    sizes = stored(rows.where("size is not null").select("key", "hub", "size", "has_id"), "set-sizes")
    # A document that shares fewer tokens with all others together than with a similar one has none.
    enough = F.count("*").over(Window.partitionBy("key", "need")) >= F.col("need")
    shared = stored(rows.where("size is null").withColumn("enough", enough).where("enough").select("token", "key", "need", "hub"), "shared-tokens")
    discard(rows)
    families = stored(_in_blocks(_families(shared), "hub"), "families")
    # The hub joins every block of its family, so links between blocks lead over it.
    block = F.xxhash64("hub", "block").alias("pair")
    home = families.select(block, "key").unionByName(families.where("blocks > 1").select(block, F.col("hub").alias("key"))).distinct()
    copies = sizes.where("hub <> key").select(F.col("key").alias("a"), F.col("hub").alias("b"))
    near = stored(_opened(home, slim, words, percent).unionByName(copies), "near-links")
    groups = stored(_settled_groups(families, connected_components(near)), "groups")
    pairs = stored(_qualifying_pairs(shared, groups), "pairs")
    discard(shared, families)
    classes = connected_components(near.unionByName(_opened(_pair_members(pairs, groups), slim, words, percent)))
    discard(near, groups, pairs)
    nameless = sizes.where("not has_id").select(F.col("key").alias("node"), F.lit(True).alias("nameless")).distinct()
    ids = F.when(F.col("nameless").isNull(), F.col("node"))
    least = classes.join(nameless, "node", "left").groupBy("component").agg(F.min(ids).alias("component_id"))
    named = classes.join(least, "component").select(F.col("node").alias("key"), "component_id", F.lit(True).alias("linked"))
    own = F.when(F.col("has_id"), F.col("key"))
    return sizes.join(named, "key", "left").select(
        own.alias("doc_id"), F.col("size").alias("n_shingles"), F.when(F.col("linked"), F.col("component_id")).otherwise(own).alias("component_id"))
