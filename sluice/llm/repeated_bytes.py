"""Removal of long byte strings that occur more than once, by longest previous factors.

The longest previous factor of a position is the longest string from there on that also
starts earlier.  It lies at one of two places: of the positions before this one, those that
stand next to it in suffix order, on either side.  Where it has ``window`` bytes or more, the
position is a later copy, and the place found is an earlier one.

No machine could sort all suffixes of a corpus.  So texts are cut into runs of windows by a
key that equal windows share (see byte_runs).  Runs whose key occurs once have no copy.
Of the others, those equal as a whole are settled by counting, and only the rest, mostly
the edges of repeated passages, are sorted, key by key.  A passage that stands in very many
different surroundings has edges too many for one task; their windows are dealt out one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.byte_runs import window_runs
from sluice.llm.hashing import gram_hashes, mixed, stretch_hashes, utf8_buffer
from sluice.sinks.work import stored

SORTED_BYTES = 1 << 21
SORTED_RUNS = 1 << 14
_RANGES = "array<struct<from:long,to:long>>"
_RUN_ROWS = "slot long, run_key long, id long, row long, first long, windows long, content long, loops boolean"


def _stretch_ranks(data: np.ndarray, depth: int) -> list[tuple[int, np.ndarray]]:
    """For growing lengths up to ``depth``, the rank of each position by that many bytes.

    Equal strings have equal ranks.  Ranks of 8 bytes are doubled until two
    overlapping ones span the depth.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    ranks = np.zeros(len(data), np.uint64)
    for i in range(8):
        ranks = (ranks << np.uint64(8)) | padded[i:i + len(data)]
    levels, known = [(8, ranks)], 8
    while known < depth:
        step = min(known, depth - known)
        dense = np.unique(ranks, return_inverse=True)[1].astype(np.uint32)
        if known > 8:
            levels[-1] = (known, dense)
        ranks = dense.astype(np.uint64) << np.uint64(32)
        ranks[:len(data) - step] |= dense[step:] + np.uint64(1)
        known += step
        levels.append((known, ranks))
    return levels


def _shared_bytes(levels: list[tuple[int, np.ndarray]], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes the strings at ``a`` and ``b`` have in common from their start, up to the depth of the ranks."""
    depth, whole = levels[-1]
    equal = whole[a] == whole[b]
    shared = np.where(equal, depth, 0)
    open_, words = np.flatnonzero(~equal), levels[0][1]
    a, b, length = a[open_], b[open_], np.zeros(len(open_), np.int64)
    for size, ranks in reversed(levels[:-1]):
        length += size * (ranks[a + length] == ranks[b + length])
    for size in (4, 2, 1):
        length += size * ((words[a + length] ^ words[b + length]) >> np.uint64(64 - 8 * size) == 0)
    shared[open_] = length
    return shared


def previous_factors(data: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Longest previous factor of each start, up to ``depth`` bytes, and the number of the start where it stands before.

    ``starts`` ascend, and the data reaches ``depth`` bytes beyond each.  Starts leave
    the suffix order from the last to the first, so that those beside one that leaves
    are its previous and next smaller positions.  A start without a factor names
    some start or ``len(starts)``.
    """
    none = len(starts)
    levels = _stretch_ranks(data, depth)
    suffixes = np.argsort(levels[-1][1][starts], kind="stable")
    lower, upper = suffixes[:-1], suffixes[1:]
    before, after, shared = np.full(none + 1, none), np.full(none + 1, none), np.zeros(none + 1, np.int64)
    before[upper], after[lower] = lower, upper
    shared[upper] = _shared_bytes(levels, starts[lower], starts[upper])
    del levels
    before, after, shared = before.tolist(), after.tolist(), shared.tolist()
    for start in range(none - 1, -1, -1):
        previous, following = before[start], after[start]
        after[previous], before[following] = following, previous
        if shared[following] > shared[start]:
            shared[start], shared[following] = shared[following], shared[start]
            before[start] = following
    return np.array(shared[:none], np.int64), np.array(before[:none], np.int64)


def copied_windows(segments: list[bytes], window: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each segment, which of its windows have an earlier copy and which have any; segments come in corpus order."""
    sizes = np.array([len(s) for s in segments])
    counts = sizes - window + 1
    borders = np.concatenate([[0], np.cumsum(counts)])
    starts = np.arange(borders[-1]) + np.repeat(np.cumsum(sizes) - sizes - borders[:-1], counts)
    lengths, places = previous_factors(np.frombuffer(b"".join(segments), np.uint8), starts, window)
    earlier = lengths >= window
    any_other = earlier.copy()
    any_other[places[earlier]] = True
    return np.split(earlier, borders[1:-1]), np.split(any_other, borders[1:-1])


def _ranges(flags: np.ndarray) -> list[dict]:
    """Runs of set flags as (from, to), the end exclusive."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return [{"from": int(a), "to": int(b)} for a, b in edges.reshape(-1, 2)]


def _runs(texts: DataFrame, window: int) -> DataFrame:
    """All runs.  Of those with the same key in an Arrow batch only the first goes by that
    key to its slot; the rest are known to repeat and are spread out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = utf8_buffer(batch.column(2))
            parts = []
            for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
                if b - a >= window:
                    text = data[a:b]
                    for keys, firsts, counts, loops in window_runs(text, window):
                        low = int(firsts[0])
                        block = text[low:int(firsts[-1] + counts[-1]) + window - 1]
                        parts.append((keys, np.full(len(keys), i), firsts, counts, stretch_hashes(block, firsts - low, firsts - low + counts + window - 1), loops))
            if not parts:
                continue
            keys, docs, firsts, counts, contents, loops = (np.concatenate(p) for p in zip(*parts, strict=True))
            order = np.argsort(keys, kind="stable")
            follows = np.zeros(len(keys), bool)
            follows[order[1:]] = keys[order[1:]] == keys[order[:-1]]
            met = follows | loops
            met[order[:-1]] |= follows[order[1:]]
            slots = np.where(follows, mixed(keys + np.arange(1, len(keys) + 1, dtype=np.uint64)), keys)
            yield pa.RecordBatch.from_pydict({
                "slot": slots.view(np.int64), "run_key": pa.array(keys.view(np.int64), mask=~met), "id": batch.column(0).take(pa.array(docs)),
                "row": batch.column(1).take(pa.array(docs)), "first": firsts, "windows": counts, "content": contents.view(np.int64), "loops": loops,
            })

    return texts.mapInArrow(run, _RUN_ROWS)


def _compared(segments: DataFrame, window: int) -> DataFrame:
    """Copied windows of the runs whose key several different runs share, found key by key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        size = 0

        def done() -> pa.RecordBatch:
            held.sort(key=lambda r: [(v is not None, v) for v in r["place"].values()])
            found = copied_windows([r["bytes"] for r in held], window)
            kind = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))
            return pa.RecordBatch.from_pydict({
                "run_key": pa.array([r["run_key"] for r in held], pa.int64()), "content": pa.array([r["content"] for r in held], pa.int64()),
                "later": pa.array(map(_ranges, found[0]), kind), "copied": pa.array(map(_ranges, found[1]), kind),
            })

        for batch in batches:
            for row in batch.to_pylist():
                if size > SORTED_BYTES and row["run_key"] != held[-1]["run_key"]:
                    yield done()
                    held, size = [], 0
                held.append(row)
                size += len(row["bytes"])
        if held:
            yield done()

    return segments.repartition("run_key").sortWithinPartitions("run_key").mapInArrow(run, f"run_key long, content long, later {_RANGES}, copied {_RANGES}")


def _dealt_out(segments: DataFrame, window: int) -> DataFrame:
    """As :func:`_compared`, for keys with more different runs than one task should sort: each window goes its own way by its hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                hashes = gram_hashes(np.frombuffer(row["bytes"], np.uint8), window)
                same = {name: pa.repeat(pa.scalar(value, pa.int64()), len(hashes)) for name, value in (
                    ("run_key", row["run_key"]), ("content", row["content"]), ("id", row["place"]["id"]), ("row", row["place"]["row"]), ("first", row["place"]["first"]))}
                yield pa.RecordBatch.from_pydict(same | {"at": np.arange(len(hashes)), "hash": hashes.view(np.int64)})

    windows = segments.mapInArrow(run, "run_key long, content long, id long, row long, first long, at long, hash long")
    place = F.struct("id", "row", (F.col("first") + F.col("at")).alias("start"))
    copies = windows.groupBy("run_key", "hash").agg(F.count("*").alias("n"), F.min(place).alias("earliest")).where("n > 1")
    found = windows.join(copies, ["run_key", "hash"]).groupBy("run_key", "content").agg(
        F.collect_list(F.when(place != F.col("earliest"), F.struct(F.col("at").alias("from"), (F.col("at") + 1).alias("to")))).alias("later"),
        F.collect_list(F.struct(F.col("at").alias("from"), (F.col("at") + 1).alias("to"))).alias("copied"))
    return found.select("run_key", "content", F.col("later").cast(_RANGES), F.col("copied").cast(_RANGES))


def drop_repeated_bytes(docs: DataFrame, window: int = 200, keep_first: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a ``window``-byte string that occurs more than once.

    Returns a row per document: doc_id, n_bytes, n_removed, n_spans and kept, the
    remaining UTF-8 bytes.  With ``keep_first`` the first copy, by id and then
    place, stays; otherwise all copies go.  Strings may overlap, also themselves,
    never cross documents, and are judged on the input.  A null text counts as
    empty; texts shorter than the window stay whole.  Repeated rows are copies of
    each other; with ``keep_first`` rows equal in id and text count as one document.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
    met = F.count("*").over(Window.partitionBy("slot"))
    runs = stored(
        _runs(texts, window).withColumn("met", met).where("met > 1 or run_key is not null")
        .select(F.coalesce("run_key", "slot").alias("run_key"), "id", "row", "first", "windows", "content", "loops"), "byte-runs")
    place = F.struct("id", "row", "first")
    distinct = runs.groupBy("run_key", "content").agg(F.count("*").alias("copies"), F.min(F.struct("id", "row", "first", "windows")).alias("place"), F.max("loops").alias("loops"))
    several = distinct.groupBy("run_key").agg(F.count("*").alias("runs"), F.max("loops").alias("loops")).where("runs > 1 or loops").select("run_key", (F.col("runs") > SORTED_RUNS).alias("crowded"))
    segments = distinct.join(several, "run_key").join(texts.select("row", "text").dropDuplicates(["row"]), F.col("place.row") == F.col("row")).select(
        "run_key", "content", "place", "crowded", F.expr(f"substring(cast(text as binary), cast(place.first + 1 as int), cast(place.windows + {window - 1} as int))").alias("bytes"))
    compared = _compared(segments.where("not crowded"), window).unionByName(_dealt_out(segments.where("crowded"), window))
    judged = distinct.join(compared, ["run_key", "content"], "left")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("from"), F.col("windows").alias("to")))
    if keep_first:
        found = F.when(place == F.struct("place.id", "place.row", "place.first"), F.col("later")).otherwise(whole)
    else:
        found = F.when(F.col("copies") > 1, whole).otherwise(F.col("copied"))
    spans = (
        runs.join(judged, ["run_key", "content"]).select("row", "first", F.explode(found).alias("s"))
        .groupBy("row").agg(F.collect_list(F.struct((F.col("first") + F.col("s.from")).alias("from"), (F.col("first") + F.col("s.to") + (window - 1)).alias("to"))).alias("spans"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = utf8_buffer(batch.column(1))
            rows = []
            for a, b, spans in zip(offsets[:-1].tolist(), offsets[1:].tolist(), batch.column(2).to_pylist(), strict=True):
                text, removed = data[a:b], 0
                kept, at, n = [], 0, 0
                for span in sorted(spans or [], key=lambda s: s["from"]):
                    if span["from"] > at or not n:
                        kept.append(text[at:span["from"]])
                        at, n = span["from"], n + 1
                    removed += max(0, span["to"] - at)
                    at = max(at, span["to"])
                rows.append((b - a, removed, n, b"".join([*kept, text[at:]])))
            if rows:
                kinds = (("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary()))
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0)} | {name: pa.array(v, kind) for (name, kind), v in zip(kinds, zip(*rows, strict=True), strict=True)})

    return texts.join(spans, "row", "left").select("id", "text", "spans").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
