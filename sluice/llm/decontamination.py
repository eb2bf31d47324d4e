"""Finding passages of benchmark items in documents by SimHash over item-sized windows.

A window of as many words as an item has is compared with that item.  Fingerprints of
64 bits sum up the window's weighted word shingles.  They are cut into blocks, and the
index lists, for every block value, the items whose block lies close to it.  As the
differing bits of a near fingerprint can't be many in every block, one block at least
leads to each item within the radius.  Candidates are then compared exactly.

Only windows that hold a shingle of some item are fingerprinted: any other window has
nothing in common with any item.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.hashing import mixed, shingle_hashes, text_shingles, word_blocks

BLOCKS = 8
RADIUS = 23
INDEX_CHARACTERS = 4 << 20
WINDOWS_AT_ONCE = 1 << 16
_MATCHES = "doc_id long, item_id long, similarity double, first_word long, n_words long"
_VALUES = np.arange(256, dtype=np.uint8)
#: For each block value, the values that differ in at most RADIUS // BLOCKS bits.
_NEAR = np.bitwise_count(_VALUES[:, None] ^ _VALUES[None, :]) <= RADIUS // BLOCKS


def _votes(shingles: np.ndarray) -> np.ndarray:
    """Running sums of the shingles' bits, one row more than there are shingles."""
    bits = np.unpackbits(mixed(shingles).view(np.uint8).reshape(-1, 8), axis=1)
    return np.concatenate([np.zeros((1, 64), np.int64), np.cumsum(bits, axis=0, dtype=np.int64)])


def window_fingerprints(shingles: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of ``size`` shingles from each start; a repeated shingle weighs as often as it stands there."""
    votes = _votes(shingles)
    return np.packbits(2 * (votes[starts + size] - votes[starts]) > size, axis=1).view(np.uint64).ravel()


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two runs of shingles; the weight is the number of times."""
    x, y = Counter(a.tolist()), Counter(b.tolist())
    return (x & y).total() / max(1, (x | y).total())


@dataclass
class BenchmarkIndex:
    """Items of a benchmark by shingle, by length and by fingerprint block."""

    ids: list[int]
    shingles: list[np.ndarray]
    words: int

    def __post_init__(self) -> None:
        self.sizes = np.array([len(s) for s in self.shingles], np.int64)
        prints = np.concatenate([window_fingerprints(s, np.zeros(1, np.int64), len(s)) for s in self.shingles])
        self.prints = prints
        self.blocks = prints.view(np.uint8).reshape(-1, BLOCKS)
        self.all = np.concatenate(self.shingles)
        order = np.argsort(self.all, kind="stable")
        self.all, self.owners = self.all[order], np.repeat(np.arange(len(self.ids)), self.sizes)[order]
        self.screen = np.zeros(1 << 16, bool)
        self.screen[(self.all & np.uint64(0xFFFF)).astype(np.int64)] = True

    def seeds(self, shingles: np.ndarray) -> np.ndarray:
        """Positions whose shingle some item has."""
        likely = np.flatnonzero(self.screen[(shingles & np.uint64(0xFFFF)).astype(np.int64)])
        found = np.minimum(np.searchsorted(self.all, shingles[likely]), len(self.all) - 1)
        return likely[self.all[found] == shingles[likely]]

    def near_items(self, prints: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
        """Pairs of a fingerprint and an item of that size within RADIUS."""
        items = np.flatnonzero(self.sizes == size)
        own = prints.view(np.uint8).reshape(-1, BLOCKS)
        listed = np.zeros((len(prints), len(items)), bool)
        for block in range(BLOCKS):
            listed |= _NEAR[own[:, block][:, None], self.blocks[items, block][None, :]]
        for i, k in zip(*np.nonzero(listed), strict=True):
            if np.bitwise_count(prints[i] ^ self.prints[items[k]]) <= RADIUS:
                yield int(i), int(items[k])

    def _compare(self, shingles: np.ndarray, starts: np.ndarray, size: int, span: int, percent: int, best: dict[int, tuple[float, int]]) -> None:
        """Note in ``best`` the windows from ``starts`` that are more similar to an item than any before."""
        if not len(starts):
            return
        prints = window_fingerprints(shingles[starts[0]:starts[-1] + span], starts - starts[0], span)
        for i, item in self.near_items(prints, size):
            start = int(starts[i])
            value = weighted_similarity(shingles[start:start + span], self.shingles[item])
            if 100 * value >= percent and value > best.get(item, (0.0, 0))[0]:
                best[item] = (value, start)

    def matches(self, shingles: np.ndarray, seeds: np.ndarray, percent: int) -> list[tuple[int, float, int]]:
        """Best window of each item that some window matches: item, similarity, first word.

        A text shorter than an item is one window.
        """
        best: dict[int, tuple[float, int]] = {}
        lows = np.searchsorted(self.all, shingles[seeds], "left")
        highs = np.searchsorted(self.all, shingles[seeds], "right")
        sizes = [np.unique(self.sizes[self.owners[a:b]]) for a, b in zip(lows, highs, strict=True)]
        for size in np.unique(np.concatenate(sizes)).tolist():
            span = min(size, len(shingles))
            if 100 * span < percent * size:
                continue  # too short for that similarity
            at = seeds[[size in s for s in sizes]]
            # Windows around some seeds at a time, which bounds the memory for texts of any length.
            step = max(1, WINDOWS_AT_ONCE // span)
            for seed in range(0, len(at), step):
                starts = np.unique((at[seed:seed + step, None] - np.arange(span)[None, :]).ravel())
                starts = starts[(starts >= 0) & (starts + span <= len(shingles))]
                for near in np.split(starts, np.flatnonzero(np.diff(starts) > span) + 1):
                    self._compare(shingles, near, size, span, percent, best)
        return [(item, value, start) for item, (value, start) in best.items()]


def _indexes(benchmark: DataFrame, words: int, id_col: str, text_col: str) -> Iterator[BenchmarkIndex]:
    """Indexes of about INDEX_CHARACTERS each that together hold every item."""
    items = benchmark.where(F.col(text_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).distinct()
    parts = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // INDEX_CHARACTERS)
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).collect()
        sets = list(text_shingles(pa.array([r.text for r in rows], pa.string()), words, lower=True))
        held = [(r.id, s) for r, s in zip(rows, sets, strict=True) if len(s)]
        if held:
            yield BenchmarkIndex([i for i, _ in held], [s for _, s in held], words)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents that hold a benchmark item: doc_id, item_id, similarity, first_word and n_words.

    An item matches where a window of as many words as it has reaches a weighted
    Jaccard similarity of ``percent`` / 100 on ``words``-word shingles, A to Z in
    lower case.  A text shorter than the item is compared as a whole.  The row gives
    the best window, the first of equals.  An item or text of fewer words is one shingle; null and empty ones match nothing.
    Repeated documents give repeated rows.  A benchmark too large for one index
    is searched in parts, each over all documents.
    """
    spark, found = docs.sparkSession, None
    slim = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    for index in _indexes(benchmark, words, item_id_col, item_text_col):
        shared = spark.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                rows = []
                for first, borders, hashes in word_blocks(batch.column(1), lower=True):
                    runs = shingle_hashes(hashes, words) if len(hashes) >= words else hashes[:0]
                    seeds = index.seeds(runs)
                    held = np.unique(np.searchsorted(borders, seeds, "right") - 1)
                    short = np.flatnonzero((np.diff(borders) > 0) & (np.diff(borders) < words))
                    for i in np.union1d(held, short).tolist():
                        a, b = int(borders[i]), int(borders[i + 1])
                        own = runs[a:b - words + 1] if b - a >= words else shingle_hashes(hashes[a:b], words)
                        at = index.seeds(own)
                        if len(at):
                            doc = batch.column(0)[first + i].as_py()
                            rows += [(doc, index.ids[k], value, start, min(int(index.sizes[k]), len(own)) + words - 1) for k, value, start in index.matches(own, at, percent)]
                if rows:
                    yield pa.RecordBatch.from_pylist([dict(zip(("doc_id", "item_id", "similarity", "first_word", "n_words"), r, strict=True)) for r in rows], schema=_SCHEMA)

        part = slim.mapInArrow(run, _MATCHES)
        found = part if found is None else found.unionByName(part)
    return spark.createDataFrame([], _MATCHES) if found is None else found


_SCHEMA = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int64()), ("n_words", pa.int64())])


def without_matches(docs: DataFrame, matches: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Documents none of whose texts holds a benchmark item; rows without an id are kept."""
    return docs.join(matches.select(F.col("doc_id").alias(id_col)).distinct(), id_col, "left_anti").select(*docs.columns)
