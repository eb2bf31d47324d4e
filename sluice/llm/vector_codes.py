"""Product quantisation: vectors as short codes, with codebooks learned from every vector.

Components become integers, so the same codebooks and codes result on any cluster.
Tasks build metric trees over blocks of vectors, one tree for each part of the vectors,
and store them.  Each round asks the trees which entry owns which balls: a wholly owned
ball answers with its cached sum and count, so the round sends one small table.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.metric_trees import build_balls, owners
from sluice.sinks.work import stored

SCALE = 4096
BLOCK_VECTORS = 4096
_LARGEST = 1 << 15  # components below it keep every squared distance within a long


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite and within range."""
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(F.abs(x) < _LARGEST, F.lit(False))), F.lit(False))


def _integers(column: pa.Array, dims: int) -> np.ndarray:
    return np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE).astype(np.int64).reshape(-1, dims)


def _blocks(vectors: DataFrame, dims: int, parts: int) -> DataFrame:
    """Rows of about BLOCK_VECTORS vectors: what to keep of each, and the trees of the parts."""
    kept = vectors.schema["row"].dataType.simpleString()

    def block(rows: list[pa.Array], points: list[np.ndarray]) -> pa.RecordBatch:
        held, values = pa.concat_arrays(rows), np.concatenate(points)
        trees = [build_balls(part) for part in np.split(values, parts, axis=1)]
        return pa.RecordBatch.from_pydict({"rows": pa.ListArray.from_arrays(pa.array([0, len(held)], pa.int32()), held), "trees": [pickle.dumps(trees)]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, points, waiting = [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_VECTORS):
                some = batch.slice(at, BLOCK_VECTORS)
                rows.append(some.column(0))
                points.append(_integers(some.column(1), dims))
                waiting += some.num_rows
                if waiting >= BLOCK_VECTORS:
                    yield block(rows, points)
                    rows, points, waiting = [], [], 0
        if waiting:
            yield block(rows, points)

    return vectors.select("row", "vector").mapInArrow(run, f"rows array<{kept}>, trees binary")


def _moved(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after each entry has moved to the mean of its parts, rounded down; unused entries stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
        for batch in batches:
            for trees in batch.column(0):
                for part, tree in enumerate(pickle.loads(trees.as_py())):
                    tally[part] += owners(tree, codebooks[part]).tally(tree, codebooks.shape[1])
        yield pa.RecordBatch.from_pydict({"place": np.arange(tally.size), "value": tally.ravel()})

    sums = blocks.select("trees").mapInArrow(run, "place long, value long").groupBy("place").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
    total = np.zeros(codebooks[..., 0].size * (codebooks.shape[2] + 1), object)
    for place, value in sums.collect():  # one row for each component of the codebooks
        total[place] = int(value)
    total = total.reshape(*codebooks.shape[:2], -1)
    moved = codebooks.copy()
    for part, entry in np.argwhere(total[..., 0] > 0):
        moved[part, entry] = total[part, entry, 1:] // total[part, entry, 0]
    return moved


def compress_vectors(vectors: DataFrame, id_col: str, vector_col: str, keep: list[str], parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Code every vector by the nearest entry of each part's codebook.

    Returns a table of row (a struct of the columns to ``keep``), codes (the entry of
    each part) and error (the squared distance to the entries, in units of 1 / SCALE), and
    the codebooks, long [parts, entries, components].  The codebooks start as the vectors
    with the smallest ids, a null id last and equal ids by their vector; with fewer vectors
    they have fewer entries.  Of equally near entries the first is taken.

    Rows are left out whose vector is null or empty, holds a null, an infinity, a NaN or a
    component of 32,768 or more either way, or has another length than the vector with the
    smallest id.  Repeated rows count as often as they occur.  A table without a usable vector
    gives no rows and codebooks without entries.
    """
    slim = vectors.where(usable(F.col(vector_col))).select(F.struct(*keep).alias("row"), F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    order = [F.col("id").asc_nulls_last(), "vector"]
    first = slim.orderBy(*order).select("vector").first()
    dims = len(first.vector) if first else parts
    if dims % parts:
        raise ValueError(f"vectors of {dims} components do not divide into {parts} parts")
    slim = slim.where(F.size("vector") == dims)
    start = slim.orderBy(*order).select("vector").limit(entries).toArrow()["vector"].combine_chunks()
    codebooks = np.stack(np.split(_integers(start, dims), parts, axis=1))
    blocks = stored(_blocks(slim, dims, parts), "vector-trees")
    for _ in range(rounds if first else 0):
        codebooks = _moved(blocks, codebooks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for held, trees in zip(batch.column(0), batch.column(1), strict=True):
                codes, error = np.empty((len(held), parts), np.int32), np.zeros(len(held), np.int64)
                for part, tree in enumerate(pickle.loads(trees.as_py())):
                    own = owners(tree, codebooks[part]).entries(tree)
                    codes[tree.order, part] = own
                    error[tree.order] += ((tree.points - codebooks[part][own]) ** 2).sum(1)
                offsets = pa.array(np.arange(len(held) + 1) * parts, pa.int32())
                yield pa.RecordBatch.from_pydict({"row": held.values, "codes": pa.ListArray.from_arrays(offsets, pa.array(codes.ravel())), "error": error})

    kept = slim.schema["row"].dataType.simpleString()
    return blocks.mapInArrow(run, f"row {kept}, codes array<int>, error long"), codebooks
