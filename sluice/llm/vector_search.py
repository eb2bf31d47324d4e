"""Approximate nearest neighbours by cosine, over graphs that each hold one shard of the vectors.

The index holds every usable vector.  Equal vectors are one vertex with the smallest of
their ids, as many as a search can return, so a vector that a third of all rows share stays
small.  Shards are dealt by the vector's hash and are stored once built.  A search sends
the queries in blocks of bounded size to all shards and keeps the best answers of each.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.neighbour_graph import beam_search, build_graph
from sluice.sinks.work import stored

SHARD_NUMBERS = 1 << 23  # components in one shard at most, so that a task can hold it
QUERY_NUMBERS = 1 << 22  # components in one block of queries at most


def searchable(vector: Column) -> Column:
    """Whether a vector has a direction: it is there, all components are finite and one is not zero."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < math.inf), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1, in double precision; the first step keeps squares from over- or underflowing."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled**2).sum(1, keepdims=True))


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _parts(table: DataFrame, numbers: int) -> tuple[int, int]:
    """The rows of a table, and how many parts of that many components hold it."""
    rows, dims = table.agg(F.count("*"), F.max(F.size("vector"))).first()
    return rows, max(1, -(-rows * (dims or 1) // numbers))


def build_index(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", most: int = 5) -> DataFrame:
    """Stored graphs over all vectors that have a direction, for searches of up to ``most`` neighbours.

    Left out are vectors that are null or empty, all zero, or hold a null, a NaN or an
    infinity, and rows without an id.  An empty table gives an empty index.
    """
    slim = vectors.where(F.col(id_col).isNotNull() & searchable(F.col(vector_col))).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    rows, shards = _parts(slim, SHARD_NUMBERS)
    shards = max(shards, math.isqrt(rows) // 32)  # smaller shards build sooner, but each costs every query a search
    copies = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    held = slim.withColumn("copy", copies).where(F.col("copy") <= most + 1).select("id", "vector", F.size("vector").alias("dims"), F.pmod(F.xxhash64("vector"), F.lit(shards)).alias("shard"))

    def graph(shard: pa.Table) -> pa.Table:
        dims = shard["dims"][0].as_py()
        values = _matrix(shard["vector"].combine_chunks(), dims)
        values, vertex = np.unique(values, axis=0, return_inverse=True)
        owned = np.unique(np.column_stack([vertex.ravel(), shard["id"].to_numpy()]), axis=0)
        lists, start = build_graph(_unit(values.astype(np.float64)).astype(np.float32))
        return pa.table({"dims": shard["dims"][:1], "graph": [pickle.dumps((values, owned[:, 1], np.searchsorted(owned[:, 0], np.arange(len(values) + 1)), lists, start))]})

    return stored(held.groupBy("shard", "dims").applyInArrow(graph, "dims int, graph binary"), "neighbour-graphs")


def _answers(graph: bytes, ids: np.ndarray, queries: np.ndarray, most: int, beam: int) -> pa.RecordBatch:
    """The best answers of one shard to each query, with exact cosines."""
    values, owned, first, lists, start = pickle.loads(graph)
    units, asked = _unit(values.astype(np.float64)), _unit(queries.astype(np.float64))
    near, _ = beam_search(units.astype(np.float32), lists, start, asked.astype(np.float32), beam)
    near = near[:, :most + 1]  # one of them may be the query itself
    query, place = np.nonzero(near >= 0)
    vertex = near[query, place]
    score = (units[vertex] * asked[query]).sum(1)
    counts = first[vertex + 1] - first[vertex]
    row = np.repeat(np.arange(len(vertex)), counts)
    found = owned[np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + first[vertex][row]]
    query, score = query[row], score[row]
    other = found != ids[query]
    query, found, score = query[other], found[other], score[other]
    order = np.lexsort((found, -score, query))
    query, found, score = query[order], found[order], score[order]
    best = np.arange(len(query)) - np.searchsorted(query, query) < most
    return pa.RecordBatch.from_pydict({"query_id": ids[query[best]], "id": found[best], "score": score[best]})


def search(index: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", most: int = 5, beam: int = 128) -> DataFrame:
    """The nearest vectors by cosine found for each query: query_id, rank from 1, id and score.

    Rows with the query's own id are no answers.  Equal scores go by the smaller id.  A
    vector is compared with those of the same length.  A query that could not be in the
    index has no answers; repeated queries are answered once.
    """
    spark = index.sparkSession
    slim = queries.where(F.col(id_col).isNotNull() & searchable(F.col(vector_col))).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    slim = stored(slim.groupBy("id").agg(F.min("vector").alias("vector")), "vector-queries")
    found = spark.createDataFrame([], "query_id long, id long, score double")
    _, blocks = _parts(slim, QUERY_NUMBERS)
    for number in range(blocks):
        rows = slim.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).withColumn("dims", F.size("vector")).orderBy("dims").toArrow().combine_chunks()
        lengths = rows["dims"].to_numpy()
        block = spark.sparkContext.broadcast({
            d: (rows["id"].to_numpy()[lengths == d], _matrix(rows["vector"].filter(pa.array(lengths == d)).combine_chunks(), d)) for d in np.unique(lengths).tolist()})

        def run(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for dims, graph in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    if dims in block.value:
                        yield _answers(graph.as_py(), *block.value[dims], most, beam)

        found = found.unionByName(index.mapInArrow(run, "query_id long, id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most).select("query_id", "rank", "id", "score")
