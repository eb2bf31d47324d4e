"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.sinks.work import discard, stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: columns node and component.

    ``links`` has two columns of whole numbers.  Each round first ties a node's larger
    neighbours, then its smaller ones, to the smallest neighbour, until nothing
    moves; a path of n nodes takes about log n rounds.  Each round is written to the
    shared work folder in place of the one before, so a lost executor costs one round.
    """
    a, b = (F.col(c).cast("long") for c in links.columns)
    tree = stored(links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    before = None
    while True:
        state = tree.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return tree.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                tree.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        before = state
        both = tree.unionByName(tree.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        tree, last = stored(small.select("e.u", "e.v").where("u > v").distinct(), "links"), tree
        discard(last)
