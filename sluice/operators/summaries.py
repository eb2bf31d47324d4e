"""Order statistics over any span of days, from one small summary per load day.

A summary holds exact sums and counts, a sketch of the buyers, which can be merged to
estimate their number, and amounts at evenly spaced places of the sorted list, which
together with those of other days give the median of all.  So statistics of many days
never read the orders again, and a new day leaves the stored ones alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.sinks.storage import exists

# The number of buyers is off by about 0.8 % (one standard error); a median's place in the
# sorted list by at most half the distance between two stored places, and the accuracy's error.
BUYER_SKETCH_BITS = 14
PLACES = 100
PLACE_ACCURACY = 10_000


def summarise_load_days(orders: DataFrame) -> DataFrame:
    """One row per UTC day on which orders were inserted: load_day and what adds up.

    Copies of an order count once.  Null amounts and buyers only count as orders.
    """
    places = F.array(*[F.lit((i + 0.5) / PLACES) for i in range(PLACES)])
    once = orders.select(F.to_date("created_at").alias("load_day"), "order_id", "member_id", "amount").where("load_day is not null").distinct()
    cents = (F.col("amount") * 100).cast("bigint")
    return once.groupBy("load_day").agg(
        F.count(F.lit(1)).alias("orders"), F.count("amount").alias("amounts"), F.sum("amount").cast("decimal(22,2)").alias("amount"),
        F.hll_sketch_agg("member_id", F.lit(BUYER_SKETCH_BITS)).alias("buyers"), F.percentile_approx(cents, places, PLACE_ACCURACY).alias("cents"))


def add_load_days(orders: DataFrame, store: str) -> None:
    """Append the summaries of the load days that ``store`` lacks; stored days are not touched."""
    spark = orders.sparkSession
    if exists(spark, store):
        known = spark.read.parquet(store).select(F.col("load_day").alias("_known"))
        orders = orders.join(known, F.to_date("created_at") == F.col("_known"), "left_anti")
    summarise_load_days(orders).write.mode("append").parquet(store)


def rolling_statistics(summaries: DataFrame, days: int = 30) -> DataFrame:
    """For each load day, the statistics of the orders loaded on it or in the ``days`` - 1 before.

    The window sorts one row per calendar day, whatever the number of orders.
    """
    span = Window.orderBy(F.unix_date("load_day")).rangeBetween(1 - days, 0)
    weighted = F.transform("cents", lambda c: F.struct(c.alias("cents"), F.col("amounts").alias("weight")))
    merged = summaries.select(
        "load_day", F.sum("orders").over(span).alias("orders"), (F.sum("amounts").over(span) * PLACES).alias("weight"), F.sum("amount").over(span).cast("decimal(22,2)").alias("amount"),
        F.hll_union_agg("buyers").over(span).alias("buyers"), F.collect_list(weighted).over(span).alias("cents"))
    # The first amount at which half of all weight is reached.
    start = F.struct(F.lit(0).cast("bigint").alias("reached"), F.lit(None).cast("bigint").alias("cents"))
    half = F.aggregate(F.array_sort(F.flatten("cents")), start, lambda at, c: F.struct(
        (at["reached"] + c["weight"]).alias("reached"), F.when(at["reached"] * 2 < F.col("weight"), c["cents"]).otherwise(at["cents"]).alias("cents")))
    median = (half["cents"].cast("decimal(14,0)") / 100).cast("decimal(12,2)")
    return merged.select("load_day", "orders", "amount", F.hll_sketch_estimate("buyers").alias("approx_buyers"), median.alias("approx_median"))
