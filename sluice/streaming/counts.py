"""Running per-day delivery counts over the ingested deliveries table.

The running state is a streaming aggregation: lines counted per (delivery
day, product), kept in Spark's state store inside the query checkpoint, so a
restart resumes the counts exactly.  No watermark is set: every line counts,
however late it arrives, and the state grows with days x products, not with
lines.  Distinct products cannot be counted by a streaming aggregation, so the
per-day figures are derived from the per-(day, product) counts.

Each micro-batch emits the counts that changed (update mode); they are written
partitioned by batch id with dynamic overwrite, so a replayed micro-batch
rewrites its own rows once.  Readers take each key's latest count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.streaming.arrivals import INGESTED_SCHEMA

KEY = ["delivery_dt", "product_id"]


def write_updates(updates: DataFrame, batch_id: int, state: str) -> None:
    (updates.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(state))


def current_pair_counts(spark: SparkSession, state: str) -> DataFrame:
    """The latest running count of each (delivery day, product)."""
    written = spark.read.parquet(state)
    latest = F.max("batch_id").over(Window.partitionBy(*KEY))
    return (written.withColumn("_latest", latest).where(F.col("batch_id") == F.col("_latest"))
            .select(*KEY, "lines"))


def day_counts_from_state(spark: SparkSession, state: str) -> DataFrame:
    """Per delivery day: ingested lines and distinct non-null products."""
    return current_pair_counts(spark, state).groupBy("delivery_dt").agg(
        F.sum("lines").cast("bigint").alias("lines"), F.count("product_id").alias("products")
    )


def track_day_counts(spark: SparkSession, deliveries_table: str, state: str, checkpoint: str, *,
                     available_now: bool = True, interval: str = "5 seconds") -> StreamingQuery:
    """Keep running counts per (day, product) as lines are appended to the deliveries table."""
    lines = spark.readStream.schema(INGESTED_SCHEMA).parquet(deliveries_table)
    running = (lines.where(F.col("delivery_dt").isNotNull())
               .groupBy(*KEY).agg(F.count(F.lit(1)).alias("lines")))
    writer = (running.writeStream.outputMode("update")
              .foreachBatch(lambda df, batch_id: write_updates(df, batch_id, state))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
