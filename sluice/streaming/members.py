"""Clean member sign-ups continuously as CSV files arrive.

Each micro-batch is cleaned with the same rules as the nightly job.  The age
fill is the rounded-up mean of all valid ages kept so far: every micro-batch
appends its (sum, count) of valid ages to a small statistics folder tagged
with its batch id, and the fill combines those with the current batch.  Rows
are written to the clean table partitioned by batch id; a replayed batch id
writes nothing twice.  Rows without a valid age that come before the first valid one
wait in the clean table with a null age, unseen by readers, and get the first fill.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.functions.instants import instant_day
from sluice.functions.numbers import to_int32
from sluice.functions.text import is_ascii_digits, strip_token
from sluice.operators import members as m
from sluice.sinks.storage import exists
from sluice.sources.files import READ_OPTIONS, text_schema


def clean_micro_batch(batch: DataFrame, batch_id: int, table: str, stats: str) -> None:
    spark = batch.sparkSession
    if exists(spark, stats) and spark.read.parquet(stats).where(F.col("batch_id") == batch_id).limit(1).count():
        return
    kept = m.keep_cleanable(batch)
    current = kept.agg(
        F.sum(F.when(is_ascii_digits(m.AGE), F.col(m.AGE).cast("decimal(38,0)"))).alias("valid_sum"),
        F.count_if(is_ascii_digits(m.AGE)).alias("valid_count"),
    ).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    history = spark.read.parquet(stats) if exists(spark, stats) else current.where(F.lit(False))
    totals = history.unionByName(current).agg(
        F.sum("valid_sum").alias("s"), F.sum("valid_count").alias("c")
    )
    fill = totals.select(F.when(F.col("c") > 0, F.expr("(s + c - 1) div c")).cast("int")).scalar()
    age = F.when(is_ascii_digits(m.AGE), F.col(m.AGE).cast("int")).otherwise(fill)
    cleaned = kept.select(
        to_int32(strip_token(m.ID, m.ID_TOKEN)).alias(m.ID), age.alias(m.AGE), m.EMAIL,
        instant_day(m.JOIN_DATE).alias(m.JOIN_DATE), F.lit(batch_id).cast("bigint").alias("batch_id"),
    )
    if exists(spark, table) and not history.where("valid_count > 0").limit(1).count():
        # No age was known before this batch: all rows so far that lack one are written again with the fill.
        before = spark.read.schema(cleaned.schema).parquet(table).where((F.col("batch_id") != batch_id) & fill.isNotNull())
        cleaned = cleaned.unionByName(before.withColumn(m.AGE, F.coalesce(m.AGE, fill)))
    # Both outputs are partitioned by batch id and overwritten per batch, so a
    # batch replayed after a failure between the two writes is written once.
    for frame, path in ((cleaned, table), (current, stats)):
        (frame.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(path))


def clean_arrivals(spark: SparkSession, source: str, table: str, stats: str, checkpoint: str, *,
                   available_now: bool = True, interval: str = "5 seconds",
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start cleaning member CSV files landing under ``source`` into ``table``."""
    reader = spark.readStream.options(**{**READ_OPTIONS, "enforceSchema": "false"}).schema(text_schema(m.RAW_COLUMNS))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.csv(source)
    writer = (raw.writeStream.foreachBatch(lambda df, batch_id: clean_micro_batch(df, batch_id, table, stats))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_clean(spark: SparkSession, table: str) -> DataFrame:
    """The cleaned members written so far (without the batch tag), but for those that wait for an age."""
    return spark.read.parquet(table).where(F.col(m.AGE).isNotNull()).select(m.ID, m.AGE, m.EMAIL, m.JOIN_DATE)
