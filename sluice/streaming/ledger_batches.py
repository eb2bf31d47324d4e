"""Merge run-mark batches into the run ledger as they arrive on a stream.

Batches arrive in ascending order, each as one or more files of one ``batch_no``
that are all there before the stream sees the first.  That first file makes the
whole batch be read from the source, however many files a micro-batch has.  Every micro-batch applies its batches
in ascending order, each as one keyed merge that quarantines null and repeated
keys and rewrites only the days it touches.  After a batch is applied its
number is recorded in a progress folder; a replayed micro-batch skips recorded
batches, so a restart neither skips nor repeats a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sluice.sinks import keyed_table

BATCH_SCHEMA = ("mark_id bigint, batch_no int, dt date, job_id string, run_id string, "
                "state string, updated_at timestamp")


def apply_micro_batch(batch: DataFrame, source: str, table: str, progress: str, quarantine: str | None) -> None:
    """Apply every batch that the micro-batch has a file of, in ascending order, as a resumable replay."""
    spark = batch.sparkSession
    landed = spark.read.schema(BATCH_SCHEMA).parquet(source)
    whole = landed.join(batch.select("batch_no").distinct(), "batch_no", "left_semi").select(*batch.columns)
    keyed_table.replay(spark, table, whole, progress, quarantine=quarantine)


def merge_batches(spark: SparkSession, source: str, table: str, progress: str, checkpoint: str, *,
                  quarantine: str | None = None, available_now: bool = True,
                  interval: str = "5 seconds", max_files_per_trigger: int = 1) -> StreamingQuery:
    """Start merging batch files landing under ``source`` into the ledger ``table``."""
    marks = (spark.readStream.schema(BATCH_SCHEMA)
             .option("maxFilesPerTrigger", str(max_files_per_trigger)).parquet(source))
    writer = (marks.writeStream
              .foreachBatch(lambda df, _batch_id: apply_micro_batch(df, source, table, progress, quarantine))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
