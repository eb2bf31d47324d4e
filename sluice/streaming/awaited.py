"""Wait for files on a stream: each awaited file is reported once, as arrived or as overdue.

Requests and arrivals are joined as streams.  A request without a matching arrival stays
in the join's state until the stream's time, its watermark, has passed the deadline, and
is then reported as overdue.  Spark keeps open requests and known arrivals in the
checkpoint, and the file sink commits each report once, so a restart repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

ARRIVED, OVERDUE = "arrived", "overdue"
REPORT_SCHEMA = ("bucket string, object_key string, awaited_from timestamp, deadline timestamp, "
                 "outcome string, arrived_at timestamp")


def await_files(requests: DataFrame, arrivals: DataFrame, wait_seconds: int = 30, late_seconds: int = 60) -> DataFrame:
    """Outcome of each request: bucket, object_key, awaited_from, deadline, outcome and arrived_at.

    ``requests`` has bucket, object_key and awaited_from; ``arrivals`` bucket, object_key and
    modified_at, each object once.  A request is met by an object with exactly its bucket
    and key that arrives up to ``wait_seconds`` after ``awaited_from``, or was there before.
    Equal requests are one.  Arrivals without a bucket or key are left out, for the streams' time too.  Rows that come more than ``late_seconds`` behind the
    newest of their stream may be ignored.
    """
    late = f"{late_seconds} seconds"
    asked = requests.select("bucket", "object_key", "awaited_from").withWatermark("awaited_from", late).dropDuplicates()
    there = arrivals.select(F.col("bucket").alias("_bucket"), F.col("object_key").alias("_key"), F.col("modified_at").alias("arrived_at"))
    there = there.withWatermark("arrived_at", late)
    deadline = F.col("awaited_from") + F.expr(f"INTERVAL {int(wait_seconds)} SECONDS")
    met = (F.col("bucket") == F.col("_bucket")) & (F.col("object_key") == F.col("_key")) & (F.col("arrived_at") <= deadline)
    return asked.join(there, met, "left").select(
        "bucket", "object_key", "awaited_from", deadline.alias("deadline"),
        F.when(F.col("arrived_at").isNull(), OVERDUE).otherwise(ARRIVED).alias("outcome"), "arrived_at")


def report_awaited(outcomes: DataFrame, table: str, checkpoint: str, *, available_now: bool = True,
                   interval: str = "5 seconds") -> StreamingQuery:
    """Start appending outcomes to the Parquet folder ``table``, each exactly once."""
    writer = outcomes.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
