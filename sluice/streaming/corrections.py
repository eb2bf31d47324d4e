"""Keep the delivery lines equal to the landed files as they are now.

A file that lands again replaces everything it brought before.  Parquet has no
delete, so a micro-batch only adds two folders, named by its number: its lines, and
one row per file version.  A replayed micro-batch rewrites its own folders.  Its cost
follows the files that landed, not those stored.

Which version counts is decided when the lines are read: the newest of each file,
in whatever order the versions arrived.  The version table is small, so this costs one
aggregate over files and a semi-join.  :func:`compact` writes the current lines as one
new base, after which older folders are no longer read.

A table belongs to one checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.operators.deliveries import KEY, LANDED
from sluice.sinks.storage import exists, list_files

LINES, VERSIONS = "lines", "versions"
LINE_SCHEMA = "file_key string, line_no int, product_id int, delivery_dt date, landed_at timestamp"
VERSION_SCHEMA = "file_key string, landed_at timestamp"


def _folder(kind: str, number: int) -> str:
    return f"{kind}-{number:012d}"


def store_versions(batch: DataFrame, batch_id: int, table: str) -> None:
    """Store one micro-batch of lines; a version without any line has one row whose ``line_no`` is null."""
    batch = batch.select("file_key", "line_no", "product_id", "delivery_dt", "landed_at").persist()
    try:
        name = _folder("batch", batch_id)
        batch.where("line_no is not null").write.mode("overwrite").parquet(f"{table}/{LINES}/{name}")
        # Written last: lines only count once their version does.
        batch.select(KEY, LANDED).distinct().write.mode("overwrite").parquet(f"{table}/{VERSIONS}/{name}")
    finally:
        batch.unpersist()


def ingest_corrections(lines: DataFrame, table: str, checkpoint: str, *, available_now: bool = True,
                       interval: str = "5 seconds") -> StreamingQuery:
    """Start storing a stream of delivery lines with their file's key and landing time.

    ``available_now`` stores everything landed so far and stops; otherwise the query
    polls every ``interval``.  A restart with the same ``checkpoint`` resumes
    without repeating or losing a version.
    """
    writer = (lines.writeStream.foreachBatch(lambda df, batch_id: store_versions(df, batch_id, table))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def _stored(spark: SparkSession, table: str) -> tuple[DataFrame, DataFrame, list[int]]:
    """Lines and versions that are to be read, and the numbers of the micro-batches that no base holds yet."""
    names = [e.name for e in list_files(spark, f"{table}/{VERSIONS}") if exists(spark, f"{e.path}/_SUCCESS")]
    base = max((n for n in names if n.startswith("base-")), default=None)
    since = _folder("batch", int(base.split("-")[1])) if base else ""
    batches = [n for n in names if n.startswith("batch-") and n > since]
    read = ([base] if base else []) + batches

    def part(kind: str, schema: str) -> DataFrame:
        reader = spark.read.schema(schema)
        return reader.parquet(*[f"{table}/{kind}/{n}" for n in read]) if read else spark.createDataFrame([], schema)

    return part(LINES, LINE_SCHEMA), part(VERSIONS, VERSION_SCHEMA), [int(n.split("-")[1]) for n in batches]


def current_lines(spark: SparkSession, table: str) -> DataFrame:
    """The lines of the newest version of each file."""
    lines, versions, _ = _stored(spark, table)
    newest = versions.groupBy(KEY).agg(F.max(LANDED).alias(LANDED))
    return lines.join(newest, [KEY, LANDED], "left_semi").select("file_key", "line_no", "product_id", "delivery_dt", "landed_at")


def compact(spark: SparkSession, table: str) -> None:
    """Write the current lines as a new base, so that reading no longer opens what they replace.

    Nothing is removed, and a reader that began earlier is not disturbed.  Micro-batches
    stored meanwhile are read on top of the base.
    """
    _, versions, added = _stored(spark, table)
    if not added:
        return
    name = _folder("base", max(added))
    current_lines(spark, table).write.mode("overwrite").parquet(f"{table}/{LINES}/{name}")
    versions.groupBy(KEY).agg(F.max(LANDED).alias(LANDED)).write.mode("overwrite").parquet(f"{table}/{VERSIONS}/{name}")
