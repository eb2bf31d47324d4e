"""Ingest delivery CSV files as they land, each file key once.

The stream reads each landed file whole (``wholetext``), so every data line
keeps its position in the file as ``line_no``; lines are parsed with
``from_csv`` against the declared schema, and unparseable values become null.
The header's column names are taken without surrounding spaces and must match
the declared columns.

Exactly-once per file key: the file source never hands out the same path twice
within its checkpoint, and the sink additionally skips keys already present in
the deliveries table, so a replayed micro-batch or a re-landed file adds
nothing.  The deliveries table is append-only Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.functions.text import decoded_path
from sluice.sinks.storage import exists

DELIVERY_SCHEMA = "product_id INT, delivery_dt DATE"
DELIVERY_COLUMNS = ["product_id", "delivery_dt"]
INGESTED_SCHEMA = "file_key string, line_no int, product_id int, delivery_dt date"


def _local_root(root: str) -> str:
    return root.removeprefix("file://").removeprefix("file:").rstrip("/")


def file_key(path: Column, root: str) -> Column:
    """The object key of a landed file: its path below the landing root."""
    return F.substring_index(path, _local_root(root) + "/", -1)


def landed_files(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed files under ``root``: key, landing time and whole text."""
    reader = (spark.readStream.format("text").option("wholetext", "true")
              .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(root).select(
        file_key(decoded_path("_metadata.file_path"), root).alias("file_key"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("text"),
    )


def parse_lines(files: DataFrame, schema: str = DELIVERY_SCHEMA,
                columns: list[str] = DELIVERY_COLUMNS) -> DataFrame:
    """One row per data line: file_key, landed_at, line_no (from 1) and typed values.

    A header naming other columns fails the job rather than shifting values.
    """
    first = F.regexp_replace(F.substring_index("text", "\n", 1), "\r$", "")
    header = F.transform(F.split(first, ","), lambda c: F.trim(c))
    expected = F.array(*[F.lit(c) for c in columns])
    wrong = F.raise_error(F.concat(F.lit("unexpected header in "), F.col("file_key"), F.lit(": "), first))
    # The check feeds the lines themselves, so no filter on them can run before it.
    text = F.when((F.col("text") != "") & (header != expected), wrong.cast("string")).otherwise(F.col("text"))
    lines = files.select("file_key", "landed_at", F.posexplode(F.split(text, "\n")).alias("pos", "line"))
    lines = lines.withColumn("line", F.regexp_replace("line", "\r$", ""))
    data = lines.where((F.col("pos") > 0) & (F.col("line") != ""))
    parsed = F.from_csv(F.col("line"), schema, {"mode": "PERMISSIVE"})
    return data.select("file_key", "landed_at", F.col("pos").cast("int").alias("line_no"),
                       *[parsed[c].alias(c) for c in columns])


def append_new_keys(batch: DataFrame, table: str, known: DataFrame | None) -> None:
    """Append the lines of file keys that ``known`` lacks to ``table``; one version per key.

    Within a micro-batch the earliest landed version of a key wins.  The lines of a
    file come from one task, so bringing those of a key together adds no skew.  File
    keys never leave the cluster.
    """
    cached = None if known is None else batch.persist()
    try:
        lines = batch.selectExpr("*", "min(landed_at) OVER (PARTITION BY file_key) AS first_landed").where("landed_at = first_landed")
        if cached is not None:
            # Keys hold their day and rows are stored in key order, so the range of this
            # micro-batch's keys leaves most row groups of earlier days unread.
            low, high = cached.agg(F.min("file_key"), F.max("file_key")).first()
            near = known.where(F.col("file_key").between(low, high))
            seen = near.select("file_key").join(cached, "file_key", "left_semi").distinct()
            lines = lines.join(seen, "file_key", "left_anti")
        ordered = lines.sortWithinPartitions("file_key", "line_no").select("file_key", "line_no", *DELIVERY_COLUMNS)
        ordered.write.mode("append").parquet(table)
    finally:
        if cached is not None:
            cached.unpersist()


def stored_lines(spark: SparkSession, table: str) -> DataFrame | None:
    """The lines that ``table`` holds now, or None if it does not exist; later files are not seen."""
    return spark.read.schema(INGESTED_SCHEMA).parquet(table) if exists(spark, table) else None


def ingest_deliveries(spark: SparkSession, landing_root: str, table: str, checkpoint: str, *,
                      available_now: bool = True, interval: str = "5 seconds",
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start ingesting delivery files landing under ``landing_root`` into ``table``.

    ``available_now`` processes everything landed so far and stops; otherwise
    the query polls every ``interval``.  Restarting with the same
    ``checkpoint`` resumes without duplicates or loss.
    """
    lines = parse_lines(landed_files(spark, landing_root, max_files_per_trigger))
    # A run over what has landed so far gets every path once, so only keys stored before it can
    # come again.  A run that goes on may get a path again when its file lands once more.
    before = stored_lines(spark, table) if available_now else None

    def append(batch: DataFrame, _batch_id: int) -> None:
        append_new_keys(batch, table, before if available_now else stored_lines(batch.sparkSession, table))

    writer = lines.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
