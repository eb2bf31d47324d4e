"""File writers: staged Parquet replacement and CSV in a fixed dialect."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sluice.session import new_work_dir, session_setting
from sluice.sinks.storage import remove_own
from sluice.sources.files import DIALECT

# Written CSV: CRLF line ends, null as an empty field and empty text as "".
WRITE_OPTIONS = {**DIALECT, "lineSep": "\r\n", "nullValue": "", "emptyValue": '""', "quoteAll": "false"}


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None) -> None:
    """Plain Parquet write."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


# Partitions that one task writes side by side, and the rows it buffers for each, in bytes.
OPEN_PARTITIONS = 16
ROW_GROUP_BYTES = 32 << 20


def replace_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace the partitions of a Parquet dataset that ``df`` has rows of; the others stay.

    Rows go straight from the task that has them into its own file of each partition, so
    they are neither shuffled nor sorted.  Beyond ``OPEN_PARTITIONS`` partitions a task
    sorts its remaining rows.  Old files are removed once all new ones are written, so
    ``df`` may read from ``path``.
    """
    with session_setting(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_PARTITIONS)):
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("parquet.block.size", str(ROW_GROUP_BYTES))
         .partitionBy(partition_col).parquet(path))


def replace_parquet(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned Parquet dataset, staging the new data first.

    The rows are first written to a fresh staging folder under the shared work
    root; only once that succeeded is ``path`` overwritten from the staged
    copy.  The old content therefore survives a failed computation, and a
    dataset can be rewritten from its own location without losing data.
    """
    spark = df.sparkSession
    staging = new_work_dir(spark, "staging")
    df.write.parquet(staging)
    spark.read.parquet(staging).write.mode("overwrite").parquet(path)
    remove_own(spark, staging)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", rows_per_file: int = 1_000_000) -> None:
    """Write headered CSV parts in the package dialect.

    Every part starts with a header line; an empty table still yields one file
    holding only the header.  Padding, quotes and line breaks are preserved.
    A file with quoted line breaks is read by one task, so none gets more than
    ``rows_per_file`` rows.
    """
    df.write.mode(mode).options(**WRITE_OPTIONS).option("maxRecordsPerFile", rows_per_file).csv(path)
