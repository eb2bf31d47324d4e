"""Listing the objects under a folder or bucket as a table.

Spark's ``binaryFile`` source lists files in parallel and, when the ``content``
column is not selected, reads no file bodies; the result has the columns of a
bucket listing, so the checks in :mod:`sluice.operators.objects` run on live
storage as well as on exported listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def object_listing(spark: SparkSession, root: str, bucket: str, name_glob: str = "*") -> DataFrame:
    """Objects below ``root``: bucket, object_key (path below root), size_bytes, modified_at."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", name_glob).load(root))
    anchor = root.removeprefix("file://").removeprefix("file:").rstrip("/") + "/"
    return files.select(
        F.lit(bucket).alias("bucket"),
        F.substring_index("path", anchor, -1).alias("object_key"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )
