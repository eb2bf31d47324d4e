"""Questions about an object-store listing (bucket, key, size, time).

The listing is a table, so manifests, arrival checks and leftover detection are
filters and joins on it rather than calls against the store.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def file_manifest(listing: DataFrame, bucket: str, prefix: str = "", suffix: str = "") -> DataFrame:
    """Objects of one bucket whose key starts with ``prefix`` and ends with ``suffix``.

    Matching is exact and case-sensitive, with no trimming.
    """
    key = F.col("object_key")
    return listing.where(
        (F.col("bucket") == F.lit(bucket)) & key.startswith(prefix) & key.endswith(suffix)
    ).select("object_key", "size_bytes", "modified_at")


def await_object_keys(listing: DataFrame, awaited: DataFrame, fresh_after: _dt.datetime) -> DataFrame:
    """For each distinct awaited (bucket, object_key): present, size, time and freshness.

    ``fresh`` means present and modified at or after ``fresh_after``.
    """
    wanted = awaited.select("bucket", "object_key").distinct()
    found = listing.select("bucket", "object_key", "size_bytes", "modified_at")
    joined = wanted.join(found, ["bucket", "object_key"], "left")
    present = F.col("modified_at").isNotNull()
    return joined.select(
        "bucket", "object_key", present.alias("present"), "size_bytes", "modified_at",
        (present & (F.col("modified_at") >= F.lit(fresh_after))).alias("fresh"),
    )


# A published dataset folder is 'published/N/' with N free of '/'; its numbered
# parts are 'published/N/N_i.parquet' with i a positive integer without leading zeros.
FOLDER_PATTERN = r"(?s)\Apublished/([^/]+)/(.*)\z"


def _judged_objects(listing: DataFrame) -> DataFrame:
    """Every object of a published folder that has a part 1, with ``dataset`` and ``kind`` (null: current)."""
    in_folder = listing.select(
        "bucket", "object_key", "size_bytes", "modified_at",
        F.regexp_extract("object_key", FOLDER_PATTERN, 1).alias("dataset"),
    ).where(F.col("dataset") != "")
    file_name = F.regexp_extract("object_key", FOLDER_PATTERN, 2)
    numbered = F.regexp_extract(file_name, r"(?s)\A(.+)_[1-9][0-9]*\.parquet\z", 1) == F.col("dataset")
    part_one = F.concat(F.col("dataset"), F.lit("_1.parquet"))
    current = in_folder.where(file_name == part_one).select(
        "bucket", "dataset", F.col("modified_at").alias("_current")
    )
    kind = F.when(~numbered, F.lit("leftover")).when(
        F.col("modified_at") < F.col("_current"), F.lit("stale_part")
    )
    return in_folder.join(current, ["bucket", "dataset"], "inner").withColumn("kind", kind)


def stale_published_parts(listing: DataFrame) -> DataFrame:
    """Leftovers in published dataset folders.

    The current publish time of a folder is the modified time of its part 1.
    Numbered parts older than that are ``stale_part``; files that are not
    numbered parts are ``leftover``.  Folders without part 1 give no rows.
    """
    return _judged_objects(listing).where(F.col("kind").isNotNull()).select("bucket", "object_key", "dataset", "kind")


def published_dataset_sizes(listing: DataFrame) -> DataFrame:
    """Per published folder: its current parts, and what a cleanup would free.

    The leftovers are the objects that :func:`stale_published_parts` lists.
    """
    current = F.col("kind").isNull()
    size = F.col("size_bytes")
    return _judged_objects(listing).groupBy("bucket", "dataset").agg(
        F.count_if(current).alias("current_parts"),
        F.sum(F.when(current, size).otherwise(0)).alias("current_bytes"),
        F.count_if(~current).alias("leftover_objects"),
        F.sum(F.when(~current, size).otherwise(0)).alias("leftover_bytes"),
    )
