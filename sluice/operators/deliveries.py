"""Delivery files landed in a bucket: which lines were ingested, and their faults.

A file key can land more than once; only its earliest landed version is
ingested.  Versions are told apart by ``landed_at``.  The earliest version of
each key is found with a combinable ``min`` aggregate and a semi-join, which
adaptive execution splits if one key carries many lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "file_key"
LANDED = "landed_at"


def first_versions(landings: DataFrame) -> DataFrame:
    """(file_key, landed_at) of the earliest landed version of each key."""
    return landings.groupBy(KEY).agg(F.min(LANDED).alias(LANDED))


def ingested_lines(landings: DataFrame) -> DataFrame:
    """Lines of the earliest landed version of each file key."""
    return landings.join(first_versions(landings), [KEY, LANDED], "left_semi")


def quarantine(landings: DataFrame) -> DataFrame:
    """Ingested lines whose product or delivery day could not be parsed, with ``reason``."""
    reason = (
        F.when(F.col("product_id").isNull(), F.lit("bad_product"))
        .when(F.col("delivery_dt").isNull(), F.lit("bad_date"))
    )
    return ingested_lines(landings).select(KEY, "line_no", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def repeated_lines(landings: DataFrame) -> DataFrame:
    """Per ingested file: groups of lines with the same product and day (null equal null)."""
    return (
        ingested_lines(landings)
        .groupBy(KEY, "product_id", "delivery_dt")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.min("line_no").alias("first_line_no"))
        .where(F.col("n_lines") > 1)
    )


def relanded_files(landings: DataFrame) -> DataFrame:
    """File keys landed more than once, with the lines their later versions carried.

    Lines are first counted per version, so the second aggregate sees one row
    per version.
    """
    versions = landings.groupBy(KEY, LANDED).agg(F.count(F.lit(1)).alias("lines"))
    per_key = versions.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(LANDED).alias("first_landed_at"),
        F.max(LANDED).alias("last_landed_at"),
        F.sum("lines").alias("_all"),
        F.min_by("lines", LANDED).alias("_first"),
    )
    return per_key.where(F.col("versions") > 1).select(
        KEY, "versions", "first_landed_at", "last_landed_at",
        (F.col("_all") - F.col("_first")).cast("bigint").alias("ignored_lines"),
    )


def day_counts(lines: DataFrame) -> DataFrame:
    """Per delivery day: ingested lines and distinct products."""
    return (
        lines.where(F.col("delivery_dt").isNotNull())
        .groupBy("delivery_dt")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("product_id").alias("products"))
    )


def read_dates(lines: DataFrame, text_col: str = "delivery_dt") -> DataFrame:
    """Read dates written as two numbers and a year, learning from each file whether the day or the month comes first.

    ``date_order`` is ``day_first`` or ``month_first`` if some text of the file is a date
    only that way round and none only the other; ``conflicting`` if both occur, and ``open``
    if neither does.  In such files only texts that can mean one day are read; the
    others become null, as does text that is no date.  Files never influence each other.  The
    evidence is combined before the shuffle, so a very long file costs one row per task.
    """
    by_day, by_month = (F.to_date(F.try_to_timestamp(F.col(text_col), F.lit(f))) for f in ("dd/MM/yyyy", "MM/dd/yyyy"))
    read = lines.withColumn("_day_first", by_day).withColumn("_month_first", by_month)
    evidence = read.groupBy(KEY, LANDED).agg(
        F.max(F.col("_day_first").isNotNull() & F.col("_month_first").isNull()).alias("_d"),
        F.max(F.col("_month_first").isNotNull() & F.col("_day_first").isNull()).alias("_m"))
    order = (F.when(F.col("_d") & F.col("_m"), "conflicting").when(F.col("_d"), "day_first")
             .when(F.col("_m"), "month_first").otherwise("open"))
    known = evidence.select(F.col(KEY).alias("_key"), F.col(LANDED).alias("_landed"), order.alias("date_order"))
    either = F.coalesce("_day_first", "_month_first")
    sure = F.when(either == F.coalesce("_month_first", "_day_first"), either)
    day = F.when(F.col("date_order") == "day_first", F.col("_day_first")).when(F.col("date_order") == "month_first", F.col("_month_first")).otherwise(sure)
    joined = read.join(known, F.col(KEY).eqNullSafe(F.col("_key")) & F.col(LANDED).eqNullSafe(F.col("_landed")))
    return joined.select(*[day.alias(c) if c == text_col else F.col(c) for c in lines.columns], "date_order")


def unsettled_files(lines: DataFrame) -> DataFrame:
    """Files whose date order stayed open or conflicting, with the lines and the dates that could not be read."""
    return lines.where(F.col("date_order").isin("open", "conflicting")).groupBy(KEY, LANDED, "date_order").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("delivery_dt").isNull()).alias("unread_dates"))
