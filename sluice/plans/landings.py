"""Jobs over the delivery landings and the bucket listing."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import deliveries, objects
from sluice.sources.files import read_table

LANDINGS, LISTING = "delivery_landings", "bucket_objects"

# Default manifest selection and arrival-check settings.
MANIFEST_BUCKET, MANIFEST_PREFIX, MANIFEST_SUFFIX = "published", "published/", ".parquet"
AWAIT_FRESH_AFTER = _dt.datetime(2025, 5, 1, tzinfo=_dt.timezone.utc)
AWAIT_BUCKETS = ("published", "landing")
# Keys awaited in addition to the exports found in the listing; made up for the
# default job, so that it also reports objects that never arrived.
EXTRA_AWAITED = [("landing", "incoming/deliveries/manifest.csv"), ("published", "exports/missing/missing_20250101.txt")]


def quarantined_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.quarantine(read_table(spark, tables_dir, LANDINGS))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.repeated_lines(read_table(spark, tables_dir, LANDINGS))


def relanded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.relanded_files(read_table(spark, tables_dir, LANDINGS))


def manifest(spark: SparkSession, tables_dir: str, bucket: str = MANIFEST_BUCKET,
             prefix: str = MANIFEST_PREFIX, suffix: str = MANIFEST_SUFFIX) -> DataFrame:
    return objects.file_manifest(read_table(spark, tables_dir, LISTING), bucket, prefix, suffix)


def awaited_exports(listing: DataFrame) -> DataFrame:
    """Awaited pairs: every dated export key, expected in each bucket, plus fixed extras."""
    exports = listing.where(F.col("object_key").startswith("exports/")).select("object_key").distinct()
    per_bucket = [exports.select(F.lit(b).alias("bucket"), "object_key") for b in AWAIT_BUCKETS]
    extras = listing.sparkSession.createDataFrame(EXTRA_AWAITED, "bucket string, object_key string")
    result = extras
    for part in per_bucket:
        result = result.unionByName(part)
    return result


def arrival_check(spark: SparkSession, tables_dir: str, fresh_after=AWAIT_FRESH_AFTER) -> DataFrame:
    listing = read_table(spark, tables_dir, LISTING)
    return objects.await_object_keys(listing, awaited_exports(listing), fresh_after)


def stale_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return objects.stale_published_parts(read_table(spark, tables_dir, LISTING))


def dataset_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return objects.published_dataset_sizes(read_table(spark, tables_dir, LISTING))


def ingested_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery day, over the lines of each key's first landed version (batch form)."""
    return deliveries.day_counts(deliveries.ingested_lines(read_table(spark, tables_dir, LANDINGS)))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating each job's result; tests compare them.
INGESTED_LINES_SQL = """
SELECT d.* FROM delivery_landings d
JOIN (SELECT file_key, min(landed_at) AS first_at FROM delivery_landings GROUP BY file_key) f
  ON d.file_key = f.file_key AND d.landed_at = f.first_at"""
QUARANTINED_LINES_SQL = f"""
SELECT file_key, line_no, CASE WHEN product_id IS NULL THEN 'bad_product' ELSE 'bad_date' END AS reason
FROM ({INGESTED_LINES_SQL}) WHERE product_id IS NULL OR delivery_dt IS NULL"""
REPEATED_LINES_SQL = f"""
SELECT file_key, product_id, delivery_dt, count(*) AS n_lines, min(line_no) AS first_line_no
FROM ({INGESTED_LINES_SQL}) GROUP BY file_key, product_id, delivery_dt HAVING count(*) > 1"""
RELANDED_SQL = """
WITH v AS (SELECT file_key, landed_at, count(*) AS n FROM delivery_landings GROUP BY file_key, landed_at)
SELECT file_key, count(*) AS versions, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       sum(n) - arg_min(n, landed_at) AS ignored_lines
FROM v GROUP BY file_key HAVING count(*) > 1"""
MANIFEST_SQL = (f"SELECT object_key, size_bytes, modified_at FROM bucket_objects WHERE bucket = '{MANIFEST_BUCKET}' "
                f"AND prefix(object_key, '{MANIFEST_PREFIX}') AND suffix(object_key, '{MANIFEST_SUFFIX}')")
_AWAITED_SQL = " UNION ".join(
    [f"SELECT '{b}' AS bucket, '{k}' AS object_key" for b, k in EXTRA_AWAITED]
    + [f"SELECT DISTINCT '{b}' AS bucket, object_key FROM bucket_objects WHERE prefix(object_key, 'exports/')"
       for b in AWAIT_BUCKETS]
)
ARRIVAL_CHECK_SQL = f"""
SELECT w.bucket, w.object_key, o.modified_at IS NOT NULL AS present, o.size_bytes, o.modified_at,
       coalesce(o.modified_at >= TIMESTAMPTZ '{AWAIT_FRESH_AFTER.isoformat()}', false) AS fresh
FROM ({_AWAITED_SQL}) w LEFT JOIN bucket_objects o ON o.bucket = w.bucket AND o.object_key = w.object_key"""
STALE_PARTS_SQL = r"""
WITH f AS (SELECT bucket, object_key, modified_at,
                  regexp_extract(object_key, '^published/([^/]+)/(.*)$', 1) AS dataset,
                  regexp_extract(object_key, '^published/([^/]+)/(.*)$', 2) AS rest
           FROM bucket_objects),
f2 AS (SELECT * FROM f WHERE dataset <> ''),
cur AS (SELECT bucket, dataset, modified_at AS current_at FROM f2 WHERE rest = dataset || '_1.parquet')
SELECT bucket, object_key, dataset, kind FROM (
  SELECT f2.bucket, f2.object_key, f2.dataset,
         CASE WHEN regexp_extract(rest, '^(.+)_[1-9][0-9]*\.parquet$', 1) <> f2.dataset THEN 'leftover'
              WHEN f2.modified_at < cur.current_at THEN 'stale_part' END AS kind
  FROM f2 JOIN cur ON cur.bucket = f2.bucket AND cur.dataset = f2.dataset)
WHERE kind IS NOT NULL"""
DATASET_SIZES_SQL = f"""
WITH leftover AS ({STALE_PARTS_SQL}),
part_one AS (SELECT bucket, regexp_extract(object_key, '^published/([^/]+)/', 1) AS dataset
             FROM bucket_objects
             WHERE object_key = 'published/' || regexp_extract(object_key, '^published/([^/]+)/', 1) || '/'
                                || regexp_extract(object_key, '^published/([^/]+)/', 1) || '_1.parquet')
SELECT p.bucket, p.dataset,
       count(*) FILTER (WHERE l.kind IS NULL) AS current_parts,
       coalesce(sum(b.size_bytes) FILTER (WHERE l.kind IS NULL), 0) AS current_bytes,
       count(l.kind) AS leftover_objects,
       coalesce(sum(b.size_bytes) FILTER (WHERE l.kind IS NOT NULL), 0) AS leftover_bytes
FROM part_one p
JOIN bucket_objects b ON b.bucket = p.bucket AND prefix(b.object_key, 'published/' || p.dataset || '/')
LEFT JOIN leftover l ON l.bucket = b.bucket AND l.object_key = b.object_key
GROUP BY p.bucket, p.dataset"""
DAY_COUNTS_SQL = f"""
SELECT delivery_dt, count(*) AS lines, count(DISTINCT product_id) AS products
FROM ({INGESTED_LINES_SQL}) WHERE delivery_dt IS NOT NULL GROUP BY delivery_dt"""
