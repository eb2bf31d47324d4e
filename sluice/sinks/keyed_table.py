"""Keyed tables persisted as day-partitioned Parquet catalog tables.

Parquet tables support no ``DELETE`` or ``MERGE``, so a change is written as a
replacement of the days it touches:

1. compute the complete new content of the touched days (a join on the key);
2. ``INSERT OVERWRITE`` with dynamic partition overwrite, which replaces only
   the days present in the new rows; untouched days are never rewritten.  The
   tasks write into a staging folder and the touched days are swapped in only
   when the job commits, so the old files stay readable until their
   replacement is in place, and reading the table in the same job is safe;
3. a touched day left without rows gets a static ``INSERT OVERWRITE ...
   PARTITION`` of no rows, which removes that day's storage.

The table lives in the session catalog over an explicit location, so a table
created by an earlier application is found again with ``create_if_absent``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.keyed import LEDGER_COLUMNS, LEDGER_KEY, insert_batches, insert_rows, split_batch, with_refusals
from sluice.session import apply_job_settings, dynamic_partition_overwrite, new_work_dir
from sluice.sinks.storage import exists, list_files, remove_own, touch
from sluice.sinks.work import discard, stored

MARKER_PREFIX = "applied-batch-"
LEDGER_DDL = "dt date, job_id string, run_id string, state string, updated_at timestamp"


def create_if_absent(spark: SparkSession, table: str, location: str,
                     ddl: str = LEDGER_DDL, day_col: str = "dt") -> DataFrame:
    """Create a day-partitioned Parquet table at ``location`` unless it exists.

    Day folders already at the location are registered, so an existing table
    keeps its rows unchanged; running it again changes nothing.
    """
    quoted = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet "
        f"PARTITIONED BY ({day_col}) LOCATION '{quoted}'"
    )
    if exists(spark, location):
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return read_table(spark, table, ddl)


def read_table(spark: SparkSession, table: str, ddl: str = LEDGER_DDL) -> DataFrame:
    """The table's rows with columns in declared order."""
    columns = [part.strip().split(" ")[0] for part in ddl.split(",")]
    return spark.table(table).select(*columns)


def _sql_date(day) -> str:
    return f"DATE'{_dt.date.fromisoformat(str(day)).isoformat()}'"


def drop_days(spark: SparkSession, table: str, days: list, day_col: str = "dt") -> None:
    """Remove whole days, storage included, with a static overwrite of no rows."""
    columns = [f for f in spark.table(table).schema.fields if f.name != day_col]
    empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in columns)
    for day in days:
        spark.sql(
            f"INSERT OVERWRITE TABLE {table} PARTITION ({day_col} = {_sql_date(day)}) "
            f"SELECT {empty} WHERE false"
        )


def replace_days(spark: SparkSession, table: str, rows: DataFrame, day_col: str = "dt") -> None:
    """Make ``rows`` the complete content of the days they hold; other days stay."""
    apply_job_settings(spark)
    # Rebalanced by day: adaptive execution writes about one file per day and
    # splits a day that holds very many rows, instead of every task writing a
    # small file for each day it happens to hold.
    with dynamic_partition_overwrite(spark):
        rows.select(*spark.table(table).columns).hint("rebalance", day_col).write.insertInto(table, overwrite=True)


def _days_of(rows: DataFrame, day_col: str) -> list:
    """The calendar days of the rows, bounded by the calendar, not by the data."""
    return [r[0] for r in rows.select(day_col).where(F.col(day_col).isNotNull()).distinct().collect()]


def merge_rows(spark: SparkSession, table: str, rows: DataFrame, on: list[str] = LEDGER_KEY,
               columns: list[str] = LEDGER_COLUMNS, day_col: str = "dt", days: list | None = None) -> None:
    """Replace or add rows whose keys are known to be valid, rewriting only their days.

    The touched days (given, or collected here: a list of calendar days,
    bounded by the calendar, not by the data) prune the table read when the
    plan is made, so only their folders are listed.
    """
    rows = rows.select(*columns)
    if days is None:
        days = _days_of(rows, day_col)
    if not days:
        return
    current = spark.table(table).where(F.col(day_col).isin(days)).select(*columns)
    new_rows = current.join(rows.select(*on), on, "left_anti").unionByName(rows)
    replace_days(spark, table, new_rows, day_col)


def insert(spark: SparkSession, table: str, batch: DataFrame, on: list[str] = LEDGER_KEY,
           columns: list[str] = LEDGER_COLUMNS, day_col: str = "dt") -> DataFrame:
    """Append the batch rows whose key is free; no stored row is rewritten.

    The key holds the day, so only the batch's days of the table are read.
    Returns the refused rows with ``reason`` (``null_key``, ``repeated_key`` or
    ``key_exists``), written to the work folder before the table changes.
    """
    apply_job_settings(spark)
    current = spark.table(table).where(F.col(day_col).isin(_days_of(batch, day_col)))
    _, refused = insert_rows(current, batch, on, columns)
    report = new_work_dir(spark, "refused-rows")
    refused.write.parquet(report)
    valid, _ = split_batch(batch, on)
    free = valid.join(current.select(*on), on, "left_anti").select(*current.columns)
    free.hint("rebalance", day_col).write.insertInto(table)
    return spark.read.schema(refused.schema).parquet(report)


def insert_all(spark: SparkSession, table: str, batches: DataFrame, on: list[str] = LEDGER_KEY,
               order: str = "batch_no", day_col: str = "dt") -> DataFrame:
    """Append the rows that inserting the batches one after another would add, in one write.

    Returns the refused rows with ``reason``, written to the work folder before
    the table changes.  Running it again adds nothing.
    """
    apply_job_settings(spark)
    current = spark.table(table).where(F.col(day_col).isin(_days_of(batches, day_col)))
    added, refused = insert_batches(current, batches, on, order)
    report = new_work_dir(spark, "refused-rows")
    refused.write.parquet(report)
    added.select(*current.columns).hint("rebalance", day_col).write.insertInto(table)
    return spark.read.schema(refused.schema).parquet(report)


def upsert(spark: SparkSession, table: str, batch: DataFrame, on: list[str] = LEDGER_KEY,
           columns: list[str] = LEDGER_COLUMNS, day_col: str = "dt") -> DataFrame:
    """Merge a batch into the table, rewriting only the days it touches.

    Batch rows with a null key part and all rows of a key repeated in the
    batch are quarantined and returned (with ``reason``); every other row
    replaces the row of its key or adds one.  The batch is judged once and kept
    in the work folder, so the returned rows do not change with the table.
    """
    judged = stored(with_refusals(batch, on), "judged-batch")
    merge_rows(spark, table, judged.where("reason is null"), on, columns, day_col)
    return judged.where("reason is not null")


def delete_keys(spark: SparkSession, table: str, keys: DataFrame, on: list[str] = LEDGER_KEY,
                columns: list[str] = LEDGER_COLUMNS, day_col: str = "dt") -> None:
    """Delete the rows whose key is in ``keys``, rewriting only days that lost rows.

    The keys carry their day, so the table is read only for the keys' days.  One
    aggregate counts what each of them loses; days are collected, as the
    calendar bounds them.  Days left without a row are dropped.
    """
    keys = stored(keys.select(*on).distinct(), "deleted-keys")
    current = spark.table(table).where(F.col(day_col).isin(_days_of(keys, day_col))).select(*columns)
    losses = (current.select(*on).join(keys.withColumn("lost", F.lit(True)), on, "left")
              .groupBy(day_col).agg(F.count("lost").alias("lost"), F.count(F.lit(1)).alias("rows"))
              .where("lost > 0").collect())
    shrunk = [r[day_col] for r in losses if r.lost < r.rows]
    if shrunk:
        replace_days(spark, table, current.where(F.col(day_col).isin(shrunk)).join(keys, on, "left_anti"), day_col)
    drop_days(spark, table, [r[day_col] for r in losses if r.lost == r.rows], day_col)
    discard(keys)


def purge_days(spark: SparkSession, table: str, days: list, day_col: str = "dt") -> None:
    """Delete every row of the given days, removing their storage."""
    drop_days(spark, table, days, day_col)


def applied_batches(spark: SparkSession, progress: str) -> set[int]:
    """Batch numbers recorded as applied: one empty marker file per batch."""
    return {int(e.name.removeprefix(MARKER_PREFIX)) for e in list_files(spark, progress)
            if e.name.startswith(MARKER_PREFIX)}


def record_batch(spark: SparkSession, progress: str, batch_no: int) -> None:
    """Record a batch as applied (after its days were rewritten)."""
    touch(spark, f"{progress.rstrip('/')}/{MARKER_PREFIX}{int(batch_no)}")


def replay(spark: SparkSession, table: str, batches: DataFrame, progress: str,
           order: str = "batch_no", quarantine: str | None = None) -> None:
    """Apply batches one after another in ascending ``order``, persisting after each.

    Invalid rows of every batch are found in one distributed pass, and the valid
    rows are stored once, a folder for each batch; each step reads its own folder.  After a batch's days are rewritten a marker is written to
    ``progress``; a stopped replay started again skips the recorded batches
    and resumes at the next one.  Only batch numbers and the days each batch
    touches are collected.
    """
    done = applied_batches(spark, progress)
    pending = batches.where(F.col(order).isNotNull() & ~F.col(order).isin(sorted(done))) if done else \
        batches.where(F.col(order).isNotNull())
    valid, rejected = split_batch(pending, LEDGER_KEY, group=[order])
    store = new_work_dir(spark, "valid-marks")
    valid.hint("rebalance", order).write.partitionBy(order).parquet(store)
    valid = spark.read.schema(valid.schema).parquet(store)
    if quarantine:
        # Partitioned by batch and overwritten per batch, so a rerun does not repeat rows.
        (rejected.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(order).parquet(quarantine))
    numbers = sorted(r[0] for r in pending.select(order).distinct().collect())
    days_of: dict[int, list] = {}
    for number, day in valid.select(order, "dt").distinct().collect():
        days_of.setdefault(number, []).append(day)
    for number in numbers:
        if number in days_of:
            rows = spark.read.schema(valid.drop(order).schema).parquet(f"{store}/{order}={number}")
            merge_rows(spark, table, rows, days=days_of[number])
        record_batch(spark, progress, number)
    remove_own(spark, store)
