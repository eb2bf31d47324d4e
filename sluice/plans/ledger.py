"""Run-ledger jobs over a folder holding ``run_ledger`` and ``ledger_batches``.

The ledger is keyed on (``dt``, ``job_id``).  These jobs compute the result of
a change as a DataFrame; :mod:`sluice.sinks.keyed_table` persists changes to a
day-partitioned table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.dates import day_key, ds, ds_nodash
from sluice.operators import keyed
from sluice.operators.calendar import backfill_runs
from sluice.operators.orders import up_to_date
from sluice.sinks import keyed_table
from sluice.sinks.files import write_csv
from sluice.sources.files import read_csv, read_table

LEDGER, BATCHES = "run_ledger", "ledger_batches"

# Default parameters: the batch applied by single-batch jobs, and the day and
# job name bound into the parameterised query.
INSERT_BATCH = 4
DELETE_BATCH = 3
FILTER_BATCH = 3
UPSERT_BATCH = 2
QUERY_DAY = _dt.date(2025, 3, 13)
QUERY_JOB = "merge_carts_00000"

LEDGER_QUERY = (
    "SELECT dt, job_id, run_id, state, updated_at FROM {ledger} "
    "WHERE dt = :day AND job_id = :job"
)


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LEDGER).select(*keyed.LEDGER_COLUMNS)


def _batch(spark: SparkSession, tables_dir: str, batch_no: int) -> DataFrame:
    return read_table(spark, tables_dir, BATCHES).where(F.col("batch_no") == batch_no)


def date_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run day with its dashed and compact keys."""
    return _ledger(spark, tables_dir).select(
        "dt", "job_id", ds("dt").alias("ds"), ds_nodash("dt").alias("ds_nodash")
    )


def batch_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.key_violations(read_table(spark, tables_dir, BATCHES), group=["batch_no"]).select(
        "batch_no", "dt", "job_id", "n_rows", "reason"
    )


def rows_of_batch_keys(spark: SparkSession, tables_dir: str, batch_no: int = FILTER_BATCH) -> DataFrame:
    return keyed.filter_by_key(_ledger(spark, tables_dir), _batch(spark, tables_dir, batch_no))


def rows_without_batch_keys(spark: SparkSession, tables_dir: str, batch_no: int = DELETE_BATCH) -> DataFrame:
    return keyed.delete_by_key(_ledger(spark, tables_dir), _batch(spark, tables_dir, batch_no))


def insert_batch(spark: SparkSession, tables_dir: str, batch_no: int = INSERT_BATCH) -> DataFrame:
    result, _refused = keyed.insert_rows(_ledger(spark, tables_dir), _batch(spark, tables_dir, batch_no))
    return result


def insert_refusals(spark: SparkSession, tables_dir: str, batch_no: int = INSERT_BATCH) -> DataFrame:
    """The batch rows a plain insert refuses, with their reason."""
    _result, refused = keyed.insert_rows(_ledger(spark, tables_dir), _batch(spark, tables_dir, batch_no))
    return refused


def upsert_batch(spark: SparkSession, tables_dir: str, batch_no: int = UPSERT_BATCH) -> DataFrame:
    return keyed.upsert_by_key(_ledger(spark, tables_dir), _batch(spark, tables_dir, batch_no))


def upsert_refusal_reasons(spark: SparkSession, tables_dir: str, batch_no: int = UPSERT_BATCH) -> DataFrame:
    """Why a batch would be refused: its null or repeated keys (empty when accepted)."""
    return keyed.key_violations(_batch(spark, tables_dir, batch_no))


def insert_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.insert_conflicts(_ledger(spark, tables_dir), read_table(spark, tables_dir, BATCHES))


def replay_all_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger after applying every batch in ascending order (computed in one pass)."""
    return keyed.replay_batches(_ledger(spark, tables_dir), read_table(spark, tables_dir, BATCHES))


def state_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ledger key, its states from the stored one through every applied batch."""
    return keyed.state_history(_ledger(spark, tables_dir), read_table(spark, tables_dir, BATCHES))


def ledger_rows_for(spark: SparkSession, tables_dir: str, day=QUERY_DAY, job: str = QUERY_JOB) -> DataFrame:
    """The ledger rows of one day and job, bound as typed query parameters.

    The values travel as parameters, never as SQL text, so a job name holding
    quotes or SQL matches only a job of that literal name.
    """
    return spark.sql(LEDGER_QUERY, args={"day": day, "job": job}, ledger=_ledger(spark, tables_dir))


# ------------------------------------------------------------ persisted jobs
def maintain_ledger(spark: SparkSession, table: str, location: str, batch: DataFrame,
                    quarantine: str | None = None) -> DataFrame:
    """Merge one batch of run marks into the day-partitioned ledger table.

    The table is created at ``location`` if absent; rows with a null or
    repeated key are quarantined (appended to ``quarantine`` with their
    reason); only the days the batch touches are rewritten.  Returns the
    ledger after the change.
    """
    keyed_table.create_if_absent(spark, table, location)
    rejected = keyed_table.upsert(spark, table, batch)
    if quarantine:
        rejected.write.mode("append").parquet(quarantine)
    return keyed_table.read_table(spark, table)


def replay_into_ledger(spark: SparkSession, table: str, location: str, batches: DataFrame,
                       progress: str, quarantine: str | None = None) -> DataFrame:
    """Apply all batches in ascending order, persisting after each; resumable from ``progress``."""
    keyed_table.create_if_absent(spark, table, location)
    keyed_table.replay(spark, table, batches, progress, quarantine=quarantine)
    return keyed_table.read_table(spark, table)


def upsert_whole_batches(spark: SparkSession, table: str, location: str, batches: DataFrame,
                         progress: str, refusals: str | None = None) -> DataFrame:
    """Apply each batch entirely or not at all, in ascending order, persisting after each.

    A batch with any null or repeated key changes nothing; its offending keys
    are written to ``refusals`` with their reason.  Returns the ledger afterwards.
    """
    keyed_table.create_if_absent(spark, table, location)
    offending = keyed.key_violations(batches, group=["batch_no"])
    if refusals:
        offending.write.mode("overwrite").parquet(refusals)
    accepted = batches.join(offending.select("batch_no").distinct(), "batch_no", "left_anti")
    keyed_table.replay(spark, table, accepted, progress)
    return keyed_table.read_table(spark, table)


def export_missing_days(spark: SparkSession, orders: DataFrame, schedules: DataFrame, table: str, job: str,
                        first, last, root: str) -> DataFrame:
    """Write the cumulative order export of each scheduled day that ``job`` lacks in the ledger.

    A day is recorded as run only after its export is complete, so a stopped
    run goes on with the days still open.  Returns ``dt``, ``object_key`` (below
    ``root``) and ``row_count`` per exported day; the days are at most those of
    the range, and only they are collected.
    """
    of_job = F.col("job_id") == F.lit(job)
    owed = backfill_runs(schedules.where(of_job), keyed_table.read_table(spark, table).where(of_job), first, last)
    done = []
    for day, in sorted(owed.select("dt").distinct().collect()):
        key = f"orders/orders_{day_key(day)}.txt"
        write_csv(up_to_date(orders, day), f"{root.rstrip('/')}/{key}")
        done.append((day, key, read_csv(spark, f"{root.rstrip('/')}/{key}", orders.schema).count()))
        mark = spark.createDataFrame([(day, job, f"backfill-{day_key(day)}", "success")],
                                     "dt date, job_id string, run_id string, state string")
        keyed_table.insert(spark, table, mark.withColumn("updated_at", F.current_timestamp()))
    return spark.createDataFrame(done, "dt date, object_key string, row_count bigint")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating each job's result; tests compare them.
def _batch_sql(batch_no: int) -> str:
    return f"(SELECT dt, job_id, run_id, state, updated_at FROM ledger_batches WHERE batch_no = {batch_no})"


def _valid_sql(batches: str, per_batch: bool) -> str:
    same_batch = "AND c.batch_no = b.batch_no " if per_batch else ""
    return (f"(SELECT b.* FROM {batches} b WHERE b.dt IS NOT NULL AND b.job_id IS NOT NULL AND "
            f"(SELECT count(*) FROM {batches} c WHERE c.dt = b.dt AND c.job_id = b.job_id {same_batch}) = 1)")


DATE_KEYS_SQL = ("SELECT dt, job_id, strftime(dt, '%Y-%m-%d') AS ds, strftime(dt, '%Y%m%d') AS ds_nodash "
                 "FROM run_ledger")
KEY_VIOLATIONS_SQL = """
SELECT batch_no, dt, job_id, count(*) AS n_rows,
       CASE WHEN dt IS NULL OR job_id IS NULL THEN 'null_key' ELSE 'repeated_key' END AS reason
FROM ledger_batches GROUP BY batch_no, dt, job_id
HAVING dt IS NULL OR job_id IS NULL OR count(*) > 1"""
ROWS_OF_BATCH_KEYS_SQL = (f"SELECT * FROM run_ledger l WHERE EXISTS (SELECT 1 FROM {_batch_sql(FILTER_BATCH)} b "
                          f"WHERE b.dt = l.dt AND b.job_id = l.job_id)")
ROWS_WITHOUT_BATCH_KEYS_SQL = (f"SELECT * FROM run_ledger l WHERE NOT EXISTS (SELECT 1 FROM "
                               f"{_batch_sql(DELETE_BATCH)} b WHERE b.dt = l.dt AND b.job_id = l.job_id)")
INSERT_BATCH_SQL = (f"SELECT * FROM run_ledger UNION ALL SELECT * FROM {_valid_sql(_batch_sql(INSERT_BATCH), False)} v "
                    f"WHERE NOT EXISTS (SELECT 1 FROM run_ledger l WHERE l.dt = v.dt AND l.job_id = v.job_id)")
UPSERT_BATCH_SQL = f"""
WITH b AS {_batch_sql(UPSERT_BATCH)},
     bad AS (SELECT count(*) > 0 AS refused FROM (SELECT dt, job_id FROM b GROUP BY dt, job_id
                                                  HAVING dt IS NULL OR job_id IS NULL OR count(*) > 1))
SELECT * FROM run_ledger WHERE (SELECT refused FROM bad)
UNION ALL
SELECT * FROM run_ledger l WHERE NOT (SELECT refused FROM bad)
  AND NOT EXISTS (SELECT 1 FROM b WHERE b.dt = l.dt AND b.job_id = l.job_id)
UNION ALL
SELECT * FROM b WHERE NOT (SELECT refused FROM bad)"""
INSERT_CONFLICTS_SQL = ("SELECT b.mark_id, b.batch_no, b.dt, b.job_id, l.run_id AS ledger_run_id "
                        "FROM ledger_batches b JOIN run_ledger l ON b.dt = l.dt AND b.job_id = l.job_id")
LEDGER_ROWS_FOR_SQL = f"SELECT * FROM run_ledger WHERE dt = DATE '{QUERY_DAY}' AND job_id = '{QUERY_JOB}'"


def merge_batch_sql(batch_no: int) -> str:
    """The ledger after merging one batch, its invalid rows quarantined."""
    valid = _valid_sql(_batch_sql(batch_no), False)
    return (f"WITH v AS {valid} SELECT * FROM run_ledger l WHERE NOT EXISTS "
            f"(SELECT 1 FROM v WHERE v.dt = l.dt AND v.job_id = l.job_id) UNION ALL SELECT * FROM v")


REPLAY_ALL_BATCHES_SQL = f"""
WITH v AS {_valid_sql('ledger_batches', True)},
     w AS (SELECT * FROM v WHERE batch_no = (SELECT max(batch_no) FROM v v2 WHERE v2.dt = v.dt AND v2.job_id = v.job_id))
SELECT * FROM run_ledger l WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.dt = l.dt AND w.job_id = l.job_id)
UNION ALL SELECT dt, job_id, run_id, state, updated_at FROM w"""

STATE_HISTORY_SQL = f"""
SELECT dt, job_id, list(state ORDER BY step) AS states
FROM (SELECT dt, job_id, state, -1 AS step FROM run_ledger
      UNION ALL SELECT dt, job_id, state, batch_no FROM {_valid_sql('ledger_batches', True)} v)
GROUP BY dt, job_id"""
INSERT_ALL_BATCHES_SQL = f"""
WITH v AS {_valid_sql('ledger_batches', True)}
SELECT * FROM run_ledger
UNION ALL
SELECT dt, job_id, run_id, state, updated_at FROM v
WHERE batch_no = (SELECT min(batch_no) FROM v w WHERE w.dt = v.dt AND w.job_id = v.job_id)
  AND NOT EXISTS (SELECT 1 FROM run_ledger l WHERE l.dt = v.dt AND l.job_id = v.job_id)"""
UPSERT_WHOLE_BATCHES_SQL = """
WITH bad AS (SELECT batch_no FROM ledger_batches GROUP BY batch_no, dt, job_id
             HAVING dt IS NULL OR job_id IS NULL OR count(*) > 1),
     v AS (SELECT * FROM ledger_batches WHERE batch_no NOT IN (SELECT batch_no FROM bad)),
     w AS (SELECT * FROM v WHERE batch_no = (SELECT max(batch_no) FROM v x WHERE x.dt = v.dt AND x.job_id = v.job_id))
SELECT * FROM run_ledger l WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.dt = l.dt AND w.job_id = l.job_id)
UNION ALL SELECT dt, job_id, run_id, state, updated_at FROM w"""
INSERT_REFUSALS_SQL = f"""
WITH b AS (SELECT * FROM ledger_batches WHERE batch_no = {INSERT_BATCH}),
     n AS (SELECT b.*, (SELECT count(*) FROM b c WHERE c.dt = b.dt AND c.job_id = b.job_id) AS k FROM b)
SELECT mark_id, batch_no, dt, job_id, run_id, state, updated_at,
       CASE WHEN dt IS NULL OR job_id IS NULL THEN 'null_key'
            WHEN k > 1 THEN 'repeated_key' ELSE 'key_exists' END AS reason
FROM n
WHERE dt IS NULL OR job_id IS NULL OR k > 1
   OR EXISTS (SELECT 1 FROM run_ledger l WHERE l.dt = n.dt AND l.job_id = n.job_id)"""
UPSERT_REFUSAL_REASONS_SQL = f"""
SELECT dt, job_id, count(*) AS n_rows,
       CASE WHEN dt IS NULL OR job_id IS NULL THEN 'null_key' ELSE 'repeated_key' END AS reason
FROM ledger_batches WHERE batch_no = {UPSERT_BATCH} GROUP BY dt, job_id
HAVING dt IS NULL OR job_id IS NULL OR count(*) > 1"""
