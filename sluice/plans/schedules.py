"""Calendar jobs over a folder holding ``job_schedules`` and ``run_ledger``."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from sluice.operators import calendar
from sluice.sources.files import read_table

SCHEDULES, LEDGER = "job_schedules", "run_ledger"

# Default end day for open-ended schedules, and the default backfill range.
END_DAY = _dt.date(2025, 6, 30)
BACKFILL_FIRST, BACKFILL_LAST = _dt.date(2025, 3, 1), _dt.date(2025, 3, 31)
OUTAGES_FIRST, OUTAGES_LAST = _dt.date(2025, 1, 1), _dt.date(2025, 6, 30)


def expected_ticks(spark: SparkSession, tables_dir: str, end_day=END_DAY) -> DataFrame:
    return calendar.calendar_spine(read_table(spark, tables_dir, SCHEDULES), end_day)


def missing_runs(spark: SparkSession, tables_dir: str, end_day=END_DAY) -> DataFrame:
    return calendar.missing_periods(
        read_table(spark, tables_dir, SCHEDULES), read_table(spark, tables_dir, LEDGER), end_day
    )


def backfill_plan(spark: SparkSession, tables_dir: str, first=BACKFILL_FIRST, last=BACKFILL_LAST) -> DataFrame:
    return calendar.backfill_runs(
        read_table(spark, tables_dir, SCHEDULES), read_table(spark, tables_dir, LEDGER), first, last
    )


def outages(spark: SparkSession, tables_dir: str, first=OUTAGES_FIRST, last=OUTAGES_LAST) -> DataFrame:
    return calendar.job_outages(
        read_table(spark, tables_dir, SCHEDULES), read_table(spark, tables_dir, LEDGER), first, last
    )


def unusable_schedules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.invalid_schedules(read_table(spark, tables_dir, SCHEDULES))


def coverage(spark: SparkSession, tables_dir: str, end_day=END_DAY) -> DataFrame:
    return calendar.ledger_coverage(
        read_table(spark, tables_dir, SCHEDULES), read_table(spark, tables_dir, LEDGER), end_day
    )


def rhythms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekdays on which each job really runs, to propose a schedule where its own is unusable."""
    return calendar.job_rhythms(read_table(spark, tables_dir, LEDGER))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating each job's result; tests compare them.
_DAY_RE = "(?i:mon|tue|wed|thu|fri|sat|sun)"
_CRON_RE = rf"^([0-9]{{1,2}}) ([0-9]{{1,2}}) \* \* (\*|{_DAY_RE}(?:-{_DAY_RE})?(?:,{_DAY_RE}(?:-{_DAY_RE})?)*)$"
_NAMES = "['mon', 'tue', 'wed', 'thu', 'fri', 'sat', 'sun']"


def _ticks_sql(end_day: _dt.date) -> str:
    """Ticks of every job (columns job_id, catchup, logical_ts), restated in SQL."""
    idx = "list_position(" + _NAMES + ", lower({x}))"
    a, b = idx.format(x="split_part(x, '-', 1)"), idx.format(x="split_part(x, '-', 2)")
    one = idx.format(x="x")
    days = (f"list_distinct(flatten(list_transform(string_split(f3, ','), lambda x: CASE WHEN contains(x, '-') THEN "
            f"(CASE WHEN {a} <= {b} THEN range({a}, {b} + 1) ELSE list_concat(range({a}, 8), range(1, {b} + 1)) END) "
            f"ELSE [{one}] END)))")
    return f"""
WITH s AS (SELECT job_id, catchup, start_ts, end_ts, schedule AS t
           FROM job_schedules),
p AS (SELECT *, t = '@daily' AS daily, coalesce(regexp_full_match(t, '{_CRON_RE}'), false) AS cron,
             regexp_extract(t, '{_CRON_RE}', 1) AS f1, regexp_extract(t, '{_CRON_RE}', 2) AS f2,
             regexp_extract(t, '{_CRON_RE}', 3) AS f3 FROM s),
v AS (SELECT job_id, catchup, start_ts, end_ts,
             CASE WHEN daily THEN 0 ELSE TRY_CAST(f1 AS INTEGER) END AS mi,
             CASE WHEN daily THEN 0 ELSE TRY_CAST(f2 AS INTEGER) END AS hh,
             CASE WHEN daily OR f3 = '*' THEN [1, 2, 3, 4, 5, 6, 7] ELSE {days} END AS wd
      FROM p WHERE coalesce(daily, false) OR (cron AND TRY_CAST(f1 AS INTEGER) <= 59 AND TRY_CAST(f2 AS INTEGER) <= 23)),
d AS (SELECT job_id, catchup, start_ts, mi, hh, wd, CAST(unnest(generate_series(CAST(start_ts AS DATE),
             coalesce(CAST(end_ts AS DATE), DATE '{end_day}'), INTERVAL 1 DAY)) AS DATE) AS day
      FROM v WHERE start_ts IS NOT NULL AND coalesce(CAST(end_ts AS DATE), DATE '{end_day}') >= CAST(start_ts AS DATE))
SELECT job_id, catchup, logical_ts FROM (
  SELECT job_id, catchup, start_ts,
         (CAST(day AS TIMESTAMP) + to_hours(hh) + to_minutes(mi)) AT TIME ZONE 'UTC' AS logical_ts
  FROM d WHERE list_contains(wd, isodow(day)))
WHERE logical_ts >= start_ts"""


EXPECTED_TICKS_SQL = f"SELECT job_id, logical_ts FROM ({_ticks_sql(END_DAY)})"
MISSING_RUNS_SQL = f"""
WITH t AS ({_ticks_sql(END_DAY)}),
e AS (SELECT job_id, logical_ts, CAST(logical_ts AS DATE) AS dt FROM t
      WHERE catchup OR logical_ts = (SELECT max(logical_ts) FROM t t2 WHERE t2.job_id = t.job_id))
SELECT * FROM e WHERE NOT EXISTS (SELECT 1 FROM run_ledger l WHERE l.job_id = e.job_id AND l.dt = e.dt)"""
BACKFILL_PLAN_SQL = f"""
WITH e AS (SELECT job_id, logical_ts, CAST(logical_ts AS DATE) AS dt FROM ({_ticks_sql(BACKFILL_LAST)}))
SELECT * FROM e WHERE dt BETWEEN DATE '{BACKFILL_FIRST}' AND DATE '{BACKFILL_LAST}'
  AND NOT EXISTS (SELECT 1 FROM run_ledger l WHERE l.job_id = e.job_id AND l.dt = e.dt)"""
OUTAGES_SQL = f"""
WITH t AS (SELECT job_id, logical_ts, CAST(logical_ts AS DATE) AS dt FROM ({_ticks_sql(OUTAGES_LAST)})),
r AS (SELECT *, EXISTS (SELECT 1 FROM run_ledger l WHERE l.job_id = t.job_id AND l.dt = t.dt) AS ran,
             EXISTS (SELECT 1 FROM run_ledger l WHERE l.job_id = t.job_id AND l.dt = t.dt AND l.state = 'success') AS ok
      FROM t WHERE dt BETWEEN DATE '{OUTAGES_FIRST}' AND DATE '{OUTAGES_LAST}'),
b AS (SELECT *, (SELECT max(logical_ts) FROM r p WHERE p.job_id = r.job_id AND p.ok AND p.logical_ts < r.logical_ts) AS last_ok
      FROM r WHERE NOT ok)
SELECT job_id, min(logical_ts) AS first_ts, max(logical_ts) AS last_ts,
       count(*) FILTER (WHERE NOT ran) AS missing_runs, count(*) FILTER (WHERE ran) AS unsuccessful_runs,
       max(logical_ts) = (SELECT max(logical_ts) FROM r WHERE r.job_id = b.job_id) AS ongoing
FROM b GROUP BY job_id, last_ok"""
UNUSABLE_SCHEDULES_SQL = f"""
SELECT job_id, schedule, problem FROM (
  SELECT job_id, schedule,
         CASE WHEN NOT coalesce(coalesce(t = '@daily', false) OR (coalesce(regexp_full_match(t, '{_CRON_RE}'), false)
                        AND TRY_CAST(regexp_extract(t, '{_CRON_RE}', 1) AS INTEGER) <= 59
                        AND TRY_CAST(regexp_extract(t, '{_CRON_RE}', 2) AS INTEGER) <= 23), false) THEN 'bad_schedule'
              WHEN start_ts IS NULL THEN 'no_start'
              WHEN CAST(end_ts AS DATE) < CAST(start_ts AS DATE) THEN 'end_before_start' END AS problem
  FROM (SELECT *, schedule AS t FROM job_schedules))
WHERE problem IS NOT NULL"""
COVERAGE_SQL = f"""
WITH t AS (SELECT job_id, CAST(logical_ts AS DATE) AS dt FROM ({_ticks_sql(END_DAY)}))
SELECT j.job_id,
       (SELECT count(*) FROM t WHERE t.job_id = j.job_id) AS expected,
       (SELECT count(*) FROM t WHERE t.job_id = j.job_id
          AND EXISTS (SELECT 1 FROM run_ledger l WHERE l.job_id = t.job_id AND l.dt = t.dt)) AS present,
       (SELECT count(*) FROM t WHERE t.job_id = j.job_id
          AND NOT EXISTS (SELECT 1 FROM run_ledger l WHERE l.job_id = t.job_id AND l.dt = t.dt)) AS missing,
       (SELECT count(*) FROM run_ledger l WHERE l.job_id = j.job_id
          AND NOT EXISTS (SELECT 1 FROM t WHERE t.job_id = l.job_id AND t.dt = l.dt)) AS extra
FROM job_schedules j"""
