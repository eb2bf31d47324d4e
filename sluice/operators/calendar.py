"""Calendars of expected runs, and what a run ledger lacks.

A job's ticks are the instants at its hour and minute (UTC) on its allowed
weekdays, from ``start_ts`` (inclusive) to the day of ``end_ts``, or to an end
day given by the caller when ``end_ts`` is null.  Ticks are generated per job
row with ``sequence`` + ``explode``; comparing them with the ledger is an
equi-join on (job, day).  No clock is read: the end day is always an argument.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.dates import as_date
from sluice.functions.schedules import DAY_NAMES, parse_schedule, tick_at


def _bounds(schedules: DataFrame, end_day: _dt.date | str) -> DataFrame:
    parsed = parse_schedule("schedule")
    return schedules.select(
        "*",
        parsed.alias("_s"),
        F.to_date("start_ts").alias("_first"),
        F.coalesce(F.to_date("end_ts"), F.lit(as_date(end_day))).alias("_last"),
    )


def calendar_spine(schedules: DataFrame, end_day: _dt.date | str, keep: list[str] | None = None,
                   first_day: _dt.date | str | None = None) -> DataFrame:
    """One row per job and expected tick: ``job_id``, ``logical_ts`` (plus ``keep`` columns).

    With ``first_day``, only the ticks from that day to ``end_day`` are made, whenever
    a job began or ends.
    """
    b = _bounds(schedules, end_day)
    if first_day is not None:
        b = b.withColumns({"_first": F.greatest("_first", F.lit(as_date(first_day))), "_last": F.least("_last", F.lit(as_date(end_day)))})
    b = b.where(
        F.col("_s.valid") & F.col("start_ts").isNotNull() & (F.col("_last") >= F.col("_first"))
    )
    days = b.select(*(keep or []), "job_id", "start_ts", "_s",
                    F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 DAY"))).alias("_day"))
    ticks = days.where(F.array_contains("_s.weekdays", F.weekday("_day") + 1)).select(
        *(keep or []), "job_id", "start_ts",
        tick_at(F.col("_day"), F.col("_s.hour"), F.col("_s.minute")).alias("logical_ts"),
    )
    return ticks.where(F.col("logical_ts") >= F.col("start_ts")).select(*(keep or []), "job_id", "logical_ts")


def invalid_schedules(schedules: DataFrame) -> DataFrame:
    """Jobs whose schedule can produce no ticks, with ``problem``."""
    b = _bounds(schedules, _dt.date(9999, 12, 31))
    problem = (
        F.when(~F.col("_s.valid"), F.lit("bad_schedule"))
        .when(F.col("start_ts").isNull(), F.lit("no_start"))
        .when(F.col("end_ts").isNotNull() & (F.to_date("end_ts") < F.col("_first")), F.lit("end_before_start"))
    )
    return b.select("job_id", "schedule", problem.alias("problem")).where(F.col("problem").isNotNull())


def _ledger_days(ledger: DataFrame) -> DataFrame:
    return ledger.select("job_id", "dt").distinct()


def _within(ledger: DataFrame, first: _dt.date | str, last: _dt.date | str) -> DataFrame:
    """The ledger rows of these days; of a ledger stored by day, only their folders are read."""
    return ledger.where(F.col("dt").between(F.lit(as_date(first)), F.lit(as_date(last))))


def missing_periods(schedules: DataFrame, ledger: DataFrame, end_day: _dt.date | str) -> DataFrame:
    """Expected ticks whose UTC day has no ledger row for the job.

    Jobs with catch-up expect all their ticks; the others only their latest.
    """
    ticks = calendar_spine(schedules, end_day, keep=["catchup"])
    # A job's ticks number at most the days of its range, so this window is
    # bounded by the calendar whatever the data size.
    latest = F.max("logical_ts").over(Window.partitionBy("job_id"))
    expected = ticks.withColumn("_latest", latest).where(
        F.col("catchup") | (F.col("logical_ts") == F.col("_latest"))
    ).select("job_id", "logical_ts", F.to_date("logical_ts").alias("dt"))
    return expected.join(_ledger_days(ledger), ["job_id", "dt"], "left_anti").select("job_id", "logical_ts", "dt")


def backfill_runs(schedules: DataFrame, ledger: DataFrame, first: _dt.date | str,
                  last: _dt.date | str) -> DataFrame:
    """Every tick with its day in ``first..last`` that the ledger lacks, ignoring catch-up."""
    ticks = calendar_spine(schedules, last, first_day=first).select(
        "job_id", "logical_ts", F.to_date("logical_ts").alias("dt"))
    return ticks.join(_ledger_days(_within(ledger, first, last)), ["job_id", "dt"], "left_anti").select("job_id", "logical_ts", "dt")


def job_outages(schedules: DataFrame, ledger: DataFrame, first: _dt.date | str,
                last: _dt.date | str) -> DataFrame:
    """Unbroken stretches of a job's ticks in ``first..last`` that have no successful run.

    Ticks between two successes share the number of successes before them,
    which identifies their stretch.  The window holds one job's ticks, at most
    one per day of the range.
    """
    ticks = calendar_spine(schedules, last, first_day=first).withColumn("dt", F.to_date("logical_ts"))
    runs = _within(ledger, first, last).groupBy("job_id", "dt").agg(F.max(F.coalesce(F.col("state") == "success", F.lit(False))).alias("_ok"))
    in_order = Window.partitionBy("job_id").orderBy("logical_ts")
    judged = ticks.join(runs, ["job_id", "dt"], "left").select(
        "job_id", "logical_ts", "_ok",
        F.count_if(F.coalesce("_ok", F.lit(False))).over(in_order).alias("_stretch"),
        F.max("logical_ts").over(Window.partitionBy("job_id")).alias("_final"),
    )
    return judged.where(~F.coalesce("_ok", F.lit(False))).groupBy("job_id", "_stretch").agg(
        F.min("logical_ts").alias("first_ts"), F.max("logical_ts").alias("last_ts"),
        F.count_if(F.col("_ok").isNull()).alias("missing_runs"), F.count("_ok").alias("unsuccessful_runs"),
        F.max(F.col("logical_ts") == F.col("_final")).alias("ongoing"),
    ).drop("_stretch")


def ledger_coverage(schedules: DataFrame, ledger: DataFrame, end_day: _dt.date | str) -> DataFrame:
    """Per job: ticks expected, present in the ledger, missing, and ledger rows off-schedule.

    A job has at most one tick per day, so one full outer join of its tick
    days with the ledger's row counts per (job, day) yields every figure.
    """
    tick_days = calendar_spine(schedules, end_day).select(
        "job_id", F.to_date("logical_ts").alias("dt"), F.lit(True).alias("_tick"))
    held = ledger.groupBy("job_id", "dt").agg(F.count(F.lit(1)).alias("_rows"))
    both = tick_days.join(held, ["job_id", "dt"], "full_outer").groupBy("job_id").agg(
        F.count("_tick").alias("expected"),
        F.count(F.when(F.col("_tick") & F.col("_rows").isNotNull(), True)).alias("present"),
        F.sum(F.when(F.col("_tick").isNull(), F.col("_rows"))).alias("extra"),
    )
    return schedules.select("job_id").join(both, "job_id", "left").select(
        "job_id",
        F.coalesce("expected", F.lit(0)).cast("bigint").alias("expected"),
        F.coalesce("present", F.lit(0)).cast("bigint").alias("present"),
        (F.coalesce("expected", F.lit(0)) - F.coalesce("present", F.lit(0))).cast("bigint").alias("missing"),
        F.coalesce("extra", F.lit(0)).cast("bigint").alias("extra"),
    )


def job_rhythms(ledger: DataFrame, share: float = 0.5, least_days: int = 4) -> DataFrame:
    """The weekdays on which each job regularly runs, found from its runs alone.

    A weekday is regular if the job ran on it more than once, and on more than ``share`` of
    the times it came round.  Skipped runs and runs out of turn are so tolerated; the first
    and last tenth of a job's run days are left out, as a single early or late run would stretch
    the time looked at.  ``confidence`` is the harmonic mean of two shares: the runs that
    fall on regular weekdays, and the regular days that have a run.  Both columns are
    null for a job without a regular weekday or with fewer than ``least_days`` run days.
    """
    # A job has one entry per calendar day at most.
    jobs = ledger.groupBy("job_id").agg(F.sort_array(F.collect_set(F.unix_date("dt"))).alias("_all"))
    ends = F.floor(F.size("_all") / 10).cast("int")
    jobs = jobs.withColumn("_days", F.slice("_all", ends + 1, F.size("_all") - 2 * ends)).withColumn("_first", F.get("_days", F.lit(0))).withColumn("_last", F.element_at("_days", F.when(F.size("_days") > 0, -1)))

    def counted(weekday):
        """The times a weekday (Monday 1) came round, and those with a run; day 0 was a Thursday."""
        offset = F.pmod(weekday - 4 - F.col("_first"), F.lit(7))
        times = F.floor((F.col("_last") - F.col("_first") + 7 - offset) / 7)
        return F.struct(weekday.alias("weekday"), times.alias("times"), F.size(F.filter("_days", lambda d: F.pmod(d + 4 - weekday, F.lit(7)) == 0)).alias("runs"))

    week = F.transform(F.sequence(F.lit(1), F.lit(7)), counted)
    regular = F.filter(week, lambda d: (d["runs"] > 1) & (d["runs"] > share * d["times"]))
    found = jobs.withColumn("_regular", F.when(F.size("_all") >= least_days, regular))
    has = F.size("_regular") > 0

    def total(field: str):
        return F.aggregate(F.col(f"_regular.{field}"), F.lit(0).cast("bigint"), lambda a, b: a + b)

    names = F.array(*[F.lit(d.capitalize()) for d in DAY_NAMES])
    return found.select(
        "job_id", F.when(has, F.transform("_regular", lambda d: F.get(names, d["weekday"] - 1))).alias("weekdays"),
        F.when(has, 2 * total("runs") / (F.size("_days") + total("times"))).alias("confidence"))
