"""Calendars of expected ticks and what a ledger lacks (made-up jobs)."""

from __future__ import annotations

import datetime as dt

import pytest

from sluice.operators import calendar

UTC = dt.timezone.utc
SCHEMA = "job_id string, schedule string, start_ts timestamp, end_ts timestamp, catchup boolean"


def _ts(*args):
    return dt.datetime(*args, tzinfo=UTC)


def _ticks(spark, rows, end=dt.date(2025, 6, 30)):
    df = spark.createDataFrame(rows, SCHEMA)
    return sorted((r.job_id, r.logical_ts.astimezone(UTC).replace(tzinfo=None))
                  for r in calendar.calendar_spine(df, end).collect())


def test_daily_range_includes_both_ends(spark):
    ticks = _ticks(spark, [("d", "@daily", _ts(2025, 5, 2), _ts(2025, 5, 30), True)])
    assert len(ticks) == 29
    assert ticks[0][1] == dt.datetime(2025, 5, 2) and ticks[-1][1] == dt.datetime(2025, 5, 30)


def test_weekday_schedule_at_time_of_day(spark):
    ticks = _ticks(spark, [("w", "30 3 * * Thu,Mon", _ts(2025, 5, 2), _ts(2025, 5, 29), True)])
    assert [t[1] for t in ticks] == [dt.datetime(2025, 5, d, 3, 30) for d in (5, 8, 12, 15, 19, 22, 26, 29)]


def test_start_inside_the_day_skips_earlier_tick(spark):
    ticks = _ticks(spark, [("s", "0 6 * * *", _ts(2025, 5, 2, 7), _ts(2025, 5, 4), True)])
    assert [t[1].day for t in ticks] == [3, 4]


def test_open_end_uses_end_day_and_ranges_wrap(spark):
    ticks = _ticks(spark, [("r", "0 0 * * Sat-Mon", _ts(2025, 6, 1), None, True)], end=dt.date(2025, 6, 9))
    # June 2025: the 1st is a Sunday; Sat-Mon wraps to Sat, Sun, Mon.
    assert [t[1].day for t in ticks] == [1, 2, 7, 8, 9]


@pytest.mark.parametrize("schedule,valid", [
    ("@daily", True), ("  @daily ", False), ("5 4 * * mon-FRI", True), ("0 0 * * *", True),
    ("None", False), ("", False), (None, False), ("61 25 * * *", False), ("every day", False),
    ("*/15 * * * *", False), ("0 0 * * Funday", False), ("0  0 * * *", False), ("0 0 1 * *", False),
])
def test_schedule_validity(spark, schedule, valid):
    df = spark.createDataFrame([("j", schedule, _ts(2025, 1, 1), _ts(2025, 1, 10), True)], SCHEMA)
    problems = calendar.invalid_schedules(df).collect()
    assert (len(problems) == 0) == valid


def test_invalid_reasons(spark):
    df = spark.createDataFrame([
        ("a", "bad", _ts(2025, 1, 1), None, True),
        ("b", "@daily", None, None, True),
        ("c", "@daily", _ts(2025, 1, 5), _ts(2025, 1, 4), True),
        ("d", "@daily", _ts(2025, 1, 5, 12), _ts(2025, 1, 5), True),
    ], SCHEMA)
    got = {r.job_id: r.problem for r in calendar.invalid_schedules(df).collect()}
    assert got == {"a": "bad_schedule", "b": "no_start", "c": "end_before_start"}


def test_missing_periods_respect_catchup(spark):
    jobs = spark.createDataFrame([
        ("catch", "@daily", _ts(2025, 1, 1), _ts(2025, 1, 5), True),
        ("latest", "@daily", _ts(2025, 1, 1), _ts(2025, 1, 5), False),
    ], SCHEMA)
    ledger = spark.createDataFrame([(dt.date(2025, 1, 2), "catch"), (dt.date(2025, 1, 5), "CATCH")],
                                   "dt date, job_id string")
    got = sorted((r.job_id, r.dt.day) for r in calendar.missing_periods(jobs, ledger, dt.date(2025, 1, 31)).collect())
    assert got == [("catch", 1), ("catch", 3), ("catch", 4), ("catch", 5), ("latest", 5)]
    cov = {r.job_id: (r.expected, r.present, r.missing, r.extra)
           for r in calendar.ledger_coverage(jobs, ledger, dt.date(2025, 1, 31)).collect()}
    assert cov == {"catch": (5, 1, 4, 0), "latest": (5, 0, 5, 0)}


@pytest.mark.parametrize("first,last", [((2025, 5, 10), (2025, 5, 20)), ((2025, 4, 1), (2025, 5, 3)), ((2025, 7, 1), (2025, 7, 2)), ((2025, 5, 9), (2025, 5, 9))])
def test_ticks_of_a_range_are_those_of_the_whole_calendar(spark, first, last):
    first, last = dt.date(*first), dt.date(*last)
    jobs = spark.createDataFrame([
        ("open", "0 6 * * Mon-Fri", _ts(2025, 5, 2, 7), None, True), ("closed", "@daily", _ts(2025, 5, 1), _ts(2025, 5, 12), True),
        ("inside", "@daily", _ts(2025, 5, 9, 1), _ts(2025, 5, 11), True), ("never", "@daily", None, None, True)], SCHEMA)
    every = {tuple(r) for r in calendar.calendar_spine(jobs, last).collect()}
    within = {r for r in every if first <= r[1].astimezone(UTC).date() <= last}
    assert {tuple(r) for r in calendar.calendar_spine(jobs, last, first_day=first).collect()} == within
