"""Property tests: column functions agree with plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from sluice.functions.instants import parse_instant
from sluice.functions.numbers import to_int32
from sluice.functions.schedules import parse_schedule
from sluice.functions.text import is_ascii_digits, strip_token

GRAMMAR = re.compile(r"([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2}))?)?(?:[T ]([0-9]{1,2}):([0-9]{1,2})"
                     r"(?::([0-9]{1,2})(?:\.([0-9]+))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?")


def instant_reference(text):
    if text is None:
        return None
    m = GRAMMAR.fullmatch(text.strip(" \t\r\n"))
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    micros = int((frac or "")[:6].ljust(6, "0"))
    sec = int(s or 0)
    if sec > 60 or (sec == 60 and micros):
        return None
    try:
        base = dt.datetime(int(y), int(mo or 1), int(d or 1), int(h or 0), int(mi or 0))
    except ValueError:
        return None
    value = base + dt.timedelta(seconds=sec, microseconds=micros)
    if zone and zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        value -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return value


def int32_reference(text):
    if text is None:
        return None
    t = text.replace("ID_", "").strip(" \t\r\n")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -2**31 <= v < 2**31 else None


digits = st.integers(0, 99).map(str)
pieces = st.tuples(
    st.integers(1000, 2999).map(str), st.one_of(st.none(), digits), st.one_of(st.none(), digits),
    st.one_of(st.none(), st.tuples(st.sampled_from(["T", " "]), digits, digits,
                                   st.one_of(st.none(), digits), st.one_of(st.none(), st.text("0123456789", min_size=1, max_size=9)),
                                   st.one_of(st.none(), st.just("Z"),
                                             st.tuples(st.sampled_from("+-"), st.integers(0, 14), st.integers(0, 59))
                                             .map(lambda z: f"{z[0]}{z[1]:02d}:{z[2]:02d}")))),
    st.sampled_from(["", " ", "  "]),
)


def render(p):
    year, month, day, time, pad = p
    text = year
    if month is not None:
        text += "-" + month
        if day is not None:
            text += "-" + day
    if time is not None:
        sep, h, m, s, frac, zone = time
        text += f"{sep}{h}:{m}"
        if s is not None:
            text += f":{s}"
            if frac is not None:
                text += "." + frac
        if zone is not None:
            text += zone
    return pad + text + pad


texts = st.one_of(pieces.map(render), st.text(max_size=12), st.none(),
                  st.sampled_from(["2023/05/07", "07/05/2023", "not_a_date", "", "2023-02-30", "2023-13-01"]))


@settings(max_examples=12, deadline=None)
@given(st.lists(texts, min_size=20, max_size=120))
def test_parse_instant_matches_reference(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r.ts for r in df.select(parse_instant("t").alias("ts")).collect()]
    got = [g.replace(tzinfo=None) if g is not None else None for g in got]
    assert got == [instant_reference(v) for v in values]


ids = st.one_of(st.none(), st.integers(-2**32, 2**32).map(str), st.text(max_size=8),
                st.tuples(st.sampled_from(["", "ID_", "ID_ID_", "id_", " "]), st.integers(0, 3 * 10**9)).map(
                    lambda t: f"{t[0]}{t[1]}"))


@settings(max_examples=12, deadline=None)
@given(st.lists(ids, min_size=20, max_size=120))
def test_int32_and_digits_match_reference(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select(to_int32(strip_token("t")).alias("i"), is_ascii_digits("t").alias("d")).collect()
    assert [r.i for r in rows] == [int32_reference(v) for v in values]
    assert [r.d for r in rows] == [bool(v) and re.fullmatch(r"[0-9]+", v) is not None for v in values]


DAY_NAMES = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def schedule_reference(text):
    if text is None:
        return None
    if text == "@daily":
        return (0, 0, list(range(1, 8)))
    m = re.fullmatch(r"([0-9]{1,2}) ([0-9]{1,2}) \* \* (\S+)", text)
    if not m or int(m.group(1)) > 59 or int(m.group(2)) > 23:
        return None
    field = m.group(3)
    if field == "*":
        return (int(m.group(1)), int(m.group(2)), list(range(1, 8)))
    names = [d.lower() for d in DAY_NAMES]
    days = set()
    for item in field.split(","):
        ends = item.split("-")
        if len(ends) > 2 or any(e.lower() not in names for e in ends):
            return None
        a, b = names.index(ends[0].lower()) + 1, names.index(ends[-1].lower()) + 1
        days |= set(range(a, b + 1)) if a <= b else set(range(a, 8)) | set(range(1, b + 1))
    return (int(m.group(1)), int(m.group(2)), sorted(days))


day_items = st.one_of(st.sampled_from(DAY_NAMES + ["mon", "FRI", "Funday"]),
                      st.tuples(st.sampled_from(DAY_NAMES), st.sampled_from(DAY_NAMES)).map("-".join))
schedules = st.one_of(
    st.sampled_from(["@daily", " @daily ", "None", "", "every day", "*/15 * * * *", "61 25 * * *"]),
    st.tuples(st.integers(0, 70), st.integers(0, 30),
              st.one_of(st.just("*"), st.lists(day_items, min_size=1, max_size=3).map(",".join)))
    .map(lambda t: f"{t[0]} {t[1]} * * {t[2]}"),
    st.none(),
)


@settings(max_examples=10, deadline=None)
@given(st.lists(schedules, min_size=10, max_size=60))
def test_schedule_parsing_matches_reference(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(parse_schedule("s").alias("p")).collect()
    got = [(r.p.minute, r.p.hour, list(r.p.weekdays)) if r.p.valid else None for r in rows]
    assert got == [schedule_reference(v) for v in values]


def ticks_reference(schedule, start, end, end_day):
    parsed = schedule_reference(schedule)
    if parsed is None or start is None:
        return []
    minute, hour, days = parsed
    last = end.date() if end is not None else end_day
    day, out = start.date(), []
    while day <= last:
        tick = dt.datetime(day.year, day.month, day.day, hour, minute, tzinfo=dt.timezone.utc)
        if day.isoweekday() in days and tick >= start:
            out.append(tick)
        day += dt.timedelta(days=1)
    return out


instants = st.one_of(st.none(), st.datetimes(dt.datetime(2024, 12, 1), dt.datetime(2025, 2, 1)).map(
    lambda d: d.replace(second=0, microsecond=0, tzinfo=dt.timezone.utc)))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(schedules, instants, instants), min_size=1, max_size=8))
def test_calendar_spine_matches_day_by_day_loop(spark, jobs):
    from sluice.operators.calendar import calendar_spine
    end_day = dt.date(2025, 2, 15)
    df = spark.createDataFrame([(f"j{i}", s, a, b, True) for i, (s, a, b) in enumerate(jobs)],
                               "job_id string, schedule string, start_ts timestamp, end_ts timestamp, catchup boolean")
    got = sorted((r.job_id, r.logical_ts.astimezone(dt.timezone.utc)) for r in calendar_spine(df, end_day).collect())
    want = sorted((f"j{i}", t) for i, (s, a, b) in enumerate(jobs) for t in ticks_reference(s, a, b, end_day))
    assert got == want
