"""Schedule text as column expressions.

A schedule, taken as it is, is ``@daily`` (the same as ``0 0 * * *``) or five
fields separated by single spaces: a minute 0-59 and an hour 0-23 as plain
numbers, ``*``, ``*``, and the weekdays: ``*`` or a comma list of day names
Mon..Sun (any case) or ranges such as ``Mon-Fri``.  A range whose start comes
after its end wraps around the week, so ``Sun-Tue`` is Sunday to Tuesday.
Everything else, white space around it included, is invalid and yields no ticks.

Weekdays are numbered ISO-style, Monday 1 to Sunday 7, which is
``weekday(day) + 1`` in Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Three-letter day names in ISO order, Monday first.
DAY_NAMES = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]

_DAY = "(?:[Mm][Oo][Nn]|[Tt][Uu][Ee]|[Ww][Ee][Dd]|[Tt][Hh][Uu]|[Ff][Rr][Ii]|[Ss][Aa][Tt]|[Ss][Uu][Nn])"
_ITEM = f"{_DAY}(?:-{_DAY})?"
# Groups: 1 minute, 2 hour, 3 weekday field.
CRON_PATTERN = rf"\A([0-9]{{1,2}}) ([0-9]{{1,2}}) \* \* (\*|{_ITEM}(?:,{_ITEM})*)\z"
DAILY = "@daily"


def _iso_day(name: Column) -> Column:
    return F.array_position(F.array(*[F.lit(d) for d in DAY_NAMES]), F.lower(name)).cast("int")


def _range_days(item: Column) -> Column:
    bounds = F.split(item, "-")
    first, last = _iso_day(bounds.getItem(0)), _iso_day(F.element_at(bounds, -1))
    forward = F.sequence(first, last)
    wrapped = F.concat(F.sequence(first, F.lit(7)), F.sequence(F.lit(1), last))
    return F.when(first <= last, forward).otherwise(wrapped)


def parse_schedule(c: Column | str) -> Column:
    """Parse schedule text into ``struct<valid, minute, hour, weekdays>``.

    ``weekdays`` is the sorted array of allowed ISO weekdays; the other fields
    are null when the schedule is invalid.
    """
    text = F.col(c) if isinstance(c, str) else c
    is_daily = text == F.lit(DAILY)
    is_cron = text.rlike(CRON_PATTERN)
    minute = F.regexp_extract(text, CRON_PATTERN, 1).cast("int")
    hour = F.regexp_extract(text, CRON_PATTERN, 2).cast("int")
    day_field = F.regexp_extract(text, CRON_PATTERN, 3)
    valid = F.coalesce(is_daily | (is_cron & (minute <= 59) & (hour <= 23)), F.lit(False))
    all_days = F.sequence(F.lit(1), F.lit(7))
    listed = F.array_sort(F.array_distinct(F.flatten(F.transform(F.split(day_field, ","), _range_days))))
    weekdays = F.when(is_daily | (day_field == "*"), all_days).otherwise(listed)
    return F.struct(
        valid.alias("valid"),
        F.when(valid, F.when(is_daily, F.lit(0)).otherwise(minute)).alias("minute"),
        F.when(valid, F.when(is_daily, F.lit(0)).otherwise(hour)).alias("hour"),
        F.when(valid, weekdays).alias("weekdays"),
    )


def tick_at(day: Column, hour: Column, minute: Column) -> Column:
    """The UTC instant at ``hour:minute`` on ``day``."""
    seconds = F.unix_date(day).cast("bigint") * 86400 + hour * 3600 + minute * 60
    return F.timestamp_seconds(seconds)
