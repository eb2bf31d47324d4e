"""Parsing loose date and time text into UTC instants.

The accepted forms, after trimming, are ``yyyy``, ``yyyy-M`` or ``yyyy-M-d``,
optionally followed by ``T`` or a space and a time ``H:m[:s[.fraction]]`` with
an optional zone: ``Z`` or an offset such as ``-03:00``.  A missing month or day
is 1, a missing time is midnight, and text without a zone is UTC.  Impossible
days (Feb 30, month 13), slashes and every other form give null.

The grammar is matched with one regular expression.  Matching text is first
cast to a timestamp, which covers the common forms at the speed of a cast; the
rare matching forms the cast refuses (a time after a partial date, second 60,
or an impossible day) are built from their parts with ``try_make_timestamp``.
Parsing stays inside the JVM and never raises.  Text without a zone is read in
the session time zone, which the package sets to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.functions.text import trim_blank

# Groups: 1 year, 2 month, 3 day, 4 hour, 5 minute, 6 second, 7 fraction, 8 zone.
INSTANT_PATTERN = (
    r"\A([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2}))?)?"
    r"(?:[T ]([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2})(?:\.([0-9]+))?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)


def _part(text: Column, group: int) -> Column:
    return F.regexp_extract(text, INSTANT_PATTERN, group)


def _number(text: Column, group: int, default: int) -> Column:
    raw = _part(text, group)
    return F.when(raw == "", F.lit(default)).otherwise(raw.cast("int"))


def is_parseable_instant(c: Column | str) -> Column:
    """True when the text parses under the grammar above; false for null."""
    return F.coalesce(parse_instant(c).isNotNull(), F.lit(False))


def parse_instant(c: Column | str) -> Column:
    """Parse text into a UTC timestamp, or null when it does not parse."""
    text = trim_blank(F.col(c) if isinstance(c, str) else c)
    matched = text.rlike(INSTANT_PATTERN)
    fraction = F.rpad(F.substring(_part(text, 7), 1, 6), 6, "0")
    seconds = F.concat(_number(text, 6, 0).cast("string"), F.lit("."), fraction)
    zone = _part(text, 8)
    zone = F.when((zone == "") | (zone == "Z"), F.lit("UTC")).otherwise(zone)
    built = F.try_make_timestamp(
        _part(text, 1).cast("int"),
        _number(text, 2, 1),
        _number(text, 3, 1),
        _number(text, 4, 0),
        _number(text, 5, 0),
        seconds.cast("decimal(8,6)"),
        zone,
    )
    return F.when(matched, F.coalesce(text.try_cast("timestamp"), built))


def instant_day(c: Column | str) -> Column:
    """The UTC calendar day of the parsed instant, or null."""
    return F.to_date(parse_instant(c))
