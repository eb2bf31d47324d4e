"""Date keys: a run day rendered dashed (``yyyy-MM-dd``) and compact (``yyyyMMdd``)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DASHED = "yyyy-MM-dd"
COMPACT = "yyyyMMdd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ds(c: Column | str) -> Column:
    """The day as ``yyyy-MM-dd``."""
    return F.date_format(_col(c), DASHED)


def ds_nodash(c: Column | str) -> Column:
    """The day as ``yyyyMMdd``."""
    return F.date_format(_col(c), COMPACT)


def from_ds_nodash(c: Column | str) -> Column:
    """Read a ``yyyyMMdd`` key back into a date (null when malformed)."""
    return F.try_to_date(_col(c), COMPACT)


def as_date(day: _dt.date | str) -> _dt.date:
    """Accept a date or ISO ``yyyy-MM-dd`` text and return a date."""
    if isinstance(day, _dt.datetime):
        return day.date()
    if isinstance(day, _dt.date):
        return day
    return _dt.date.fromisoformat(str(day))


def day_key(day: _dt.date | str) -> str:
    """The compact key of a day, for naming dated locations."""
    return as_date(day).strftime("%Y%m%d")
