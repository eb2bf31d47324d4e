"""Column expressions used by the operators; all are built-in Spark functions."""

from sluice.functions.dates import as_date, day_key, ds, ds_nodash, from_ds_nodash
from sluice.functions.instants import instant_day, is_parseable_instant, parse_instant
from sluice.functions.numbers import to_int32, to_int32_strict
from sluice.functions.schedules import parse_schedule, tick_at
from sluice.functions.text import (
    has_non_digit,
    is_ascii_digits,
    replace_invalid,
    strip_token,
    trim_blank,
)

__all__ = [
    "as_date", "day_key", "ds", "ds_nodash", "from_ds_nodash",
    "instant_day", "is_parseable_instant", "parse_instant",
    "to_int32", "to_int32_strict", "parse_schedule", "tick_at",
    "has_non_digit", "is_ascii_digits", "replace_invalid", "strip_token", "trim_blank",
]
