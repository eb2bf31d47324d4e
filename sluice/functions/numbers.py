"""Integer conversions with explicit leniency."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.functions.text import SIGNED_INTEGER, trim_blank


def to_int32(c: Column | str) -> Column:
    """Trim, then read an optionally signed decimal integer as a 32-bit int.

    Null when the text is not such an integer or lies outside
    -2147483648..2147483647.  Unlike a plain cast this refuses ``31.5`` and
    ``1e2`` instead of truncating them.
    """
    text = trim_blank(F.col(c) if isinstance(c, str) else c)
    return F.when(text.rlike(SIGNED_INTEGER), text.try_cast("int"))


def to_int32_strict(c: Column | str, what: str = "value") -> Column:
    """Like :func:`to_int32`, but a present value that does not convert fails the job."""
    col = F.col(c) if isinstance(c, str) else c
    converted = to_int32(col)
    return F.when(col.isNull(), F.lit(None).cast("int")).when(
        converted.isNotNull(), converted
    ).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} does not convert to a 32-bit integer: "), col))
        .cast("int")
    )
