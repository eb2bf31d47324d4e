"""Text validation and repair expressions (all JVM-side, inside codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A value made only of ASCII digits 0-9.  \A and \z anchor the whole text, so a
# trailing line break does not slip through as it would with $.
ASCII_DIGITS = r"\A[0-9]+\z"
# Any character outside 0-9: a sign, dot, space, letter or non-ASCII digit.
NON_DIGIT = r"[^0-9]"
# An optionally signed decimal integer, nothing else.
SIGNED_INTEGER = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_ascii_digits(c: Column | str) -> Column:
    """True when the text is non-empty and only ASCII digits; false for null."""
    return F.coalesce(_col(c).rlike(ASCII_DIGITS), F.lit(False))


def has_non_digit(c: Column | str) -> Column:
    """True when the text holds a character outside 0-9; null stays null."""
    return _col(c).rlike(NON_DIGIT)


def strip_token(c: Column | str, token: str = "ID_") -> Column:
    """Delete every occurrence of ``token``, left to right without overlap.

    Case-sensitive and unanchored, so ``ID_ID_6`` becomes ``6`` and ``id_3``
    is unchanged.
    """
    return F.replace(_col(c), F.lit(token), F.lit(""))


def replace_invalid(c: Column | str, fill: str) -> Column:
    """Replace the whole text with ``fill`` when it holds any non-digit.

    Null stays null and empty text stays empty (it holds no character at all).
    """
    col = _col(c)
    return F.when(has_non_digit(col), F.lit(fill)).otherwise(col)


def decoded_path(c: Column | str) -> Column:
    """A path from Spark's file metadata as it is in storage; there, a plus sign is no blank."""
    return F.url_decode(F.replace(_col(c), F.lit("+"), F.lit("%2B")))


def known_state(c: Column | str, known: tuple[str, ...]) -> Column:
    """The text in lower case without ASCII white space around it if that is in ``known``, else null."""
    text = F.lower(F.btrim(_col(c), F.lit(" \t\n\x0b\f\r")))
    return F.when(text.isin(*known), text)


def trim_blank(c: Column | str) -> Column:
    """Trim spaces, tabs and line breaks from both ends."""
    return F.btrim(_col(c), F.lit(" \t\r\n"))
