"""Cleaning member sign-ups: raw text rows in, typed rows out.

The raw rows carry every field as text (``ID, Name, Age, Email, JoinDate``).
Cleaning keeps a row when its email is present and its join date parses, fills
invalid ages with the rounded-up mean of the valid ages of the kept rows,
normalises IDs to 32-bit integers and reduces join instants to UTC days.

The fill value is a one-row aggregate evaluated as a scalar subquery: Spark
computes it with a two-phase aggregate and inlines the single value into the
row-wise projection, so no row data reaches the driver and nothing is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.instants import instant_day, is_parseable_instant, parse_instant
from sluice.functions.numbers import to_int32, to_int32_strict
from sluice.functions.text import is_ascii_digits, replace_invalid, strip_token

ID, NAME, AGE, EMAIL, JOIN_DATE = "ID", "Name", "Age", "Email", "JoinDate"
RAW_COLUMNS = [ID, NAME, AGE, EMAIL, JOIN_DATE]
CLEAN_SCHEMA = "ID int, Age int, Email string, JoinDate date"
ID_TOKEN = "ID_"

NO_VALID_AGE = "cannot impute ages: no valid age among the kept rows"


# ---------------------------------------------------------------- projections
def drop_columns(df: DataFrame, *cols: str) -> DataFrame:
    """Remove columns, keeping the others in order (default: ``Name``)."""
    return df.drop(*(cols or (NAME,)))


def replace_columns(df: DataFrame, replacements: dict[str, Column]) -> DataFrame:
    """Recompute columns in place, keeping their names and positions."""
    return df.withColumns(replacements)


def normalise_text_columns(df: DataFrame) -> DataFrame:
    """ID without its ``ID_`` tokens and JoinDate as a parsed UTC instant."""
    return replace_columns(df, {ID: strip_token(ID, ID_TOKEN), JOIN_DATE: parse_instant(JOIN_DATE)})


def strip_id_token(df: DataFrame, col: str = ID, token: str = ID_TOKEN) -> DataFrame:
    """``raw_id`` plus the ID with every ``token`` removed."""
    return df.select(F.col(col).alias("raw_id"), strip_token(col, token).alias(col))


def parse_join_timestamp(df: DataFrame, col: str = JOIN_DATE) -> DataFrame:
    """The raw ID and join date text plus ``join_ts``, the parsed instant or null."""
    return df.select(ID, col, parse_instant(col).alias("join_ts"))


def cast_join_date(df: DataFrame, col: str = JOIN_DATE) -> DataFrame:
    """The raw ID and the UTC day of the parsed join instant."""
    return df.select(ID, instant_day(col).alias(col))


def cast_id(df: DataFrame, col: str = ID) -> DataFrame:
    """``raw_id``, the normalised ID as a 32-bit integer, and whether it converted."""
    converted = to_int32(strip_token(col, ID_TOKEN))
    ok = F.when(F.col(col).isNull(), F.lit(None).cast("boolean")).otherwise(converted.isNotNull())
    return df.select(F.col(col).alias("raw_id"), converted.alias(col), ok.alias("ok"))


def replace_invalid_age(df: DataFrame, fill: str, col: str = AGE) -> DataFrame:
    """The raw ID and the Age text, replaced whole by ``fill`` when it holds a non-digit."""
    return df.select(ID, replace_invalid(col, fill).alias(col))


def fill_null_age(df: DataFrame, fill: str, col: str = AGE) -> DataFrame:
    """Fill null ages with constant text; empty text is not null and stays."""
    return df.na.fill({col: fill})


# ------------------------------------------------------------------- filters
def keep_parseable(df: DataFrame, col: str = JOIN_DATE) -> DataFrame:
    """Rows whose join date parses as a date or timestamp."""
    return df.where(is_parseable_instant(col))


def require_columns(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Drop rows where any listed column is null (default Email and JoinDate)."""
    return df.na.drop(how="any", subset=cols or [EMAIL, JOIN_DATE])


def keep_digit_ages(df: DataFrame, col: str = AGE) -> DataFrame:
    """Rows whose Age is made only of ASCII digits."""
    return df.where(is_ascii_digits(col))


def kept_condition() -> Column:
    """The cleaning keep rule: Email present and JoinDate parseable."""
    return F.col(EMAIL).isNotNull() & is_parseable_instant(JOIN_DATE)


def keep_cleanable(df: DataFrame) -> DataFrame:
    """Rows that cleaning keeps."""
    return df.where(kept_condition())


# -------------------------------------------------------------- aggregations
def valid_age(col: str = AGE) -> Column:
    """The age as an exact decimal when it is valid, else null."""
    return F.when(is_ascii_digits(col), F.col(col).cast("decimal(38,0)"))


def age_stats(df: DataFrame, col: str = AGE) -> DataFrame:
    """One row: ``valid_sum``, ``valid_count`` and ``fill`` over the given rows.

    ``fill`` is the smallest integer not below sum / count, computed with
    integer arithmetic so it is never truncated or rounded to nearest.
    """
    total = F.sum(valid_age(col))
    count = F.count(F.when(is_ascii_digits(col), 1))
    return df.agg(total.cast("bigint").alias("valid_sum"), count.alias("valid_count")).select(
        "valid_sum",
        "valid_count",
        F.when(F.col("valid_count") > 0,
               F.expr("(valid_sum + valid_count - 1) div valid_count")).cast("int").alias("fill"),
    )


def impute_age(df: DataFrame, stats_source: DataFrame | None = None, col: str = AGE) -> Column:
    """Column: the valid age as an int, else the fill of ``stats_source``.

    A row that needs a fill when there is no valid age makes the job fail.
    """
    fill = age_stats(stats_source if stats_source is not None else df, col).select("fill").scalar()
    return (
        F.when(is_ascii_digits(col), F.col(col).cast("int"))
        .when(fill.isNotNull(), fill)
        .otherwise(F.raise_error(F.lit(NO_VALID_AGE)).cast("int"))
    )


def impute_ceil_mean(df: DataFrame, col: str = AGE) -> DataFrame:
    """The raw ID and the Age with invalid and null values replaced by the fill."""
    return df.select(ID, impute_age(df, col=col).alias(col))


# ----------------------------------------------------------------- cleaning
STAGED_ID_TEXT, STAGED_AGE = "_id_text", "_valid_age"


def stage_members(raw: DataFrame, *extra: Column) -> DataFrame:
    """Every raw row parsed once: normalised ID text, valid age, email and join day.

    ``JoinDate`` is null exactly when the join date does not parse, so the
    keep rule becomes a plain null check on the staged rows.  An age beyond 32
    bits stops the job only in a row that is kept.  ``extra`` columns of the raw
    rows go along.
    """
    age = F.when(kept_condition(), F.col(AGE).cast("int")).otherwise(F.col(AGE).try_cast("int"))
    return raw.select(
        strip_token(ID, ID_TOKEN).alias(STAGED_ID_TEXT),
        F.when(is_ascii_digits(AGE), age).alias(STAGED_AGE),
        F.col(EMAIL),
        instant_day(JOIN_DATE).alias(JOIN_DATE),
        *extra,
    )


def finish_members(staged: DataFrame, strict_ids: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """Kept staged rows with imputed ages and 32-bit IDs, and the ``extra`` staged columns."""
    kept = staged.where(F.col(EMAIL).isNotNull() & F.col(JOIN_DATE).isNotNull())
    valid = F.col(STAGED_AGE)
    stats = kept.agg(F.sum(valid.cast("decimal(38,0)")).alias("s"), F.count(valid).alias("c"))
    fill = stats.select(F.when(F.col("c") > 0, F.expr("(s + c - 1) div c")).cast("int")).scalar()
    age = (F.when(valid.isNotNull(), valid).when(fill.isNotNull(), fill)
           .otherwise(F.raise_error(F.lit(NO_VALID_AGE)).cast("int")))
    text = F.col(STAGED_ID_TEXT)
    member_id = to_int32_strict(text, "member ID") if strict_ids else to_int32(text)
    return kept.select(member_id.alias(ID), age.alias(AGE), F.col(EMAIL), F.col(JOIN_DATE), *extra)


def clean_members(raw: DataFrame, strict_ids: bool = False) -> DataFrame:
    """Raw member rows to ``ID int, Age int, Email string, JoinDate date``.

    Keeps rows with an email and a parseable join date, imputes ages from the
    kept rows, strips ``ID_`` tokens and converts IDs (null when they do not
    convert; with ``strict_ids`` such an ID fails the job instead).  Jobs over
    large files materialise :func:`stage_members` first, so each row is parsed
    once and the fill value reads only the staged columns it needs.
    """
    return finish_members(stage_members(raw), strict_ids)


def registrations(raw: DataFrame, *extra: str) -> DataFrame:
    """Every clean row with an ID, the instant of its join date as ``joined_at``, and ``extra`` raw columns."""
    staged = stage_members(raw, parse_instant(JOIN_DATE).alias("joined_at"), *[F.col(c) for c in extra])
    return finish_members(staged, extra=("joined_at", *extra)).where(F.col(ID).isNotNull())


def latest_registrations(raw: DataFrame) -> DataFrame:
    """One clean row per member ID, the latest registration, ready for a keyed load.

    The latest is judged by the instant of the raw join date, so two sign-ups
    of one day keep their order.  Equal instants are settled by the greatest
    email and then the greatest age, so a rerun keeps the same row.  Rows whose
    ID does not convert are left out.  The aggregate combines before the
    shuffle, so an ID that signed up many times costs one row per task.
    """
    joined_at = "_joined_at"
    clean = finish_members(stage_members(raw, parse_instant(JOIN_DATE).alias(joined_at)), extra=(joined_at,))
    latest = clean.where(F.col(ID).isNotNull()).groupBy(ID).agg(
        F.max(F.struct(joined_at, EMAIL, AGE, JOIN_DATE)).alias("_latest"))
    return latest.select(ID, *[F.col(f"_latest.{c}").alias(c) for c in (AGE, EMAIL, JOIN_DATE)])


def drop_reason() -> Column:
    """Why cleaning drops a row, or null when it keeps it."""
    return (
        F.when(~is_parseable_instant(JOIN_DATE), F.lit("bad_join_date"))
        .when(F.col(EMAIL).isNull(), F.lit("missing_email"))
    )


def quarantine(raw: DataFrame) -> DataFrame:
    """Raw rows that cleaning drops, with ``reason``."""
    return raw.select(*RAW_COLUMNS, drop_reason().alias("reason")).where(F.col("reason").isNotNull())


def quality_report(raw: DataFrame) -> DataFrame:
    """One row summarising a cleaning run, in a single pass over the input.

    ``input_rows = kept_rows + bad_join_date + missing_email`` and
    ``kept_rows = valid_ages + imputed_ages``.
    """
    reason = drop_reason()
    kept = reason.isNull()
    valid = kept & is_ascii_digits(AGE)
    counts = raw.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(kept).alias("kept_rows"),
        F.count_if(reason == "bad_join_date").alias("bad_join_date"),
        F.count_if(reason == "missing_email").alias("missing_email"),
        F.count_if(valid).alias("valid_ages"),
        F.count_if(kept & ~is_ascii_digits(AGE)).alias("imputed_ages"),
        F.sum(F.when(valid, F.col(AGE).cast("decimal(38,0)"))).alias("_sum"),
        F.count_if(kept & to_int32(strip_token(ID, ID_TOKEN)).isNull()).alias("null_ids"),
    )
    fill = F.when(F.col("valid_ages") > 0, F.expr("(_sum + valid_ages - 1) div valid_ages")).cast("int")
    return counts.select(
        "input_rows", "kept_rows", "bad_join_date", "missing_email",
        "valid_ages", "imputed_ages", fill.alias("fill"), "null_ids",
    )


def id_conflicts(clean: DataFrame) -> DataFrame:
    """IDs that a keyed load would reject: the null group, or any ID on several rows."""
    return (
        clean.groupBy(ID).agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col(ID).isNull() | (F.col("n_rows") > 1))
    )


def id_cast_failures(raw: DataFrame) -> DataFrame:
    """Kept rows whose present ID does not convert; a strict run fails on any of them."""
    return keep_cleanable(raw).where(
        F.col(ID).isNotNull() & to_int32(strip_token(ID, ID_TOKEN)).isNull()
    ).select(ID, EMAIL, JOIN_DATE)
