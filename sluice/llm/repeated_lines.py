"""Removal of line runs that repeat across documents, by overlapping windows of lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` loops over it."""
    return F.transform(F.array(value), use)[0]


def _windows(lines: Column, width: int) -> Column:
    """Position and two independent hashes of each run of ``width`` lines that has a word."""

    def window(lines: Column, at: Column) -> Column:
        own = [lines[at + i] for i in range(width)]
        return F.struct(at.alias("at"), F.xxhash64(*own).alias("h1"), F.xxhash64(*own[::-1]).alias("h2"), F.concat(*own).rlike(r"\S").alias("worded"))

    def all_windows(lines: Column) -> Column:
        starts = F.when(F.size(lines) >= width, F.sequence(F.lit(0), F.size(lines) - width))
        return F.filter(F.transform(starts, lambda at: window(lines, at)), lambda w: w["worded"])

    return _with_value(lines, all_windows)


def drop_repeated_lines(docs: DataFrame, width: int = 3, id_col: str = "doc_id", text_col: str = "text", removed_col: str | None = None) -> DataFrame:
    """Remove every run of ``width`` lines that an earlier place already has.

    The earliest place is that of the lowest id (null before all), then the lowest
    line.  It keeps its lines, also from a copy that overlaps it.  Overlapping windows
    merge, so a long repeated passage goes as a whole.  Lines are parted by a line feed and
    compared exactly; windows without any word do not count, and texts with fewer lines than
    a window stay as they are, null, empty and very long texts too.  Rows equal in
    id and text are one document and get the same result.  All other columns
    pass through, whatever their names; ``removed_col`` adds the number of removed lines.
    """
    lines = F.split(text_col, "\n", -1)
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("row"))
    places = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("row"), F.explode(_windows(lines, width)).alias("w")).select("id", "row", "w.at", "w.h1", "w.h2")
    first = places.groupBy("h1", "h2").agg(F.min(F.struct("id", "row", "at")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    same_text = (F.col("row") == F.col("first.row")) & F.col("id").eqNullSafe(F.col("first.id"))
    begin = F.when(same_text, F.greatest("at", F.col("first.at") + width)).otherwise(F.col("at"))
    later = (
        places.join(first, ["h1", "h2"]).where(~F.struct("id", "row", "at").eqNullSafe(F.col("first")))
        .groupBy(F.col("id").alias("of"), F.col("row").alias("of_row")).agg(F.collect_set(F.struct(begin.alias("begin"), (F.col("at") + width - 1).alias("last"))).alias("repeats"))
    )

    def without(lines: Column) -> Column:
        covered = F.flatten(F.transform("repeats", lambda r: F.sequence(r["begin"], r["last"])))
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), covered)
        return F.struct(F.array_join(F.transform(left, lambda i: lines[i]), "\n").alias("text"), (F.size(lines) - F.size(left)).alias("removed"))

    joined = rows.join(later, F.col("id").eqNullSafe(F.col("of")) & (F.col("row") == F.col("of_row")), "left")
    joined = joined.select("doc", F.col("doc")[text_col].alias("text"), F.col("repeats")).select("doc", "text", F.when(F.col("repeats").isNotNull(), _with_value(F.split("text", "\n", -1), without)).alias("left"))
    text = F.coalesce("left.text", "text")
    removed = [F.coalesce("left.removed", F.lit(0)).cast("long").alias(removed_col)] if removed_col else []
    return joined.select(*(text.alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns), *removed)
