"""Keyed-table changes as DataFrame transformations.

A keyed table holds at most one row per key (for the run ledger: ``dt`` and
``job_id``).  Keys compare exactly (case and white space matter) and a key with
a null part matches nothing, which is what an equi-join does.

Every operation is a join on the key columns, so Spark shuffles both sides by
key (or broadcasts a side the planner has measured as small).  Key checks use a
combinable ``groupBy().count()``, which collapses a hot key to one row per map
task before the shuffle, and then an anti-join, which adaptive execution can
split when one key is heavily skewed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEDGER_KEY = ["dt", "job_id"]
LEDGER_COLUMNS = ["dt", "job_id", "run_id", "state", "updated_at"]


def _any_null(keys: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def key_violations(batch: DataFrame, keys: list[str] = LEDGER_KEY,
                   group: list[str] | None = None) -> DataFrame:
    """Keys that break a primary key: any null part, or repeated within a batch.

    Rows are grouped by ``group + keys`` with null equal to null; one row per
    offending group with ``n_rows`` and ``reason`` (``null_key`` or
    ``repeated_key``).
    """
    cols = [*(group or []), *keys]
    counted = batch.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_rows"))
    reason = F.when(_any_null(keys), F.lit("null_key")).when(F.col("n_rows") > 1, F.lit("repeated_key"))
    return counted.withColumn("reason", reason).where(F.col("reason").isNotNull())


def split_batch(batch: DataFrame, keys: list[str] = LEDGER_KEY,
                group: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split a batch into (valid rows, quarantined rows with ``reason``).

    Rows with a null key part, and every row of a key that occurs more than
    once within its batch, are quarantined.
    """
    cols = [*(group or []), *keys]
    repeated = (
        batch.where(~_any_null(keys)).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1).select(*cols)
    )
    non_null = batch.where(~_any_null(keys))
    valid = non_null.join(repeated, cols, "left_anti")
    quarantined = batch.where(_any_null(keys)).withColumn("reason", F.lit("null_key")).unionByName(
        non_null.join(repeated, cols, "left_semi").withColumn("reason", F.lit("repeated_key"))
    )
    return valid, quarantined


def with_refusals(batch: DataFrame, keys: list[str] = LEDGER_KEY) -> DataFrame:
    """The batch with ``reason``: why :func:`split_batch` would quarantine a row, null for a valid one.

    To be stored by jobs that need both parts, so that the batch is judged once.
    """
    repeated = key_violations(batch, keys).where(F.col("reason") == "repeated_key").select(*keys, "reason")
    judged = batch.join(repeated, keys, "left")
    reason = F.when(_any_null(keys), F.lit("null_key")).otherwise(F.col("reason"))
    return judged.select(*batch.columns, reason.alias("reason"))


def filter_by_key(target: DataFrame, keys: DataFrame, on: list[str] = LEDGER_KEY) -> DataFrame:
    """Target rows whose key appears in ``keys`` (each once, however often listed).

    Keys are made distinct first (a combinable aggregate), so a key listed
    many times cannot skew the build side of the join.
    """
    return target.join(keys.select(*on).distinct(), on, "left_semi")


def delete_by_key(target: DataFrame, keys: DataFrame, on: list[str] = LEDGER_KEY) -> DataFrame:
    """Target rows whose key is not in ``keys``; unmatched keys are fine."""
    return target.join(keys.select(*on).distinct(), on, "left_anti")


def insert_rows(target: DataFrame, batch: DataFrame, on: list[str] = LEDGER_KEY,
                columns: list[str] = LEDGER_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Append batch rows by column name, refusing rows whose key is taken.

    A row is inserted when its key has no null part, occurs once in the batch
    and is not in the target.  Returns (target plus inserted rows, refused rows
    with ``reason``: ``null_key``, ``repeated_key`` or ``key_exists``).
    """
    valid, quarantined = split_batch(batch, on)
    inserted = valid.join(target.select(*on), on, "left_anti")
    exists = valid.join(target.select(*on), on, "left_semi").withColumn("reason", F.lit("key_exists"))
    result = target.select(*columns).unionByName(inserted.select(*columns))
    return result, quarantined.unionByName(exists)


def insert_batches(target: DataFrame, batches: DataFrame, on: list[str] = LEDGER_KEY,
                   order: str = "batch_no") -> tuple[DataFrame, DataFrame]:
    """What inserting all batches in ascending ``order`` adds and refuses.

    An inserted row is never changed again, so a free key goes to the first
    batch with a valid row of it, and one pass gives the same table as one
    insert per batch.  Returns (added rows, refused rows with ``reason`` as in
    :func:`insert_rows`).
    """
    valid, quarantined = split_batch(batches, on, group=[order])
    free = valid.join(target.select(*on), on, "left_anti")
    first = free.groupBy(*on).agg(F.min(order).alias(order))
    taken = valid.join(first, [*on, order], "left_anti").withColumn("reason", F.lit("key_exists"))
    return free.join(first, [*on, order], "left_semi"), quarantined.unionByName(taken)


def insert_conflicts(target: DataFrame, batches: DataFrame, on: list[str] = LEDGER_KEY) -> DataFrame:
    """Batch rows whose key already exists in the target, with the target's run_id."""
    existing = target.select(*on, F.col("run_id").alias("ledger_run_id"))
    return batches.join(existing, on, "inner").select("mark_id", "batch_no", *on, "ledger_run_id")


def batch_refusal(batch: DataFrame, on: list[str] = LEDGER_KEY) -> Column:
    """Scalar column: true when the batch has a null or repeated key."""
    return key_violations(batch, on).agg(F.count(F.lit(1)) > 0).scalar()


def upsert_by_key(target: DataFrame, batch: DataFrame, on: list[str] = LEDGER_KEY,
                  columns: list[str] = LEDGER_COLUMNS) -> DataFrame:
    """Replace or add target rows from a batch, or refuse the whole batch.

    When any batch key is null or repeated the result is the target unchanged;
    otherwise every target row whose key is not in the batch plus every batch
    row.  The refusal test is a scalar subquery evaluated once.
    """
    refused = batch_refusal(batch, on)
    rows = batch.select(*columns)
    kept = target.select(*columns).join(rows.select(*on).distinct(), on, "left_anti")
    return (
        target.select(*columns).where(refused)
        .unionByName(kept.where(~refused))
        .unionByName(rows.where(~refused))
    )


def merge_valid(target: DataFrame, batch: DataFrame, on: list[str] = LEDGER_KEY,
                columns: list[str] = LEDGER_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Apply one batch, quarantining its invalid rows: (new table, quarantined rows)."""
    valid, quarantined = split_batch(batch, on)
    rows = valid.select(*columns)
    merged = target.select(*columns).join(rows.select(*on), on, "left_anti").unionByName(rows)
    return merged, quarantined


def replay_batches(target: DataFrame, batches: DataFrame, on: list[str] = LEDGER_KEY,
                   order: str = "batch_no", columns: list[str] = LEDGER_COLUMNS) -> DataFrame:
    """Apply all batches in ascending ``order`` in one pass.

    Applying batches one after another, each replacing the rows of its valid
    keys, leaves for every key the valid row of the latest batch that has one,
    or the original row.  So the final table is computed directly: quarantine
    per batch, keep the latest valid row per key, and replace.
    """
    valid, _ = split_batch(batches, on, group=[order])
    latest = valid.groupBy(*on).agg(F.max(order).alias(order))
    winners = valid.join(latest, [*on, order], "left_semi").select(*columns)
    return target.select(*columns).join(winners.select(*on), on, "left_anti").unionByName(winners)


def state_history(target: DataFrame, batches: DataFrame, on: list[str] = LEDGER_KEY,
                  order: str = "batch_no") -> DataFrame:
    """Per key, the states it went through while the batches were applied, oldest first.

    The target's own state comes first, then that of each valid batch row by
    ascending ``order``.  A key has at most one state per batch, which bounds
    the list.  Null states keep their place.
    """
    valid, _ = split_batch(batches, on, group=[order])
    steps = target.select(*on, F.struct(F.lit(0).alias("applied"), F.lit(0).cast("bigint").alias("at"), "state").alias("step"))
    steps = steps.unionByName(valid.select(
        *on, F.struct(F.lit(1).alias("applied"), F.col(order).cast("bigint").alias("at"), "state").alias("step")))
    return steps.groupBy(*on).agg(F.sort_array(F.collect_list("step")).getField("state").alias("states"))


def purge_days(target: DataFrame, days: list, day_col: str = "dt") -> DataFrame:
    """Target rows whose day is not in ``days``."""
    return target.where(~F.col(day_col).isin(list(days))) if days else target
