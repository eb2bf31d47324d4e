"""Order exports and cumulative snapshots.

A cumulative snapshot for day ``s`` holds every order dated on or before ``s``.
Building many of them never joins orders to a calendar: each order row is
expanded, with ``sequence`` + ``explode``, into exactly the snapshot days it
belongs to.  The work is a per-row generator with no shuffle and no broadcast,
and every row's expansion is bounded by the requested day range.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.dates import as_date
from sluice.functions.text import known_state

DATE_COL = "date"
STATUSES = ("placed", "paid", "shipped", "delivered", "cancelled", "refunded")
SNAPSHOT_COL = "snapshot_date"


def up_to_date(orders: DataFrame, day: _dt.date | str, col: str = DATE_COL) -> DataFrame:
    """Rows dated on or before ``day``; null dates drop out.  Pushed into the scan."""
    return orders.where(F.col(col) <= F.lit(as_date(day)))


def on_date(orders: DataFrame, day: _dt.date | str, col: str = DATE_COL) -> DataFrame:
    """Rows dated exactly ``day`` (an incremental daily feed)."""
    return orders.where(F.col(col) == F.lit(as_date(day)))


def dedupe(orders: DataFrame, key: str | None = None) -> DataFrame:
    """Remove double inserts, keeping one copy of each order.

    Double inserts are identical rows, so by default the rows themselves are
    made distinct: a hash aggregate on all columns with a map-side partial
    step, so a row inserted many times costs one shuffled row per map task.
    With ``key`` one row per key is kept instead (any of them), for inputs
    whose rows sharing a key may differ; that needs a sort-based aggregate.
    """
    return orders.distinct() if key is None else orders.dropDuplicates([key])


def backfill_snapshots(orders: DataFrame, first: _dt.date | str, last: _dt.date | str,
                       col: str = DATE_COL) -> DataFrame:
    """The cumulative snapshot of every day from ``first`` to ``last``, both included.

    Output: ``snapshot_date`` plus all order columns; an order dated ``d``
    appears in the snapshots of ``max(d, first) .. last``.
    """
    first, last = as_date(first), as_date(last)
    if first > last:
        return orders.where(F.lit(False)).select(F.lit(None).cast("date").alias(SNAPSHOT_COL), *orders.columns)
    start = F.greatest(F.col(col), F.lit(first))
    days = F.sequence(start, F.lit(last), F.expr("INTERVAL 1 DAY"))
    return orders.where(F.col(col) <= F.lit(last)).select(
        F.explode(days).alias(SNAPSHOT_COL), *orders.columns
    )


def snapshot_sizes(orders: DataFrame, first: _dt.date | str, last: _dt.date | str,
                   col: str = DATE_COL, amount: str = "amount") -> DataFrame:
    """Row count and amount total of each day's cumulative snapshot.

    Orders are first reduced to one row per order day (a combinable
    aggregate), then a running total over the calendar gives every snapshot.
    The window sorts at most one row per calendar day, whatever the data size.
    """
    first, last = as_date(first), as_date(last)
    daily = (
        orders.where(F.col(col) <= F.lit(last))
        .groupBy(F.col(col).alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(amount).alias("amt"))
        .withColumn("is_snapshot", F.lit(0))
    )
    spine = (
        orders.sparkSession.range(1)
        .select(F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("day"))
        .select("day", F.lit(0).cast("bigint").alias("n"),
                F.lit(None).cast(daily.schema["amt"].dataType).alias("amt"),
                F.lit(1).alias("is_snapshot"))
    )
    running = Window.orderBy("day", "is_snapshot").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        daily.unionByName(spine)
        .select("day", "is_snapshot",
                F.sum("n").over(running).alias("row_count"),
                F.sum("amt").over(running).alias("amount_total"))
        .where(F.col("is_snapshot") == 1)
        .select(F.col("day").alias(SNAPSHOT_COL), F.col("row_count").cast("bigint"),
                F.col("amount_total").cast("decimal(22,2)"))
    )


def snapshot_late_rows(orders: DataFrame, first: _dt.date | str, last: _dt.date | str,
                       col: str = DATE_COL, created: str = "created_at") -> DataFrame:
    """Orders a rerun of day ``s`` includes but a run at the end of ``s`` could not see.

    A row dated ``d`` and created on UTC day ``c`` is late for snapshots
    ``s`` with ``d <= s < c``; each row expands only over those days.
    """
    first, last = as_date(first), as_date(last)
    lo = F.greatest(F.col(col), F.lit(first))
    hi = F.least(F.date_sub(F.to_date(F.col(created)), 1), F.lit(last))
    return (
        orders.where(F.col(col).isNotNull() & F.col(created).isNotNull())
        .where(lo <= hi)
        .select(F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))).alias(SNAPSHOT_COL),
                "order_id", col, created)
    )


def heavy_hitters(orders: DataFrame, key: str = "member_id", min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of the rows with a non-null key.

    Counts are exact: a combinable ``groupBy().count()`` reduces even the
    hottest key to one row per map task before the shuffle.  The total is a
    scalar subquery over the same counts.
    """
    counts = orders.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("approx_orders"))
    total = counts.agg(F.sum("approx_orders")).scalar()
    return (
        counts.withColumn("share", F.col("approx_orders") / total)
        .where(F.col("share") >= F.lit(min_share))
    )


def normalise_status(orders: DataFrame, col: str = "status") -> DataFrame:
    """Orders with ``status`` in one spelling, null when it is none of the known states.

    ``raw_status`` keeps the text as given and ``status_unknown`` marks the
    orders whose status is null afterwards.
    """
    status = known_state(col, STATUSES)
    return orders.select(
        *[status.alias(c) if c == col else F.col(c) for c in orders.columns],
        F.col(col).alias("raw_status"), status.isNull().alias("status_unknown"),
    )


def monthly_sales(orders: DataFrame) -> DataFrame:
    """Orders, buyers and turnover per month, currency and normalised status.

    Double inserts count once.  Null months, currencies and states are groups
    of their own, so no order is left out of the report.
    """
    once = orders.select(
        "order_id", F.trunc(DATE_COL, "month").alias("month"), "currency",
        known_state("status", STATUSES).alias("status"), "member_id", "amount",
    ).distinct()
    return once.groupBy("month", "currency", "status").agg(
        F.count(F.lit(1)).alias("orders"), F.countDistinct("member_id").alias("buyers"),
        F.sum("amount").cast("decimal(22,2)").alias("amount"),
    )


def order_facts(orders: DataFrame, members: DataFrame) -> DataFrame:
    """Each order once, with a normalised status and the buyer's registration.

    ``members`` has one row per ``ID``.  Orders without a known buyer stay, with
    ``member_found`` false.  A member with very many orders makes a skewed
    partition on the order side only, which adaptive execution splits.
    """
    buyers = members.select(
        F.col("ID").cast("bigint").alias("_buyer"), F.lit(True).alias("_found"),
        F.col("Email").alias("email"), F.col("Age").alias("age"), F.col("JoinDate").alias("join_date"),
    )
    once = dedupe(orders)
    once = once.withColumn("status", known_state("status", STATUSES))
    return once.join(buyers, F.col("member_id") == F.col("_buyer"), "left").select(
        *orders.columns, F.coalesce("_found", F.lit(False)).alias("member_found"), "email", "age", "join_date",
    )


def member_totals(orders: DataFrame, members: DataFrame, key: str = "member_id",
                  member_key: str = "ID") -> DataFrame:
    """Order count and amount per member ID that cleaning kept.

    Orders are aggregated per member before the join, so the join sees one
    row per member whatever the skew (one member may hold a large share of
    all orders); member IDs repeated by re-registration count once.
    """
    per_member = orders.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount_total")
    )
    ids = members.where(F.col(member_key).isNotNull()).select(F.col(member_key).cast("bigint").alias(key)).distinct()
    return ids.join(per_member, key, "left").select(
        key, F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"), "amount_total"
    )


def order_facts_as_ordered(orders: DataFrame, registrations: DataFrame) -> DataFrame:
    """Each order once, with the buyer's registration that was valid on the day of the order.

    ``registrations`` has ``ID``, ``Age``, ``Email``, ``JoinDate`` and the instant ``joined_at``.
    Of one day's registrations the latest counts, then the greatest email and age.
    It is valid until the day of the member's next one, so an order meets one row at
    most, and a member has at most one row per calendar day.  A buyer with very many
    orders skews the order side only, which adaptive execution splits.
    """
    best = F.max(F.struct("joined_at", "Email", "Age"))
    daily = registrations.where(F.col("ID").isNotNull()).groupBy(F.col("ID").cast("bigint").alias("_buyer"), F.col("JoinDate").alias("join_date")).agg(best.alias("_best"))
    until = F.lead("join_date").over(Window.partitionBy("_buyer").orderBy("join_date"))
    valid = daily.select("_buyer", F.lit(True).alias("_found"), F.col("_best.Email").alias("email"), F.col("_best.Age").alias("age"), "join_date", until.alias("_until"))
    once = orders.select("order_id", "member_id", DATE_COL, "amount", "currency").distinct()
    on = (F.col("member_id") == F.col("_buyer")) & (F.col(DATE_COL) >= F.col("join_date")) & (F.col("_until").isNull() | (F.col(DATE_COL) < F.col("_until")))
    return once.join(valid, on, "left").select(
        *once.columns, F.coalesce("_found", F.lit(False)).alias("registered"), "email", "age", "join_date")


def _fingerprint(columns: list[str]):
    """Hash of a row's values; the null flags keep a value from standing for its neighbour's."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def row_changes(older: DataFrame, newer: DataFrame, key: str = "order_id") -> DataFrame:
    """What turns ``older`` into ``newer``: the key, ``change``, ``copies`` and the newer values.

    A key is listed if its rows or their number differ.  ``change`` is inserted, changed or
    deleted.  Taking every listed key out of the older table and adding each listed row
    ``copies`` times gives the newer one, also where rows repeat or differ under one
    key; a deleted key has one row with 0 copies and null values.

    Both tables are compared by a hash of each row.  Only hashes are shuffled for all
    rows, whole rows for the changed keys.
    """
    columns = newer.columns
    values = [c for c in columns if c != key]
    sides = [df.select(key, _fingerprint(columns).alias("_print"), F.lit(sign).alias("_sign")) for df, sign in ((older.select(columns), -1), (newer, 1))]
    rows = sides[0].unionByName(sides[1]).groupBy(key, "_print").agg(
        F.count_if(F.col("_sign") < 0).alias("_old"), F.count_if(F.col("_sign") > 0).alias("_new"))
    keys = rows.groupBy(key).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"), F.max(F.col("_old") != F.col("_new")).alias("_differs")).where("_differs")
    change = F.when(F.col("_old") == 0, "inserted").when(F.col("_new") == 0, "deleted").otherwise("changed")
    keys = keys.select(F.col(key).alias("_key"), change.alias("change"))
    same = F.col(key).eqNullSafe(F.col("_key"))
    current = newer.join(keys.where("change <> 'deleted'"), same).groupBy("change", *columns).agg(F.count(F.lit(1)).alias("copies"))
    gone = keys.where("change = 'deleted'").select(
        F.col("_key").alias(key), "change", F.lit(0).cast("bigint").alias("copies"), *[F.lit(None).cast(newer.schema[c].dataType).alias(c) for c in values])
    return current.select(key, "change", "copies", *values).unionByName(gone)
