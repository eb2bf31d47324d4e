"""Changes, registrations, summaries, identities and rhythms over time, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sluice.functions.schedules import parse_schedule
from sluice.operators.calendar import calendar_spine, job_rhythms
from sluice.operators.deliveries import read_dates, unsettled_files
from sluice.operators.identities import link_identities
from sluice.operators.orders import row_changes
from sluice.operators.summaries import add_load_days, rolling_statistics

UTC = dt.timezone.utc


def test_row_changes_turn_the_older_table_into_the_newer(spark):
    dice = random.Random(3)
    rows = [(dice.choice([None, *range(12)]), dice.choice(["a", "b", None]), dice.choice(["a", None])) for _ in range(60)]
    schema = "order_id long, note string, status string"
    older, newer = (spark.createDataFrame(dice.choices(rows, k=30), schema) for _ in range(2))
    changes = row_changes(older, newer).collect()
    listed = {r.order_id for r in changes}
    kept = Counter(tuple(r) for r in older.collect() if r.order_id not in listed)
    for r in changes:
        kept[r.order_id, r.note, r.status] += r.copies
    assert +kept == Counter(map(tuple, newer.collect()))
    olds, news = ({r.order_id: Counter(x[1:] for x in map(tuple, t.collect()) if x[0] == r.order_id) for r in t.collect()} for t in (older, newer))
    assert listed == {k for k in olds | news if olds.get(k) != news.get(k)}
    assert all((r.change == "inserted") == (r.order_id not in olds) and (r.change == "deleted") == (r.order_id not in news) for r in changes)
    assert row_changes(newer, newer.repartition(3)).count() == 0
    moved = [(1, "a", None)], [(1, None, "a")]
    assert [r.change for r in row_changes(*(spark.createDataFrame(m, schema) for m in moved)).collect()] == ["changed"]


def test_rolling_statistics_add_up(spark, tmp_path):
    dice = random.Random(5)
    rows = [(i, dice.choice([None, *range(900)]), None if i % 50 == 0 else dice.randint(-500, 100_000) / 100, dt.datetime(2025, 1, 1, 12, tzinfo=UTC) + dt.timedelta(days=dice.choice([*range(50), 90]))) for i in range(9000)]
    rows += [(9000, None, None, dt.datetime(2026, 1, 1, tzinfo=UTC))] + dice.choices(rows, k=200)
    table = spark.createDataFrame(rows, "order_id long, member_id long, amount double, created_at timestamp").withColumn("amount", F.col("amount").cast("decimal(12,2)"))
    store = str(tmp_path / "summaries")
    add_load_days(table.where("created_at < '2025-02-01'"), store)
    first = {r.load_day: r for r in rolling_statistics(spark.read.parquet(store)).collect()}
    add_load_days(table, store)
    got = {r.load_day: r for r in rolling_statistics(spark.read.parquet(store)).collect()}
    assert got.keys() == {r[3].date() for r in rows} and all(got[d] == r for d, r in first.items())
    for day, r in got.items():
        held = {x for x in rows if 0 <= (day - x[3].date()).days < 30}
        amounts = sorted(round(x[2] * 100) for x in held if x[2] is not None)
        assert r.orders == len(held) and (r.amount is None if not amounts else round(r.amount * 100) == sum(amounts))
        buyers = len({x[1] for x in held if x[1] is not None})
        assert abs(r.approx_buyers - buyers) <= 0.05 * buyers
        if amounts:
            cents, n = round(r.approx_median * 100), len(amounts)
            assert cents in amounts and min(abs(i - n / 2) for i, a in enumerate(amounts) if a == cents) <= 0.02 * n + 1
        else:
            assert r.approx_median is None


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_linked_identities_equal_all_pairs(spark):
    dice = random.Random(7)
    rows = [(dice.randint(-60, 60), dice.choice([None, "", " ", "".join(dice.choices("abé😀", k=dice.randint(1, 5)))]), dice.choice([None, "no address", "", f" P{dice.randint(0, 150)}@Example.com"]), dice.choice([None, dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)])) for _ in range(110)]
    person = {r[0]: r[0] for r in rows}
    clean = [(i, (n or "").strip().lower(), (e or "").strip().lower(), d) for i, n, e, d in rows]
    same = [(a[0], b[0]) for a in clean for b in clean if (a[2] == b[2] and "@" in a[2]) or (a[3] and a[3] == b[3] and a[1] and b[1] and _one_edit(a[1], b[1]))]
    for _ in range(len(rows)):
        for a, b in same:
            person[a] = person[b] = min(person[a], person[b])
    got = link_identities(spark.createDataFrame([*rows, (None, "ab", "a@b", None)], "ID int, Name string, Email string, JoinDate date"))
    assert got.dtypes == [("ID", "int"), ("person_id", "int")]
    assert sorted(map(tuple, got.collect())) == sorted(person.items()) and len(set(person.values())) > 3


def test_rhythms_equal_the_schedules(spark, data_root):
    tables = f"{data_root}/sf0.1"
    ledger, plans = (spark.read.parquet(f"{tables}/{n}.parquet") for n in ("run_ledger", "job_schedules"))
    ticks = calendar_spine(plans, "2025-06-30").select("job_id", F.to_date("logical_ts").alias("dt"))
    known = ledger.join(ticks, ["job_id", "dt"]).groupBy("job_id").count().where("count >= 20")
    names = F.array(*[F.lit(d) for d in ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")])
    want = plans.join(known, "job_id").select("job_id", F.transform(parse_schedule("schedule")["weekdays"], lambda d: F.get(names, d - 1)).alias("want"))
    right, total = job_rhythms(ledger).join(want, "job_id").agg(F.count_if(F.col("weekdays") == F.col("want")), F.count("*")).first()
    assert total > 20 and right >= 0.9 * total
    days = [dt.date(2025, 1, d) for d in (1, 8, 15, 22, 23)]
    small = spark.createDataFrame([("w", d) for d in days] + [("few", d) for d in days[:3]] + [("once", dt.date(2025, 1, d)) for d in (1, 2, 3, 4)], "job_id string, dt date")
    assert {r.job_id: (r.weekdays, r.confidence) for r in job_rhythms(small).collect()} == {"w": (["Wed"], 8 / 9), "few": (None, None), "once": (None, None)}


def test_date_order_is_learned_per_file(spark):
    at = dt.datetime(2025, 1, 1, tzinfo=UTC)
    files = {"day": ["25/03/2025", "04/05/2025", "x", None], "month": ["03/25/2025", "04/05/2025"], "both": ["25/03/2025", "03/25/2025", "04/05/2025", "05/05/2025"], "open": ["04/05/2025", "05/05/2025", None, "30/30/2025"]}
    lines = spark.createDataFrame([(k, at, i, t) for k, texts in files.items() for i, t in enumerate(texts)], "file_key string, landed_at timestamp, line_no int, delivery_dt string")
    read = read_dates(lines)
    got: dict[str, list] = {}
    for r in read.orderBy("file_key", "line_no").collect():
        got.setdefault(f"{r.file_key} {r.date_order}", []).append(r.delivery_dt and r.delivery_dt.strftime("%m%d"))
    assert got == {"day day_first": ["0325", "0504", None, None], "month month_first": ["0325", "0405"], "both conflicting": ["0325", "0325", None, "0505"], "open open": [None, "0505", None, None]}
    assert {(r.file_key, r.lines, r.unread_dates) for r in unsettled_files(read).collect()} == {("both", 4, 1), ("open", 4, 3)}


def test_sign_ups_are_cleaned_once_for_all_ties(spark):
    cleaned = spark.sparkContext.accumulator(0)

    def clean(name):
        cleaned.add(1)
        return name.strip()

    rows = spark.createDataFrame([(i, f" name {i} ", f"p{i % 20}@example.com", dt.date(2024, 1, 1)) for i in range(40)], "ID int, Name string, Email string, JoinDate date")
    people = link_identities(rows.withColumn("Name", F.udf(clean)("Name"))).collect()
    assert len(people) == 40 and cleaned.value == 40
