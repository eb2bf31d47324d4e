"""Readers and writers: CSV dialect, Parquet by suffix, staged replacement,
publishing, JDBC and dated snapshots (made-up rows)."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from sluice.operators import orders as o
from sluice.sinks.files import replace_parquet
from sluice.sources.files import  read_table, read_text_csv

UTC = dt.timezone.utc
NOTES = [None, "", "  padded  ", 'say "hi", then go', "two\nlines", "crlf\r\nend", "ação, ñ €", "x" * 3000]


def _orders(spark):
    rows = [(i, 7, dt.date(2024, 1, 1 + i % 5), " paid ", None if i == 3 else 12.5 * i, "BRL", note,
             dt.datetime(2024, 1, 1, 10, 0, 0, 123456, tzinfo=UTC)) for i, note in enumerate(NOTES)]
    rows.append(rows[1])  # a double insert
    df = spark.createDataFrame(rows, "order_id bigint, member_id bigint, date date, status string, "
                               "amount double, currency string, note string, created_at timestamp")
    return df.withColumn("amount", F.col("amount").cast("decimal(12,2)"))


def test_text_csv_fails_on_header_mismatch_in_any_file(spark, tmp_path):
    folder = tmp_path / "mixed"
    folder.mkdir()
    (folder / "a.csv").write_text("ID,Name,Age,Email,JoinDate\n1,A,2,e,2023\n")
    (folder / "b.csv").write_text("ID,Name,Age,Mail,JoinDate\n1,A,2,e,2023\n")
    with pytest.raises(Exception):
        read_text_csv(spark, str(folder), ["ID", "Name", "Age", "Email", "JoinDate"]).collect()


def test_replace_parquet_over_its_own_location_keeps_data(spark, tmp_path):
    dest = str(tmp_path / "ds")
    spark.range(3).write.parquet(dest)
    replace_parquet(_orders(spark), dest)
    replace_parquet(spark.read.parquet(dest).where(F.col("order_id") < 5), dest)
    assert sorted(r.order_id for r in spark.read.parquet(dest).collect()) == [0, 1, 1, 2, 3, 4]


def test_snapshots_grow_and_equal_daily_exports(spark, data_root):
    orders = read_table(spark, os.path.join(data_root, "odd"), "shop_orders")
    snaps = o.backfill_snapshots(orders, "2025-06-01", "2025-06-30")
    counts = {r.snapshot_date: r.n for r in snaps.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("n")).collect()}
    sizes = {r.snapshot_date: r.row_count for r in o.snapshot_sizes(orders, "2025-06-01", "2025-06-30").collect()}
    assert counts == sizes
    days = sorted(sizes)
    assert all(sizes[a] <= sizes[b] for a, b in zip(days, days[1:]))
    assert sizes[dt.date(2025, 6, 15)] == o.up_to_date(orders, "2025-06-15").count()
    assert o.backfill_snapshots(orders, "2025-06-02", "2025-06-01").count() == 0
