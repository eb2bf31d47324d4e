"""Approximate profiles against exact brute-force answers, over whole tables."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from sluice.operators import members as m
from sluice.operators import orders as o
from sluice.operators import profiles
from sluice.sources.files import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_column_profile_within_five_percent(spark, data_root, scale):
    raw = read_table(spark, os.path.join(data_root, scale), "member_rows")
    rows = raw.collect()
    got = {r.column_name: (r.null_count, r.approx_distinct)
           for r in profiles.column_profile(raw, m.RAW_COLUMNS).collect()}
    assert set(got) == set(m.RAW_COLUMNS)
    for col in m.RAW_COLUMNS:
        values = [r[col] for r in rows]
        nulls = sum(v is None for v in values)
        distinct = len({v for v in values if v is not None})
        assert got[col][0] == nulls
        assert abs(got[col][1] - distinct) <= 0.05 * distinct


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_age_quantiles_within_rank_tolerance(spark, data_root, scale):
    raw = read_table(spark, os.path.join(data_root, scale), "member_rows")
    kept = m.keep_cleanable(raw).collect()
    ages = sorted(int(r.Age) for r in kept if r.Age is not None and re.fullmatch(r"[0-9]+", r.Age))
    n = len(ages)
    got = {r.q: r.age for r in profiles.valid_age_quantiles(raw).collect()}
    assert sorted(got) == profiles.DEFAULT_QUANTILES
    for q, age in got.items():
        # Some occurrence of this age has a rank within 0.01 n of q n.
        first = next(i for i, a in enumerate(ages) if a == age) + 1
        last = max(i for i, a in enumerate(ages) if a == age) + 1
        assert first - 0.01 * n <= q * n <= last + 0.01 * n


def test_no_valid_age_gives_no_quantiles(spark):
    raw = spark.createDataFrame([("1", "A", "x", "a@example.com", "2023-01-01")], ", ".join(
        f"{c} string" for c in m.RAW_COLUMNS))
    assert profiles.valid_age_quantiles(raw).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters_exact_shares(spark, data_root, scale):
    orders = read_table(spark, os.path.join(data_root, scale), "shop_orders")
    ids = [r.member_id for r in orders.select("member_id").collect() if r.member_id is not None]
    n = len(ids)
    counts = {}
    for i in ids:
        counts[i] = counts.get(i, 0) + 1
    got = {r.member_id: (r.approx_orders, r.share) for r in o.heavy_hitters(orders).collect()}
    assert set(got) == {k for k, c in counts.items() if c >= 0.01 * n}
    for k, (c, share) in got.items():
        assert c == counts[k] and share == pytest.approx(c / n)


def test_member_stream_matches_batch_cleaning_rows(spark, data_root, tmp_path):
    from sluice.sinks.files import write_csv
    from sluice.streaming import members as stream
    raw = read_table(spark, os.path.join(data_root, "sf0.001"), "member_rows")
    source = str(tmp_path / "landing")
    write_csv(raw.repartition(3), source)
    table, stats, ckpt = str(tmp_path / "t"), str(tmp_path / "s"), str(tmp_path / "c")
    query = stream.clean_arrivals(spark, source, table, stats, ckpt, max_files_per_trigger=1)
    query.awaitTermination()
    streamed = stream.read_clean(spark, table)
    batch = m.clean_members(raw)
    key = [m.ID, m.EMAIL, m.JOIN_DATE]
    assert sorted(map(tuple, streamed.select(*key).collect()), key=str) == \
        sorted(map(tuple, batch.select(*key).collect()), key=str)
    valid = F.col(m.AGE).isNotNull()
    assert streamed.where(valid).count() == batch.count()
