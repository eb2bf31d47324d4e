"""Keyed ledger changes, as transformations and persisted by day (made-up run marks)."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from sluice.operators import keyed
from sluice.plans import ledger as ledger_plan
from sluice.sinks import keyed_table
from sluice.session import new_work_dir
from sluice.sources.files import read_table
from tests.helpers import bag

UTC = dt.timezone.utc
LEDGER = "dt date, job_id string, run_id string, state string, updated_at timestamp"
BATCH = "mark_id bigint, batch_no int, " + LEDGER
D1, D2, D3 = dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.date(2025, 1, 3)
T = dt.datetime(2025, 1, 1, tzinfo=UTC)


def _ledger(spark):
    return spark.createDataFrame([
        (D1, "a", "r1", "success", T), (D1, "b", "r2", "failed", T), (D2, "a", "r3", "success", T),
    ], LEDGER)


def _table(spark, rows_df):
    location = new_work_dir(spark, "ledger-test")
    rows_df.write.partitionBy("dt").parquet(location)
    name = f"ledger_{uuid.uuid4().hex[:8]}"
    keyed_table.create_if_absent(spark, name, location)
    return name, location


def test_upsert_replaces_and_adds_and_is_idempotent(spark):
    batch = spark.createDataFrame([(D1, "b", "r9", "success", T), (D3, "c", "r8", "queued", T)], LEDGER)
    once = keyed.upsert_by_key(_ledger(spark), batch)
    twice = keyed.upsert_by_key(once, batch)
    want = {(D1, "a", "r1"), (D1, "b", "r9"), (D2, "a", "r3"), (D3, "c", "r8")}
    assert {(r.dt, r.job_id, r.run_id) for r in once.collect()} == want
    assert bag(once.collect()) == bag(twice.collect())


@pytest.mark.parametrize("bad_rows", [
    [(D1, "b", "x", "s", T), (D1, "b", "y", "s", T)],
    [(None, "b", "x", "s", T)],
    [(D1, None, "x", "s", T)],
])
def test_upsert_refuses_batch_with_bad_keys(spark, bad_rows):
    batch = spark.createDataFrame(bad_rows + [(D3, "c", "ok", "s", T)], LEDGER)
    assert bag(keyed.upsert_by_key(_ledger(spark), batch).collect()) == bag(_ledger(spark).collect())


def test_keys_compare_exactly(spark):
    batch = spark.createDataFrame([(D1, "A", "r", "s", T), (D1, "b ", "r", "s", T)], LEDGER)
    merged = keyed.upsert_by_key(_ledger(spark), batch)
    assert merged.count() == 5
    assert keyed.filter_by_key(_ledger(spark), batch).count() == 0


def test_insert_refuses_taken_null_and_repeated_keys(spark):
    batch = spark.createDataFrame([
        (1, 1, D1, "a", "taken", "s", T), (2, 1, D3, "n", "new", "s", T),
        (3, 1, None, "x", "null", "s", T), (4, 1, D3, "r", "rep1", "s", T), (5, 1, D3, "r", "rep2", "s", T),
    ], BATCH)
    result, refused = keyed.insert_rows(_ledger(spark), batch)
    assert {r.run_id for r in result.collect()} == {"r1", "r2", "r3", "new"}
    assert sorted((r.run_id, r.reason) for r in refused.collect()) == [
        ("null", "null_key"), ("rep1", "repeated_key"), ("rep2", "repeated_key"), ("taken", "key_exists")]


def test_replay_in_one_pass_equals_batch_by_batch(spark, data_root):
    tables = os.path.join(data_root, "odd")
    start = read_table(spark, tables, "run_ledger").select(*keyed.LEDGER_COLUMNS)
    batches = read_table(spark, tables, "ledger_batches")
    stepwise = start
    for number in sorted(r[0] for r in batches.select("batch_no").distinct().collect()):
        stepwise, _ = keyed.merge_valid(stepwise, batches.where(F.col("batch_no") == number))
        stepwise = stepwise.checkpoint()
    assert bag(keyed.replay_batches(start, batches).collect()) == bag(stepwise.collect())


def test_persisted_delete_drops_emptied_day(spark):
    name, location = _table(spark, _ledger(spark))
    keys = spark.createDataFrame([(D2, "a"), (D2, "a"), (D3, "zz"), (None, "a")], "dt date, job_id string")
    keyed_table.delete_keys(spark, name, keys)
    assert {(r.dt, r.job_id) for r in keyed_table.read_table(spark, name).collect()} == {(D1, "a"), (D1, "b")}
    assert not os.path.exists(os.path.join(location, "dt=2025-01-02"))
    assert os.path.exists(os.path.join(location, "dt=2025-01-01"))
    keyed_table.delete_keys(spark, name, keys)
    assert keyed_table.read_table(spark, name).count() == 2


def test_persisted_upsert_rewrites_only_touched_days(spark):
    name, location = _table(spark, _ledger(spark))
    untouched = sorted(os.listdir(os.path.join(location, "dt=2025-01-02")))
    batch = spark.createDataFrame([
        (1, 1, D1, "b", "new", "success", T), (2, 1, D3, "c", "add", "queued", T),
        (3, 1, None, "x", "null", "s", T),
    ], BATCH)
    quarantined = keyed_table.upsert(spark, name, batch)
    assert [r.reason for r in quarantined.collect()] == ["null_key"]
    assert sorted(os.listdir(os.path.join(location, "dt=2025-01-02"))) == untouched
    rows = {(r.dt, r.job_id, r.run_id) for r in keyed_table.read_table(spark, name).collect()}
    assert rows == {(D1, "a", "r1"), (D1, "b", "new"), (D2, "a", "r3"), (D3, "c", "add")}


def test_persisted_purge_and_create_if_absent(spark):
    name, location = _table(spark, _ledger(spark))
    keyed_table.purge_days(spark, name, [D1, dt.date(2030, 1, 1)])
    keyed_table.purge_days(spark, name, [D1])
    assert {(r.dt, r.job_id) for r in keyed_table.read_table(spark, name).collect()} == {(D2, "a")}
    assert not os.path.exists(os.path.join(location, "dt=2025-01-01"))
    keyed_table.create_if_absent(spark, name, location)
    assert keyed_table.read_table(spark, name).count() == 1
    empty = new_work_dir(spark, "empty-ledger")
    fresh = keyed_table.create_if_absent(spark, f"fresh_{uuid.uuid4().hex[:8]}", empty)
    assert fresh.count() == 0 and fresh.columns == ["dt", "job_id", "run_id", "state", "updated_at"]


def test_persisted_replay_resumes_after_stop(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    batches = read_table(spark, tables, "ledger_batches")
    name, _ = _table(spark, read_table(spark, tables, "run_ledger"))
    progress = new_work_dir(spark, "progress")
    # Stop after the first three batches, then resume.
    first_three = batches.where(F.col("batch_no") <= 3)
    keyed_table.replay(spark, name, first_three, progress)
    keyed_table.replay(spark, name, batches, progress)
    want = keyed.replay_batches(read_table(spark, tables, "run_ledger"), batches)
    assert bag(keyed_table.read_table(spark, name).collect()) == bag(want.collect())


def test_parameters_are_bound_not_pasted(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    hostile = "x' OR '1'='1"
    assert ledger_plan.ledger_rows_for(spark, tables, job=hostile).count() == 0
    assert ledger_plan.ledger_rows_for(spark, tables, job="'; DROP TABLE t; --").count() == 0


def test_stored_insert_refuses_taken_null_and_repeated_keys(spark, tmp_path):
    schema = keyed_table.LEDGER_DDL
    day, other = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    spark.createDataFrame([(day, "a", "old", None, None)], schema).write.partitionBy("dt").parquet(str(tmp_path / "t"))
    keyed_table.create_if_absent(spark, "stored_insert_t", str(tmp_path / "t"))
    batch = spark.createDataFrame([(day, "a", "new", None, None), (None, "b", "r", None, None), (other, "c", "r1", None, None),
                                   (other, "c", "r2", None, None), (day, "d", "r", None, None), (other, "e", "r", None, None)], schema)
    refused = keyed_table.insert(spark, "stored_insert_t", batch)
    assert sorted((r.job_id, r.reason) for r in refused.collect()) == [
        ("a", "key_exists"), ("b", "null_key"), ("c", "repeated_key"), ("c", "repeated_key")]
    rows = keyed_table.read_table(spark, "stored_insert_t").collect()
    assert sorted((r.dt, r.job_id, r.run_id) for r in rows) == [(day, "a", "old"), (day, "d", "r"), (other, "e", "r")]


def test_inserting_all_batches_keeps_the_first_row_of_a_key(spark):
    batches = spark.createDataFrame([
        (1, 1, D1, "a", "late", "success", T), (2, 1, D3, "c", "first", "success", T), (3, 2, D3, "c", "second", "failed", T),
        (4, 1, D2, "d", "x", "s", T), (5, 1, D2, "d", "y", "s", T), (6, 2, D2, "d", "z", "s", T), (7, 2, None, "d", "n", "s", T),
    ], BATCH)
    name, _ = _table(spark, _ledger(spark))
    refused = keyed_table.insert_all(spark, name, batches)
    assert sorted((r.mark_id, r.reason) for r in refused.collect()) == [
        (1, "key_exists"), (3, "key_exists"), (4, "repeated_key"), (5, "repeated_key"), (7, "null_key")]
    want = {(D1, "a", "r1"), (D1, "b", "r2"), (D2, "a", "r3"), (D3, "c", "first"), (D2, "d", "z")}
    assert {(r.dt, r.job_id, r.run_id) for r in keyed_table.read_table(spark, name).collect()} == want
    keyed_table.insert_all(spark, name, batches)
    assert keyed_table.read_table(spark, name).count() == len(want)


def test_a_batch_with_one_bad_key_changes_nothing(spark):
    batches = spark.createDataFrame([
        (1, 1, D1, "a", "new", "failed", T), (2, 2, D1, "a", "refused", "failed", T), (3, 2, None, "b", "n", "s", T),
        (4, 3, D1, "b", "last", "success", T),
    ], BATCH)
    _, location = _table(spark, _ledger(spark))
    refusals = new_work_dir(spark, "refusals")
    after = ledger_plan.upsert_whole_batches(spark, f"whole_{uuid.uuid4().hex[:8]}", location, batches,
                                             new_work_dir(spark, "progress"), refusals)
    assert {(r.dt, r.job_id, r.run_id) for r in after.collect()} == {(D1, "a", "new"), (D1, "b", "last"), (D2, "a", "r3")}
    assert [(r.batch_no, r.reason) for r in spark.read.parquet(refusals).collect()] == [(2, "null_key")]


def test_missing_exports_are_written_once_and_recorded(spark):
    orders = spark.createDataFrame([(1, D1), (2, D2), (2, D2)], "order_id bigint, date date")
    schedules = spark.createDataFrame([("b", "@daily", dt.datetime(2024, 12, 31, tzinfo=UTC), None, False)],
                                      "job_id string, schedule string, start_ts timestamp, end_ts timestamp, catchup boolean")
    name, _ = _table(spark, _ledger(spark))
    root = new_work_dir(spark, "exports")
    args = (spark, orders, schedules, name, "b", dt.date(2024, 12, 31), D3, root)
    assert [tuple(r) for r in ledger_plan.export_missing_days(*args).orderBy("dt").collect()] == [
        (dt.date(2024, 12, 31), "orders/orders_20241231.txt", 0), (D2, "orders/orders_20250102.txt", 3),
        (D3, "orders/orders_20250103.txt", 3)]
    assert ledger_plan.export_missing_days(*args).count() == 0
    assert keyed_table.read_table(spark, name).where("job_id = 'b'").count() == 4
