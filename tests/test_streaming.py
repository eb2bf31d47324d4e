"""Streaming jobs on files landed by the test (made-up deliveries, marks and sign-ups)."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from sluice.operators import keyed
from sluice.session import new_work_dir
from sluice.sinks import keyed_table
from sluice.streaming import arrivals, counts, ledger_batches, members
from tests.helpers import bag

UTC = dt.timezone.utc


def _land(root, key, lines, when, header="product_id, delivery_dt"):
    path = os.path.join(root, key)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        fh.write(header + "\r\n" + "".join(line + "\r\n" for line in lines))
    stamp = dt.datetime(*when, tzinfo=UTC).timestamp()
    os.utime(path, (stamp, stamp))


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_ingest_each_key_once_across_restarts(spark, tmp_path):
    root, table, ckpt = str(tmp_path / "bucket"), str(tmp_path / "deliveries"), str(tmp_path / "ckpt")
    a = "incoming/deliveries/2024/01/02/drop_a.csv"
    b = "incoming/deliveries/2024/01/03/drop_b.csv"
    _land(root, a, ["5,2024-01-01", "x,2024-01-02", "7,bad", "7,bad"], (2024, 1, 2))
    _run(arrivals.ingest_deliveries(spark, root, table, ckpt, max_files_per_trigger=1))
    # The same key lands again with other content, and a new key arrives.
    _land(root, a, ["9,2024-02-01"], (2024, 1, 9))
    _land(root, b, ["1,2024-01-03"], (2024, 1, 3))
    _run(arrivals.ingest_deliveries(spark, root, table, ckpt))
    _run(arrivals.ingest_deliveries(spark, root, table, ckpt))
    got = sorted(tuple(r) for r in spark.read.parquet(table).select(
        "file_key", "line_no", "product_id", F.col("delivery_dt").cast("string")).collect())
    assert got == [(a, 1, 5, "2024-01-01"), (a, 2, None, "2024-01-02"), (a, 3, 7, None), (a, 4, 7, None),
                   (b, 1, 1, "2024-01-03")]
    state, ckpt2 = str(tmp_path / "state"), str(tmp_path / "ckpt2")
    _run(counts.track_day_counts(spark, table, state, ckpt2))
    _run(counts.track_day_counts(spark, table, state, ckpt2))
    daily = {str(r.delivery_dt): (r.lines, r.products) for r in counts.day_counts_from_state(spark, state).collect()}
    assert daily == {"2024-01-01": (1, 1), "2024-01-02": (1, 0), "2024-01-03": (1, 1)}


def test_a_micro_batch_of_small_files_adds_one_file(spark, tmp_path):
    root, table = str(tmp_path / "bucket"), str(tmp_path / "deliveries")
    for i in range(12):
        _land(root, f"drop_{i:02}.csv", ["5,2024-01-01"], (2024, 1, 2))
    _run(arrivals.ingest_deliveries(spark, root, table, str(tmp_path / "ckpt")))
    stored = spark.read.parquet(table)
    assert stored.count() == 12 and len(stored.inputFiles()) == 1


def test_micro_batches_of_a_first_run_look_up_no_stored_lines(spark, tmp_path):
    root, table = str(tmp_path / "bucket"), str(tmp_path / "deliveries")
    for i in range(6):
        _land(root, f"drop_{i}.csv", ["5,2024-01-01"], (2024, 1, 2 + i))
    query = arrivals.ingest_deliveries(spark, root, table, str(tmp_path / "ckpt"), max_files_per_trigger=1)
    _run(query)
    # One job shuffles the lines of a micro-batch and one writes them.
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId))) <= 12
    # Another checkpoint gets all files again; only the new one adds its line.
    _land(root, "drop_6.csv", ["6,2024-01-01"], (2024, 1, 3))
    _run(arrivals.ingest_deliveries(spark, root, table, str(tmp_path / "other"), max_files_per_trigger=2))
    assert sorted(r.file_key for r in spark.read.parquet(table).collect()) == [f"drop_{i}.csv" for i in range(7)]


def test_ledger_stream_applies_batches_in_order(spark, tmp_path):
    marks = "mark_id bigint, batch_no int, dt date, job_id string, run_id string, state string, updated_at timestamp"
    d, t = dt.date(2025, 1, 1), dt.datetime(2025, 1, 1, tzinfo=UTC)
    rows = [(1, 1, d, "a", "b1", "s", t), (2, 2, d, "a", "b2", "s", t), (3, 3, d, "a", "q", "s", t),
            (4, 3, d, "a", "q2", "s", t), (5, 3, None, "z", "n", "s", t)]
    source = tmp_path / "batches"
    source.mkdir()
    for number in (1, 2, 3):
        staged = str(tmp_path / f"staged-{number}")
        spark.createDataFrame([r for r in rows if r[1] == number], marks).coalesce(1).write.parquet(staged)
        part = next(n for n in os.listdir(staged) if n.endswith(".parquet"))
        target = source / f"batch_{number}.parquet"
        os.replace(os.path.join(staged, part), target)
        os.utime(target, (1_700_000_000 + number, 1_700_000_000 + number))
    source = str(source)
    location = new_work_dir(spark, "stream-ledger")
    spark.createDataFrame([(d, "a", "old", "s", t)], keyed_table.LEDGER_DDL).write.partitionBy("dt").parquet(location)
    name = f"ledger_{uuid.uuid4().hex[:8]}"
    keyed_table.create_if_absent(spark, name, location)
    progress, ckpt = str(tmp_path / "progress"), str(tmp_path / "ckpt")
    _run(ledger_batches.merge_batches(spark, source, name, progress, ckpt, quarantine=str(tmp_path / "q")))
    _run(ledger_batches.merge_batches(spark, source, name, progress, ckpt))
    # Batch 3 repeats its key, so batch 2 keeps the row.
    assert [r.run_id for r in keyed_table.read_table(spark, name).collect()] == ["b2"]
    assert sorted(r.reason for r in spark.read.parquet(str(tmp_path / "q")).collect()) == [
        "null_key", "repeated_key", "repeated_key"]
    want = keyed.replay_batches(spark.createDataFrame([(d, "a", "old", "s", t)], keyed_table.LEDGER_DDL),
                                spark.createDataFrame(rows, marks))
    assert bag(keyed_table.read_table(spark, name).collect()) == bag(want.collect())


def test_member_stream_cleans_arrivals(spark, tmp_path):
    source = tmp_path / "landing"
    source.mkdir()
    (source / "a.csv").write_text("ID,Name,Age,Email,JoinDate\nID_1,A,30,a@example.com,2023-01-01\n"
                                  "2,B,x,b@example.com,2023-01-02\n3,C,40,,2023-01-03\n")
    table, stats, ckpt = str(tmp_path / "clean"), str(tmp_path / "stats"), str(tmp_path / "ckpt")
    _run(members.clean_arrivals(spark, str(source), table, stats, ckpt))
    (source / "b.csv").write_text("ID,Name,Age,Email,JoinDate\n4,D,,d@example.com,2023-02-30\n"
                                  "5,E,,e@example.com,2024\n6,F,51,f@example.com,2024-05\n")
    _run(members.clean_arrivals(spark, str(source), table, stats, ckpt))
    _run(members.clean_arrivals(spark, str(source), table, stats, ckpt))
    got = sorted((r.ID, r.Age, str(r.JoinDate)) for r in members.read_clean(spark, table).collect())
    # First batch fill: ceil(30 / 1) = 30; second: ceil((30 + 51) / 2) = 41.
    assert got == [(1, 30, "2023-01-01"), (2, 30, "2023-01-02"), (5, 41, "2024-01-01"), (6, 51, "2024-05-01")]


def test_members_without_an_age_wait_for_the_first_valid_one(spark, tmp_path):
    source = tmp_path / "landing"
    source.mkdir()
    table, stats, ckpt = (str(tmp_path / n) for n in ("clean", "stats", "ckpt"))
    seen = []
    for name, ages in [("a", ["x", ""]), ("b", ["?"]), ("c", ["30", "41", "-"]), ("d", ["n/a"])]:
        rows = [f"{ord(name)}{i},N,{age},{name}{i}@example.com,2024-01-01" for i, age in enumerate(ages)]
        (source / f"{name}.csv").write_text("\n".join(["ID,Name,Age,Email,JoinDate", *rows]) + "\n")
        _run(members.clean_arrivals(spark, str(source), table, stats, ckpt))
        seen.append(sorted((r.ID, r.Age) for r in members.read_clean(spark, table).collect()))
    known = [(970, 36), (971, 36), (980, 36), (990, 30), (991, 41), (992, 36)]
    assert seen == [[], [], known, sorted([*known, (1000, 36)])]
