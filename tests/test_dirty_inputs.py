"""Inputs that real folders hold: long ages, odd file names, wrong headers, batches in several files."""

from __future__ import annotations

import pytest

from sluice.functions.text import decoded_path
from sluice.operators import members
from sluice.streaming import ledger_batches
from sluice.streaming.arrivals import parse_lines

MEMBER_SCHEMA = "ID string, Name string, Age string, Email string, JoinDate string"


def test_long_ages_count_and_stop_only_kept_rows(spark):
    rows = [("1", "a", "9" * 39, None, "2024-01-01"), ("2", "b", "30", "b@example.com", "2024-01-01")]
    raw = spark.createDataFrame(rows, MEMBER_SCHEMA)
    assert len(members.stage_members(raw).collect()) == 2
    assert members.age_stats(raw).select("valid_count").first()[0] == 2  # the sum would not fit a long


def test_wrong_header_fails(spark):
    def parsed(text):
        return parse_lines(spark.createDataFrame([("k", None, text)], "file_key string, landed_at timestamp, text string")).collect()

    assert len(parsed(" product_id, delivery_dt\r\n1,2024-01-01\r\n")) == 1
    with pytest.raises(Exception, match="unexpected header"):
        parsed("foo,bar\n1,2024-01-01\n")


def test_encoded_paths_are_decoded(spark):
    df = spark.createDataFrame([("x%20y+z%C3%A9.csv",)], "p string")
    assert df.select(decoded_path("p")).first()[0] == "x y+zé.csv"


def test_a_batch_in_several_files_is_applied_whole(spark, tmp_path, monkeypatch):
    row = "cast({0} as bigint) mark_id, 1 batch_no, date'2025-01-0{0}' dt, 'j' job_id, 'r' run_id, 's' state, timestamp'2025-01-01' updated_at"
    for i in (1, 2):
        spark.sql(f"select {row.format(i)}").write.mode("append").parquet(f"{tmp_path}/in")
    applied = []
    monkeypatch.setattr(ledger_batches.keyed_table, "replay", lambda _s, _t, rows, _p, quarantine: applied.append(rows.count()))
    ledger_batches.apply_micro_batch(spark.sql(f"select {row.format(1)}"), f"{tmp_path}/in", "t", "p", None)
    assert applied == [2]
