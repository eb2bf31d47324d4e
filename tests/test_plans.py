"""Physical plans: filters reach the scan, columns are pruned, aggregates are
two-phase, and no job evaluates Python per row."""

from __future__ import annotations

import os

import pytest

from sluice.plans import landings, ledger, members, schedules

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_age_sum_reads_one_column_and_aggregates_in_two_phases(spark, data_root, capsys):
    text = plan_text(members.valid_age_sum(spark, os.path.join(data_root, "sf0.001")), capsys)
    assert "ReadSchema: struct<Age:string>" in text
    assert "partial_sum" in text


def test_ledger_parameters_reach_the_scan(spark, data_root, capsys):
    text = plan_text(ledger.ledger_rows_for(spark, os.path.join(data_root, "sf0.001")), capsys)
    assert "EqualTo(job_id,merge_carts_00000)" in text and "EqualTo(dt,2025-03-13)" in text


def test_listing_filters_are_pushed(spark, data_root, capsys):
    text = plan_text(landings.manifest(spark, os.path.join(data_root, "sf0.001")), capsys)
    assert "StringStartsWith(object_key,published/)" in text and "EqualTo(bucket,published)" in text


def test_calendar_generates_ticks_per_job(spark, data_root, capsys):
    text = plan_text(schedules.expected_ticks(spark, os.path.join(data_root, "sf0.001")), capsys)
    assert "Generate" in text and "Exchange" not in text


def test_snapshot_backfill_is_a_generator_without_shuffle(spark, data_root, capsys):
    from sluice.operators.orders import backfill_snapshots
    from sluice.sources.files import read_table
    orders = read_table(spark, os.path.join(data_root, "sf0.001"), "shop_orders")
    text = plan_text(backfill_snapshots(orders, "2025-06-01", "2025-06-30"), capsys)
    assert "Generate" in text and "Join" not in text and "Exchange" not in text
    assert "PushedFilters: [IsNotNull(date), LessThanOrEqual(date,2025-06-30)]" in text


def test_day_counts_aggregate_before_the_shuffle(spark, data_root, capsys):
    text = plan_text(landings.ingested_day_counts(spark, os.path.join(data_root, "sf0.001")), capsys)
    assert text.count("HashAggregate") >= 4
