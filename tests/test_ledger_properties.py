"""Keyed-ledger operations against a plain-Python sequential statement of the rules,
on generated ledgers and batches (all values are made up by the generator)."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from sluice.operators import keyed
from tests.helpers import bag

T = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
LEDGER = "dt date, job_id string, run_id string, state string, updated_at timestamp"
BATCHES = "mark_id bigint, batch_no int, " + LEDGER
DAYS = [dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.date(2025, 1, 3)]
JOBS = ["a", "A", "a ", "b"]

day = st.one_of(st.sampled_from(DAYS), st.none())
job = st.one_of(st.sampled_from(JOBS), st.none())
ledger_keys = st.lists(st.tuples(st.sampled_from(DAYS), st.sampled_from(JOBS)), unique=True, max_size=8)
marks = st.lists(st.tuples(st.integers(1, 4), day, job), max_size=14)


def _valid(batch):
    counts = {}
    for _, d, j, _ in batch:
        if d is not None and j is not None:
            counts[(d, j)] = counts.get((d, j), 0) + 1
    return [(d, j, r) for _, d, j, r in batch if d is not None and j is not None and counts[(d, j)] == 1]


def reference_replay(ledger, batches):
    state = {(d, j): r for d, j, r in ledger}
    for number in sorted({b for b, _, _, _ in batches}):
        for d, j, r in _valid([m for m in batches if m[0] == number]):
            state[(d, j)] = r
    return sorted((d, j, r) for (d, j), r in state.items())


def reference_upsert(ledger, batch):
    keys = [(d, j) for _, d, j, _ in batch]
    if any(d is None or j is None for d, j in keys) or len(set(keys)) != len(keys):
        return sorted(ledger)
    new = {(d, j): r for _, d, j, r in batch}
    return sorted([row for row in ledger if (row[0], row[1]) not in new] + [(d, j, r) for (d, j), r in new.items()])


def _frames(spark, ledger_rows, mark_rows):
    ledger = spark.createDataFrame([(d, j, r, "success", T) for d, j, r in ledger_rows], LEDGER)
    batches = spark.createDataFrame(
        [(i, b, d, j, r, "success", T) for i, (b, d, j, r) in enumerate(mark_rows)], BATCHES)
    return ledger, batches


def _rows(df):
    return sorted((r.dt, r.job_id, r.run_id) for r in df.collect())


@settings(max_examples=15, deadline=None)
@given(ledger_keys, marks)
def test_replay_equals_sequential_application(spark, keys, generated):
    ledger_rows = [(d, j, f"old{i}") for i, (d, j) in enumerate(keys)]
    mark_rows = [(b, d, j, f"m{i}") for i, (b, d, j) in enumerate(generated)]
    ledger, batches = _frames(spark, ledger_rows, mark_rows)
    want = reference_replay(ledger_rows, mark_rows)
    assert _rows(keyed.replay_batches(ledger, batches)) == want
    # The result does not depend on how the input is partitioned.
    assert _rows(keyed.replay_batches(ledger.repartition(3), batches.repartition(5))) == want


@settings(max_examples=15, deadline=None)
@given(ledger_keys, marks)
def test_upsert_is_all_or_nothing_and_idempotent(spark, keys, generated):
    ledger_rows = [(d, j, f"old{i}") for i, (d, j) in enumerate(keys)]
    mark_rows = [(1, d, j, f"m{i}") for i, (_, d, j) in enumerate(generated)]
    ledger, batches = _frames(spark, ledger_rows, mark_rows)
    once = keyed.upsert_by_key(ledger, batches)
    assert _rows(once) == reference_upsert(ledger_rows, mark_rows)
    assert bag(keyed.upsert_by_key(once, batches).collect()) == bag(once.collect())


@settings(max_examples=15, deadline=None)
@given(ledger_keys, marks)
def test_insert_never_repeats_a_key(spark, keys, generated):
    ledger_rows = [(d, j, f"old{i}") for i, (d, j) in enumerate(keys)]
    mark_rows = [(1, d, j, f"m{i}") for i, (_, d, j) in enumerate(generated)]
    ledger, batches = _frames(spark, ledger_rows, mark_rows)
    result, refused = keyed.insert_rows(ledger, batches)
    rows = _rows(result)
    assert len({(d, j) for d, j, _ in rows}) == len(rows)
    inserted = {(d, j, r) for _, d, j, r in mark_rows} & set(rows)
    taken = {(d, j) for d, j, _ in ledger_rows}
    assert all((d, j) not in taken for d, j, _ in inserted)
    assert result.count() - len(ledger_rows) + refused.count() == len(mark_rows)
