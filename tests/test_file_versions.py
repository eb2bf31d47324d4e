"""Corrected and awaited files as streams, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from sluice.streaming import awaited, corrections
from sluice.streaming.corrections import compact, current_lines, ingest_corrections

UTC = dt.timezone.utc


def _at(day: int, second: int = 0) -> dt.datetime:
    return dt.datetime(2025, 1, day, 12, 0, second % 60, tzinfo=UTC) + dt.timedelta(minutes=second // 60)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _lines(key: str, day: int, n: int) -> list[tuple]:
    return [(key, i + 1, 100 * day + i, dt.date(2025, 1, day), _at(day)) for i in range(n)]


def test_the_newest_version_of_a_file_replaces_all_its_lines(spark, tmp_path):
    source, table, ckpt = (str(tmp_path / n) for n in ("landed", "deliveries", "ckpt"))

    def land(*versions: list[tuple]) -> None:
        spark.createDataFrame([row for v in versions for row in v], corrections.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        _run(ingest_corrections(spark.readStream.schema(corrections.LINE_SCHEMA).parquet(source), table, ckpt))

    def held() -> dict:
        return {k: sorted(r.product_id for r in rows) for k, rows in _by_key(current_lines(spark, table).collect()).items()}

    land(_lines("a", 2, 3), _lines("b", 2, 2), _lines("A", 2, 1))
    land(_lines("a", 5, 1))  # shorter
    land(_lines("b", 1, 4), _lines("c", 3, 1), _lines("c", 4, 2))  # an old version comes late; two versions at once
    want = {"a": [500], "b": [200, 201], "A": [200], "c": [400, 401]}
    assert held() == want
    _run(ingest_corrections(spark.readStream.schema(corrections.LINE_SCHEMA).parquet(source), table, ckpt))
    compact(spark, table)
    assert held() == want
    land([("b", None, None, None, _at(9))], _lines("a", 3, 5))  # a file that is empty now; another late version
    want.pop("b")
    assert held() == want
    compact(spark, table)
    compact(spark, table)
    assert held() == want


def _by_key(rows) -> dict:
    out: dict[str, list] = {}
    for r in rows:
        out.setdefault(r.file_key, []).append(r)
    return out


def test_a_replayed_batch_changes_nothing(spark, tmp_path):
    table = str(tmp_path / "deliveries")
    assert current_lines(spark, table).count() == 0
    compact(spark, table)
    batch = spark.createDataFrame(_lines("a", 2, 3), corrections.LINE_SCHEMA)
    for _ in range(2):
        corrections.store_versions(batch, 0, table)
        assert current_lines(spark, table).count() == 3


@pytest.mark.parametrize("restart", [False, True])
def test_awaited_files_are_reported_once(spark, tmp_path, restart):
    objects, asked, table, ckpt = (str(tmp_path / n) for n in ("objects", "requests", "reports", "ckpt"))
    schema = ("bucket string, object_key string, awaited_from timestamp", "bucket string, object_key string, modified_at timestamp")

    def land(requests: list[tuple], arrivals: list[tuple]) -> None:
        spark.createDataFrame(requests, schema[0]).coalesce(1).write.mode("append").parquet(asked)
        spark.createDataFrame(arrivals, schema[1]).coalesce(1).write.mode("append").parquet(objects)

    def run() -> Counter:
        streams = [spark.readStream.schema(s).option("maxFilesPerTrigger", "1").parquet(p) for s, p in zip(schema, (asked, objects), strict=True)]
        _run(awaited.report_awaited(awaited.await_files(*streams), table, ckpt))
        return Counter((r.object_key, r.outcome, r.arrived_at is None) for r in spark.read.schema(awaited.REPORT_SCHEMA).parquet(table).collect())

    land([("b", "in time", _at(2)), ("b", "in time", _at(2)), ("b", "late", _at(2)), ("b", "Never", _at(2)), (None, "no bucket", _at(2)), ("b", "edge", _at(2))],
         [("b", "in time", _at(2, 10)), ("b", "before", _at(1)), ("b", "never", _at(2, 1)), ("c", "late", _at(2)), ("b", "edge", _at(2, 30))])
    if restart:
        assert run() == {("in time", "arrived", False): 1, ("edge", "arrived", False): 1}
    land([("b", "before", _at(2, 50))], [("b", "late", _at(2, 31))])
    if restart:
        run()
    land([("b", "open", _at(2, 300))], [("b", "x", _at(2, 300))])
    want = {("in time", "arrived", False): 1, ("edge", "arrived", False): 1, ("before", "arrived", False): 1, ("late", "overdue", True): 1, ("Never", "overdue", True): 1, ("no bucket", "overdue", True): 1}
    assert run() == want  # the last request is still open
    land([("", "", _at(9))], [("", "", _at(9))])
    assert run() == want | {("open", "overdue", True): 1, ("", "arrived", False): 1}
    assert run() == want | {("open", "overdue", True): 1, ("", "arrived", False): 1}
