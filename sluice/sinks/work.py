"""Intermediate tables of a job, written to the shared work folder."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from sluice.session import new_work_dir
from sluice.sinks.storage import remove_own

_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once and read it back, which cuts its lineage and survives lost executors."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove tables that :func:`stored` returned and nothing reads any more."""
    for table in tables:
        remove_own(table.sparkSession, _FOLDERS.pop(table))
