from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from sluice.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="sluice-tests-")
    session = build_session(
        "sluice-tests", "local[4]",
        {"spark.sql.shuffle.partitions": "8", "spark.ui.showConsoleProgress": "false",
         "spark.checkpoint.dir": scratch, "spark.default.parallelism": "4"},
    )
    session.sparkContext.setCheckpointDir(scratch + "/rdd")
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(tables_dir)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{name}')")
    return con
