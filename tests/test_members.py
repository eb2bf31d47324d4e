"""Member cleaning on hand-written dirty rows (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sluice.functions.instants import parse_instant
from sluice.operators import members as m
from sluice.plans.members import clean_member_file
from sluice.session import new_work_dir
from sluice.sources.files import read_csv_inferred
from tests.helpers import assert_same_rows

# Made-up sign-ups: bad ages, ID tokens, missing emails, unparseable dates.
DIRTY_CSV = """ID,Name,Age,Email,JoinDate
1,A,30,a@example.com,2023-01-15
ID_2,B,41,b@example.com,2023-02-01 10:30:00
3,C,unknown,c@example.com,2023-03-01
4,D,,d@example.com,2023-04-01
5,E,-5,e@example.com,2023-05-01
6,F,31.5,f@example.com,2023-06-01
ID_ID_6,G, 42,g@example.com,2023-07-01
7,H,90,,2023-08-01
8,I,90,i@example.com,not_a_date
9,J,90,j@example.com,2023-02-30
10,K,90,k@example.com,
,,008,not-an-email,2024-02-29
"""
CLEAN = [
    (1, 30, "a@example.com", dt.date(2023, 1, 15)),
    (2, 41, "b@example.com", dt.date(2023, 2, 1)),
    (3, 27, "c@example.com", dt.date(2023, 3, 1)),
    (4, 27, "d@example.com", dt.date(2023, 4, 1)),
    (5, 27, "e@example.com", dt.date(2023, 5, 1)),
    (6, 27, "f@example.com", dt.date(2023, 6, 1)),
    (6, 27, "g@example.com", dt.date(2023, 7, 1)),
    (None, 8, "not-an-email", dt.date(2024, 2, 29)),
]


def _write(tmp_path, text: str, name: str = "members.csv") -> str:
    folder = tmp_path / "in"
    folder.mkdir(exist_ok=True)
    (folder / name).write_text(text)
    return str(folder)


def test_clean_dirty_file_fills_with_rounded_up_mean_of_kept_rows(spark, tmp_path):
    # Valid kept ages are 30, 41 and 8: ceil(79 / 3) = 27 (26 would be truncation,
    # 63 would mean the mean was taken before dropping rows).
    out = clean_member_file(spark, _write(tmp_path, DIRTY_CSV), str(tmp_path / "out"))
    assert_same_rows(out, CLEAN, ["ID", "Age", "Email", "JoinDate"])


def test_clean_replaces_earlier_output(spark, tmp_path):
    dest = str(tmp_path / "out")
    spark.range(5).write.parquet(dest)
    out = clean_member_file(spark, _write(tmp_path, DIRTY_CSV), dest)
    assert out.count() == len(CLEAN)


def test_header_only_file_gives_no_rows(spark, tmp_path):
    out = clean_member_file(spark, _write(tmp_path, "ID,Name,Age,Email,JoinDate\n"), str(tmp_path / "out"))
    assert out.count() == 0


def test_no_valid_age_fails_clearly(spark, tmp_path):
    text = "ID,Name,Age,Email,JoinDate\n1,A,x,a@example.com,2023-01-01\n"
    with pytest.raises(Exception, match="no valid age"):
        clean_member_file(spark, _write(tmp_path, text), str(tmp_path / "out"))


def test_strict_ids_fail_on_unconvertible_id(spark, tmp_path):
    text = "ID,Name,Age,Email,JoinDate\nid_3,A,30,a@example.com,2023-01-01\n2147483648,B,30,b@example.com,2023-01-01\n"
    src = _write(tmp_path, text)
    lenient = clean_member_file(spark, src, str(tmp_path / "lenient"))
    assert [r.ID for r in lenient.collect()] == [None, None]
    with pytest.raises(Exception, match="32-bit"):
        clean_member_file(spark, src, str(tmp_path / "strict"), strict_ids=True)


def test_header_with_other_columns_fails(spark, tmp_path):
    text = "ID,Name,Age,Mail,JoinDate\n1,A,30,a@example.com,2023-01-01\n"
    with pytest.raises(ValueError, match="does not match"):
        clean_member_file(spark, _write(tmp_path, text), str(tmp_path / "out"))


def test_header_in_other_order_binds_by_name(spark, tmp_path):
    text = "Email,JoinDate,ID,Age,Name\na@example.com,2023-01-01,7,30,A\n"
    out = clean_member_file(spark, _write(tmp_path, text), str(tmp_path / "out"))
    assert_same_rows(out, [(7, 30, "a@example.com", dt.date(2023, 1, 1))])


def test_inferred_types_see_decimal_ages_as_double(spark, tmp_path):
    text = "ID,Name,Age,Email,JoinDate\n1,A,42,a@example.com,2023-01-01\n2,B,31.5,b@example.com,2023-01-02\n"
    df = read_csv_inferred(spark, _write(tmp_path, text))
    assert dict(df.dtypes)["Age"] == "double"
    assert dict(df.dtypes)["ID"] == "int"


def test_valid_ages_are_never_changed_and_digits_only(spark):
    ages = ["0", "007", "999", "12345678901234567890", " 42", "42 ", "-5", "+5", "31.5", "４２", "", None, "4\n"]
    df = spark.createDataFrame([(str(i), a) for i, a in enumerate(ages)], "ID string, Age string")
    kept = {r.Age for r in m.keep_digit_ages(df).collect()}
    assert kept == {"0", "007", "999", "12345678901234567890"}
    stats = m.age_stats(df.where(F.col("Age") != "12345678901234567890")).first()
    assert (stats.valid_sum, stats.valid_count, stats.fill) == (1006, 3, 336)


def test_fill_is_exact_ceiling(spark):
    df = spark.createDataFrame([("1", "1"), ("2", "2"), ("3", "2")], "ID string, Age string")
    assert m.age_stats(df).first().fill == 2  # 5 / 3 = 1.67 -> 2
    df = spark.createDataFrame([("1", "2"), ("2", "4")], "ID string, Age string")
    assert m.age_stats(df).first().fill == 3  # exactly 3, not 4


def test_strip_token_is_case_sensitive_and_non_overlapping(spark):
    df = spark.createDataFrame([("ID_ID_6",), ("id_3",), (" ID_7 ",), ("IID__",), (None,)], "ID string")
    got = [r.ID for r in m.strip_id_token(df).collect()]
    assert got == ["6", "id_3", " 7 ", "I_", None]


def test_cast_id_reports_failures(spark):
    df = spark.createDataFrame([("ID_12",), (" 970 ",), ("12a",), ("N/A",), ("2147483647",), ("-2147483648",),
                                ("2147483648",), (None,), ("+5",)], "ID string")
    got = [(r.ID, r.ok) for r in m.cast_id(df).collect()]
    assert got == [(12, True), (970, True), (None, False), (None, False), (2147483647, True),
                   (-2147483648, True), (None, False), (None, None), (5, True)]


@pytest.mark.parametrize("text,expected", [
    ("2023", dt.datetime(2023, 1, 1)),
    ("2023-05", dt.datetime(2023, 5, 1)),
    ("2023-5-7", dt.datetime(2023, 5, 7)),
    (" 2021-11-29", dt.datetime(2021, 11, 29)),
    ("2023-05-07 10:30", dt.datetime(2023, 5, 7, 10, 30)),
    ("2023-05-07T23:30:00-03:00", dt.datetime(2023, 5, 8, 2, 30)),
    ("2023-05-07T01:00:00+02:00", dt.datetime(2023, 5, 6, 23, 0)),
    ("2023-05-07 10:00:00Z", dt.datetime(2023, 5, 7, 10, 0)),
    ("2023-05-07 10:00:00.1234567", dt.datetime(2023, 5, 7, 10, 0, 0, 123456)),
    ("2023-02-30", None),
    ("2023-13-01", None),
    ("2024-02-29", dt.datetime(2024, 2, 29)),
    ("2023/05/07", None),
    ("07/05/2023", None),
    ("not_a_date", None),
    ("", None),
    (None, None),
    ("2023-05-07 25:00", None),
    ("epoch", None),
    ("20230507", None),
])
def test_parse_instant(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(parse_instant("t").alias("ts")).first()
    got = row.ts
    if got is not None:
        got = got.replace(tzinfo=None)
    assert got == expected


def test_quality_report_laws(spark, tmp_path):
    raw = spark.read.options(header="true").csv(_write(tmp_path, DIRTY_CSV))
    r = m.quality_report(raw).first()
    assert r.input_rows == r.kept_rows + r.bad_join_date + r.missing_email
    assert r.kept_rows == r.valid_ages + r.imputed_ages
    assert (r.kept_rows, r.fill, r.null_ids) == (8, 27, 1)
    assert m.quarantine(raw).count() + r.kept_rows == r.input_rows


def test_work_dirs_come_from_the_session_setting(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert new_work_dir(spark, "x").startswith(root.rstrip("/") + "/")
