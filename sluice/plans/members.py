"""Member jobs over a folder of tables holding ``member_rows``.

Each job takes the session and the folder and returns a DataFrame; parameters
have defaults so the jobs can be run as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import members as m
from sluice.operators import profiles
from sluice.session import new_work_dir
from sluice.sinks.storage import remove_own
from sluice.sinks.jdbc import load_jdbc
from sluice.sinks.publish import publish_numbered_parts
from sluice.sources.files import read_parquet_suffix, read_table, read_text_csv
from sluice.sources.jdbc import read_jdbc

TABLE = "member_rows"
# Fill text for the text-level age repairs.
AGE_FILL_TEXT = "45"


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TABLE)


def drop_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.drop_columns(_raw(spark, tables_dir), m.NAME)


def normalise_in_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.normalise_text_columns(_raw(spark, tables_dir))


def parseable_join_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.keep_parseable(_raw(spark, tables_dir))


def with_email_and_join_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.require_columns(_raw(spark, tables_dir))


def digit_ages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.keep_digit_ages(_raw(spark, tables_dir))


def join_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.parse_join_timestamp(_raw(spark, tables_dir))


def ages_with_invalid_replaced(spark: SparkSession, tables_dir: str, fill: str = AGE_FILL_TEXT) -> DataFrame:
    return m.replace_invalid_age(_raw(spark, tables_dir), fill)


def ages_with_nulls_filled(spark: SparkSession, tables_dir: str, fill: str = AGE_FILL_TEXT) -> DataFrame:
    return m.fill_null_age(_raw(spark, tables_dir), fill)


def ids_without_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.strip_id_token(_raw(spark, tables_dir))


def ids_as_integers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.cast_id(_raw(spark, tables_dir))


def join_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.cast_join_date(_raw(spark, tables_dir))


def valid_age_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.age_stats(_raw(spark, tables_dir)).select("valid_sum")


def valid_age_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.age_stats(_raw(spark, tables_dir)).select("valid_count")


def age_fill_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.age_stats(_raw(spark, tables_dir)).select("fill")


def imputed_ages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.impute_ceil_mean(_raw(spark, tables_dir))


def cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.quality_report(_raw(spark, tables_dir))


def conflicting_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.id_conflicts(m.clean_members(_raw(spark, tables_dir)))


def latest_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.latest_registrations(_raw(spark, tables_dir))


def unconvertible_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.id_cast_failures(_raw(spark, tables_dir))


def dropped_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.quarantine(_raw(spark, tables_dir))


def raw_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.column_profile(_raw(spark, tables_dir), m.RAW_COLUMNS)


def kept_age_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.valid_age_quantiles(_raw(spark, tables_dir))


def clean_member_file(spark: SparkSession, source: str, dest: str, strict_ids: bool = False,
                      multi_line: bool = True) -> DataFrame:
    """Clean a member CSV into a Parquet dataset at ``dest`` and return what was written.

    The file is read with every column as text and columns bound by header
    name.  One pass parses every row into a staging dataset under the shared
    work folder; the fill value is then an aggregate over two staged columns,
    and the final rows are written from the staging copy, replacing ``dest``
    as a whole.  The CSV is scanned once, and ``dest`` is only touched once
    the new rows exist in full.  With ``multi_line`` off, for files known to hold
    no quoted line breaks, one large file is split across tasks.
    """
    staging = new_work_dir(spark, "members-staged")
    m.stage_members(read_text_csv(spark, source, m.RAW_COLUMNS, multi_line)).write.parquet(staging)
    cleaned = m.finish_members(spark.read.parquet(staging), strict_ids=strict_ids)
    cleaned.write.mode("overwrite").parquet(dest)
    remove_own(spark, staging)
    return spark.read.parquet(dest).select(
        F.col(m.ID).cast("int"), F.col(m.AGE).cast("int"), m.EMAIL, F.col(m.JOIN_DATE).cast("date")
    )


def clean_publish_load(spark: SparkSession, source: str, written: str, publish_to: str, name: str,
                       parts: int, jdbc_url: str, table: str, mode: str = "errorifexists",
                       properties: dict[str, str] | None = None) -> DataFrame:
    """Clean a member CSV, publish it as numbered parts and load it into one SQL table.

    The cleaned Parquet at ``written`` is read, never moved: it is published
    as ``<name>_1.parquet`` .. ``<name>_<parts>.parquet`` under ``publish_to``
    (replacing everything there), and the published objects are loaded into
    ``table`` in one distributed write that by default fails if the table
    exists.  Returns the table's rows, read back.
    """
    clean_member_file(spark, source, written)
    publish_numbered_parts(spark.read.parquet(written), publish_to, name, parts)
    load_jdbc(read_parquet_suffix(spark, publish_to), jdbc_url, table, mode, properties=properties)
    return read_jdbc(spark, jdbc_url, table, properties=properties).select(m.ID, m.AGE, m.EMAIL, m.JOIN_DATE)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables as views named like the tables) that
# states each job's result independently of the Spark code; tests compare them.
_WS = "' ' || chr(9) || chr(13) || chr(10)"
_INSTANT_RE = (r"^([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2}))?)?"
               r"(?:[T ]([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2})(?:\.([0-9]+))?)?"
               r"(Z|[+-][0-9]{2}:[0-9]{2})?)?$")


def _instant_sql(col: str) -> str:
    t = f"trim({col}, {_WS})"

    def g(n: int) -> str:
        return f"regexp_extract({t}, '{_INSTANT_RE}', {n})"

    def num(n: int, default: int) -> str:
        return f"coalesce(CAST(nullif({g(n)}, '') AS INTEGER), {default})"

    micros = f"CAST(rpad(left({g(7)}, 6), 6, '0') AS BIGINT)"
    zone = g(8)
    offset = (f"CASE WHEN {zone} IN ('', 'Z') THEN 0 ELSE "
              f"(CASE WHEN left({zone}, 1) = '-' THEN -1 ELSE 1 END) * "
              f"(CAST(substr({zone}, 2, 2) AS INTEGER) * 60 + CAST(substr({zone}, 5, 2) AS INTEGER)) END")
    sec = num(6, 0)
    base = f"try(make_timestamp(CAST({g(1)} AS INTEGER), {num(2, 1)}, {num(3, 1)}, {num(4, 0)}, {num(5, 0)}, 0))"
    return (f"(CASE WHEN regexp_full_match({t}, '{_INSTANT_RE}') AND ({sec} < 60 OR ({sec} = 60 AND {micros} = 0)) "
            f"THEN ({base} + to_microseconds({sec} * 1000000 + {micros}) - to_minutes({offset})) "
            f"AT TIME ZONE 'UTC' END)")


def _int32_sql(col: str) -> str:
    t = f"trim({col}, {_WS})"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN try_cast({t} AS INTEGER) END)"


_VALID = "coalesce(regexp_full_match(Age, '[0-9]+'), false)"
_KEPT = f"(Email IS NOT NULL AND {_instant_sql('JoinDate')} IS NOT NULL)"
_CLEAN_ID = _int32_sql("replace(ID, 'ID_', '')")
_FILL_OVER = ("(SELECT CAST((sum(CAST(Age AS HUGEINT)) + count(*) - 1) // count(*) AS INTEGER) "
              "FROM member_rows WHERE {where})")

DROP_NAME_SQL = "SELECT ID, Age, Email, JoinDate FROM member_rows"
NORMALISE_IN_PLACE_SQL = (f"SELECT replace(ID, 'ID_', '') AS ID, Name, Age, Email, "
                          f"{_instant_sql('JoinDate')} AS JoinDate FROM member_rows")
PARSEABLE_JOIN_DATES_SQL = f"SELECT * FROM member_rows WHERE {_instant_sql('JoinDate')} IS NOT NULL"
WITH_EMAIL_AND_JOIN_DATE_SQL = "SELECT * FROM member_rows WHERE Email IS NOT NULL AND JoinDate IS NOT NULL"
DIGIT_AGES_SQL = f"SELECT * FROM member_rows WHERE {_VALID}"
JOIN_TIMESTAMPS_SQL = f"SELECT ID, JoinDate, {_instant_sql('JoinDate')} AS join_ts FROM member_rows"
AGES_WITH_INVALID_REPLACED_SQL = (f"SELECT ID, CASE WHEN regexp_matches(Age, '[^0-9]') THEN '{AGE_FILL_TEXT}' "
                                  f"ELSE Age END AS Age FROM member_rows")
AGES_WITH_NULLS_FILLED_SQL = (f"SELECT ID, Name, coalesce(Age, '{AGE_FILL_TEXT}') AS Age, Email, JoinDate "
                              f"FROM member_rows")
IDS_WITHOUT_TOKEN_SQL = "SELECT ID AS raw_id, replace(ID, 'ID_', '') AS ID FROM member_rows"
IDS_AS_INTEGERS_SQL = (f"SELECT ID AS raw_id, {_CLEAN_ID} AS ID, "
                       f"CASE WHEN ID IS NULL THEN NULL ELSE {_CLEAN_ID} IS NOT NULL END AS ok FROM member_rows")
JOIN_DAYS_SQL = f"SELECT ID, CAST({_instant_sql('JoinDate')} AS DATE) AS JoinDate FROM member_rows"
VALID_AGE_SUM_SQL = f"SELECT CAST(sum(CASE WHEN {_VALID} THEN CAST(Age AS HUGEINT) END) AS BIGINT) AS valid_sum FROM member_rows"
VALID_AGE_COUNT_SQL = f"SELECT count(*) FILTER (WHERE {_VALID}) AS valid_count FROM member_rows"
AGE_FILL_VALUE_SQL = f"SELECT {_FILL_OVER.format(where=_VALID)} AS fill"
IMPUTED_AGES_SQL = (f"SELECT ID, CASE WHEN {_VALID} THEN CAST(Age AS INTEGER) "
                    f"ELSE {_FILL_OVER.format(where=_VALID)} END AS Age FROM member_rows")
CLEAN_MEMBERS_SQL = (f"SELECT {_CLEAN_ID} AS ID, CASE WHEN {_VALID} THEN CAST(Age AS INTEGER) "
                     f"ELSE {_FILL_OVER.format(where=_VALID + ' AND ' + _KEPT)} END AS Age, Email, "
                     f"CAST({_instant_sql('JoinDate')} AS DATE) AS JoinDate FROM member_rows WHERE {_KEPT}")
CLEANING_REPORT_SQL = f"""
WITH r AS (
  SELECT *, CASE WHEN {_instant_sql('JoinDate')} IS NULL THEN 'bad_join_date'
                 WHEN Email IS NULL THEN 'missing_email' END AS reason
  FROM member_rows)
SELECT count(*) AS input_rows,
       count(*) FILTER (WHERE reason IS NULL) AS kept_rows,
       count(*) FILTER (WHERE reason = 'bad_join_date') AS bad_join_date,
       count(*) FILTER (WHERE reason = 'missing_email') AS missing_email,
       count(*) FILTER (WHERE reason IS NULL AND {_VALID}) AS valid_ages,
       count(*) FILTER (WHERE reason IS NULL AND NOT {_VALID}) AS imputed_ages,
       CAST((sum(CASE WHEN reason IS NULL AND {_VALID} THEN CAST(Age AS HUGEINT) END)
             + count(*) FILTER (WHERE reason IS NULL AND {_VALID}) - 1)
            // nullif(count(*) FILTER (WHERE reason IS NULL AND {_VALID}), 0) AS INTEGER) AS fill,
       count(*) FILTER (WHERE reason IS NULL AND {_CLEAN_ID} IS NULL) AS null_ids
FROM r"""
CONFLICTING_IDS_SQL = (f"SELECT ID, count(*) AS n_rows FROM ({CLEAN_MEMBERS_SQL}) c "
                       f"GROUP BY ID HAVING ID IS NULL OR count(*) > 1")
REGISTRATIONS_SQL = f"""
SELECT {_CLEAN_ID} AS ID, CASE WHEN {_VALID} THEN CAST(Age AS INTEGER)
       ELSE {_FILL_OVER.format(where=_VALID + ' AND ' + _KEPT)} END AS Age,
       Email, {_instant_sql('JoinDate')} AS joined_at, Name
FROM member_rows WHERE {_KEPT}"""
LATEST_REGISTRATIONS_SQL = f"""
SELECT ID, Age, Email, JoinDate FROM (
  SELECT ID, Age, Email, CAST(joined_at AS DATE) AS JoinDate,
         row_number() OVER (PARTITION BY ID ORDER BY joined_at DESC, Email DESC, Age DESC) AS place
  FROM ({REGISTRATIONS_SQL}))
WHERE ID IS NOT NULL AND place = 1"""
UNCONVERTIBLE_IDS_SQL = (f"SELECT ID, Email, JoinDate FROM member_rows "
                         f"WHERE {_KEPT} AND ID IS NOT NULL AND {_CLEAN_ID} IS NULL")
DROPPED_ROWS_SQL = f"""
SELECT * FROM (
  SELECT ID, Name, Age, Email, JoinDate,
         CASE WHEN {_instant_sql('JoinDate')} IS NULL THEN 'bad_join_date'
              WHEN Email IS NULL THEN 'missing_email' END AS reason
  FROM member_rows) WHERE reason IS NOT NULL"""
