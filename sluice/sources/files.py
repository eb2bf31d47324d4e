"""File readers: tables, headered CSV and Parquet selected by file-name suffix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from sluice.sinks.storage import list_files
from sluice.session import apply_job_settings

# CSV dialect shared by readers and writers: comma separator, fields quoted
# only when needed, inner quotes doubled, null as an empty field, no trimming.
DIALECT = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# On read, an unquoted empty field is null and a quoted empty field ("") is
# empty text.  The parser reports unquoted empty fields as ``nullValue`` and
# quoted ones as ``emptyValue``; a null marker that never occurs in data keeps
# the two apart.
NULL_MARKER = "\u0000"
READ_OPTIONS = {**DIALECT, "multiLine": "true", "nullValue": NULL_MARKER, "emptyValue": "",
                "mode": "FAILFAST"}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder of ``<name>.parquet`` tables.

    Every job reads its tables through here, so this is also where the
    session is pinned to the settings the jobs assume: days and instants are
    UTC throughout the package.
    """
    apply_job_settings(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def text_schema(columns: list[str]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def csv_header(spark: SparkSession, path: str, **options: str) -> list[str]:
    """Column names of a headered CSV; reads only the first line of one file."""
    return spark.read.options(**{**DIALECT, **options}).csv(path).columns


def read_text_csv(spark: SparkSession, path: str, columns: list[str],
                  multi_line: bool = True) -> DataFrame:
    """Read a headered CSV with every column as text, binding columns by header name.

    A header that names a missing or extra column fails the read instead of
    shifting values into the wrong columns; every file's header is checked.
    ``multi_line`` allows quoted line breaks; turn it off for large files known
    to hold none, so that single files can be split across tasks.
    """
    header = csv_header(spark, path)
    if sorted(header) != sorted(columns) or len(set(header)) != len(header):
        raise ValueError(f"CSV header {header} does not match the declared columns {columns}")
    options = {**READ_OPTIONS, "enforceSchema": "false",
               "multiLine": "true" if multi_line else "false"}
    df = spark.read.options(**options).schema(text_schema(header)).csv(path)
    return df.select(*columns)


def read_csv(spark: SparkSession, path: str, schema: StructType | str,
             multi_line: bool = True) -> DataFrame:
    """Read a headered CSV of the package dialect with a declared schema."""
    options = {**READ_OPTIONS, "enforceSchema": "false",
               "multiLine": "true" if multi_line else "false"}
    return spark.read.options(**options).schema(schema).csv(path)


def read_csv_inferred(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Read a headered CSV and infer each column's type from its values.

    Inference scans the data once before the real read; ``sampling_ratio``
    bounds that scan for large inputs.
    """
    options = {**READ_OPTIONS, "inferSchema": "true", "samplingRatio": str(sampling_ratio)}
    options.pop("mode")
    return spark.read.options(**options).csv(path)


def read_parquet_suffix(spark: SparkSession, path: str, suffix: str = "parquet",
                        schema: StructType | str | None = None) -> DataFrame:
    """Read every file of a directory whose name ends in ``suffix`` as one table.

    Selection is by name suffix only and case-sensitive; markers, checksums and
    other files are ignored.  With ``schema`` given, a directory holding no such
    file gives an empty table instead of an error.  Spark never reads files whose
    name starts with ``_`` or ``.``, so one with the suffix is an error.
    """
    hidden = [f.name for f in list_files(spark, path) if f.name.endswith(suffix) and f.name[0] in "_."]
    if hidden:
        raise ValueError(f"Spark skips these files of {path}; rename them: {', '.join(sorted(hidden))}")
    reader = spark.read.option("pathGlobFilter", f"*{suffix}")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
