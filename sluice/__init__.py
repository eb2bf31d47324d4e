"""sluice: clean, publish and load tabular data with Spark.

The package turns dirty text exports into typed tables, moves them between files,
object stores and SQL databases, keeps keyed tables correct across reruns, builds
dated snapshots and calendars of expected runs, and ingests files as they land.

Everything is a DataFrame transformation or a Spark writer; no row data passes
through the driver.

Layout
------
functions   column expressions (parsing, validation, date keys, schedules)
operators   DataFrame -> DataFrame transformations
sources     readers (CSV, Parquet by file suffix, JDBC)
sinks       writers (Parquet, CSV dialect, JDBC, publishing, keyed tables)
plans       end-to-end jobs that read a folder of tables and return a result
streaming   Structured Streaming ingestion jobs
"""

__version__ = "0.1.0"
