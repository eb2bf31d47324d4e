"""File-system operations through Hadoop's FileSystem API.

Going through the session's Hadoop configuration means the same code works for
local files, HDFS and object stores (``s3a://``) with the credentials Spark
already uses.  These helpers only list, rename and remove; removal is used
solely for folders and files the calling job created itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    path: str
    name: str
    size: int
    modified_ms: int
    is_dir: bool


def _fs_and_path(spark: SparkSession, uri: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(conf), path


def exists(spark: SparkSession, uri: str) -> bool:
    fs, path = _fs_and_path(spark, uri)
    return bool(fs.exists(path))


def list_files(spark: SparkSession, uri: str) -> list[FileEntry]:
    """Direct children of a folder, sorted by name; empty when it does not exist."""
    fs, path = _fs_and_path(spark, uri)
    if not fs.exists(path):
        return []
    entries = [
        FileEntry(str(s.getPath().toString()), str(s.getPath().getName()), int(s.getLen()),
                  int(s.getModificationTime()), bool(s.isDirectory()))
        for s in fs.listStatus(path)
    ]
    return sorted(entries, key=lambda e: e.name)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, src_path = _fs_and_path(spark, src)
    _, dst_path = _fs_and_path(spark, dst)
    if not fs.rename(src_path, dst_path):
        raise OSError(f"could not rename {src} to {dst}")


def remove_own(spark: SparkSession, uri: str) -> None:
    """Remove a file or folder that the calling job created in this run."""
    fs, path = _fs_and_path(spark, uri)
    fs.delete(path, True)


def touch(spark: SparkSession, uri: str) -> None:
    """Create an empty marker file (its parent folders as needed)."""
    fs, path = _fs_and_path(spark, uri)
    fs.create(path, True).close()


def set_modified(spark: SparkSession, uri: str, modified_ms: int) -> bool:
    """Set a file's modification time where the file system supports it.

    Returns False on stores that do not (object stores set the time when an
    object is written).
    """
    fs, path = _fs_and_path(spark, uri)
    try:
        fs.setTimes(path, int(modified_ms), -1)
        return True
    except Exception:
        return False
