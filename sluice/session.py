"""Session settings and shared work folders.

Jobs that must materialise intermediate data (to cut lineage, to stage a
replacement, or to land files for a stream) write under the shared folder the
cluster names in ``spark.checkpoint.dir``.  Only a local session without that
setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings the package is built for: UTC wall clock, and adaptive execution
# with skew handling.  Writers that replace only some partitions ask for
# dynamic partition overwrite themselves.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "sluice", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the settings this package expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_settings(spark)
    return spark


def apply_job_settings(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, which every day and instant here assumes.

    Writers that replace only some partitions ask for dynamic partition
    overwrite per write, so the caller's other writes keep their behaviour.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def dynamic_partition_overwrite(spark: SparkSession):
    """Run the enclosed writes with dynamic partition overwrite, then restore the setting.

    An insert that overwrites a table it also reads is only allowed in
    dynamic mode, and that check follows the session setting rather than the
    writer's options.
    """
    return session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic")


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    """Run the enclosed jobs with one session setting changed, then restore it."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir``.

    A local session without the setting gets one fresh temporary folder per
    application.  On a cluster the setting is required, since a machine-local
    folder is not visible to executors.  The folder also becomes the RDD
    checkpoint folder used by ``DataFrame.checkpoint()`` if none is set.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_KEY} is not set; name a folder shared by all executors")
        app = spark.sparkContext.applicationId
        root = _LOCAL_ROOTS.setdefault(app, tempfile.mkdtemp(prefix="sluice-"))
    root = root.rstrip("/")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root + "/rdd")
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the shared root for one run."""
    return f"{shared_root(spark)}/sluice-work/{label}-{uuid.uuid4().hex[:12]}"
