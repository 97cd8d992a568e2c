"""Spark session settings the jobs rely on.

All event times are computed and printed in UTC, adaptive query execution
re-plans shuffles at run time, and lineage is cut with reliable checkpoints in
the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects; a cluster may add to them but should keep these.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "shoplens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings in ``SESSION_CONF``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The folder for intermediate tables that all machines share: the session's
    ``spark.checkpoint.dir``. A session on a single machine without that setting gets a
    temporary folder; on a cluster, jobs stop, as no machine could read the others' files."""
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        value = tempfile.mkdtemp(prefix="shoplens-checkpoints-")
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint, so that a lost executor does not
    recompute a long plan and several uses of ``df`` compute it once."""
    root = checkpoint_root(df.sparkSession)
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(root)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of ``spark``.

    Jobs with Python state functions (``streaming.stateful``) run them on the
    executors, which import them from ``shoplens``. When the package is not
    installed there, this zips it on the driver once per application and ships
    it with ``addPyFile``; Spark distributes it to every executor."""
    import os
    import shutil

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="shoplens-package-")
    archive = shutil.make_archive(os.path.join(staging, "shoplens"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="shoplens")
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
