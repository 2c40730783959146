"""Session construction and the shared work folder.

Jobs that must write (tables, checkpoints, index versions) write below the
folder named by ``spark.checkpoint.dir``. On a cluster that setting points at
shared storage; the library reads it and never invents a machine-local path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",  # of a repeated JSON key the last value counts
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "supportlake",
                  extra_conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on (UTC, AQE, repeated JSON keys)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``; fails if it is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs that write")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the shared work folder."""
    return f"{work_root(spark)}/supportlake/{job}/{uuid.uuid4().hex}"
