"""Session settings the operators rely on, and where jobs keep their files."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Render and truncate times in UTC, whatever the machine's zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; where it is unset, a fresh local one in local mode only."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not spark.sparkContext.master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all machines share")
    base = configured or tempfile.mkdtemp(prefix="axlerate-")
    spark.sparkContext.setCheckpointDir(base)
    return spark.sparkContext.getCheckpointDir() or base


def job_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared checkpoint folder for one run of a job."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
