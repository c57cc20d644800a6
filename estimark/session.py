"""Session construction and shared-storage settings."""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "estimark") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    On a cluster the session normally already exists; this helper is for
    local runs and tests.  Adaptive execution is kept on so that joins
    against small per-group tables are broadcast only when their measured
    size is under Spark's threshold, and skewed shuffles are split.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared checkpoint folder named by the cluster in ``spark.checkpoint.dir``.

    A folder given to the Spark context serves as well.  When neither is set, a
    local session gets a fresh temporary folder, recorded so that later calls
    agree; a cluster has no folder that all executors see, so that is an error.
    """
    context = spark.sparkContext
    current = spark.conf.get(CHECKPOINT_KEY, None) or context.getCheckpointDir()
    if not current:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="estimark-ckpt-")
        spark.conf.set(CHECKPOINT_KEY, current)
    if not context.getCheckpointDir():
        context.setCheckpointDir(current)
    return current


def scratch_path(spark: SparkSession, name: str) -> str:
    """A sub-folder of the shared checkpoint folder for written side tables."""
    return os.path.join(checkpoint_dir(spark), name)
