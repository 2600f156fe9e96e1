"""Spark session settings the jobs rely on.

All sensor times are UTC, so every job pins the session time zone.  Adaptive query
execution stays on: it coalesces small shuffle partitions, splits skewed join
partitions (one sensor can send a large share of all readings) and turns a sort-merge
join into a broadcast join only after measuring the smaller side at runtime.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RUNTIME_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    # Many files are looked up by a few tasks; by default every file is a task with a result of its own.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "32",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
}


def build_session(app_name: str = "sensorlake", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster, leave ``master`` unset and let ``spark-submit`` decide.  The web UI
    stays off: the jobs are batch and streaming programs, not interactive sessions.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in RUNTIME_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings to a session someone else built."""
    for key, value in RUNTIME_CONF.items():
        spark.conf.set(key, value)
    return spark


def is_one_process(master: str) -> bool:
    return master == "local" or master.startswith("local[")


def shared_dir(spark: SparkSession) -> str:
    """Folder for tables and checkpoints that must outlive a task or an executor.

    The cluster names a shared folder in ``spark.checkpoint.dir``; it is used as is.
    Only when it is unset and Spark runs in one process (local runs and tests) a fresh
    local folder is made and registered, so that later calls in the same session agree.
    On a cluster every machine would write to a disk of its own, so that is an error.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not is_one_process(sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="sensorlake-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder, for one run of one job."""
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    path = f"{base}/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
