"""Session helpers: building a session and locating shared scratch storage.

Iterative jobs cut their lineage with reliable checkpoints and some jobs write
models or exports.  Both go below the folder the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting gets a
private temporary folder, so that notebooks and tests work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "meridian", shuffle_partitions: int = 8,
                  extra: dict | None = None, driver_memory: str = "8g") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume: UTC, AQE on, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", driver_memory)
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, also set on the SparkContext.

    Reads ``spark.checkpoint.dir`` (a setting fixed when the application starts).
    When it is unset and the session runs in local mode, a fresh temporary folder
    is set on the SparkContext instead; on a cluster an unset value is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a shared folder before running iterative jobs")
        configured = tempfile.mkdtemp(prefix="meridian-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A path below the shared checkpoint folder for outputs of one run; Spark's writers create it."""
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/meridian-work/{name}-{uuid.uuid4().hex[:12]}"
