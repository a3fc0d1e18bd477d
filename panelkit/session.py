"""Session settings and the shared working folder.

Jobs that cut lineage, keep streaming progress or write intermediate tables
need a folder every executor can reach.  On a cluster that folder is the one
named by ``spark.checkpoint.dir``; it is only invented here when the session
has none, which is the case for local runs and tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job over the panel wants regardless of cluster size: adaptive
# execution (runtime broadcast of measured-small join sides, skew splitting,
# partition coalescing), ANSI arithmetic and UTC so that zone-less timestamps
# never shift.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_local_session(app_name: str = "panelkit", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the recommended settings and the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def workspace(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-owned tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set, a local run gets a fresh local folder, registered as
    the checkpoint folder so that ``DataFrame.checkpoint`` works; on a cluster
    that is an error, since executors do not share local folders.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if conf_dir:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return _parent_of_checkpoint(current)
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="panelkit-")
    spark.conf.set("spark.checkpoint.dir", local)
    sc.setCheckpointDir(local)
    return local


def _parent_of_checkpoint(path: str) -> str:
    # SparkContext.setCheckpointDir appends a random sub-folder per context.
    stripped = path.rstrip("/")
    if stripped.startswith("file:"):
        stripped = stripped[len("file:"):]
    return os.path.dirname(stripped) or stripped


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the workspace for a job-owned table."""
    return f"{workspace(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpointing(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    workspace(spark)
