"""Session settings and the shared folder for stage outputs."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings the jobs are designed for: adaptive execution (runtime broadcast, partition
# coalescing and skew-join splitting), zone-free timestamps, and Arrow for steps that run Python.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    "spark.ui.showConsoleProgress": "false",
    # Column-cleaning expressions are large; constraint inference over them costs planning
    # time and driver memory without enabling any rewrite these jobs need.
    "spark.sql.constraintPropagation.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "libroflow", conf: dict | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). Stage outputs and stream progress live under it, never on local disks."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
    return root.rstrip("/")


def ensure_checkpoint_root(spark: SparkSession) -> str:
    """:func:`checkpoint_root`, or, on a local session that names no checkpoint folder, a new temporary folder set as
    the context's checkpoint directory. On a cluster the setting is required: its machines share no temporary folder."""
    try:
        return checkpoint_root(spark)
    except RuntimeError:
        if not spark.sparkContext.master.startswith("local"):
            raise
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="libroflow-"))
        return checkpoint_root(spark)
