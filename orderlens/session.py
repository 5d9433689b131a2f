"""Spark session settings and shared storage locations."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time so dates and RFC 3339 text do
# not depend on the host, and adaptive execution so Spark can coalesce small
# shuffle partitions, switch joins to broadcast when a side proves small at run
# time and split skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}

OUTPUT_DIR_CONF = "spark.orderlens.outputDir"


def build_session(master: str | None = None, app_name: str = "orderlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder used to cut lineage.

    Reads ``spark.checkpoint.dir`` (or the SparkContext's checkpoint folder).
    Only a local session without one gets a fresh private folder; a cluster
    must name a shared folder, because executors on other hosts cannot see a
    machine-local one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="orderlens-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_dir(spark: SparkSession) -> str:
    """Base folder for exports and stored tables written by the packaged jobs.

    ``spark.orderlens.outputDir`` when set, else a folder beside the checkpoint
    data.  Each call returns the configured base; jobs add their own names.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/orderlens-output"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below :func:`output_dir` for one run of a job."""
    return f"{output_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def finished(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` ran to its end."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)
