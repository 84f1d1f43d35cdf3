"""Session settings the jobs rely on, and shared scratch folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Planner settings for word discovery.  Every per-block join is keyed by the
# block's partition slot first and a block is bounded by the block size, so
# co-partitioning on that prefix cannot create unbounded skew; it keeps the
# n-gram occurrences from being shuffled a second time.
JOB_CONF = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def tune(spark: SparkSession) -> SparkSession:
    """Apply :data:`JOB_CONF` to the session (runtime SQL settings only)."""
    for k, v in JOB_CONF.items():
        spark.conf.set(k, v)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    In local mode, where no such folder is set, a fresh local folder is
    registered; on a cluster an unset checkpoint folder is an error, since a
    machine-local path is not visible to every executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="lexiforge-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path under the checkpoint folder."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write frame as Parquet to a new folder under the shared checkpoint folder, and read it again.

    Like checkpoint(), this cuts the lineage and survives lost executors; the
    columns are compressed, which checkpoint() doesn't do. The folder stays
    for as long as the caller may use the result.
    """
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
