"""The cluster-shared working folder that jobs use for checkpoints and scratch output."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``), which the cluster shares.

    The SparkContext is pointed at it too, so ``DataFrame.checkpoint()`` works. Only a local
    session without a setting gets a fresh local folder; a cluster session without one is an error.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not (sc.master or "").startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="tallyport-")
    sc.setCheckpointDir(folder)
    return folder


def checkpointed(df):
    """``df`` materialised in the shared checkpoint folder, with its lineage cut."""
    shared_dir(df.sparkSession)
    return df.checkpoint()
