"""Session settings the jobs rely on, and the shared scratch area for outputs and checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Events, dates and fingerprints are defined in UTC; pin the session zone."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Outputs of jobs that must write a table (and stream checkpoints) go below it, so they
    survive the loss of any executor.  Only a local-mode session without the setting (as in
    tests) gets a scratch folder, registered as its checkpoint dir; on a cluster a missing
    setting is an error, since a machine-local folder would not survive a lost node.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder (for example on HDFS or S3)")
        root = tempfile.mkdtemp(prefix="lakepulse-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
