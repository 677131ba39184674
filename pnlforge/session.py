"""Work folders for jobs that write tables, checkpoints or stream state.

Everything a job writes goes below the shared folder the cluster names in
``spark.checkpoint.dir``. On a cluster that setting must point at shared
storage (HDFS, object store); only a local-mode session without it gets a
fresh folder on this machine, which is the one place such a folder is
shared by all executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if needed.

    Reads ``spark.checkpoint.dir``. When it is unset and the session runs in
    local mode, a new folder is made and registered; a cluster session
    without the setting is refused rather than writing to machine-local disk.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at shared storage for this cluster"
            )
        root = tempfile.mkdtemp(prefix="pnlforge-")
        try:
            spark.conf.set(CHECKPOINT_CONF, root)
        except Exception:
            pass
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder below the checkpoint root that no other run uses."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(spark: SparkSession, name: str) -> str:
    """The stored location of a published table: ``<checkpoint root>/warehouse/<name>``."""
    return f"{checkpoint_root(spark)}/warehouse/{name}"
