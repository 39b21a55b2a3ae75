"""Session helpers: storage for written tables and checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate and result tables below it, so every executor
    can read them.  The setting is read from the session, then from the
    context's checkpoint directory.  When neither is set and Spark runs in
    local mode, a fresh local folder is registered as the checkpoint
    directory; on a cluster an absent setting is an error, because a
    machine-local folder is not visible to the executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    sc = spark.sparkContext
    if root:
        return root
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="barcast-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the checkpoint root for one run."""
    root = checkpoint_root(spark)
    return os.path.join(root, "barcast", name, uuid.uuid4().hex)
