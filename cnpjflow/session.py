"""Where jobs keep intermediate tables and checkpoints.

Jobs that cut lineage (iterative graph jobs) or that need a place for their outputs when the
caller gives none use the folder the cluster names in ``spark.checkpoint.dir``.  Only a local
session (``local[...]`` master, as in tests) without one gets a fresh local folder; on a
cluster a missing setting is an error, because executors cannot share a machine-local folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, creating a local one only if unset."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # SparkContext appends a random sub-folder to the folder it was given; use its parent.
        return os.path.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="cnpjflow-")
    sc.setCheckpointDir(local)
    return local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
