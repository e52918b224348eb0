"""Where jobs keep their intermediate and output tables.

Stage tables and streaming checkpoints go under the shared folder the cluster
names in ``spark.checkpoint.dir`` (or the context's checkpoint directory).
Nothing is written to a machine-local folder unless the session says so.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output, read from the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session may use a local folder; a cluster never does.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if not spark.sparkContext.getCheckpointDir():
        # DataFrame.checkpoint() writes to the context's folder: make it the session's.
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root for one run of ``name``."""
    return f"{work_root(spark)}/mailpulse/{name}/{uuid.uuid4().hex}"
