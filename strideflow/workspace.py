"""Where jobs write their outputs.

Every run writes into a fresh folder under the shared folder named by the
session's ``spark.checkpoint.dir``, so executors on any node can read what an
earlier stage wrote and lineage can be cut with ``checkpoint()``. Only a local
session without that setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of the cluster; set up a private one only in local mode."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        current = spark.sparkContext.getCheckpointDir()
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that every executor can reach")
    folder = tempfile.mkdtemp(prefix="strideflow-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A folder name no earlier run has used, below the shared folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/strideflow/{kind}/{stamp}-{uuid.uuid4().hex[:12]}"
