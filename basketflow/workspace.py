"""Where jobs keep their stored tables, reports, models and streaming checkpoints.

Everything lives under the shared folder that the cluster names in ``spark.checkpoint.dir``,
so a lost executor or a restarted driver finds its inputs again. Only on a local master with
no such setting (tests, a laptop) does this module pick a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def storage_root(spark: SparkSession) -> str:
    """The shared storage folder of this session, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        existing = spark.sparkContext.getCheckpointDir()
        if existing:
            return existing.rsplit("/", 1)[0]
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="basketflow-")
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the storage root."""
    return f"{storage_root(spark)}/basketflow/{job}-{uuid.uuid4().hex[:12]}"
