"""Where jobs keep intermediate and output files.

Jobs that write (conversions, incremental loads, stream checkpoints) need a
folder every executor can reach.  The cluster names one in
``spark.checkpoint.dir``; we read it from the session and never fall back to a
machine-local folder on a cluster.  Only a local-mode session without the
setting gets a private temporary folder, which is what tests run on.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for this session's checkpoints and job output."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that write need a folder "
                "that all executors share"
            )
        configured = tempfile.mkdtemp(prefix="activity-engine-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder path under the shared folder.

    Each call returns a new path, so output written by one run is never mixed
    with another's and nothing has to be deleted first.
    """
    root = shared_dir(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """A filesystem path for a ``file:`` URI, used only for local bookkeeping."""
    return path[len("file:") :] if path.startswith("file:") else path


def materialized(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Cuts the lineage like a checkpoint, but stores columnar, compressed
    files that later passes read with column pruning and filter pushdown.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
