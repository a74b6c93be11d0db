"""Where jobs keep checkpoints and the tables they create."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints, from ``spark.checkpoint.dir``.

    On a local session without that setting a fresh temporary folder is set as
    the checkpoint directory; on a cluster the setting is required, since
    executors cannot see a machine-local folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="gustline-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run's tables and checkpoints."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def new_table_name(name: str) -> str:
    """A catalog table name that no earlier run used."""
    return f"{name}_{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet in a fresh shared folder and read it back.

    For plans that use the same expensive rows (decoded messages) more than
    once: the work is done a single time, lineage is cut so a lost executor
    does not redo it, and later reads prune columns and push filters.
    """
    path = new_workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
