"""Where jobs keep intermediate and side-output tables.

On a cluster every task must see the same folder, so jobs use the shared
folder the session names in ``spark.checkpoint.dir`` and never a folder local
to one machine.  Each run takes a fresh, uniquely named subfolder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder: ``spark.checkpoint.dir``, else the context's checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the context's checkpoint folder at ``spark.checkpoint.dir`` and return it."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/orderlens/{name}-{uuid.uuid4().hex[:12]}"


def reloaded(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a fresh shared folder and read back.

    Used between the steps of an iterative job instead of ``checkpoint()``:
    the reloaded table has a one-node lineage, survives lost executors, and
    its size estimate comes from the written files, whereas a checkpoint
    keeps its source plan's estimate, and chains of joins over checkpoints
    multiply those estimates from one step to the next.
    """
    folder = fresh_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)
