"""Tables that streams extend or replace batch by batch.

Each batch goes to a folder of its own, which counts only once it is listed,
in a single small file.  A batch that is repeated after a failure gets a new
folder, and the first one listed stays valid.  Nothing is overwritten, so
readers always see whole batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Batches after which a growing table is merged into one folder.
MERGE_AFTER = 50


def _list(spark: SparkSession, target: str, first: int, last: int, path: str) -> None:
    row = spark.createDataFrame([(first, last, path)], "first bigint, last bigint, path string")
    row.coalesce(1).write.mode("append").parquet(f"{target}/batches")


def commit_batch(rows: DataFrame, target: str, batch_id: int) -> None:
    """Store ``rows`` as batch ``batch_id`` of the table at ``target``."""
    path = f"{target}/rows-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    _list(rows.sparkSession, target, batch_id, batch_id, path)


def batch_folders(spark: SparkSession, target: str, before: int | None = None) -> list[str]:
    """Folders that together hold every batch once, the newest first; only batches below ``before`` if given."""
    listed = sorted(map(tuple, spark.read.parquet(f"{target}/batches").collect()), key=lambda b: (-b[1], b[0], b[2]))
    folders, covered = [], before
    for first, last, path in listed:
        if covered is None or last < covered:
            folders.append(path)
            covered = first
    return folders


def read_batches(spark: SparkSession, target: str, before: int | None = None) -> DataFrame:
    """Rows of all batches."""
    return spark.read.parquet(*batch_folders(spark, target, before))


def read_newest(spark: SparkSession, target: str) -> DataFrame:
    """Rows of the newest batch, for tables that each batch replaces."""
    return spark.read.parquet(batch_folders(spark, target)[0])


def merge_batches(spark: SparkSession, target: str, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Store ``merge`` of all batches in one folder, if there are many, so that later reads stay short."""
    if len(batch_folders(spark, target)) < MERGE_AFTER:
        return
    last = spark.read.parquet(f"{target}/batches").agg(F.max("last")).first()[0]
    path = f"{target}/rows-{uuid.uuid4().hex}"
    merge(read_batches(spark, target)).write.parquet(path)
    _list(spark, target, 0, last, path)
