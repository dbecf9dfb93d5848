"""Publishing tables in the session catalog without exposing partial writes.

A table's rows are written as a new, uniquely named version that no reader
knows about; readers use a view under the table's own name.  Only when the
write has finished is the view altered to show the new version, which is one
change in the catalog.  A job stopped part-way therefore leaves every table
either as it was or fully replaced, and a rerun needs no cleanup.  Superseded
versions stay in place for a retention job to remove.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def qualified(name: str, database: str | None) -> str:
    return f"`{database}`.`{name}`" if database else f"`{name}`"


def table_exists(spark: SparkSession, name: str, database: str | None = None) -> bool:
    return spark.catalog.tableExists(name, database) if database else spark.catalog.tableExists(name)


def show_version(spark: SparkSession, name: str, version: str, database: str | None = None) -> None:
    """Make view ``name`` read table ``version``, in one change if the view exists.

    A plain table of that name, as other loads may have left, is first renamed to a
    version of its own.  It keeps its rows, and gets its name back if the view can't be made.
    """
    view = f"VIEW {qualified(name, database)} AS SELECT * FROM {qualified(version, database)}"
    if not table_exists(spark, name, database):
        spark.sql(f"CREATE {view}")
    elif spark.catalog.getTable(qualified(name, database)).tableType == "VIEW":
        spark.sql(f"ALTER {view}")
    else:
        earlier = f"{name}_v_{uuid.uuid4().hex}"
        spark.sql(f"ALTER TABLE {qualified(name, database)} RENAME TO {qualified(earlier, database)}")
        try:
            spark.sql(f"CREATE {view}")
        except Exception:
            spark.sql(f"ALTER TABLE {qualified(earlier, database)} RENAME TO {qualified(name, database)}")
            raise


def publish(
    df: DataFrame,
    name: str,
    root: str,
    database: str | None = None,
    bucket_by: str | None = None,
    buckets: int | None = None,
    partition_by: str | None = None,
) -> str:
    """Write ``df`` as a new version of table ``name`` under ``root`` and show it to readers.

    With ``bucket_by``, the version is written bucketed and sorted on that
    column into ``buckets`` files per writer, so joins between tables
    bucketed alike on the join key need no exchange.  With ``partition_by``, rows
    lie in one folder per value of that column, and a filter on it reads no others.
    Returns the version folder.
    """
    spark = df.sparkSession
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    number = uuid.uuid4().hex
    version, location = f"{name}_v_{number}", f"{root.rstrip('/')}/{name}/v-{number}"
    writer = df.write.mode("errorifexists").format("parquet").option("path", location)
    if bucket_by is not None:
        writer = writer.bucketBy(buckets or 8, bucket_by).sortBy(bucket_by)
    if partition_by is not None:
        writer = writer.partitionBy(partition_by)
    writer.saveAsTable(qualified(version, database))
    show_version(spark, name, version, database)
    return location
