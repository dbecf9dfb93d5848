"""Merging a newer extract into a loaded table by key.

The merged table holds, for every key in the extract, the extract's row, and
for every other key the loaded row; keys absent from the extract are never
deleted.  The result is written as a new version and published atomically,
so a failed merge leaves the table as it was, and merging the same extract
twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.catalog import publish


class ConflictingExtract(ValueError):
    """The extract holds two different rows for one key."""


def merged(current: DataFrame, extract: DataFrame, key: str) -> DataFrame:
    """Extract rows for its keys, current rows for the others (both deduplicated)."""
    newer = extract.distinct()
    kept = current.distinct().join(newer.select(key), key, "left_anti")
    return newer.unionByName(kept)


def conflicting_keys(extract: DataFrame, key: str) -> DataFrame:
    """Keys with more than one distinct row in the extract."""
    return extract.distinct().groupBy(key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def upsert(
    spark: SparkSession,
    table: str,
    extract: DataFrame,
    key: str,
    root: str,
    database: str | None = None,
) -> DataFrame:
    """Merge ``extract`` into catalog table ``table`` by ``key`` and return the merged table.

    Raises :class:`ConflictingExtract` (leaving the table unchanged) when the
    extract has two different rows for one key.
    """
    name = f"`{database}`.`{table}`" if database else f"`{table}`"
    bad = conflicting_keys(extract, key).limit(1).collect()
    if bad:
        raise ConflictingExtract(f"extract has conflicting rows for {key} = {bad[0][key]!r}")
    current = spark.table(name)
    result = merged(current, extract.select(*current.columns), key)
    publish(result, table, root, database)
    return spark.table(name)
