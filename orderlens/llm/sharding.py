"""Shards of near-equal size by sampled splitters.

Documents are ordered by a hash of their text, so equal texts stand together.
Splitters cut this order into many small ranges: a sample of keys is drawn in
which a document's chance grows with its size, and its quantiles become the
boundaries.  The ranges are then measured over all documents.  A range that
came out too full is subdivided by text.  Only a text whose copies overfill a range by
themselves is cut, by a hash of the document id.  Consecutive ranges fill the shards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import reloaded

SHARDS = 8
#: Least ranges per shard; a shard's size is off by about half a range at most.
RANGES = 64
#: Rows that one range should hold at most.
RANGE_ROWS = 1_000_000
#: Keys drawn per range.
DRAWS = 16
_UNIT = float(1 << 30)


def splitters(keyed: DataFrame, total: int, ranges: int) -> list[int]:
    """At most ``ranges`` ascending keys that cut ``keyed`` (``key, doc_id, size``) into ranges of similar size.

    About ``ranges * DRAWS`` keys reach the driver.
    """
    chance = F.col("size") * (ranges * DRAWS / max(total, 1))
    drawn = keyed.where(F.pmod(F.xxhash64(F.lit("draw"), "key", "doc_id"), F.lit(1 << 30)) / _UNIT < chance)
    keys = sorted(drawn.groupBy("key").agg(F.count(F.lit(1)).alias("n")).collect())
    ends = np.cumsum([n for _, n in keys])
    if not len(ends):
        return []
    places = np.searchsorted(ends, np.arange(1, ranges) * ends[-1] / ranges)
    return sorted({keys[i][0] for i in places.tolist()})


def assign_shards(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``documents`` (``doc_id, text``).

    ``size`` is the text's length in UTF-8 bytes plus one, and shards come near
    an equal share of all sizes.  ``slot`` numbers a shard's rows from 0 without
    gaps.  Equal texts share a shard unless their copies overfill a range of their own.
    Null texts count as empty.  Repeated rows get slots of their own.  An empty
    table gives an empty result.  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = reloaded(
        documents.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("key"),
        ),
        "shard-keys",
    )
    total, rows = keyed.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    ranges = max(shards * RANGES, -(-rows // RANGE_ROWS))
    bounds = splitters(keyed, total, ranges)

    @F.pandas_udf("int")
    def range_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(np.array(bounds, np.int64), key.to_numpy()))

    ranged = keyed.withColumn("range", range_of("key"))
    full = total / ranges
    # Tables with at most one row per range, and per text that is larger than a range, are small enough to broadcast.
    parts = F.floor(F.col("all") / full).alias("parts")
    overfull = F.broadcast(ranged.groupBy("range").agg(F.sum("size").alias("all")).where(F.col("all") >= 2 * full).select("range", parts))
    slices = F.ceil(F.sum("size") / full).alias("slices")
    hot = F.broadcast(ranged.join(overfull, "range").groupBy("key").agg(slices).where("slices > 1"))
    part = F.when(F.col("slices").isNotNull(), F.pmod(F.xxhash64("doc_id", F.lit("part")), "slices")).otherwise(
        F.pmod(F.xxhash64("key", F.lit("part")), F.coalesce("parts", F.lit(1)))
    )
    divided = reloaded(
        ranged.join(overfull, "range", "left").join(hot, "key", "left").select(
            *ranged.columns, F.when(F.col("slices").isNotNull(), F.col("key")).otherwise(0).alias("hot"), part.cast("int").alias("part")
        ),
        "shard-ranges",
    )

    sizes = sorted(divided.groupBy("range", "hot", "part").agg(F.sum("size"), F.count(F.lit(1))).collect())
    placed, before, taken = [], 0, [0] * shards
    for *place, size, rows in sizes:
        shard = min(shards - 1, int((before + size / 2) * shards / total))
        placed.append((*place, shard, taken[shard]))
        before, taken[shard] = before + size, taken[shard] + rows
    # About one row per range.
    plan = documents.sparkSession.createDataFrame(placed, "range int, hot long, part int, shard int, first long")
    inside = F.row_number().over(Window.partitionBy("range", "hot", "part").orderBy("key", "doc_id")) - 1
    numbered = divided.withColumn("inside", inside).join(F.broadcast(plan), ["range", "hot", "part"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("inside")).alias("slot"))


def document_shards(spark, sf_dir: str) -> DataFrame:
    """Shard and slot of every document; sizes are balanced, so one more shard would move most rows."""
    placed = assign_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
