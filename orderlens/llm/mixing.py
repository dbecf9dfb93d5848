"""Mix sources to target weights by balanced sampling with the cube method.

Every source gets a target number of words.  The ratio of target to source
size says how often each of its documents is taken: its whole part for all of
them, its fraction as a chance of one more copy.  The cube method turns these
chances into whole decisions so that the source's words and its documents both
stay at their expected totals.  In its flight phase it takes a few undecided
documents at a time and moves their chances along a direction that changes
neither total, until one of them reaches 0 or 1.  Blocks of documents fly
independently; the few left undecided in each block meet in the next level's
blocks.  The last handful of a source lands on the whole decisions nearest to
its totals.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import reloaded

#: Documents that fly together; a source of any size is cut into blocks of about this many.
BLOCK = 4_000
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2.0
_EDGE = 1e-9


def word_count(text: str) -> F.Column:
    """Number of runs of characters other than space and tab to carriage return; 0 for null."""
    return F.coalesce(F.size(F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != "")), F.lit(0)).cast("long")


def fly(chances: np.ndarray, sizes: np.ndarray, seed: int) -> np.ndarray:
    """Move chances to 0 or 1, keeping their sum and their size-weighted sum; at most two stay between.

    Three undecided documents at a time: the direction that keeps both sums is
    unique, and of the two ends it leads to, one is drawn so that every
    document keeps its chance on average.  Long documents go first, so that
    those left over tend to be short.
    """
    found = chances.tolist()
    weight = sizes.tolist()
    draw = np.random.default_rng(seed)
    turns = iter(draw.random(len(found) + 3).tolist())
    held: list[int] = []
    for i in [i for i in np.argsort(-sizes, kind="stable").tolist() if _EDGE < found[i] < 1 - _EDGE]:
        held.append(i)
        if len(held) < 3:
            continue
        a, b, c = held
        step = (weight[c] - weight[b], weight[a] - weight[c], weight[b] - weight[a])
        if step == (0, 0, 0):
            step = (1, -1, 0)
        up, down = math.inf, math.inf
        for k, u in zip(held, step):
            if u > 0:
                up, down = min(up, (1 - found[k]) / u), min(down, found[k] / u)
            elif u < 0:
                up, down = min(up, found[k] / -u), min(down, (1 - found[k]) / -u)
        move = up if next(turns) * (up + down) < down else -down
        for k, u in zip(held, step):
            found[k] += move * u
        held = [k for k in held if _EDGE < found[k] < 1 - _EDGE]
    return np.array(found)


def land(chances: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whole decisions for a handful of documents, nearest to their expected words, then documents."""
    open_ = np.flatnonzero((chances > _EDGE) & (chances < 1 - _EDGE))
    found = np.round(chances)
    words, documents = chances[open_] @ sizes[open_], chances[open_].sum()
    choices = np.array(list(product((0, 1), repeat=len(open_))), float).reshape(1 << len(open_), len(open_))
    off = np.abs(choices @ sizes[open_] - words), np.abs(choices.sum(axis=1) - documents)
    found[open_] = choices[np.lexsort((off[1], off[0]))[0]]
    return found


def _flight(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values(["doc_id", "size", "mark"], na_position="first", ignore_index=True)
    chance = fly(group["chance"].to_numpy(), group["size"].to_numpy(), len(group))
    return group.assign(chance=land(chance, group["size"].to_numpy()) if group["last"].iloc[0] else chance)


def targets(sizes: DataFrame) -> DataFrame:
    """Add ``target`` to ``sizes`` (``source, source_size``, one row per source).

    Sources in code-point order, null last, weigh 3, 1, 2 and so on, and share
    ``SHARE`` times all words.  No target exceeds ``MOST_REPEATS`` times its
    source's words; what that cuts off goes to the others by weight.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in WEIGHTS]), (place % len(WEIGHTS) + 1).cast("int"))
    weighed = reloaded(sizes.withColumn("weight", weight), "sources")
    most = F.col("source_size") * MOST_REPEATS
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    rate, capped = 0.0, -1
    while True:
        full = most <= F.col("weight") * rate
        cut, free, held = weighed.agg(
            F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight"))), F.count(F.when(full, 1))
        ).first()
        if held == capped or not free:
            break
        rate, capped = (total * SHARE - (cut or 0)) / free, held
    return weighed.withColumn("target", F.least(most, F.col("weight") * F.lit(rate))).drop("weight")


def mix_sources(documents: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """``doc_id, size, source_size, target, taken, copies`` for every row of ``documents`` (``doc_id, text, source``).

    ``copies`` says how often the mix holds the document, at most twice, and
    ``taken`` how many words that is.  A null source is a source of its own.
    Null and blank texts have size 0.  Repeated rows are decided one by one.
    The same rows give the same result in any order.  The columns named in
    ``carried`` come last; others are ignored.
    """
    sized = reloaded(documents.select("doc_id", "source", word_count("text").alias("size"), F.xxhash64("doc_id", "text").alias("mark"), *carried), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    aimed = reloaded(targets(sources), "targets")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    known = aimed.select(F.col("source").alias("s"), "source_size", "target", "n", ratio.alias("ratio"))
    rows = sized.join(known, sized["source"].eqNullSafe(known["s"])).drop("s")
    rows = rows.withColumn("sure", F.floor("ratio")).withColumn("chance", F.col("ratio") - F.floor("ratio"))

    decided, level = [], 0
    while True:
        blocks = F.greatest(F.ceil(F.col("n") / BLOCK), F.lit(1))
        block = F.pmod(F.xxhash64("mark", F.lit(level)), blocks)
        dealt = rows.withColumn("last", blocks == 1).withColumn("block", block)
        flown = reloaded(dealt.groupBy("source", "block").applyInPandas(_flight, dealt.schema), "flight").drop("block")
        whole = (F.col("chance") < _EDGE) | (F.col("chance") > 1 - _EDGE)
        decided.append(flown.where(whole))
        left = flown.where(~whole)
        if left.isEmpty():
            break
        counts = left.groupBy("source").agg(F.count(F.lit(1)).alias("m"))
        met = left.join(counts.withColumnRenamed("source", "s"), left["source"].eqNullSafe(F.col("s")))
        rows, level = met.drop("s", "n", "last").withColumnRenamed("m", "n"), level + 1
    every = decided[0]
    for more in decided[1:]:
        every = every.unionByName(more)
    copies = (F.col("sure") + F.round("chance")).cast("int")
    return every.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken"), copies.alias("copies"),
        *carried,
    )


def document_mix(spark, sf_dir: str) -> DataFrame:
    """How often the mix takes every document."""
    return mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("copies")
