"""Connected components of a graph given as pairs, by star contraction.

Each step links every node's neighbours to the smallest one among them, so
chains halve in length and a component ends as a star around its smallest
node after a number of steps that grows with the logarithm of its size.
Neighbour lists are never gathered: a step is two aggregations and two joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import reloaded


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    joined = both.join(_lowest(both), "a").where(F.col("b") > F.col("a"))
    return joined.select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    joined = links.join(_lowest(links), "a")
    moved = joined.where(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(_lowest(links).select("a", F.col("low").alias("b"))).distinct()


def _state(links: DataFrame) -> tuple:
    """Row count and an order-free hash sum, equal only for equal link sets."""
    total = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(links.agg(F.count(F.lit(1)), total).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links``; the component is its smallest node.

    ``links`` has two columns of one orderable type.  Self-links keep their
    node; pairs with a null are ignored.  Runs as it is called, one written
    table per step.
    """
    first, second = links.columns
    pairs = links.select(F.col(first).alias("a"), F.col(second).alias("b")).dropna()
    nodes = pairs.select("a").union(pairs.select("b")).distinct()
    current = reloaded(
        pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "components",
    )
    before, after = None, _state(current)
    while before != after:
        current = reloaded(_small_star(_large_star(current)), "components")
        before, after = after, _state(current)
    return nodes.join(current, nodes["a"] == current["a"], "left").select(
        nodes["a"].alias("node"), F.coalesce(current["b"], nodes["a"]).alias("component")
    )
