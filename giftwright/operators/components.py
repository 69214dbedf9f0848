"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftwright.session import stored


def _nearest(links: DataFrame) -> DataFrame:
    """Adds to each row (node, other) the smallest id among the node and its others."""
    smallest = links.groupBy("node").agg(F.min("other").alias("least"))
    return links.join(smallest, "node").withColumn("least", F.least("node", "least"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return _nearest(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))


def _small_star(links: DataFrame) -> DataFrame:
    near = _nearest(links)
    to_least = near.select("node", F.col("least").alias("other"))
    moved = near.where("other > least").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return to_least.unionByName(moved).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that a link touches; component is its smallest node.

    `links` has ids of one type in `node` and `other`, in either direction. Links with a NULL end and
    links of a node to itself say nothing and are ignored. Each step hangs nodes below the
    smallest neighbour, so a node with millions of links is aggregated, never gathered. The number
    of steps grows with the logarithm of the longest chain, and each step's table is written to
    the shared work folder.
    """
    links = links.where("node <> other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")
    )
    links = stored(links.distinct(), "links")
    before = _state(links)
    while before[0]:
        links = stored(_small_star(_large_star(links).distinct()), "links")
        after = _state(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return links.select("node", F.col("other").alias("component")).unionByName(roots)
