"""Joins on the similarity of sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def similar_pairs(left: DataFrame, right: DataFrame, items: str, least: float) -> DataFrame:
    """Pairs of rows whose sets share at least `least` of the items in either, with their similarity.

    `left` and `right` each have one id column and an array column `items` without repeats. The items
    of a set are put in order, rarest first. Sets that are similar enough share one of their first few
    items, so only those are joined, and frequent items hardly ever are.
    """
    left_id, right_id = (next(c for c in df.columns if c != items) for df in (left, right))
    item = F.explode(items).alias("item")
    counts = left.select(item).unionByName(right.select(item)).groupBy("item").agg(F.count("*").alias("n"))

    def first_items(df: DataFrame, key: str, side: str) -> DataFrame:
        ordered = (
            df.select(key, item)
            .join(counts, "item")
            .groupBy(key)
            .agg(F.sort_array(F.collect_list(F.struct("n", "item"))).alias("ordered"))
        )
        # A similar set holds at least this many of the items, so one of the others plus one must be shared.
        needed = F.ceil(F.size("ordered") * least - 1e-9)
        shown = F.slice("ordered", F.lit(1), (F.size("ordered") - needed + 1).cast("int"))
        all_items = F.transform("ordered", lambda x: x["item"]).alias(side)
        return ordered.select(key, all_items, F.explode(F.transform(shown, lambda x: x["item"])).alias("item"))

    a, b = first_items(left, left_id, "_left"), first_items(right, right_id, "_right")
    sizes_allow = (F.size("_left") >= F.size("_right") * least - 1e-9) & (F.size("_right") >= F.size("_left") * least - 1e-9)
    common = F.size(F.array_intersect("_left", "_right"))
    similarity = common / (F.size("_left") + F.size("_right") - common)
    met = a.join(b, "item").where(sizes_allow)
    return met.select(left_id, right_id, similarity.alias("similarity")).where(F.col("similarity") >= least).distinct()
