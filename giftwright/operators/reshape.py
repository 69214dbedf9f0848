"""Reshaping: best row of each type side by side, repeating slots to rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_best_by_type(
    df: DataFrame, key: str, order: str, picks: Mapping[str, tuple[Column, Sequence[str | Column]]]
) -> DataFrame:
    """Per `key`, for each pick the row with the greatest `order` among rows matching its condition.

    `picks` maps an output struct name to (condition, columns). One hash
    aggregation with map-side partial results does every pick, so an owner
    with very many rows never lands in a single sort.
    """
    aggs = [
        F.max_by(F.struct(*cols), F.when(cond, F.col(order))).alias(name) for name, (cond, cols) in picks.items()
    ]
    return df.groupBy(key).agg(*aggs)


def unpivot_slots(
    df: DataFrame,
    keep: Sequence[str],
    slots: Sequence[tuple[str, Column]],
    present: str = "value",
    fallback: str | None = None,
) -> DataFrame:
    """One row per filled slot: (`slot`, `value`) beside the `keep` columns.

    `slots` lists (slot name, value expression); a slot is filled when its
    value is not NULL. With `fallback`, a row whose slots are all empty yields
    one row with that slot name and a NULL value. One scan, no union of
    per-slot scans.
    """
    arr = F.array(*[F.struct(F.lit(name).alias("slot"), v.alias(present)) for name, v in slots])
    filled = F.filter(arr, lambda s: s[present].isNotNull())
    if fallback is not None:
        empty = F.array(F.struct(F.lit(fallback).alias("slot"), F.lit(None).cast("string").alias(present)))
        filled = F.when(F.size(filled) == 0, empty).otherwise(filled)
    return df.select(*keep, F.inline(filled))
