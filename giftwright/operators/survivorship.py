"""Best record per entity.

Top-1 per key is a `row_number() ... = 1` filter kept directly on the window,
which Spark plans as a partial `WindowGroupLimit` before the shuffle: each map
task forwards at most one candidate per key, so an owner holding a third of
all rows costs one row per task in the exchange, not a third of the table in
one sort. Flagging keeps every row and joins the winners back on the row's
unique key instead of windowing over all rows of a hot owner.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pick_best(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One surviving row per `keys`, the first in `order` (which must break ties)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def top_k(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first `k` rows per `keys` in `order`, numbered 1..k in `rank_name`."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= k)


def flag_primary(
    df: DataFrame,
    keys: Sequence[str],
    row_key: str,
    order: Sequence[Column],
    eligible: Column | None = None,
    flag: str = "is_primary",
) -> DataFrame:
    """Keeps every row; `flag` is true on the best eligible row of each key.

    `row_key` must be unique in `df`.
    """
    cand = df if eligible is None else df.filter(eligible)
    winners = pick_best(cand, keys, order).select(F.col(row_key).alias("_win_key"), F.lit(True).alias("_win"))
    out = df.join(winners, F.col(row_key) == F.col("_win_key"), "left")
    return out.withColumn(flag, F.coalesce(F.col("_win"), F.lit(False))).drop("_win_key", "_win")


def latest_version(df: DataFrame, key: str, stamp: str) -> DataFrame:
    """Per `key`, the row with the greatest `stamp` (versions tied on it are identical copies)."""
    return pick_best(df, [key], [F.col(stamp).desc()])
