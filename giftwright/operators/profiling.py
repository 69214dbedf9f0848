"""Profiling operators over any DataFrame.

Per-column statistics come from one aggregation per table: every column's
measure is an aggregate expression in a single `agg`, and the one-row result
is turned into rows with `stack`. The scan count therefore does not grow with
the number of columns or codes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType


def _stack(row: DataFrame, names: Sequence[str], value_cols: Sequence[Sequence[str]], out: Sequence[str]) -> DataFrame:
    """Turns a one-row frame of per-column measures into one row per column."""
    pieces = []
    for name, cols in zip(names, value_cols):
        pieces.append(F.struct(F.lit(name).alias("column_name"), *[F.col(c).alias(o) for c, o in zip(cols, out)]))
    return row.select(F.inline(F.array(*pieces)))


def column_measures(
    df: DataFrame, measures: dict[str, Callable[[str, object], Column]], columns: Sequence[str] | None = None
) -> DataFrame:
    """One row per column with each named measure, computed in one aggregation at any width.

    A measure is a function of (column name, data type) returning an aggregate
    expression, or None when it does not apply to that type.
    """
    columns = list(df.columns if columns is None else columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs, names = [], []
    for i, c in enumerate(columns):
        cols = []
        for m, fn in measures.items():
            expr = fn(c, types[c])
            alias = f"_{i}_{m}"
            aggs.append((expr if expr is not None else F.lit(None)).alias(alias))
            cols.append(alias)
        names.append(cols)
    return _stack(df.agg(*aggs), columns, names, list(measures))


def filled(c: str, t: object) -> Column:
    """Non-NULL values; for booleans only true counts."""
    if isinstance(t, BooleanType):
        return F.count_if(F.col(c))
    return F.count(F.col(c))


def max_text_length(c: str, t: object) -> Column | None:
    """Longest value in code points, not counting trailing blanks."""
    if not isinstance(t, StringType):
        return None
    return F.max(F.length(F.rtrim(F.col(c))))


def over_255(c: str, t: object) -> Column | None:
    if not isinstance(t, StringType):
        return None
    return F.count_if(F.length(F.rtrim(F.col(c))) > 255)


SKETCH_LG_K = 14  # 2^14 buckets: relative standard error about 0.8%


def approx_distinct(c: str | Column, lg_k: int = SKETCH_LG_K) -> Column:
    """Estimated distinct non-NULL values, from a mergeable HyperLogLog sketch.

    The sketch is one aggregation object per column (not thousands of buffer
    fields), so a wide table is estimated in one aggregation and partial
    sketches merge map-side. Values are compared as stored, by their text form.
    Each gets a letter in front, because the sketch leaves out empty strings.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("v"), col.cast("string")), lg_k))


def unpivot_values(df: DataFrame, columns: Sequence[str], value: Callable[[str], Column]) -> DataFrame:
    """(column_name, value) for each listed column of each row, in one pass."""
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), value(c).alias("value")) for c in columns])
    return df.select(F.inline(arr))


def value_counts(df: DataFrame, columns: Sequence[str], value: Callable[[str], Column]) -> DataFrame:
    """Rows per (column, non-NULL value); partial aggregation keeps the shuffle small."""
    vals = unpivot_values(df, columns, value).filter(F.col("value").isNotNull())
    return vals.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))
