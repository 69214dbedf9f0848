"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

from giftwright.sources.schemas import SCHEMAS


def duck(root: str):
    """A DuckDB connection with every extract under `root` as a view."""
    con = duckdb.connect()
    for t in SCHEMAS:
        con.execute(f"create view {t} as select * from read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def rows_of(records) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    return rows_of([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, rows_of(rel.fetchall())


def assert_same(df, con, sql: str, name: str = "") -> int:
    cols, expected = duck_rows(con, sql)
    assert list(df.columns) == list(cols), f"{name}: columns {df.columns} != {cols}"
    got = spark_rows(df)
    if got != expected:
        gs, es = set(got), set(expected)
        extra = sorted(gs - es, key=str)[:5]
        missing = sorted(es - gs, key=str)[:5]
        raise AssertionError(
            f"{name}: {len(got)} rows vs {len(expected)} expected\n  extra: {extra}\n  missing: {missing}"
        )
    return len(got)
