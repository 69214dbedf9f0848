"""Small extracts built by tests: rows given as dicts, other columns NULL, other tables empty."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from giftwright.sources.schemas import SCHEMAS, TABLES

T0 = dt.datetime(2020, 1, 1)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.0001"))


def make_extract(spark, tables: dict[str, list[dict]]) -> str:
    """Writes every table (rows given or empty) under a new folder and returns it."""
    root = tempfile.mkdtemp(prefix="extract-")
    for t in TABLES:
        schema = SCHEMAS[t]
        rows = [tuple(r.get(f.name) for f in schema.fields) for r in tables.get(t, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{t}.parquet")
    return root


def gift(key, group=None, joint=0, pledge=0, honor=0, donor="0000000010", gtype="g", amount=0, fund="", **kw) -> dict:
    row = {
        "gift_key": key,
        "group_key": group if group is not None else key,
        "joint_key": joint,
        "pledge_key": pledge,
        "honor_key": honor,
        "donor_id": donor,
        "gift_type": gtype,
        "amount": money(amount),
        "joint_amount": money(kw.pop("joint_amount", 0)),
        "fund_code": fund,
        "effective_date": kw.pop("effective_date", T0),
        "created_at": T0,
        "modified_at": T0,
    }
    row.update(kw)
    return row


def person(cid, **kw) -> dict:
    row = {"constituent_id": cid, "table_type": "INDIV", "constituent_code": "FR", "created_at": T0, "modified_at": T0}
    row.update(kw)
    return row


def code(table, c, value, **kw) -> dict:
    row = {"code_table": table, "code": c, "value": value, "active": "Y", "modified_at": T0}
    row.update(kw)
    return row
