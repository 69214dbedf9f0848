"""Alerts on gift lines whose header or joint partner's line is overdue."""

from __future__ import annotations

import datetime as dt
import tempfile

from builders import T0, gift, make_extract
from pyspark.sql import functions as F

from giftwright.sources.extracts import Extracts
from giftwright.streaming.alerts import HeaderAlerts


def _day(n: int) -> dt.datetime:
    return T0 + dt.timedelta(days=n)


# Made-up ledger: (line, day it is created).
LINES = [
    (gift(6001, group=6100), 0),  # its header comes on the last day in time
    (gift(6002, group=6200), 0),  # its header comes a day late
    (gift(6003, group=6300), 1),  # its header never comes
    (gift(6004, joint=6400, group=6004), 2),  # its joint partner never comes
    (gift(6005, joint=77, group=6999), 2),  # a junk link waits for nothing
    (gift(6006, group=6999, gtype="p"), 2),  # not a gift
    (gift(6007, group=None), 3),  # its own header
    (gift(6100), 30),
    (gift(6200, gtype="p"), 31),
    (gift(6008, group=6999), 40),  # not due yet when the ledger ends
    (gift(6009), 70),
]


def _alerts(spark, cuts: list[int], repeat: bool = False) -> list[tuple[int, int]]:
    """Keys reported when the ledger lands in pieces that end before each of `cuts`, with a restart after each."""
    root = make_extract(spark, {"gifts": [row | {"created_at": _day(day)} for row, day in LINES]})
    rows = Extracts(spark, root).raw("gifts")
    landing, work = f"{root}/landing", tempfile.mkdtemp(prefix="alerts-")
    for start, stop in zip([-1, *cuts], [*cuts, 1000]):
        piece = rows.filter((F.col("created_at") >= F.lit(_day(start))) & (F.col("created_at") < F.lit(_day(stop))))
        if repeat:
            piece = piece.union(piece)
        piece.coalesce(1).write.mode("append").parquet(landing)
        found = HeaderAlerts(spark, work).run(landing)
    again = HeaderAlerts(spark, work).run(landing)  # nothing new has landed
    assert sorted(found.collect()) == sorted(again.collect())
    assert all(r.due_at == _day(day) + dt.timedelta(days=30) for r in found.collect() for row, day in LINES if row["gift_key"] == r.gift_key)
    return sorted((r.gift_key, r.awaited_key) for r in found.collect())


OVERDUE = [(6002, 6200), (6003, 6300), (6004, 6400)]


def test_overdue_lines_are_reported_once(spark):
    assert _alerts(spark, []) == OVERDUE


def test_cuts_restarts_and_repeats_change_nothing(spark):
    assert _alerts(spark, [1, 31], repeat=True) == OVERDUE
