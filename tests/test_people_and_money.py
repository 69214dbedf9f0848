"""Hand-worked and brute-force cases: dropped rows, merged persons, allocated payments, employers, family ties."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import T0, make_extract, person
from giftwright.operators.similarity import similar_pairs
from giftwright.plans import duplicates, employers, rejects, relationships
from giftwright.sources.extracts import Extracts

STAMPS = {"created_at": T0, "modified_at": T0}


def test_rows_that_no_job_accounts_for_are_noticed(spark, small_root):
    src = Extracts(spark, small_root)
    traced = rejects.trace_rows(src).where("job <> 'load_phones'")
    assert [r.source for r in rejects.unaccounted_rows(src, traced).collect()] == ["phones"]


def test_merged_persons_leave_no_trace_of_their_old_ids(spark, mid_root, tmp_path):
    folder = f"{tmp_path}/merged"
    survivors = duplicates.merge_duplicate_persons(spark, mid_root, folder)
    merged = {r.merged_id: r.survivor_id for r in spark.read.parquet(f"{folder}/merged_ids").collect()}
    assert merged and not merged.keys() & {r.constituent_id for r in survivors.collect()}
    for table, column in duplicates.REFERENCES:
        key = Extracts(spark, mid_root).raw(table).columns[0]
        before = sorted((r[0], merged.get(r[1], r[1]) or "") for r in spark.read.parquet(f"{mid_root}/{table}.parquet").select(key, column).collect())
        after = sorted((r[0], r[1] or "") for r in spark.read.parquet(f"{folder}/{table}").select(key, column).collect())
        assert before == after, (table, column)


def _paid_by_hand(items: list[tuple]) -> set[tuple]:
    """Payments poured into installments one after the other."""
    by_pledge = defaultdict(lambda: {"payment": [], "installment": []})
    for pledge, kind, _, key, _, amount in sorted(items):
        by_pledge[pledge][kind].append([key, amount])
    found = set()
    for pledge, both in by_pledge.items():
        dues = both["installment"]
        for key, left in both["payment"]:
            while left and dues:
                part = min(left, dues[0][1])
                found.add((pledge, key, dues[0][0], part))
                left, dues[0][1] = left - part, dues[0][1] - part
                if not dues[0][1]:
                    dues.pop(0)
            if left:
                found.add((pledge, key, None, left))
        found |= {(pledge, None, key, left) for key, left in dues}
    return found


@pytest.mark.parametrize("least", [0.3, 0.6, 1.0])
def test_similar_sets_are_those_of_all_pairs(spark, least):
    rng = random.Random(6)
    sets = [{rng.choice("aabbcdefghij") for _ in range(rng.randint(1, 8))} for _ in range(90)]
    left, right = list(enumerate(sets[:40])), list(enumerate(sets[40:]))
    frames = [
        spark.createDataFrame([(i, sorted(s)) for i, s in side], f"{name} long, items array<string>")
        for name, side in (("a", left), ("b", right))
    ]
    got = {(r.a, r.b): r.similarity for r in similar_pairs(*frames, "items", least).collect()}
    all_pairs = {(i, j): len(s & t) / len(s | t) for i, s in left for j, t in right}
    assert got == {pair: value for pair, value in all_pairs.items() if value >= least}


def test_periods_without_a_free_day_between_them_are_one(spark):
    # Made-up jobs of May 2020, as (key, first day, last day).
    def job(key, first, last, **other):
        start, stop = (d and dt.datetime(2020, 5, d, 9) for d in (first, last))
        return {"job_key": key, "owner_id": "0000000010", "start_date": start, "stop_date": stop, **STAMPS, **other}

    jobs = [job(1, 1, 10), job(2, 5, 7), job(3, 11, 20), job(4, 22, 23), job(5, 30, 29), job(6, None, None), job(7, 25, None)]
    root = make_extract(spark, {"constituents": [person("0000000010")], "jobs": jobs})
    got = {tuple(r)[1:] for r in employers.employment_periods(spark, root).collect()}
    may = lambda d: dt.date(2020, 5, d)
    assert got == {(may(1), may(20), 3), (may(22), may(23), 1), (may(25), None, 1)}


def test_circular_parentage_ends(spark):
    parents = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("c", "d")], "person_id string, relative_id string")
    got = {tuple(r) for r in relationships.ancestors(parents).select("person_id", "relative_id", F.col("generations")).collect()}
    assert got == {("a", "c", 2), ("b", "a", 2), ("b", "d", 2), ("c", "b", 2), ("a", "d", 3)}
