"""Pledge order and contact consents against plain Python over the extracts, and guards for ledger reads."""

from __future__ import annotations

import re

import pytest

from giftwright.plans import contacts, gifts, target


@pytest.fixture(params=["small_root", "odd_root"])
def root(request):
    return request.getfixturevalue(request.param)


def _rows(spark, root, table):
    return spark.read.parquet(f"{root}/{table}.parquet").distinct().collect()


def _is_person(r) -> bool:
    kind = r.table_type.rstrip() if r.table_type is not None else None
    return kind == "INDIV" or (kind == "" and (r.gender or "").rstrip() == "M")


def test_every_account_is_planned_once(spark, root):
    plan = target.account_plan(spark, root).collect()
    accounts = [r.target_id for r in _rows(spark, root, "target_accounts")]
    assert sorted(r.target_id for r in plan if r.target_id is not None) == sorted(accounts)
    loaded = [r.external_id for r in plan if r.action in ("insert", "update")]
    assert len(loaded) == len(set(loaded))


def test_lifetime_giving_reads_only_what_it_adds_up(spark, small_root):
    plan = gifts.lifetime_giving(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    scans = [set(re.findall(r"(\w+)#", s)) for s in re.findall(r"FileScan parquet \[([^\]]*)\]", plan)]
    assert {"gift_key", "gift_type", "donor_id", "amount", "effective_date"} in scans


def test_places_without_a_correction_need_review(spark, tmp_path):
    rows = [(1, "ny", "usa"), (2, " Bavaria ", "Freistaat"), (3, " ", None), (3, " ", None), (4, "N.J.", " can ")]
    spark.createDataFrame(rows, "addr_key long, state string, country string").write.parquet(f"{tmp_path}/addresses.parquet")
    got = {tuple(r) for r in contacts.standard_places(spark, str(tmp_path)).collect()}
    assert got == {
        (1, "NY", "United States", False),
        (2, "Bavaria", "Freistaat", True),
        (3, None, None, False),
        (4, "N.J.", "Canada", False),
    }
    assert [tuple(r) for r in contacts.countries_to_review(spark, str(tmp_path)).collect()] == [("Freistaat", 1)]
