"""Invariants and plan shape over the sample extracts and small made-up ones."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from builders import T0, gift, make_extract, money, person
from compare import spark_rows
from giftwright.operators.quality import quarantine
from giftwright.plans import contacts, education, employment, gifts, profiling, research
from giftwright.streaming.ledger import daily_fund_totals, gift_intake
from giftwright.streaming.research import research_presence


def test_allocations_add_up_to_transactions(spark, small_root):
    alloc = gifts.gift_allocations(spark, small_root).groupBy("transaction_id").agg(F.sum("amount").alias("s"))
    txns = gifts.outright_gifts(spark, small_root).filter(F.col("amount") != 0)
    bad = txns.join(alloc, "transaction_id", "left").filter(~F.col("s").eqNullSafe(F.col("amount")))
    assert bad.count() == 0


def test_quarantine_keeps_every_row(spark, odd_root):
    from giftwright.sources.extracts import Extracts

    src = Extracts(spark, odd_root)
    rows = src.raw("research_records")
    ok, bad = quarantine(rows, src.constituent_ids(), "owner_id", "orphan")
    assert ok.count() + bad.count() == rows.count()
    assert bad.filter(F.col("reason") != "orphan").count() == 0


@pytest.mark.parametrize(
    "job,owner",
    [
        (contacts.addresses, "owner_id"),
        (contacts.emails, "owner_id"),
        (education.person_credentials, "owner_id"),
        (employment.employment_linked, "owner_id"),
    ],
)
def test_at_most_one_primary_per_owner(spark, odd_root, job, owner):
    per = job(spark, odd_root).filter("is_primary").groupBy(owner).count()
    assert per.filter(F.col("count") > 1).count() == 0


def test_repartitioning_changes_nothing(spark, small_root):
    before = spark_rows(gifts.outright_gifts(spark, small_root))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = spark_rows(gifts.outright_gifts(spark, small_root))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after


def test_research_merge_is_order_free_and_idempotent(spark, small_root):
    from giftwright.plans.research import merge_research_batches
    from giftwright.sources.extracts import Extracts

    rows = Extracts(spark, small_root).raw("research_records")
    cut = F.lit(dt.datetime(2015, 1, 1)).cast("timestamp_ntz")
    early, late = rows.filter(F.col("modified_at") < cut), rows.filter(F.col("modified_at") >= cut)
    a = merge_research_batches(spark, [("early", early), ("late", late)], tempfile.mkdtemp(prefix="m1-"))
    b = merge_research_batches(spark, [("late", late), ("early", early), ("late", late), ("x", early)], tempfile.mkdtemp(prefix="m2-"))
    c = merge_research_batches(spark, [("all", rows)], tempfile.mkdtemp(prefix="m3-"))
    assert spark_rows(a) == spark_rows(b) == spark_rows(c)
    assert c.count() == rows.select("record_key").distinct().count()


def _land(spark, frames):
    folder = tempfile.mkdtemp(prefix="landing-")
    for i, df in enumerate(frames):
        df.coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_gift_stream_counts_late_headers_once(spark):
    # Made-up ledger: the joint line and a repeat arrive before the header they depend on.
    lines = [
        gift(6001, joint=1, donor="A", amount=60, fund="LIB"),
        gift(6003, joint=6001, donor="B", amount=100, fund="LIB"),
        gift(6005, joint=1, donor="C", amount=7, effective_date=dt.datetime(1985, 1, 1)),
    ]
    root = make_extract(spark, {"gifts": lines, "constituents": [person("A")]})
    from giftwright.sources.extracts import Extracts

    raw = Extracts(spark, root).raw("gifts")
    first = raw.filter(F.col("gift_key") == 6003)
    second = raw.filter(F.col("gift_key").isin(6003, 6005))
    third = raw.filter(F.col("gift_key") == 6001)
    landing = _land(spark, [first, second, third])
    work = tempfile.mkdtemp(prefix="intake-")
    got = gift_intake(spark, landing, root, work)
    assert spark_rows(got) == spark_rows(gifts.outright_gifts(spark, root))
    assert sorted((r.transaction_id, r.amount) for r in got.collect()) == [(6001, money(160)), (6005, money(7))]
    totals = daily_fund_totals(spark, landing, tempfile.mkdtemp(prefix="totals-"))
    assert {(r.fund, r.day, r.amount, r.n_lines) for r in totals.collect()} == {
        ("LIB", dt.date(2020, 1, 1), money(160), 2),
        ("default", dt.date(1985, 1, 1), money(7), 1),
    }


def test_gift_stream_compaction_keeps_results(spark):
    # Made-up ledger spread over five landing files, compacted every second micro-batch.
    lines = [gift(7100 + i, group=7100, joint=1, donor="A", amount=i + 1) for i in range(5)]
    root = make_extract(spark, {"gifts": lines, "constituents": [person("A")]})
    from giftwright.sources.extracts import Extracts

    raw = Extracts(spark, root).raw("gifts")
    landing = _land(spark, [raw.filter(F.col("gift_key") == 7100 + i) for i in (3, 0, 4, 1, 2)])
    got = gift_intake(spark, landing, root, tempfile.mkdtemp(prefix="compact-"), compact_every=2)
    assert [(r.transaction_id, r.amount) for r in got.collect()] == [(7100, money(15))]


def test_gift_stream_resumes_without_double_counting(spark):
    # Made-up ledger: a split gift whose second line and a repeat land after the stream stopped.
    lines = [gift(7001, joint=1, donor="A", amount=10), gift(7002, group=7001, joint=1, donor="A", amount=5)]
    root = make_extract(spark, {"gifts": lines, "constituents": [person("A")]})
    from giftwright.sources.extracts import Extracts

    raw = Extracts(spark, root).raw("gifts")
    landing = _land(spark, [raw.filter(F.col("gift_key") == 7001)])
    work = tempfile.mkdtemp(prefix="resume-")
    first = gift_intake(spark, landing, root, work)
    assert [(r.transaction_id, r.amount) for r in first.collect()] == [(7001, money(10))]
    raw.coalesce(1).write.mode("append").parquet(landing)
    again = gift_intake(spark, landing, root, work)
    assert [(r.transaction_id, r.amount) for r in again.collect()] == [(7001, money(15))]


def test_research_stream_drops_superseded_flags(spark):
    def rec(k, src, when):
        return {"record_key": k, "source_table": src, "owner_id": "0000000010", "created_at": T0, "modified_at": when}

    v1 = rec(1, "media", dt.datetime(2020, 1, 1))
    v2 = rec(1, "screening", dt.datetime(2021, 1, 1))
    root = make_extract(spark, {"research_records": [v1, v2], "constituents": [person("0000000010")]})
    from giftwright.sources.extracts import Extracts

    raw = Extracts(spark, root).raw("research_records")
    landing = _land(spark, [raw.filter(F.col("modified_at") > T0.replace(year=2020, month=6)), raw])
    got = research_presence(spark, landing, root, tempfile.mkdtemp(prefix="presence-"), compact_every=1)
    (p,) = got.collect()
    assert p.has_screening and not p.has_media
    assert spark_rows(got) == spark_rows(research.research_profiles(spark, root))


def test_approximations_within_bounds(spark, mid_root):
    import duckdb

    approx = {(r.table_name, r.column_name): r.approx_distinct for r in profiling.approx_distinct_values(spark, mid_root).collect()}
    con = duckdb.connect()
    for (t, c), est in approx.items():
        exact = con.execute(f"select count(distinct {c}) from read_parquet('{mid_root}/{t}.parquet')").fetchall()[0][0]
        assert abs(est - exact) <= 0.05 * exact, (t, c, est, exact)
    census = {(r.table_name, r.part): (r.n_rows, r.approx_owners) for r in research.approx_owner_census(spark, mid_root).collect()}
    exact = con.execute(f"select count(*), count(distinct donor_id) from read_parquet('{mid_root}/gifts.parquet')").fetchall()[0]
    assert census[("gifts", "")][0] == exact[0] and abs(census[("gifts", "")][1] - exact[1]) <= 0.05 * exact[1]
    top = profiling.approx_top_values(spark, mid_root, k=10).filter((F.col("table_name") == "gifts") & (F.col("column_name") == "tender"))
    exact_top = con.sql(
        f"select rtrim(tender) v, count(*) n from read_parquet('{mid_root}/gifts.parquet') where tender is not null group by 1 order by n desc, v limit 10"
    ).fetchall()
    assert [(r.value, r.est_count) for r in top.orderBy("rank").collect()] == [(v, float(n)) for v, n in exact_top]


def test_top_one_per_key_is_limited_before_the_shuffle(spark, small_root):
    plan = contacts.addresses(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_triage_matches_a_brute_force_grouping(spark, small_root):
    from collections import defaultdict

    from giftwright.plans.loadcheck import preload_results, triage_load_errors

    expected = defaultdict(lambda: [0, None])
    for r in preload_results(spark, small_root).collect():
        if r.Id is not None:
            continue
        cls, sep, value = r.Error.partition(":")
        key = (r.load_table, cls.strip(), value if sep else None)
        expected[key][0] += 1
        expected[key][1] = r.row_key if expected[key][1] is None else min(expected[key][1], r.row_key)
    got = {
        (r.load_table, r.error_class, r.offending_value): [r.n_rows, r.example_key]
        for r in triage_load_errors(spark, small_root).collect()
    }
    assert got == dict(expected)


def test_merge_restart_skips_applied_batches(spark, small_root):
    from giftwright.plans.research import research_state
    from giftwright.sources.extracts import Extracts

    rows = Extracts(spark, small_root).raw("research_records")
    folder = tempfile.mkdtemp(prefix="restart-")
    first = research_state(spark, folder)
    assert first.apply(rows.filter(F.col("source_table") == "rating"), "extract-1")
    restarted = research_state(spark, folder)
    assert not restarted.apply(rows.filter(F.col("source_table") == "rating"), "extract-1")
    assert restarted.apply(rows.filter(F.col("source_table") != "rating"), "extract-2")
    assert [r.batch_id for r in restarted.applied_batches().orderBy("seq").collect()] == ["extract-1", "extract-2"]
    assert restarted.rows().count() == rows.select("record_key").distinct().count()


def test_surrogate_ids_do_not_depend_on_partitioning(spark, small_root):
    from giftwright.plans.quality import dense_rank_ids
    from giftwright.sources.extracts import Extracts

    ids = Extracts(spark, small_root).constituent_ids()
    a = spark_rows(dense_rank_ids(ids, "constituent_id", partitions=3))
    b = spark_rows(dense_rank_ids(ids, "constituent_id", partitions=11))
    assert a == b
    assert sorted(r[1] for r in a) == list(range(1, len(a) + 1))
