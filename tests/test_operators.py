"""Reusable operators on small frames built by the tests (all values made up)."""

from __future__ import annotations

from pyspark.sql import functions as F

from giftwright.functions.rules import classify, fit_length, remap
from giftwright.operators.keys import backfill_ids, delete_set, external_id, resolve_ids, values_to_send
from giftwright.operators.quality import find_orphans, references
from giftwright.operators.reshape import pivot_best_by_type, unpivot_slots
from giftwright.operators.survivorship import flag_primary, pick_best


def test_resolve_ids_with_default(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "ext string")
    xw = spark.createDataFrame([("a", "T1")], "external_id string, target_id string")
    got = {r.ext: r.tid for r in resolve_ids(df, "ext", xw, "tid", default="DEFAULT").collect()}
    assert got == {"a": "T1", "b": "DEFAULT", None: "DEFAULT"}


def test_values_of_the_target_win_and_a_second_run_sends_nothing(spark):
    fields = ["email", "phone"]
    new = spark.createDataFrame(
        [("u1", "new@x", "1"), ("u2", "n2@x", None), ("u3", "n3@x", "3"), ("u4", None, None)], "key string, email string, phone string"
    )
    held = spark.createDataFrame(
        [("u1", 1, "old@x", None), ("u3", 3, "n3@x", "9")], "key string, target_id long, email string, phone string"
    )
    sent = values_to_send(new, held, "key", fields)
    assert {tuple(r) for r in sent.collect()} == {
        ("u1", 1, "update", None, "1"), ("u2", None, "insert", "n2@x", None), ("u4", None, "insert", None, None),
    }
    now_held = spark.createDataFrame(
        [("u1", 1, "old@x", "1"), ("u2", 2, "n2@x", None), ("u3", 3, "n3@x", "9"), ("u4", 4, None, None)], held.schema
    )
    assert values_to_send(new, now_held, "key", fields).isEmpty()


def test_backfill_and_delete_set(spark):
    staged = spark.createDataFrame([("0001H",), ("0002H",)], "household_key string")
    results = spark.createDataFrame([("0001H", "A1"), ("0002H", None)], "external_id string, Id string")
    got = {r.household_key: r.target_id for r in backfill_ids(staged, results, "household_key", "target_id").collect()}
    assert got == {"0001H": "A1", "0002H": None}
    snapshot = spark.createDataFrame([("A1", "0001H"), ("A9", "0009H")], "target_id string, household_key string")
    assert [tuple(r) for r in delete_set(snapshot, staged, "household_key").collect()] == [("A9", "0009H")]


def test_external_id(spark):
    df = spark.createDataFrame([(12, 34)], "a bigint, b bigint")
    assert df.select(external_id("a", "b", sep="-", suffix="_CCR")).first()[0] == "12-34_CCR"


def test_rules(spark):
    df = spark.createDataFrame([("Bachelor of Arts",), ("JD",), ("Other",), (None,)], "v string")
    rules = [("Bachelor%", "Bachelor's Degree"), ("JD", "Doctoral Degree")]
    assert [r[0] for r in df.select(classify("v", rules, "Other")).collect()] == [
        "Bachelor's Degree", "Doctoral Degree", "Other", "Other"
    ]
    assert [r[0] for r in df.select(remap("v", {"JD": "Juris Doctor"})).collect()] == ["Bachelor of Arts", "Juris Doctor", "Other", None]
    assert df.select(fit_length("v", 3)).first()[0] == "Bac"


def test_survivorship_and_reshape(spark):
    rows = [("o1", 1, "a", "x"), ("o1", 2, "a", "y"), ("o1", 3, "n", "z"), ("o2", 4, "n", "w")]
    df = spark.createDataFrame(rows, "owner string, k bigint, t string, v string")
    best = {r.owner: r.k for r in pick_best(df, ["owner"], [F.col("k").desc()]).collect()}
    assert best == {"o1": 3, "o2": 4}
    flagged = {r.k: r.is_primary for r in flag_primary(df, ["owner"], "k", [F.col("k")], eligible=F.col("t") == "a").collect()}
    assert flagged == {1: True, 2: False, 3: False, 4: False}
    piv = pivot_best_by_type(df, "owner", "k", {"a": (F.col("t") == "a", ["v"]), "n": (F.col("t") == "n", ["v"])})
    got = {r.owner: (r.a.v if r.a else None, r.n.v if r.n else None) for r in piv.collect()}
    assert got == {"o1": ("y", "z"), "o2": (None, "w")}
    slots = spark.createDataFrame([(1, "p", None), (2, None, None)], "k bigint, s1 string, s2 string")
    out = unpivot_slots(slots, ["k"], [("1", F.col("s1")), ("2", F.col("s2"))], fallback="0")
    assert sorted(tuple(r) for r in out.collect()) == [(1, "1", "p"), (2, "0", None)]


def test_orphans_of_several_columns_are_found_in_one_join(spark, capsys):
    child = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (2, "a", None), (3, None, "b"), (4, "b", "9")], "k long, owner string, other string")
    held = {"owner": ("people", F.col("k") > 0), "other": ("things", F.col("k") != 4)}
    parents = {"people": spark.createDataFrame([("b",), ("b",)], "id string"), "things": spark.createDataFrame([("x",)], "id string")}
    orphans = find_orphans([references(child, "k", "t", held), references(child, "k", "u", held)], parents)
    capsys.readouterr()
    orphans.explain()
    assert capsys.readouterr().out.count("Join ") == 1
    expected = {("owner", "1", "a"), ("owner", "2", "a"), ("other", "3", "b")}
    assert sorted(tuple(r) for r in orphans.collect()) == sorted((t, *row) for t in "tu" for row in expected)
