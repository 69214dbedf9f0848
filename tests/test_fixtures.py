"""Hand-worked cases: small made-up extracts whose results are worked out from the rules."""

from __future__ import annotations

import datetime as dt

from builders import T0, code, gift, make_extract, money, person
from giftwright.plans import contacts, gifts, loadcheck, profiling, relationships, research


def test_split_and_joint_gift(spark):
    # Made-up ledger: a split gift of 60 + 40 by A, a joint line of 100 by B, and a junk joint link.
    lines = [
        gift(6001, joint=1, donor="A", fund="LIB", amount=60),
        gift(6002, group=6001, joint=1, donor="A", fund="", amount=40),
        gift(6002, group=6001, joint=1, donor="A", fund="", amount=40),  # exact repeat
        gift(6003, joint=6001, donor="B", fund="LIB", amount=100),
        gift(6004, joint=77, donor="C", fund="LIB", amount=5),
    ]
    root = make_extract(spark, {"gifts": lines, "constituents": [person("A"), person("B")]})
    txns = gifts.outright_gifts(spark, root).collect()
    assert [(r.transaction_id, r.donor_id, r.amount, r.campaign_id) for r in txns] == [(6001, "A", money(200), "default")]
    alloc = {r.allocation_id: (r.amount, r.percent) for r in gifts.gift_allocations(spark, root).collect()}
    assert alloc == {"6001-LIB": (money(160), money(80)), "6001-default": (money(40), money(20))}
    credits = [(r.credit_id, r.recipient_id, r.amount) for r in gifts.gift_soft_credits(spark, root).collect()]
    assert credits == [("6001-B", "B", money(200))]


def test_blank_notes_give_one_empty_occurrence(spark):
    rec = {"record_key": 42, "source_table": "prospect_note", "owner_id": "0000000010", "comment": "  ", "text1": None,
           "text2": "", "text3": "   ", "created_at": T0, "modified_at": T0}
    root = make_extract(spark, {"research_records": [rec], "constituents": [person("0000000010")]})
    rows = [tuple(r) for r in research.note_occurrences(spark, root).collect()]
    assert rows == [("NOTE_0_42", 42, "0000000010", "0", None)]


def test_inverse_relationship_key(spark):
    def edge(k, rk, a, b):
        return {"rel_key": k, "reverse_key": rk, "owner_id": a, "related_id": b, "rel_code": "sib", "reverse_code": "sib",
                "rel_group": "f", "reverse_group": "f", "created_at": T0, "modified_at": T0}

    root = make_extract(spark, {"relations": [edge(12, 34, "A", "B"), edge(34, 12, "B", "A")], "constituents": [person("A"), person("B")]})
    got = {r.rel_id: r.inverse_id for r in relationships.relationships(spark, root).collect()}
    assert got == {"12-34": "34-12", "34-12": "12-34"}


def test_field_usage_counts_blank_as_filled(spark):
    root = make_extract(spark, {"phones": [{"phone_key": 1, "phone_number": "x"}, {"phone_key": 2, "phone_number": ""}, {"phone_key": 3}]})
    rows = {(r.table_name, r.column_name): r.n_filled for r in profiling.field_usage(spark, root).collect()}
    assert rows[("phones", "phone_number")] == 2 and rows[("phones", "phone_key")] == 3


def test_triage_error_classes(spark):
    results = spark.createDataFrame(
        [("k1", None, "BAD_STATE:unknown"), ("k2", None, "timeout"), ("k3", "001", None)], "row_key string, Id string, Error string"
    )
    got = {(r.error_class, r.offending_value, r.n_rows) for r in loadcheck.triage_load_errors_of(results).collect()}
    assert got == {("BAD_STATE", "unknown", 1), ("timeout", None, 1)}


def test_addresses_primary_and_dates(spark):
    cv = [code("address_type", "a", "Home"), code("address_type", "email", "E-Mail Address"), code("address_type", "af", "Former Home")]

    def addr(k, **kw):
        row = {"addr_key": k, "owner_id": "0000000010", "addr_type": "a", "line1": "1 Main", "mail_flag": "Y",
               "created_at": T0, "modified_at": T0, **{m: "N" for m in contacts.MONTH_COLUMNS}}
        row.update(kw)
        return row

    rows = [
        addr(1, locator="g", stop_date=dt.datetime(2999, 12, 31), start_date=dt.datetime(2010, 1, 1)),
        addr(2, modified_at=dt.datetime(2024, 1, 1)),
        addr(3, addr_type="email"),
        addr(4, addr_type="af", locator="g"),
        addr(5, line1=" ", city=None),
    ]
    root = make_extract(spark, {"addresses": rows, "constituents": [person("0000000010")], "code_values": cv})
    got = {r.addr_key: r for r in contacts.addresses(spark, root).collect()}
    assert set(got) == {1, 2, 4}
    assert got[1].is_primary and not got[2].is_primary and not got[4].is_primary
    assert got[1].active_to == dt.datetime(2010, 1, 1) and got[1].active_from == dt.datetime(2010, 1, 1)
    assert got[4].address_type == "Other" and got[4].usage_type == "Former Home"
