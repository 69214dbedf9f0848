"""The full run resumes after a stop and notices a changed extract."""

from __future__ import annotations

import pytest

from builders import gift, make_extract, money, person
from giftwright.plans import accounts, gifts, migration
from giftwright.sources.schemas import SCHEMAS


def _stopped(spark, root):
    raise RuntimeError("stopped")


def _summary(spark, root, out):
    return {r["load_table"]: r for r in migration.full_migration_run(spark, root, out, concurrency=1).collect()}


def test_resumes_and_starts_anew_for_a_changed_extract(spark, tmp_path, monkeypatch):
    root = make_extract(spark, {"constituents": [person("1")]})
    out = str(tmp_path / "run")
    persons = ("persons", accounts.persons, ("constituent_id",))
    roles = ("constituent_roles", accounts.constituent_roles, ("role_id",))
    users = ("users", accounts.users, ("user_id",))

    monkeypatch.setattr(migration, "LOAD_JOBS", (users, persons, ("constituent_roles", _stopped, ("role_id",))))
    with pytest.raises(RuntimeError, match="stopped"):
        migration.full_migration_run(spark, root, out, concurrency=1)
    written = [str(p) for p in tmp_path.glob("run/*/tables/persons-*")]
    assert len(written) == 1

    monkeypatch.setattr(migration, "LOAD_JOBS", (users, persons, roles))
    resumed = _summary(spark, root, out)
    assert resumed["persons"]["path"].endswith(written[0]) and resumed["persons"]["n_rows"] == 1
    assert {n: r["path"] for n, r in _summary(spark, root, out).items()} == {n: r["path"] for n, r in resumed.items()}

    rows = [tuple(person(c).get(f) for f in SCHEMAS["constituents"].fieldNames()) for c in ("1", "2")]
    spark.createDataFrame(rows, SCHEMAS["constituents"]).write.mode("overwrite").parquet(f"{root}/constituents.parquet")
    assert _summary(spark, root, out)["persons"]["n_rows"] == 2


def test_jobs_of_a_run_share_the_outright_lines(spark, tmp_path, monkeypatch):
    # Made-up ledger: gift 6001 is split over two funds and has a joint donor, and each line comes twice.
    lines = [
        gift(6001, amount=10, fund="a"),
        gift(6002, group=6001, amount=5, fund="b"),
        gift(6003, joint=6001, donor="0000000011", fund="a"),
    ]
    root = make_extract(spark, {"constituents": [person("0000000010")], "gifts": [*lines, *lines]})
    jobs = (
        ("outright_gifts", gifts.outright_gifts, ("transaction_id",)),
        ("gift_allocations", gifts.gift_allocations, ("allocation_id",)),
        ("gift_soft_credits", gifts.gift_soft_credits, ("credit_id",)),
    )
    alone = {name: sorted(job(spark, root).collect()) for name, job, _ in jobs}
    assert [len(rows) for rows in alone.values()] == [1, 2, 1]

    built = []
    resolve = gifts.outright_lines
    monkeypatch.setattr(gifts, "outright_lines", lambda ledger: built.append(1) or resolve(ledger))
    monkeypatch.setattr(migration, "LOAD_JOBS", (("users", accounts.users, ("user_id",)), *jobs))
    summary = {
        r["load_table"]: r for r in migration.full_migration_run(spark, root, str(tmp_path / "run"), concurrency=3).collect()
    }
    assert {name: sorted(spark.read.parquet(summary[name]["path"]).collect()) for name in alone} == alone
    assert len(built) == 1


def test_ledger_checks_name_what_does_not_add_up(spark):
    # Made-up load tables: gift 1 is short of 5, gift 3 has no shares, payment 8 is both open and closed.
    tables = {
        "outright_gifts": ([(1, money(15)), (2, money(7)), (3, money(4)), (4, money(0))], "transaction_id long, amount decimal(19,4)"),
        "gift_allocations": ([(1, money(10)), (2, money(3)), (2, money(4))], "transaction_id long, amount decimal(19,4)"),
        "scheduled_payments": ([(7,), (8,)], "payment_id long"),
        "write_offs": ([(7,)], "write_off_id long"),
        "closed_payments": ([(8, "closed"), (9, "overpaid")], "payment_id long, route string"),
    }
    failed = migration.failed_ledger_checks(lambda name: spark.createDataFrame(*tables[name]))
    assert sorted(failed.collect()) == [
        ("allocations sum to the gift", "1"),
        ("allocations sum to the gift", "3"),
        ("payments go one way", "8"),
    ]
