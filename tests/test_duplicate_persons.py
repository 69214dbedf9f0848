"""Persons to merge, in small cases worked out by hand. All people, addresses and numbers are made up."""

from __future__ import annotations

import datetime as dt

from builders import T0, make_extract, person
from giftwright.plans.duplicates import duplicate_persons


def _name(owner, first, last):
    return {"name_key": int(owner), "owner_id": owner, "name_type": "a", "first_name": first, "last_name": last, "modified_at": T0}


def test_clusters(spark):
    born = {"1": dt.datetime(1970, 5, 1), "2": dt.datetime(1970, 5, 1), "3": None, "7": dt.datetime(1950, 1, 1), "8": dt.datetime(1960, 1, 1)}
    names = [
        _name("1", "René", "Doe"),
        _name("2", "RENÉ", "doe"),  # the same name in capitals, accent as a character of its own
        _name("3", "R.", "Doe"),  # shares an email with 2
        _name("4", "Sam", "Doe"),  # shares it too, but has another initial
        _name("5", None, None),
        _name("6", None, None),
        _name("7", "Ann", "Lee"),
        _name("8", "Ann", "Lee"),  # another birth date
    ]
    mail = [
        {"int_key": i, "owner_id": o, "address": a, "int_type": "email"}
        for i, (o, a) in enumerate([("2", "rd@example.org "), ("3", "RD@example.org"), ("4", "rd@example.org")])
    ]
    short = [{"phone_id": int(o), "owner_id": o, "phone_number": "555-0100"} for o in ("7", "8")]
    people = [person(str(i), birth_date=born.get(str(i))) for i in range(1, 9)]
    root = make_extract(spark, {"constituents": people, "names": names, "internet_addresses": mail, "phones": short})
    assert sorted(map(tuple, duplicate_persons(spark, root).collect())) == [("1", "1", 3), ("2", "1", 3), ("3", "1", 3)]


def test_a_person_without_birth_date_joins_all_of_that_name(spark):
    people = [person("1", birth_date=dt.datetime(1950, 1, 1)), person("2", birth_date=dt.datetime(1960, 1, 1))]
    people.append(person("3", birth_date=dt.datetime(1900, 1, 1)))  # stands for an unknown date
    root = make_extract(spark, {"constituents": people, "names": [_name(o, "Ann", "Lee") for o in "123"]})
    assert sorted(map(tuple, duplicate_persons(spark, root).collect())) == [(o, "1", 3) for o in "123"]


def test_no_persons(spark):
    assert duplicate_persons(spark, make_extract(spark, {})).count() == 0
