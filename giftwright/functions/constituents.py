"""Classification of constituents into persons and organisations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftwright.functions.text import rt

ORG_TYPES = ("C", "F", "AL", "")


def is_person(table_type: str = "table_type", gender: str = "gender") -> Column:
    """Table type INDIV, or blank with gender M (a blank-type M is a person, not an organisation)."""
    tt = rt(table_type)
    return F.coalesce((tt == "INDIV") | ((tt == "") & (rt(gender) == "M")), F.lit(False))


def is_organisation(table_type: str = "table_type", gender: str = "gender") -> Column:
    return F.coalesce(rt(table_type).isin(*ORG_TYPES), F.lit(False)) & ~is_person(table_type, gender)


def entity_kind(table_type: str = "table_type", gender: str = "gender") -> Column:
    """'person', 'organisation' or 'other'."""
    return (
        F.when(is_person(table_type, gender), "person")
        .when(is_organisation(table_type, gender), "organisation")
        .otherwise("other")
    )


def persons(constituents: DataFrame) -> DataFrame:
    return constituents.filter(is_person())


def organisations(constituents: DataFrame) -> DataFrame:
    return constituents.filter(is_organisation())
