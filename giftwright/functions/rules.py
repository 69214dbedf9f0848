"""Rule-driven value mapping: ordered classification and value corrections.

Rules stay data (lists of pairs) so site policy can change without code; each
rule set becomes one folded `when` expression or one map lookup, evaluated
inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from giftwright.functions.text import col


def classify(value: str | Column, rules: Sequence[tuple[str, str]], default: str | None = None) -> Column:
    """The category of the first matching rule; a rule is (pattern, category).

    A pattern with '%' or '_' is a LIKE pattern, anything else must match
    exactly. No match gives `default`.
    """
    v = col(value)
    out: Column = F.lit(default).cast("string") if default is not None else F.lit(None).cast("string")
    for pattern, category in reversed(rules):
        test = v.like(pattern) if ("%" in pattern or "_" in pattern) else (v == pattern)
        out = F.when(F.coalesce(test, F.lit(False)), F.lit(category)).otherwise(out)
    return out


def remap(value: str | Column, corrections: Mapping[str, str]) -> Column:
    """Replaces values found in `corrections` (one map lookup), leaves others unchanged."""
    if not corrections:
        return col(value)
    pairs = [F.lit(x) for kv in corrections.items() for x in kv]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), col(value)), col(value))


def fit_length(value: str | Column, width: int) -> Column:
    """Cuts text to a target field width."""
    return F.substring(col(value), 1, width)
