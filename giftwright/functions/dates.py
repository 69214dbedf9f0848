"""Date repair: reversed audit stamps, sentinels, dates held as text parts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from giftwright.functions.text import col, tr

# Extract cut-off; jobs default `as_of` to it so results never depend on the clock.
DEFAULT_AS_OF = dt.date(2026, 10, 1)

FAR_FUTURE = dt.datetime(2500, 1, 1)
EARLIEST_CREATED = dt.datetime(1905, 1, 1)
YEAR_1900_REPLACEMENT = dt.date(1975, 1, 1)


def as_date(value: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def swap_reversed(created: str, modified: str) -> dict[str, Column]:
    """Both stamps swapped when modified is earlier than created.

    Returned as one `withColumns` mapping so each side reads the old values.
    """
    c, m = F.col(created), F.col(modified)
    rev = F.coalesce(m < c, F.lit(False))
    return {created: F.when(rev, m).otherwise(c), modified: F.when(rev, c).otherwise(m)}


def period_start(start: str, stop: str, fallback: str) -> Column:
    """An ended period with no start takes `fallback` as its start."""
    return F.when(F.col(start).isNull() & F.col(stop).isNotNull(), F.col(fallback)).otherwise(F.col(start))


def date_from_parts(year: str | Column, month: str | Column, day: str | Column) -> Column:
    """Builds a date from trimmed text parts; day 1 when blank.

    Needs a non-blank year and month; an impossible combination gives NULL
    (no exception), like the legacy validity test.
    """
    y, m, d = tr(col(year)), tr(col(month)), tr(col(day))
    d1 = F.when(F.coalesce(d, F.lit("")) == "", F.lit("1")).otherwise(d)
    ok = (F.coalesce(y, F.lit("")) != "") & (F.coalesce(m, F.lit("")) != "")
    ok = ok & y.rlike("^[0-9]{1,4}$") & m.rlike("^[0-9]{1,2}$") & d1.rlike("^[0-9]{1,2}$")
    text = F.concat_ws(
        "-", F.lpad(y, 4, "0"), F.lpad(m, 2, "0"), F.lpad(d1, 2, "0")
    )
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))
