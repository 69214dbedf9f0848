"""Column expressions for legacy text: padding, blanks, control characters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rt(c: str | Column) -> Column:
    """Right-trims blanks (U+0020 only), as fixed-width legacy codes need."""
    return F.rtrim(col(c))


def tr(c: str | Column) -> Column:
    """Trims blanks (U+0020 only) on both sides."""
    return F.trim(col(c))


def blank_null(c: str | Column) -> Column:
    """Trimmed value, with an empty result as NULL."""
    return F.nullif(tr(c), F.lit(""))


def is_blank(c: str | Column) -> Column:
    """True for NULL or a value of blanks only."""
    return F.coalesce(tr(c) == "", F.lit(True))


def not_blank(c: str | Column) -> Column:
    return ~is_blank(c)


def default_code(c: str | Column, default: str = "default") -> Column:
    """Trimmed code with a blank or NULL code replaced by `default`."""
    return F.coalesce(blank_null(c), F.lit(default))


def eq(c: str | Column, value: str) -> Column:
    """Null-safe exact comparison that is False (never NULL) for NULL input."""
    return F.coalesce(col(c) == value, F.lit(False))


# Characters U+0001-U+0008, U+000B, U+000C and U+000E-U+001F: control codes that
# break load files. Tab, line feed and carriage return are kept.
CONTROL_CHARS = "[\\x01-\\x08\\x0B\\x0C\\x0E-\\x1F]"


def strip_control_chars(c: str | Column) -> Column:
    """Replaces each control character by a space, in one regex pass."""
    return F.regexp_replace(col(c), CONTROL_CHARS, " ")


def join_nonblank(sep: str, *parts: str | Column) -> Column:
    """Trimmed non-blank parts joined by `sep`; NULL when all are blank."""
    joined = F.concat_ws(sep, *[blank_null(p) for p in parts])
    return F.nullif(joined, F.lit(""))
