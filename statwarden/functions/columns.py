"""Column expressions used across the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(ts: datetime | str) -> Column:
    """A wall-clock timestamp literal (TIMESTAMP_NTZ) for comparing server-local times."""
    text = ts.strftime("%Y-%m-%d %H:%M:%S.%f") if isinstance(ts, datetime) else ts
    return F.expr(f"TIMESTAMP_NTZ'{text}'")


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Whole milliseconds from start to end, truncated toward zero."""
    return F.timestamp_diff("MILLISECOND", _c(start), _c(end))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Fractional hours from start to end."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)) / F.lit(3_600_000_000.0)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)) / F.lit(60_000_000.0)


def safe_duration_ms(start: Column | str, end: Column | str) -> Column:
    """Milliseconds as a 64-bit value, NULL when the span does not fit in 32 bits."""
    ms = millis_between(start, end)
    return F.when(ms <= F.lit(2_147_483_647), ms)


def blank_to_null(c: Column | str) -> Column:
    """An empty or all-blank string means 'unset'."""
    col = _c(c)
    return F.when(F.trim(col) != F.lit(""), col)


def try_int(c: Column | str) -> Column:
    return _try_cast(c, "int")


def try_long(c: Column | str) -> Column:
    return _try_cast(c, "bigint")


def try_double(c: Column | str) -> Column:
    return _try_cast(c, "double")


def _try_cast(c: Column | str, to: str) -> Column:
    return _c(c).try_cast(to)


def flag(c: Column | str, true: str = "1", false: str = "0") -> Column:
    """Read a 1/0 (or Y/N) flag; anything else is unknown."""
    col = F.upper(F.trim(_c(c)))
    return F.when(col == F.lit(true), F.lit(True)).when(col == F.lit(false), F.lit(False))


def version_key(c: Column | str) -> Column:
    """Numeric sort key of a dotted version: 3.11.2 sorts after 3.8.5.

    All parts count and missing ones are 0, so 3.8 equals 3.8.0 and comes
    before 3.8.0.1. NULL or empty stays NULL.
    """
    pieces = F.split(F.regexp_replace(blank_to_null(_c(c)), r"(\.0+)+\s*$", ""), r"\.")
    return F.transform(pieces, lambda p: F.coalesce(p.try_cast("bigint"), F.lit(0).cast("bigint")))


def version_at_least(c: Column | str, version: str) -> Column:
    """True when the version is at least the given one; NULL when the version is unknown."""
    return version_key(c) >= version_key(F.lit(version))


def like_ci(value: Column | str, pattern: Column | str) -> Column:
    """SQL LIKE ignoring case, with % and _ wildcards; the pattern may be a column."""
    if isinstance(pattern, str) and not isinstance(value, str):
        return F.lower(_c(value)).like(pattern.lower())
    return F.expr("lower(__v) like lower(__p)".replace("__v", _name(value)).replace("__p", _name(pattern)))


def _name(c: Column | str) -> str:
    if not isinstance(c, str):
        raise TypeError("like_ci takes column names when the pattern is a column")
    return f"`{c}`"


def like_any_ci(value: Column | str, patterns: list[str]) -> Column:
    """True when the value matches any of the literal LIKE patterns, ignoring case."""
    col = F.lower(_c(value))
    out = F.lit(False)
    for p in patterns:
        out = out | col.like(p.lower())
    return F.coalesce(out, F.lit(False))


def split_list(c: Column | str, separators: str = ",;") -> Column:
    """Split a delimited list, trim each part and drop empty parts."""
    parts = F.split(_c(c), "[" + "".join("\\" + s for s in separators) + "]")
    return F.filter(F.transform(parts, lambda p: F.trim(p)), lambda p: p != F.lit(""))


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
