"""Interval overlap join without a per-key cartesian product.

Runs, refreshes and spills are time intervals keyed by server. Joining them on
the server alone makes every pair of a server's rows meet in one task, and one
server can hold a third of all rows. Time bins of fixed width are therefore part
of the join key. Of two overlapping intervals, one holds the start of the other:
each side's starts are looked up in the bins that the other side's intervals
cover. Every pair appears once, however long its intervals are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def time_bin(ts: Column, bin_hours: int) -> Column:
    """Index of the fixed-width bin holding a wall-clock timestamp."""
    return F.floor(F.timestamp_diff("HOUR", F.expr(_EPOCH), ts) / F.lit(bin_hours)).cast("long")


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[tuple[str, str]],
    left_interval: tuple[str, str],
    right_interval: tuple[str, str],
    bin_hours: int = 6,
    extra: Column | None = None,
) -> DataFrame:
    """Inner join of rows whose closed intervals overlap and whose keys are equal.

    Column names of the two sides must be disjoint. ``extra`` is an additional
    join predicate over columns of both sides. Both sides are shuffled: a narrow
    table's files are far smaller than its rows, which would be broadcast whole.
    """
    ls, le = left_interval
    rs, re_ = right_interval

    same = (F.col(ls) <= F.col(re_)) & (F.col(rs) <= F.col(le)) & (F.col("__start_bin") == F.col("__bin"))
    for lk, rk in keys:
        same = same & (F.col(lk) == F.col(rk))
    if extra is not None:
        same = same & extra

    def starts(df: DataFrame, start: str) -> DataFrame:
        return df.withColumn("__start_bin", time_bin(F.col(start), bin_hours))

    def covered(df: DataFrame, start: str, end: str) -> DataFrame:
        bins = F.sequence(time_bin(F.col(start), bin_hours), time_bin(F.col(end), bin_hours))
        return df.filter(F.col(start) <= F.col(end)).withColumn("__bin", F.explode(bins))

    left_starts_inside = starts(left, ls).join(covered(right, rs, re_).hint("merge"), same & (F.col(ls) >= F.col(rs)))
    right_starts_inside = covered(left, ls, le).join(starts(right, rs).hint("merge"), same & (F.col(ls) < F.col(rs)))
    out_cols = left.columns + right.columns
    return left_starts_inside.select(*out_cols).unionByName(right_starts_inside.select(*out_cols))
