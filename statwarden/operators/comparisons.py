"""Comparing ways to run maintenance: parallel workers, hours of the day, presets, and one sweep with the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statwarden import config
from statwarden.functions.columns import millis_between
from statwarden.operators.ordering import add_positions, running_max
from statwarden.operators.ranking import STAT_KEY

WINDOW_HOURS = 5


def parallel_jobs(intervals: DataFrame) -> DataFrame:
    """Parallel runs with the ``job_start`` of their job: runs of a server that overlap, directly or over others."""
    runs = intervals.filter("parallel").select(
        "server", "run_label", "start_time", F.greatest("start_time", "interval_end").alias("run_end"), F.to_date("start_time").alias("day")
    )
    order = ["start_time", "run_label"]
    seen = running_max(runs, "server", "day", order, "run_end", "busy_until", earlier_only=True)
    opens = F.col("busy_until").isNull() | (F.col("start_time") > F.col("busy_until"))
    marked = seen.withColumn("opening", F.when(opens, F.col("start_time")))
    return running_max(marked, "server", "day", order, "opening", "job_start").select("server", "run_label", "job_start", "run_end")


def parallel_gain(intervals: DataFrame, refresh: DataFrame) -> DataFrame:
    """Per parallel job: its wall time against the refresh time of its workers, and the busiest worker's share.

    A speedup near the number of workers means that they hardly waited for each
    other; a large share of one worker means that the work was badly dealt.
    """
    timed = refresh.filter("duration_ms IS NOT NULL").groupBy("server", "run_label")
    work = timed.agg(F.count(F.lit(1)).alias("n"), F.sum("duration_ms").alias("ms"))
    jobs = parallel_jobs(intervals).join(work, ["server", "run_label"], "left").groupBy("server", "job_start")
    found = jobs.agg(
        F.max("run_end").alias("job_end"), F.count(F.lit(1)).alias("workers"), F.coalesce(F.sum("n"), F.lit(0)).alias("refreshes"),
        F.coalesce(F.sum("ms"), F.lit(0)).alias("busy_ms"), F.max("ms").alias("most_ms"),
    ).withColumn("wall_ms", millis_between("job_start", "job_end"))
    return found.select(
        "server", "job_start", "job_end", "workers", "refreshes", "busy_ms", "wall_ms",
        F.try_divide("busy_ms", "wall_ms").alias("speedup"), F.try_divide(F.lit(100.0) * F.col("most_ms"), "busy_ms").alias("largest_share_pct"),
    )


def quiet_window(runtime: DataFrame, runs: DataFrame, hours: int = WINDOW_HOURS) -> DataFrame:
    """Per server: the hours of the day with the least query CPU, and those in which most of its runs start now.

    The load is summed into 24 columns before the shuffle, so a busy server
    sends one row a task.
    """
    begun = F.hour(F.col("interval_end") - F.expr("INTERVAL 1 HOUR"))
    load = runtime.groupBy("server").agg(*[F.coalesce(F.sum(F.when(begun == h, F.col("cpu_ms"))), F.lit(0)).alias(f"h{h}") for h in range(24)])
    windows = [sum((F.col(f"h{(start + k) % 24}") for k in range(1, hours)), F.col(f"h{start}")) for start in range(24)]
    total = sum((F.col(f"h{h}") for h in range(1, 24)), F.col("h0"))
    summed = load.select("server", total.alias("total"), F.array(*windows).alias("windows")).filter("total > 0")
    starts = runs.groupBy("server", F.hour("start_time").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    usual = starts.groupBy("server").agg(F.max_by("hour", F.struct("n", -F.col("hour"))).alias("current_start"))

    def share(of):
        return F.lit(100.0) * of / F.col("total")

    least = F.array_min("windows")
    return summed.join(usual, "server", "left").select(
        "server", (F.array_position("windows", least) - 1).cast("int").alias("quiet_start"), share(least).alias("quiet_pct"),
        "current_start", share(F.get("windows", "current_start")).alias("current_pct"),
    )


def compare_presets(due: DataFrame, presets: list[config.Preset]) -> DataFrame:
    """Per server and preset: how many due statistics its time limit covers in its order, and their share of the workload.

    ``due`` has ``effective_counter``, ``boost``, ``rows`` and ``estimate_ms``.
    A statistic that alone exceeds the limit takes no time from the others.
    """
    changes, rows = F.col("effective_counter"), F.coalesce("rows", F.lit(0))
    orders = {"MODIFICATION_COUNTER": (changes, changes), "QUERY_STORE": (F.col("boost"), changes), "ROWS": (rows, rows)}
    each = F.explode(F.array(*[
        F.struct(
            F.lit(p.name).alias("preset"), F.lit(None if p.time_limit_s is None else p.time_limit_s * 1000).cast("bigint").alias("limit_ms"),
            *[c.cast("bigint").alias(f"order{i}") for i, c in enumerate(orders[p.sort_order])],
        )
        for p in presets
    ]))
    ways = due.select(*STAT_KEY, "boost", "estimate_ms", each.alias("p")).select(*STAT_KEY, "boost", "estimate_ms", "p.*")
    possible = F.coalesce(F.col("estimate_ms") <= F.col("limit_ms"), F.lit(True))
    ways = ways.withColumn("plan", F.struct("server", "preset"))
    by = [F.col("order0").desc_nulls_last(), F.col("order1").desc_nulls_last(), *map(F.col, STAT_KEY[1:])]
    placed = add_positions(ways, "plan", by, "sequence", {"planned_ms": F.when(possible, F.col("estimate_ms")).otherwise(0)})
    covered = possible & F.coalesce(F.col("planned_ms") <= F.col("limit_ms"), F.lit(True))
    return placed.groupBy("server", "preset").agg(
        F.count(F.lit(1)).alias("due"), F.count_if(covered).alias("covered"), F.sum("estimate_ms").alias("due_ms"),
        F.sum(F.when(covered, F.col("estimate_ms")).otherwise(0)).alias("covered_ms"),
        F.try_divide(F.lit(100.0) * F.sum(F.when(covered, F.col("boost")).otherwise(0)), F.sum("boost")).alias("boost_pct"),
    )


def compare_sweeps(before: DataFrame, now: DataFrame) -> DataFrame:
    """Per server and finding: its rows in two sweeps (``server``, ``finding``, ``severity``, ``rows``), and whether it is new, gone or stays."""
    sides = now.withColumn("late", F.lit(True)).unionByName(before.withColumn("late", F.lit(False)))
    counted = sides.groupBy("server", "finding").agg(
        F.max_by("severity", "late").alias("severity"),
        F.coalesce(F.sum(F.when(~F.col("late"), F.col("rows"))), F.lit(0)).alias("before_rows"),
        F.coalesce(F.sum(F.when(F.col("late"), F.col("rows"))), F.lit(0)).alias("now_rows"),
    )
    status = F.when(F.col("before_rows") == 0, "NEW").when(F.col("now_rows") == 0, "GONE").otherwise("STAYS")
    return counted.select("server", "finding", "severity", "before_rows", "now_rows", status.alias("status"))
