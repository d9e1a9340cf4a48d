"""Jobs that compare ways to run maintenance, and what was found from one week to the next."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statwarden import config
from statwarden.functions.columns import ntz
from statwarden.operators import checks as ck
from statwarden.operators import comparisons as cp
from statwarden.operators import findings as fd
from statwarden.operators import ranking as rk
from statwarden.operators import runs as rn
from statwarden.plans.catalog import qualify_statistics, workload_boost
from statwarden.plans.context import Fleet, fleet, new_output_dir
from statwarden.plans.diagnostics import _BASE, _INTERVALS
from statwarden.sources.tables import STAT_KEY


def parallel_gain(spark: SparkSession, path: str) -> DataFrame:
    """Whether parallel workers pay off, per job of overlapping workers."""
    f = fleet(spark, path)
    return cp.parallel_gain(f.intervals, f.refresh)


def quiet_window(spark: SparkSession, path: str) -> DataFrame:
    """The five hours of the day in which each server's queries need the least CPU, against those of its maintenance."""
    f = fleet(spark, path)
    return cp.quiet_window(f.table("plan_runtime"), f.runs)


def compare_presets(spark: SparkSession, path: str) -> DataFrame:
    """How much of the due refresh work, and of the workload behind it, each preset covers within its time limit."""
    f = fleet(spark, path)
    due = (
        qualify_statistics(spark, path)
        .join(f.catalog.select(*STAT_KEY, "rows"), STAT_KEY)
        .join(workload_boost(spark, path).select(*STAT_KEY, "boost"), STAT_KEY, "left")
        .join(rk.estimate_duration(f.refresh).select(*STAT_KEY, "estimate_ms"), STAT_KEY, "left")
        .fillna(0, ["boost", "estimate_ms"])
    )
    return cp.compare_presets(due, list(config.PRESETS.values()))


class EarlierFleet(Fleet):
    """A fleet as its log stood at an earlier moment: later rows are missing, and what ended later is open."""

    @property
    def log(self) -> DataFrame:
        log, moment = self.table("command_log"), ntz(self.as_of)
        known = F.coalesce(F.col("end_time") < moment, F.lit(False))
        outcome = {c: F.when(known | F.col("end_time").isNull(), F.col(c)) for c in ("error_number", "error_message")}
        return log.filter(F.col("start_time") < moment).withColumns({"end_time": F.when(known, F.col("end_time")), **outcome})


def store_sweep(f: Fleet, folder: str) -> None:
    """Add the sweep of a fleet to a table of sweeps: how often each server has each headline finding, and the date."""
    limits = config.THRESHOLDS
    checks = {
        "killed_runs": ck.killed_runs(f.window_runs),
        "repeated_failures": ck.repeated_failures(f.window_refresh, limits.failure_threshold),
        "time_limit_exhaustion": ck.time_limit_exhaustion(f.window_runs, limits.time_limit_exhaustion_pct),
        "silent_noop_run": ck.silent_noop_run(f.window_runs, f.intervals, f.refresh),
        "stale_backlog": ck.stale_backlog(f.window_runs),
        "long_running_stats": ck.long_running_stats(f.window_refresh, limits.long_running_minutes),
        "overlapping_runs": ck.overlapping_runs(rn.in_window(f.intervals, f.window_start)),
        "critical_no_match": ck.critical_no_match(f.runs, f.table("stat_catalog")),
    }
    rows = reduce(DataFrame.unionByName, (fd.to_findings(name, df).select("server", "finding", "severity") for name, df in checks.items()))
    counts = rows.groupBy("server", "finding", "severity").agg(F.count(F.lit(1)).alias("rows"))
    counts.withColumn("swept_on", F.lit(f.as_of.date())).write.partitionBy("swept_on").mode("append").parquet(folder)


def changes_since_last_sweep(spark: SparkSession, folder: str, day: date) -> DataFrame:
    """Compare the sweep of a day with the one stored before it."""
    sweeps = spark.read.schema("server string, finding string, severity string, rows bigint, swept_on date").parquet(folder)
    last = sweeps.filter(F.col("swept_on") < F.lit(day)).agg(F.max("swept_on")).first()[0]
    before = sweeps.filter(F.col("swept_on") == F.lit(last).cast("date"))
    return cp.compare_sweeps(before.drop("swept_on"), sweeps.filter(F.col("swept_on") == F.lit(day)).drop("swept_on"))


def compare_sweeps(spark: SparkSession, path: str, as_of: datetime = config.AS_OF) -> DataFrame:
    """What changed on the fleet in a week: findings that are new on a server, gone, or still there."""
    folder = new_output_dir(spark, "sweeps")
    store_sweep(EarlierFleet(spark, path, as_of - timedelta(days=7)), folder)
    store_sweep(fleet(spark, path, as_of), folder)
    return changes_since_last_sweep(spark, folder, as_of.date())


PARALLEL_GAIN_SQL = f"""{_INTERVALS},
par AS (
  SELECT server, run_label, start_time AS s, greatest(start_time, coalesce(end_time, last_activity, start_time)) AS e
  FROM runs LEFT JOIN (
    SELECT server, run_label, max(greatest(start_time, end_time)) AS last_activity FROM refresh GROUP BY ALL
  ) USING (server, run_label) WHERE parallel
),
marked AS (
  SELECT *, s > max(e) OVER (PARTITION BY server ORDER BY s, run_label ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS opens FROM par
),
jobs AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY server ORDER BY s, run_label) AS job FROM marked),
work AS (SELECT server, run_label, count(*) AS n, sum(duration_ms) AS ms FROM refresh WHERE duration_ms IS NOT NULL GROUP BY ALL),
found AS (
  SELECT server, job, min(s) AS job_start, max(e) AS job_end, count(*) AS workers, coalesce(sum(n), 0)::BIGINT AS refreshes,
         coalesce(sum(ms), 0)::BIGINT AS busy_ms, max(ms) AS most
  FROM jobs LEFT JOIN work USING (server, run_label) GROUP BY ALL
)
SELECT server, job_start, job_end, workers, refreshes, busy_ms, (epoch_us(job_end) - epoch_us(job_start)) // 1000 AS wall_ms,
       busy_ms::DOUBLE / nullif((epoch_us(job_end) - epoch_us(job_start)) // 1000, 0) AS speedup,
       100.0::DOUBLE * most::DOUBLE / nullif(busy_ms, 0) AS largest_share_pct
FROM found"""

QUIET_WINDOW_SQL = f"""{_BASE},
load AS (SELECT server, hour(interval_end - INTERVAL 1 HOUR) AS h, sum(cpu_ms) AS cpu FROM plan_runtime GROUP BY ALL),
total AS (SELECT server, sum(cpu) AS total FROM load GROUP BY server HAVING sum(cpu) > 0),
windows AS (
  SELECT server, w.start, coalesce(sum(cpu), 0) AS cpu, any_value(total) AS total
  FROM total CROSS JOIN range(24) w(start) LEFT JOIN load USING (server)
  WHERE (h - w.start + 24) % 24 < 5 GROUP BY ALL
  UNION ALL
  SELECT server, w.start, 0, total FROM total CROSS JOIN range(24) w(start)
  WHERE NOT EXISTS (FROM load WHERE load.server = total.server AND (h - w.start + 24) % 24 < 5)
),
quiet AS (FROM windows QUALIFY row_number() OVER (PARTITION BY server ORDER BY cpu, start) = 1),
current AS (
  SELECT server, hour(start_time) AS start, count(*) AS n FROM runs GROUP BY server, hour(start_time)
  QUALIFY row_number() OVER (PARTITION BY server ORDER BY count(*) DESC, hour(start_time)) = 1
)
SELECT q.server, q.start::INTEGER AS quiet_start, (100 * q.cpu)::DOUBLE / q.total::DOUBLE AS quiet_pct,
       c.start::INTEGER AS current_start, (100 * w.cpu)::DOUBLE / w.total::DOUBLE AS current_pct
FROM quiet q LEFT JOIN current c USING (server) LEFT JOIN windows w ON w.server = c.server AND w.start = c.start"""
