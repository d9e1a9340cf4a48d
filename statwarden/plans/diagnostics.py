"""Jobs over the maintenance log of one fleet folder: runs and diagnostic checks.

Each job takes a Spark session and the folder holding the input tables, and
returns a DataFrame with the published columns. Runs and refresh attempts are
built once per session (see ``context``) and shared by all jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statwarden import config
from statwarden.operators import checks as ck
from statwarden.operators import runs as rn
from statwarden.plans.context import Fleet, fleet
from statwarden.sources import command_log as cl
from statwarden.sources.tables import STAT_KEY


def build_runs(spark: SparkSession, path: str) -> DataFrame:
    """One row per maintenance run: which runs finished, which were killed, settings and counts."""
    from statwarden.plans.storage import store_runs

    return store_runs(spark, fleet(spark, path))


def in_progress(spark: SparkSession, path: str) -> DataFrame:
    f = fleet(spark, path)
    return rn.in_progress(f.refresh, f.as_of)


def close_orphans(spark: SparkSession, path: str) -> DataFrame:
    from statwarden.plans.storage import append_orphan_markers

    f = fleet(spark, path)
    derived = rn.close_orphans(f.runs, f.as_of)
    return append_orphan_markers(spark, f, derived)


def run_summary(spark: SparkSession, path: str) -> DataFrame:
    f = fleet(spark, path)
    return rn.run_summary(f.runs, f.run_counts)


def worker_groups(spark: SparkSession, path: str) -> DataFrame:
    return fleet(spark, path).worker_groups


def completion_pct(spark: SparkSession, path: str) -> DataFrame:
    return fleet(spark, path).completion


def run_warning_codes(spark: SparkSession, path: str) -> DataFrame:
    return rn.run_warning_codes(fleet(spark, path).runs)


def failure_streaks(spark: SparkSession, path: str) -> DataFrame:
    f = fleet(spark, path)
    return rn.failure_streaks(f.runs, f.refresh)


def denied_runs(spark: SparkSession, path: str) -> DataFrame:
    f = fleet(spark, path)
    return rn.denied_runs(cl.denied_starts(f.log), f.runs)


def run_detail(spark: SparkSession, path: str) -> DataFrame:
    f = fleet(spark, path)
    return rn.run_detail(f.window_runs, f.run_counts)


def latest_run(spark: SparkSession, path: str) -> DataFrame:
    return ck.latest_run(fleet(spark, path).runs).select("server", "run_label", "start_time", "version", "time_limit_s")


def killed_runs(spark: SparkSession, path: str) -> DataFrame:
    return ck.killed_runs(fleet(spark, path).window_runs)


def repeated_failures(spark: SparkSession, path: str) -> DataFrame:
    return ck.repeated_failures(fleet(spark, path).window_refresh, config.THRESHOLDS.failure_threshold)


def time_limit_exhaustion(spark: SparkSession, path: str) -> DataFrame:
    return ck.time_limit_exhaustion(fleet(spark, path).window_runs, config.THRESHOLDS.time_limit_exhaustion_pct)


def degrading_throughput(spark: SparkSession, path: str) -> DataFrame:
    f = fleet(spark, path)
    return ck.degrading_throughput(f.runs, f.run_counts, f.as_of, config.THROUGHPUT_DAYS, config.DAYS_BACK)


def sample_rate_degradation(spark: SparkSession, path: str) -> DataFrame:
    return ck.sample_rate_degradation(fleet(spark, path).refresh)


def silent_noop_run(spark: SparkSession, path: str) -> DataFrame:
    f = fleet(spark, path)
    return ck.silent_noop_run(f.window_runs, f.intervals, f.refresh)


def noop_unconfirmed(spark: SparkSession, path: str) -> DataFrame:
    f = fleet(spark, path)
    return ck.noop_unconfirmed(f.window_runs, f.intervals, f.refresh)


def long_running_stats(spark: SparkSession, path: str) -> DataFrame:
    return ck.long_running_stats(fleet(spark, path).window_refresh, config.THRESHOLDS.long_running_minutes)


def stale_backlog(spark: SparkSession, path: str) -> DataFrame:
    return ck.stale_backlog(fleet(spark, path).window_runs)


def overlapping_runs(spark: SparkSession, path: str) -> DataFrame:
    f = fleet(spark, path)
    window_intervals = rn.in_window(f.intervals, f.window_start)
    return ck.overlapping_runs(window_intervals)


def excessive_overhead(spark: SparkSession, path: str) -> DataFrame:
    f = fleet(spark, path)
    return ck.excessive_overhead(f.window_runs, f.run_counts)


def perpetually_skipped(spark: SparkSession, path: str) -> DataFrame:
    f = fleet(spark, path)
    return ck.perpetually_skipped(f.runs, cl.remaining_lists(f.log))


def recurring_safety_stop(spark: SparkSession, path: str) -> DataFrame:
    return ck.recurring_safety_stop(fleet(spark, path).window_runs)


def recurring_warnings(spark: SparkSession, path: str) -> DataFrame:
    f = fleet(spark, path)
    return ck.recurring_warnings(rn.run_warning_codes(f.window_runs))


def critical_no_match(spark: SparkSession, path: str) -> DataFrame:
    f = fleet(spark, path)
    return ck.critical_no_match(f.runs, f.table("stat_catalog"))


def lock_timeout_ineffective(spark: SparkSession, path: str) -> DataFrame:
    f = fleet(spark, path)
    return ck.lock_timeout_ineffective(f.window_runs, f.refresh)


def parameter_churn(spark: SparkSession, path: str) -> DataFrame:
    return ck.parameter_churn(fleet(spark, path).window_runs)


def parameter_changes(spark: SparkSession, path: str) -> DataFrame:
    return ck.parameter_changes(fleet(spark, path).runs)


def mopup_ineffective(spark: SparkSession, path: str) -> DataFrame:
    f = fleet(spark, path)
    return ck.mopup_ineffective(f.window_runs, f.run_counts)


def workload_not_effective(spark: SparkSession, path: str) -> DataFrame:
    f = fleet(spark, path)
    return ck.workload_not_effective(f.window_runs, f.refresh, f.run_counts)


def parallel_rank_unreliable(spark: SparkSession, path: str) -> DataFrame:
    f = fleet(spark, path)
    return ck.parallel_rank_unreliable(f.window_runs, f.run_counts)


def high_impact_deprioritized(spark: SparkSession, path: str) -> DataFrame:
    f = fleet(spark, path)
    return ck.high_impact_deprioritized(f.window_runs, f.refresh, f.run_counts)


def failure_clustering(spark: SparkSession, path: str) -> DataFrame:
    return ck.failure_clustering(fleet(spark, path).window_refresh)


def workload_efficacy(spark: SparkSession, path: str) -> DataFrame:
    f = fleet(spark, path)
    return ck.workload_efficacy(f.runs, f.refresh, f.run_counts)


def workload_inflection(spark: SparkSession, path: str) -> DataFrame:
    f = fleet(spark, path)
    return ck.workload_inflection(f.runs, f.run_counts)


def cpu_correlation(spark: SparkSession, path: str) -> DataFrame:
    f = fleet(spark, path)
    return ck.cpu_correlation(f.refresh, f.window_start)


def workload_cpu_trend(spark: SparkSession, path: str) -> DataFrame:
    f = fleet(spark, path)
    return ck.workload_cpu_trend(ck.cpu_correlation(f.refresh, f.window_start), f.refresh)


def workload_concentration(spark: SparkSession, path: str) -> DataFrame:
    return ck.workload_concentration(fleet(spark, path).window_refresh)


def parallel_opportunity(spark: SparkSession, path: str) -> DataFrame:
    return ck.parallel_opportunity(fleet(spark, path).window_runs)


def heap_time_budget(spark: SparkSession, path: str) -> DataFrame:
    return ck.heap_time_budget(fleet(spark, path).window_refresh)


def critical_coverage(spark: SparkSession, path: str) -> DataFrame:
    return ck.critical_coverage(fleet(spark, path).window_refresh)


def secondary_by_design(spark: SparkSession, path: str) -> DataFrame:
    return ck.secondary_by_design(fleet(spark, path).window_runs)


def priority_pass_empty(spark: SparkSession, path: str) -> DataFrame:
    f = fleet(spark, path)
    return ck.priority_pass_empty(f.window_runs, f.run_counts)


def version_history(spark: SparkSession, path: str) -> DataFrame:
    return ck.version_history(fleet(spark, path).runs)


def coverage_drift(spark: SparkSession, path: str) -> DataFrame:
    f = fleet(spark, path)
    return ck.coverage_drift(f.runs, f.refresh, f.as_of)


def mopup_missing_pagecount(spark: SparkSession, path: str) -> DataFrame:
    return ck.mopup_missing_pagecount(fleet(spark, path).window_refresh)


def suboptimal_parameters(spark: SparkSession, path: str) -> DataFrame:
    return ck.suboptimal_parameters(fleet(spark, path).runs)


def unused_features(spark: SparkSession, path: str) -> DataFrame:
    return ck.unused_features(fleet(spark, path).window_runs)


def run_health(spark: SparkSession, path: str) -> DataFrame:
    """Per server: total, killed and completed window runs, completion and workload coverage."""
    f = fleet(spark, path)
    df = (
        f.window_runs.join(f.completion, ["server", "run_label"], "left")
        .join(f.run_counts.select("server", "run_label", "refreshes", "workload_rows"), ["server", "run_label"], "left")
    )
    return df.groupBy("server").agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.count_if("is_killed").alias("killed_runs"),
        F.count_if(F.col("has_end") & F.col("stop_reason").isin("COMPLETED", "PARALLEL_COMPLETE")).alias("completed_runs"),
        F.avg("completion_pct").alias("avg_completion_pct"),
        F.try_divide(F.lit(100.0) * F.sum("workload_rows"), F.sum("refreshes")).alias("workload_coverage_pct"),
    ).withColumn(
        "workload_coverage_pct", F.when(F.col("workload_coverage_pct").isNotNull(), F.col("workload_coverage_pct"))
    )


def _window_refresh_timed(spark: SparkSession, path: str) -> DataFrame:
    return fleet(spark, path).window_refresh.filter(F.col("duration_ms").isNotNull())


def health_metrics_long(spark: SparkSession, path: str) -> DataFrame:
    return ck.health_metrics_long(run_health(spark, path))


def run_health_trend(spark: SparkSession, path: str) -> DataFrame:
    f = fleet(spark, path)
    return ck.run_health_trend(f.runs, f.completion)


def parameter_history_note(spark: SparkSession, path: str) -> DataFrame:
    f = fleet(spark, path)
    return ck.parameter_history_note(ck.parameter_changes(f.runs), f.runs)


def top_cost_note(spark: SparkSession, path: str) -> DataFrame:
    return ck.top_cost_note(top_tables(spark, path), _window_refresh_timed(spark, path))


def recurring_info_warnings(spark: SparkSession, path: str) -> DataFrame:
    """Recurring warning codes that inform, apart from the environmental ones."""
    return recurring_warnings(spark, path).filter(F.col("severity") == "INFO")


def version_keys(spark: SparkSession, path: str) -> DataFrame:
    return rn.version_keys(fleet(spark, path).runs)


def top_tables(spark: SparkSession, path: str, n: int = 20) -> DataFrame:
    """Tables costing the most refresh time per server, top ``n``."""
    from pyspark.sql import Window

    agg = _window_refresh_timed(spark, path).groupBy("server", "database_name", "schema_name", "object_name").agg(
        (F.sum("duration_ms") / F.lit(1000.0)).alias("total_duration_sec"),
        F.count(F.lit(1)).alias("refreshes"),
        F.count_distinct("statistics_name").alias("statistics"),
    )
    w = Window.partitionBy("server").orderBy(
        F.col("total_duration_sec").desc(), "database_name", "schema_name", "object_name"
    )
    return agg.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)


def failing_stats(spark: SparkSession, path: str, n: int = 20) -> DataFrame:
    from pyspark.sql import Window

    f = fleet(spark, path)
    agg = f.window_refresh.filter("failed").groupBy(*STAT_KEY).agg(
        F.count(F.lit(1)).alias("fail_count"),
        F.max_by(F.struct("error_number", "error_message"), F.struct("start_time", "id")).alias("last"),
    )
    w = Window.partitionBy("server").orderBy(F.col("fail_count").desc(), *STAT_KEY[1:])
    return (
        agg.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select(
            *STAT_KEY, "fail_count", F.col("last.error_number").alias("last_error_number"),
            F.col("last.error_message").alias("last_error_message"), "rank",
        )
    )


def long_running_detail(spark: SparkSession, path: str, n: int = 20, minutes: int = 10) -> DataFrame:
    from pyspark.sql import Window

    agg = _window_refresh_timed(spark, path).groupBy(*STAT_KEY).agg(
        (F.avg("duration_ms") / F.lit(1000.0)).alias("avg_duration_sec"),
        F.count(F.lit(1)).alias("refreshes"),
        F.avg("sample_pct").alias("avg_sample_pct"),
    ).filter(F.col("avg_duration_sec") > minutes * 60)
    w = Window.partitionBy("server").orderBy(F.col("avg_duration_sec").desc(), *STAT_KEY[1:])
    return agg.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)


def efficacy_per_run(spark: SparkSession, path: str) -> DataFrame:
    from datetime import timedelta

    from pyspark.sql import Window

    from statwarden.functions.columns import minutes_between, ntz

    f = fleet(spark, path)
    crit = f.refresh.filter(F.col("is_critical") == F.lit(True)).groupBy("server", "run_label").agg(
        F.max("start_time").alias("last_critical")
    )
    w = Window.partitionBy("server").orderBy("start_time", "run_label")
    df = (
        f.runs.join(f.completion, ["server", "run_label"], "left")
        .withColumn("prev_pct", F.lag("completion_pct").over(w))
        .join(crit, ["server", "run_label"], "left")
    )
    since = f.as_of - timedelta(days=config.THRESHOLDS.efficacy_days)
    return df.filter(F.col("start_time") >= ntz(since)).select(
        "server", "run_label", "completion_pct",
        minutes_between("start_time", "last_critical").alias("minutes_to_critical"),
        (F.col("completion_pct") - F.col("prev_pct")).alias("delta_vs_prior"),
    )


def efficacy_weekly(spark: SparkSession, path: str) -> DataFrame:
    """Weekly workload efficacy over the window.

    Per server and week of run start: how many of the refreshes that carried a
    high workload CPU (top quartile of the server's window rows) ran in the
    first quarter of their run, the share of refreshes with workload data, and
    the direction against the previous week.
    """
    from pyspark.sql import Window

    f = fleet(spark, path)
    rows = f.window_refresh.join(
        f.window_runs.select("server", "run_label", F.col("start_time").alias("run_start")), ["server", "run_label"]
    ).join(f.run_counts.select("server", "run_label", "max_position"), ["server", "run_label"], "left")
    # Quartile boundary per server from an aggregate, not a window over all rows.
    q = rows.groupBy("server").agg(F.percentile_approx("qs_cpu_ms", 0.75, 10000).alias("q75"))
    rows = rows.join(q, "server", "left")
    high = F.col("qs_cpu_ms") >= F.col("q75")
    early = F.col("position") <= F.col("max_position") / F.lit(4.0)
    wk = rows.withColumn("week_start", F.to_date(F.date_trunc("week", "run_start")))
    agg = wk.groupBy("server", "week_start").agg(
        F.count_if(high).alias("high_cpu_stats"),
        F.count_if(high & early).alias("high_cpu_first_quartile"),
        F.try_divide(F.lit(100.0) * F.count_if(F.col("qs_plan_count") > 0), F.count(F.lit(1))).alias("workload_coverage_pct"),
    )
    w = Window.partitionBy("server").orderBy("week_start")
    prev = F.lag("workload_coverage_pct").over(w)
    return agg.withColumn(
        "TrendDirection",
        F.when(prev.isNull(), F.lit("BASELINE"))
        .when(F.col("workload_coverage_pct") > prev, F.lit("IMPROVING"))
        .when(F.col("workload_coverage_pct") < prev, F.lit("DECLINING"))
        .otherwise(F.lit("STABLE")),
    ).withColumn("WeekLabel", F.date_format("week_start", "yyyy-MM-dd")).select(
        "server", "WeekLabel", "high_cpu_stats", "high_cpu_first_quartile", "workload_coverage_pct", "TrendDirection"
    )


def high_cpu_positions(spark: SparkSession, path: str, n: int = 20) -> DataFrame:
    f = fleet(spark, path)
    latest = ck.latest_run(f.runs.join(f.run_counts.filter("cpu_rows > 0"), ["server", "run_label"], "left_semi"))
    rows = f.refresh.filter(F.col("qs_cpu_ms").isNotNull()).join(
        latest.select("server", "run_label"), ["server", "run_label"], "left_semi"
    )
    from pyspark.sql import Window

    w = Window.partitionBy("server", "run_label").orderBy(F.col("qs_cpu_ms").desc())
    return (
        rows.withColumn("workload_rank", F.rank().over(w))
        .filter(F.col("workload_rank") <= n)
        .select(*STAT_KEY, "run_label", "position", "workload_rank", "qs_cpu_ms")
    )


def ingest_command_log(spark: SparkSession, path: str, fleet_name: str | None = None) -> DataFrame:
    """Typed, deduplicated refresh attempts, stored partitioned by server and start date.

    Re-running on the same extract adds nothing; a later extract replaces open
    rows by their closed copies; unreadable payloads are quarantined. Extracts
    that arrive in different folders share a table when given the same
    ``fleet_name``. The log is read as it is now, not as earlier jobs of the
    session saw it.
    """
    from statwarden.plans.storage import ingest_refresh_rows

    return ingest_refresh_rows(spark, Fleet(spark, path).log, fleet_name or path)


# Reference SQL over the input tables as views, stating what the jobs above return.
# Payload fields are read with regular expressions; a payload that does not end
# with its closing root tag counts as unreadable, as in the Spark reader.
def _xml_field(name: str, cast: str | None = None) -> str:
    raw = f"regexp_extract(extended_info, '<{name}>([^<]*)</{name}>', 1)"
    value = f"CASE WHEN ok AND trim({raw}) <> '' THEN {raw} END"
    return f"TRY_CAST({value} AS {cast})" if cast else value


def _xml_flag(name: str) -> str:
    v = _xml_field(name)
    return f"CASE upper(trim({v})) WHEN '1' THEN true WHEN '0' THEN false END"


_DEDUPED_LOG_SQL = """
log AS (
  SELECT * FROM command_log
  QUALIFY row_number() OVER (PARTITION BY server, id ORDER BY end_time IS NULL, end_time DESC) = 1
)"""

_RUNS_SQL = f"""
{_DEDUPED_LOG_SQL},
starts AS (
  SELECT server, id AS start_id, start_time, {_xml_field('RunLabel')} AS run_label, {_xml_field('Version')} AS version,
         {_xml_field('TimeLimit', 'INTEGER')} AS time_limit_s, {_xml_field('SortOrder')} AS sort_order,
         {_xml_field('StatsInParallel')} AS par, {_xml_field('MopUpPass')} AS mop,
         {_xml_field('TieredThresholds')} AS tiered, {_xml_field('QueryStore')} AS query_store,
         {_xml_field('LockTimeout')} AS lock_timeout, {_xml_field('FirstTimeFullScanCapRows')} AS first_scan_cap,
         {_xml_field('CriticalTables')} AS critical_tables, {_xml_field('ModificationThreshold')} AS mod_threshold,
         {_xml_field('TimeLimit')} AS time_limit_raw
  FROM (SELECT *, coalesce(extended_info LIKE '%</Parameters>', false) AS ok FROM log WHERE command_type = 'STATS_RUN_START')
),
first_starts AS (
  SELECT * FROM starts WHERE run_label IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY server, run_label ORDER BY start_time, start_id) = 1
),
ends AS (
  SELECT server, id AS end_id, start_time AS end_time, {_xml_field('RunLabel')} AS run_label,
         {_xml_field('StopReason')} AS stop_reason, {_xml_field('StatsFound', 'INTEGER')} AS found,
         {_xml_field('StatsProcessed', 'INTEGER')} AS processed, {_xml_field('StatsRemaining', 'INTEGER')} AS remaining,
         {_xml_field('WarningsCodes')} AS warning_codes, {_xml_flag('QSEnrichmentSkipped')} AS qs_enrichment_skipped,
         coalesce({_xml_field('DelayWaitMs', 'BIGINT')}, 0) + coalesce({_xml_field('AgRedoWaitMs', 'BIGINT')}, 0)
           + coalesce({_xml_field('RetryBackoffMs', 'BIGINT')}, 0) + coalesce({_xml_field('QueueClaimMs', 'BIGINT')}, 0) AS idle_ms
  FROM (SELECT *, coalesce(extended_info LIKE '%</Summary>', false) AS ok FROM log WHERE command_type = 'STATS_RUN_END')
),
chosen AS (
  SELECT * FROM ends WHERE run_label IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY server, run_label ORDER BY coalesce(stop_reason <> 'KILLED', true) DESC, end_id DESC) = 1
),
runs_x AS (
  SELECT s.*, c.end_id, c.warning_codes, c.qs_enrichment_skipped, c.idle_ms,
         CASE WHEN s.par IS NOT NULL THEN upper(s.par) = 'Y' END AS parallel_x
  FROM first_starts s LEFT JOIN chosen c USING (server, run_label)
),
runs AS (
  SELECT s.server, s.run_label, s.start_time, c.end_time,
         CASE WHEN c.end_id IS NULL THEN 'KILLED' ELSE 'Completed' END AS status,
         (c.end_id IS NULL OR coalesce(c.stop_reason = 'KILLED', false)) AS is_killed,
         c.stop_reason, c.found, c.processed, c.remaining, s.version, s.time_limit_s, s.sort_order,
         CASE WHEN s.par IS NOT NULL THEN upper(s.par) = 'Y' END AS parallel,
         CASE WHEN s.mop IS NOT NULL THEN upper(s.mop) = 'Y' END AS mop_up
  FROM first_starts s LEFT JOIN chosen c USING (server, run_label)
)"""

BUILD_RUNS_SQL = f"WITH {_RUNS_SQL.strip()} SELECT * FROM runs"

KILLED_RUNS_SQL = f"""WITH {_RUNS_SQL.strip()}
SELECT server, count(*) FILTER (WHERE is_killed) AS killed_runs, count(*) AS total_runs, 'CRITICAL' AS severity
FROM runs WHERE start_time >= TIMESTAMP '2026-11-01 00:00:00'
GROUP BY server HAVING count(*) FILTER (WHERE is_killed) > 0"""

_MS = "trunc((epoch_us(end_time) - epoch_us(start_time)) / 1000.0)::BIGINT"

INGEST_COMMAND_LOG_SQL = f"""WITH {_DEDUPED_LOG_SQL.strip()}
SELECT server, database_name, schema_name, object_name, statistics_name, id, {_xml_field('RunLabel')} AS run_label,
       start_time, end_time, CASE WHEN {_MS} <= 2147483647 THEN {_MS} END AS duration_ms,
       error_number, error_number IS NOT NULL AS failed,
       {_xml_field('ModificationCounter', 'BIGINT')} AS modification_counter, {_xml_field('QualifyReason')} AS qualify_reason,
       {_xml_flag('FromMopUp')} AS from_mop_up, {_xml_flag('IsCritical')} AS is_critical,
       {_xml_field('ProcessingPosition', 'INTEGER')} AS position, {_xml_field('SamplePct', 'INTEGER')} AS sample_pct,
       {_xml_field('PageCount', 'BIGINT')} AS page_count, {_xml_field('QSMetric')} AS qs_metric,
       {_xml_field('QSCpuMs', 'BIGINT')} AS qs_cpu_ms, {_xml_flag('IsHeap')} AS is_heap
FROM (SELECT *, coalesce(extended_info LIKE '%</ExtendedInfo>', false) AS ok FROM log WHERE command_type = 'UPDATE_STATISTICS')
WHERE NOT coalesce(error_message LIKE 'SKIPPED:%' OR error_message = 'TOCTOU_SKIP', false)"""

_REFRESH_CTE = f"refresh AS ({INGEST_COMMAND_LOG_SQL})"
_BASE = f"WITH {_RUNS_SQL.strip()}, {_REFRESH_CTE}"
_WINDOW = "TIMESTAMP '2026-11-01 00:00:00'"
_KEY = "server, database_name, schema_name, object_name, statistics_name"

REPEATED_FAILURES_SQL = f"""{_BASE}
SELECT {_KEY}, count(*) AS fail_count, arg_max(error_number, (start_time, id)) AS last_error_number, 'CRITICAL' AS severity
FROM refresh WHERE failed AND start_time >= {_WINDOW} GROUP BY ALL HAVING count(*) >= 3"""

TIME_LIMIT_EXHAUSTION_SQL = f"""{_BASE}
SELECT server, count(*) FILTER (WHERE stop_reason = 'TIME_LIMIT') AS time_limit_runs, count(*) AS ended_runs,
       100.0 * count(*) FILTER (WHERE stop_reason = 'TIME_LIMIT') / count(*) AS pct, 'CRITICAL' AS severity
FROM runs WHERE start_time >= {_WINDOW} AND status = 'Completed' AND NOT is_killed
GROUP BY server HAVING count(*) FILTER (WHERE stop_reason = 'TIME_LIMIT') > 0.8 * count(*)"""

LATEST_RUN_SQL = f"""{_BASE}
SELECT server, run_label, start_time, version, time_limit_s FROM runs
QUALIFY row_number() OVER (PARTITION BY server ORDER BY start_time DESC, run_label DESC) = 1"""

RUN_DETAIL_SQL = f"""{_BASE},
counts AS (SELECT server, run_label, count(*) AS n FROM refresh GROUP BY ALL)
SELECT r.server, r.run_label, r.start_time,
       CASE WHEN trunc((epoch_us(r.end_time) - epoch_us(r.start_time)) / 1000.0) <= 2147483647
            THEN trunc((epoch_us(r.end_time) - epoch_us(r.start_time)) / 1000.0)::BIGINT END AS duration_ms,
       found, processed, remaining, coalesce(c.n, 0) AS refreshes, stop_reason, is_killed, version, time_limit_s
FROM runs r LEFT JOIN counts c USING (server, run_label) WHERE r.start_time >= {_WINDOW}"""

TOP_TABLES_SQL = f"""{_BASE}
SELECT server, database_name, schema_name, object_name, sum(duration_ms) / 1000.0 AS total_duration_sec,
       count(*) AS refreshes, count(DISTINCT statistics_name) AS statistics,
       row_number() OVER (PARTITION BY server ORDER BY sum(duration_ms) DESC, database_name, schema_name, object_name)::INTEGER AS rank
FROM refresh WHERE start_time >= {_WINDOW} AND duration_ms IS NOT NULL
GROUP BY server, database_name, schema_name, object_name QUALIFY rank <= 20"""

ESTIMATE_DURATION_SQL = f"""{_BASE}
SELECT {_KEY}, max(duration_ms) AS estimate_ms, count(*)::INTEGER AS samples FROM (
  SELECT * FROM refresh WHERE end_time IS NOT NULL AND NOT failed AND duration_ms IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY start_time DESC, id DESC) <= 10
) GROUP BY ALL"""

IN_PROGRESS_SQL = f"""{_BASE}
SELECT {_KEY}, id, run_label, start_time,
       (epoch_us(TIMESTAMP '2026-12-01 00:00:00') - epoch_us(start_time)) / 3600000000.0 AS open_hours
FROM refresh WHERE end_time IS NULL"""

HEAP_TIME_BUDGET_SQL = f"""{_BASE}
SELECT server, sum(duration_ms) FILTER (WHERE is_heap) AS heap_ms, sum(duration_ms) AS total_ms,
       sum(duration_ms) FILTER (WHERE is_heap) / sum(duration_ms) AS share, 'INFO' AS severity
FROM refresh WHERE start_time >= {_WINDOW} AND duration_ms IS NOT NULL
GROUP BY server HAVING coalesce(sum(duration_ms) FILTER (WHERE is_heap), 0) > 0.5 * sum(duration_ms)"""

CRITICAL_COVERAGE_SQL = f"""{_BASE}
SELECT server, count(*) AS critical_refreshes, count(*) FILTER (WHERE end_time IS NOT NULL AND NOT failed) AS succeeded,
       avg(position) AS mean_position
FROM refresh WHERE start_time >= {_WINDOW} AND is_critical GROUP BY server"""

QUALIFICATION_COUNTS_SQL = f"""{_BASE}
SELECT server, qualify_reason, count(*) AS refreshes FROM refresh WHERE start_time >= {_WINDOW} GROUP BY ALL"""

FAILURE_CLUSTERING_SQL = f"""{_BASE},
f AS (SELECT server, error_number, count(*) AS failures FROM refresh WHERE failed AND start_time >= {_WINDOW} GROUP BY ALL),
t AS (SELECT *, sum(failures) OVER (PARTITION BY server) AS total_failures FROM f)
SELECT server, error_number, failures, total_failures, failures / total_failures AS share, 'INFO' AS severity
FROM t WHERE total_failures >= 3 AND failures > total_failures / 2"""

PARALLEL_OPPORTUNITY_SQL = f"""{_BASE}
SELECT server, count(*) AS runs, 'INFO' AS severity FROM runs
WHERE start_time >= {_WINDOW} AND NOT coalesce(parallel, false) AND stop_reason = 'TIME_LIMIT' AND remaining > 0
GROUP BY server HAVING count(*) >= 2"""

SECONDARY_BY_DESIGN_SQL = f"""{_BASE}
SELECT server, count(*) AS runs, 'INFO' AS severity FROM runs
WHERE start_time >= {_WINDOW} AND stop_reason = 'AG_SECONDARY' AND coalesce(found = 0, true) GROUP BY server"""

_INTERVALS = f"""{_BASE},
activity AS (SELECT server, run_label, max(greatest(start_time, end_time)) AS last_activity FROM refresh GROUP BY ALL),
intervals AS (
  SELECT r.*, coalesce(r.end_time, a.last_activity, r.start_time) AS interval_end
  FROM runs r LEFT JOIN activity a USING (server, run_label)
),
groups AS (
  SELECT a.server, a.run_label, b.run_label AS peer_label
  FROM intervals a JOIN intervals b ON a.server = b.server AND a.run_label <> b.run_label
   AND a.start_time <= b.interval_end AND b.start_time <= a.interval_end
  WHERE a.parallel AND b.parallel
)"""

WORKER_GROUPS_SQL = f"{_INTERVALS} SELECT * FROM groups"

COMPLETION_PCT_SQL = f"""{_INTERVALS},
peer AS (
  SELECT g.server, g.run_label, sum(p.processed) AS peer_processed, max(p.found) AS peer_found
  FROM groups g JOIN runs p ON p.server = g.server AND p.run_label = g.peer_label GROUP BY ALL
)
SELECT r.server, r.run_label,
  CASE WHEN r.stop_reason = 'PARALLEL_COMPLETE' THEN
         CASE WHEN coalesce(r.remaining, 0) = 0 THEN 100.0
              ELSE least(100.0, 100.0 * (CASE WHEN r.processed IS NULL AND peer.peer_processed IS NULL THEN NULL
                                             ELSE coalesce(r.processed, 0) + coalesce(peer.peer_processed, 0) END)
                                 / nullif(greatest(r.found, peer.peer_found), 0)) END
       ELSE CASE WHEN r.found > 0 AND r.processed IS NOT NULL THEN 100.0 * r.processed / r.found END
  END AS completion_pct
FROM runs r LEFT JOIN peer USING (server, run_label) WHERE r.status = 'Completed'"""

OVERLAPPING_RUNS_SQL = f"""{_INTERVALS},
w AS (SELECT * FROM intervals WHERE start_time >= {_WINDOW})
SELECT a.server, a.run_label AS run_a, b.run_label AS run_b,
       trunc((epoch_us(least(a.interval_end, b.interval_end)) - epoch_us(greatest(a.start_time, b.start_time))) / 1000.0)::BIGINT AS overlap_ms,
       'WARNING' AS severity
FROM w a JOIN w b ON a.server = b.server AND a.run_label < b.run_label
 AND a.start_time <= b.interval_end AND b.start_time <= a.interval_end
WHERE NOT (coalesce(a.parallel, false) AND coalesce(b.parallel, false))"""


def _noop_sql(processed: str, severity: str) -> str:
    return f"""{_INTERVALS}
SELECT c.server, c.run_label, c.found, '{severity}' AS severity
FROM intervals c
WHERE c.start_time >= {_WINDOW} AND c.stop_reason = 'COMPLETED' AND c.found > 0 AND {processed}
  AND NOT EXISTS (SELECT 1 FROM intervals o WHERE o.server = c.server AND o.run_label <> c.run_label AND o.processed > 0
                  AND o.start_time <= c.interval_end AND c.start_time <= o.interval_end)
  AND NOT EXISTS (SELECT 1 FROM refresh f WHERE f.server = c.server AND f.start_time BETWEEN c.start_time AND c.interval_end)"""


SILENT_NOOP_RUN_SQL = _noop_sql("c.processed = 0", "CRITICAL")
NOOP_UNCONFIRMED_SQL = _noop_sql("c.processed IS NULL", "INFO")

RUN_SUMMARY_SQL = f"""{_BASE},
c AS (SELECT server, run_label, count(*) FILTER (WHERE end_time IS NOT NULL AND error_number IS NULL) AS succeeded,
             count(*) FILTER (WHERE error_number IS NOT NULL) AS failed FROM refresh GROUP BY ALL)
SELECT r.server, r.run_label, r.found, coalesce(c.succeeded, 0) AS succeeded, coalesce(c.failed, 0) AS failed,
       coalesce(c.succeeded, 0) + coalesce(c.failed, 0) AS processed, r.remaining,
       CASE WHEN coalesce(c.failed, 0) > 0 OR (r.found > 0 AND coalesce(c.succeeded, 0) + coalesce(c.failed, 0) = 0) THEN 'ERROR'
            WHEN r.remaining > 0 THEN 'WARNING' ELSE 'SUCCESS' END AS status
FROM runs r LEFT JOIN c USING (server, run_label) WHERE r.status = 'Completed' AND NOT r.is_killed"""

_REFRESH_X_SQL = INGEST_COMMAND_LOG_SQL.replace(
    "AS is_heap\n",
    f"AS is_heap, {_xml_field('Rows', 'BIGINT')} AS rows, {_xml_field('QSPlanCount', 'INTEGER')} AS qs_plan_count,"
    f" {_xml_field('QSBoost', 'DOUBLE')} AS qs_boost, error_message\n",
)
_BASE_X = f"{_BASE}, refresh_x AS ({_REFRESH_X_SQL})"

LONG_RUNNING_STATS_SQL = f"""{_BASE_X}
SELECT {_KEY}, count(*) AS long_refreshes, max(duration_ms) AS max_duration_ms, avg(duration_ms) AS avg_duration_ms,
       max(rows) AS max_rows, 'WARNING' AS severity
FROM refresh_x WHERE start_time >= {_WINDOW} AND duration_ms > 600000 GROUP BY ALL"""

FAILING_STATS_SQL = f"""{_BASE_X}
SELECT {_KEY}, count(*) AS fail_count, arg_max(error_number, (start_time, id)) AS last_error_number,
       arg_max(error_message, (start_time, id)) AS last_error_message,
       row_number() OVER (PARTITION BY server ORDER BY count(*) DESC, database_name, schema_name, object_name, statistics_name)::INTEGER AS rank
FROM refresh_x WHERE failed AND start_time >= {_WINDOW}
GROUP BY server, database_name, schema_name, object_name, statistics_name QUALIFY rank <= 20"""

SAMPLE_RATE_DEGRADATION_SQL = f"""{_BASE}
, ranked AS (SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY start_time DESC, id DESC) AS rn
             FROM refresh WHERE end_time IS NOT NULL AND NOT failed AND sample_pct IS NOT NULL)
SELECT {_KEY}, max(sample_pct) FILTER (WHERE rn = 1) AS latest_sample_pct,
       max(sample_pct) FILTER (WHERE rn > 1) AS prior_max_sample_pct, 'CRITICAL' AS severity
FROM ranked GROUP BY ALL
HAVING max(sample_pct) FILTER (WHERE rn = 1) < max(sample_pct) FILTER (WHERE rn > 1) / 2.0"""

DEGRADING_THROUGHPUT_SQL = f"""{_BASE},
sided AS (
  SELECT r.server, r.run_label,
    CASE WHEN r.start_time >= TIMESTAMP '2026-11-24' AND r.start_time < TIMESTAMP '2026-12-01' THEN 'recent'
         WHEN r.start_time >= TIMESTAMP '2026-11-17' AND r.start_time < TIMESTAMP '2026-11-24' THEN 'prior' END AS side
  FROM runs r),
agg AS (
  SELECT s.server,
    count(DISTINCT s.run_label) FILTER (WHERE side = 'prior') AS prior_runs,
    count(DISTINCT s.run_label) FILTER (WHERE side = 'recent') AS recent_runs,
    sum(f.duration_ms) FILTER (WHERE side = 'prior') AS p_ms, count(f.duration_ms) FILTER (WHERE side = 'prior') AS p_n,
    sum(f.duration_ms) FILTER (WHERE side = 'recent') AS r_ms, count(f.duration_ms) FILTER (WHERE side = 'recent') AS r_n
  FROM sided s LEFT JOIN refresh f USING (server, run_label) WHERE side IS NOT NULL GROUP BY s.server)
SELECT server, p_ms / 1000.0 / p_n AS prior_sec_per_stat, r_ms / 1000.0 / r_n AS recent_sec_per_stat, prior_runs, recent_runs,
       CASE WHEN prior_runs >= 5 AND recent_runs >= 5 THEN 'CRITICAL' ELSE 'WARNING' END AS severity
FROM agg WHERE p_n > 0 AND r_n > 0 AND r_ms / 1000.0 / r_n >= 1.5 * (p_ms / 1000.0 / p_n)"""

EXCESSIVE_OVERHEAD_SQL = f"""{_BASE},
c AS (SELECT server, run_label, count(*) AS n, sum(coalesce(duration_ms, 0)) AS refresh_ms FROM refresh GROUP BY ALL),
x AS (
  SELECT r.server, r.run_label,
         trunc((epoch_us(r.end_time) - epoch_us(r.start_time)) / 1000.0)::BIGINT AS run_ms, c.refresh_ms, rx.idle_ms,
         coalesce([coalesce(TRY_CAST(p AS INTEGER), 0) for p in string_split(r.version, '.')] >= [3, 8, 5], false) AS idle_measured
  FROM runs r JOIN c USING (server, run_label) JOIN (SELECT server, run_label, idle_ms FROM runs_x) rx USING (server, run_label)
  WHERE r.start_time >= {_WINDOW} AND r.status = 'Completed' AND NOT r.is_killed AND c.n >= 50)
SELECT *, 100.0 * (run_ms - refresh_ms - idle_ms) / nullif(run_ms, 0) AS overhead_pct
FROM x WHERE 100.0 * (run_ms - refresh_ms - idle_ms) / nullif(run_ms, 0) > 40"""

RECURRING_SAFETY_STOP_SQL = f"""{_BASE}
SELECT server, stop_reason, count(*) AS runs, 'WARNING' AS severity FROM runs
WHERE start_time >= {_WINDOW} AND stop_reason IN
  ('TEMPDB_PRESSURE','AG_REDO_QUEUE','LOG_SPACE_HIGH','IO_CORRUPTION','FAIL_FAST','CONSECUTIVE_FAILURES','BATCH_LIMIT')
GROUP BY ALL HAVING count(*) >= 2"""

RUN_WARNING_CODES_SQL = f"""{_BASE}
SELECT DISTINCT r.server, r.run_label, upper(trim(code)) AS code
FROM runs r JOIN (SELECT server, run_label, warning_codes FROM runs_x) x USING (server, run_label), unnest(string_split(x.warning_codes, '|')) AS t(code)
WHERE r.status = 'Completed' AND NOT r.is_killed AND trim(code) <> ''"""

CPU_CORRELATION_SQL = f"""{_BASE}
SELECT {_KEY}, arg_min(qs_cpu_ms, (start_time, id)) AS baseline_cpu_ms, arg_max(qs_cpu_ms, (start_time, id)) AS latest_cpu_ms,
       CASE WHEN arg_min(qs_cpu_ms, (start_time, id)) >= 100 THEN least(1000.0,
         100.0 * (arg_max(qs_cpu_ms, (start_time, id)) - arg_min(qs_cpu_ms, (start_time, id))) / arg_min(qs_cpu_ms, (start_time, id))) END AS change_pct
FROM refresh WHERE end_time IS NOT NULL AND NOT failed AND start_time >= {_WINDOW} AND qs_cpu_ms IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2"""

WORKLOAD_CONCENTRATION_SQL = f"""{_BASE},
l AS (SELECT {_KEY}, max(qs_cpu_ms) AS load FROM refresh WHERE start_time >= {_WINDOW} AND qs_cpu_ms IS NOT NULL GROUP BY ALL),
c AS (SELECT *, row_number() OVER w AS k, sum(load) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             sum(load) OVER (PARTITION BY server) AS total
      FROM l WINDOW w AS (PARTITION BY server ORDER BY load DESC, database_name, schema_name, object_name, statistics_name))
SELECT server, min(k) FILTER (WHERE cum >= 0.8 * total) AS stats_to_80, count(*) AS total_stats
FROM c GROUP BY server HAVING max(total) > 0"""

COVERAGE_DRIFT_SQL = f"""{_BASE_X},
s AS (SELECT f.server, f.qs_plan_count,
        CASE WHEN r.start_time >= TIMESTAMP '2026-11-24' AND r.start_time < TIMESTAMP '2026-12-01' THEN 'recent'
             WHEN r.start_time >= TIMESTAMP '2026-11-17' AND r.start_time < TIMESTAMP '2026-11-24' THEN 'prior' END AS side
      FROM refresh_x f JOIN runs r USING (server, run_label)),
a AS (SELECT server, 100.0 * count(*) FILTER (WHERE side = 'prior' AND qs_plan_count > 0) / nullif(count(*) FILTER (WHERE side = 'prior'), 0) AS prior_pct,
             100.0 * count(*) FILTER (WHERE side = 'recent' AND qs_plan_count > 0) / nullif(count(*) FILTER (WHERE side = 'recent'), 0) AS recent_pct
      FROM s WHERE side IS NOT NULL GROUP BY server)
SELECT server, prior_pct, recent_pct, 'INFO' AS severity FROM a WHERE prior_pct - recent_pct >= 20"""

SUBOPTIMAL_PARAMETERS_SQL = f"""{_BASE},
l AS (SELECT r.*, x.tiered FROM runs r JOIN (SELECT server, run_label, tiered FROM runs_x) x USING (server, run_label)
      WHERE coalesce([coalesce(TRY_CAST(p AS INTEGER), 0) for p in string_split(r.version, '.')] >= [2, 15], false)
      QUALIFY row_number() OVER (PARTITION BY server ORDER BY start_time DESC, run_label DESC) = 1)
SELECT server, run_label, time_limit_s IS NULL AS no_time_limit, coalesce(upper(tiered) = 'N', false) AS tiering_off, 'WARNING' AS severity
FROM l WHERE time_limit_s IS NULL OR coalesce(upper(tiered) = 'N', false)"""

VERSION_HISTORY_SQL = f"""{_BASE},
v AS (SELECT server, version, min(start_time) AS first_start, max(start_time) AS last_start, count(*) AS runs FROM runs GROUP BY ALL),
n AS (SELECT server, arg_max(version, ([coalesce(TRY_CAST(p AS INTEGER), 0) for p in string_split(version, '.')], version)) AS newest
      FROM runs WHERE version IS NOT NULL GROUP BY server)
SELECT v.*, coalesce(v.version = n.newest, false) AS is_latest FROM v LEFT JOIN n USING (server)"""

MOPUP_MISSING_PAGECOUNT_SQL = f"""{_BASE}
SELECT server, count(*) FILTER (WHERE coalesce(page_count = 0, true)) AS rows, count(*) AS mopup_rows, 'INFO' AS severity
FROM refresh WHERE start_time >= {_WINDOW} AND from_mop_up GROUP BY server HAVING count(*) FILTER (WHERE coalesce(page_count = 0, true)) > 0"""

DENIED_RUNS_SQL = f"""{_BASE},
d AS (SELECT server, id, start_time AS denied_at,
        {_xml_field('SessionId', 'INTEGER')} AS session_id, {_xml_field('HolderSessionId', 'INTEGER')} AS holder_session_id,
        {_xml_field('HolderLoginTime', 'TIMESTAMP')} AS holder_login_time, {_xml_field('AcquiredAt', 'TIMESTAMP')} AS acquired_at
      FROM (SELECT *, coalesce(extended_info LIKE '%</Denied>', false) AS ok FROM log WHERE command_type = 'STATS_RUN_DENIED'))
SELECT d.*, (SELECT r.run_label FROM runs r WHERE r.server = d.server AND r.start_time <= d.denied_at
             ORDER BY r.start_time DESC, r.run_label DESC LIMIT 1) AS holder_run
FROM d"""

CLOSE_ORPHANS_SQL = f"""{_BASE},
n AS (SELECT server, run_label, start_time, status,
             lead(start_time) OVER (PARTITION BY server ORDER BY start_time, run_label) AS next_start FROM runs)
SELECT server, run_label, start_time, 'KILLED' AS stop_reason, coalesce(next_start, TIMESTAMP '2026-12-01 00:00:00') AS closed_at
FROM n WHERE status = 'KILLED' AND start_time < TIMESTAMP '2026-11-30 00:00:00'"""

PRIORITY_PASS_EMPTY_SQL = f"""{_BASE},
c AS (SELECT server, run_label, count(*) FILTER (WHERE from_mop_up) AS m, count(*) FILTER (WHERE NOT from_mop_up) AS p FROM refresh GROUP BY ALL)
SELECT r.server, r.run_label, c.m AS mopup_refreshes, r.version,
       [coalesce(TRY_CAST(x AS INTEGER), 0) for x in string_split(r.version, '.')] >= [3, 7, 0] AS threshold_halving_supported
FROM runs r JOIN c USING (server, run_label) WHERE r.start_time >= {_WINDOW} AND c.m > 0 AND c.p = 0"""

MOPUP_INEFFECTIVE_SQL = f"""{_BASE},
c AS (SELECT server, run_label, count(*) FILTER (WHERE from_mop_up) AS m FROM refresh GROUP BY ALL)
SELECT r.server, count(*) AS mopup_runs, 'WARNING' AS severity
FROM runs r LEFT JOIN c USING (server, run_label)
WHERE r.start_time >= {_WINDOW} AND r.mop_up AND coalesce(c.m, 0) = 0 GROUP BY r.server HAVING count(*) >= 3"""

LONG_RUNNING_DETAIL_SQL = f"""{_BASE}
SELECT {_KEY}, avg(duration_ms) / 1000.0 AS avg_duration_sec, count(*) AS refreshes, avg(sample_pct) AS avg_sample_pct,
       row_number() OVER (PARTITION BY server ORDER BY avg(duration_ms) DESC, database_name, schema_name, object_name, statistics_name)::INTEGER AS rank
FROM refresh WHERE start_time >= {_WINDOW} AND duration_ms IS NOT NULL
GROUP BY server, database_name, schema_name, object_name, statistics_name
HAVING avg(duration_ms) / 1000.0 > 600 QUALIFY rank <= 20"""

_V215 = "coalesce([coalesce(TRY_CAST(p AS INTEGER), 0) for p in string_split(version, '.')] >= [2, 15], false)"

CRITICAL_NO_MATCH_SQL = f"""{_BASE},
l AS (SELECT * FROM runs_x WHERE {_V215} QUALIFY row_number() OVER (PARTITION BY server ORDER BY start_time DESC, run_label DESC) = 1),
p AS (SELECT DISTINCT server, run_label, trim(x) AS pattern FROM l, unnest(string_split_regex(critical_tables, '[,;]')) AS t(x) WHERE trim(x) <> ''),
names AS (SELECT DISTINCT server, lower(object_name) AS n FROM stat_catalog)
SELECT server, run_label, pattern, 'WARNING' AS severity FROM p
WHERE NOT EXISTS (SELECT 1 FROM names WHERE names.server = p.server AND names.n LIKE lower(p.pattern))"""

FAILURE_STREAKS_SQL = f"""{_BASE},
r AS (SELECT f.server, f.run_label, f.position, f.id, f.failed, x.stop_reason FROM refresh f JOIN runs x USING (server, run_label)),
g AS (SELECT *, sum(CASE WHEN failed THEN 0 ELSE 1 END) OVER (PARTITION BY server, run_label ORDER BY position NULLS LAST, id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp FROM r),
s AS (SELECT server, run_label, grp, count(*) AS n FROM g WHERE failed GROUP BY ALL),
runs_with AS (SELECT DISTINCT server, run_label, stop_reason FROM r)
SELECT w.server, w.run_label, coalesce(max(s.n), 0)::INTEGER AS peak_streak,
       coalesce(max(s.n), 0) >= 3 AND NOT coalesce(w.stop_reason IN ('FAIL_FAST', 'CONSECUTIVE_FAILURES'), false) AS elevated
FROM runs_with w LEFT JOIN s USING (server, run_label) GROUP BY w.server, w.run_label, w.stop_reason"""

PARAMETER_CHURN_SQL = f"""{_BASE},
w AS (SELECT * FROM runs_x WHERE start_time >= {_WINDOW} AND {_V215}),
p AS (SELECT server,
        lag(run_label) OVER o IS NOT NULL AS has_prev,
        (time_limit_raw IS DISTINCT FROM lag(time_limit_raw) OVER o) OR (sort_order IS DISTINCT FROM lag(sort_order) OVER o)
        OR (query_store IS DISTINCT FROM lag(query_store) OVER o) OR (mod_threshold IS DISTINCT FROM lag(mod_threshold) OVER o)
        OR (tiered IS DISTINCT FROM lag(tiered) OVER o) OR (par IS DISTINCT FROM lag(par) OVER o)
        OR (mop IS DISTINCT FROM lag(mop) OVER o) AS changed
      FROM w WINDOW o AS (PARTITION BY server ORDER BY start_time, run_label))
SELECT server, count(*) AS pairs, count(*) FILTER (WHERE changed) AS changed_pairs, 'WARNING' AS severity
FROM p WHERE has_prev GROUP BY server HAVING count(*) >= 4 AND count(*) FILTER (WHERE changed) > count(*) / 2"""

UNUSED_FEATURES_SQL = f"""{_BASE},
w AS (SELECT * FROM runs_x WHERE start_time >= {_WINDOW} AND {_V215}),
u AS (SELECT server, bool_or(first_scan_cap IS NOT NULL) AS FIRST_SCAN_CAP, bool_or(critical_tables IS NOT NULL) AS CRITICAL_TABLES,
             bool_or(coalesce(upper(mop) = 'Y', false)) AS MOP_UP, bool_or(coalesce(upper(query_store) = 'Y', false)) AS WORKLOAD_ORDER,
             bool_or(coalesce(upper(par) = 'Y', false)) AS PARALLEL FROM w GROUP BY server)
SELECT server, feature, 'INFO' AS severity FROM (
  SELECT server, 'FIRST_SCAN_CAP' AS feature FROM u WHERE NOT FIRST_SCAN_CAP
  UNION ALL SELECT server, 'CRITICAL_TABLES' FROM u WHERE NOT CRITICAL_TABLES
  UNION ALL SELECT server, 'MOP_UP' FROM u WHERE NOT MOP_UP
  UNION ALL SELECT server, 'WORKLOAD_ORDER' FROM u WHERE NOT WORKLOAD_ORDER
  UNION ALL SELECT server, 'PARALLEL' FROM u WHERE NOT PARALLEL
  UNION ALL SELECT DISTINCT server, 'INTEGRITY_CHECK' FROM runs WHERE start_time >= {_WINDOW} AND stop_reason = 'IO_CORRUPTION')"""
