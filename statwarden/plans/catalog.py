"""Jobs from the catalog snapshot to a ranked, sampled refresh worklist.

Selection, workload attribution and ranking form one lazy plan per job; the
only stored output is the worklist itself.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statwarden import config
from statwarden.operators import ranking as rk
from statwarden.operators import selection as se
from statwarden.operators import workload as wl
from statwarden.operators.checks import latest_run
from statwarden.plans.context import fleet, new_output_dir
from statwarden.sources.tables import STAT_KEY

# Critical-table patterns used when ranking (tables that go first) and when tagging.
RANK_CRITICAL_PATTERNS = ["Order%", "Payment%"]
TAG_CRITICAL_PATTERNS = ["Order%", "Payment%", "%History"]
DATABASE_SPEC = "USER_DATABASES, -Archive%, -%Audit%"
EXCLUDE_TABLES = ["%Staging%"]
EXCLUDE_STATS = ["_WA_Sys%"]
BUDGET_SECONDS = 3600
# Statistics picked for refresh by name: schema, table and statistic.
NAMED_STATS = (
    "rpt.OrderHistory.PK_OrderHistory, dbo.LedgerArchive.PK_LedgerArchive, "
    "dbo.Address.PK_Address, hist.AuditStaging.PK_AuditStaging"
)


def select_databases(spark: SparkSession, path: str, spec: str = DATABASE_SPEC) -> DataFrame:
    return se.select_databases(fleet(spark, path).table("databases"), spec)


def filter_objects(spark: SparkSession, path: str) -> DataFrame:
    return se.filter_objects(fleet(spark, path).catalog, EXCLUDE_TABLES, EXCLUDE_STATS).select(*STAT_KEY)


def filtered_drift(spark: SparkSession, path: str) -> DataFrame:
    return se.filtered_drift(fleet(spark, path).catalog, config.FILTERED_DRIFT_FACTOR)


def effective_counter(spark: SparkSession, path: str) -> DataFrame:
    f = fleet(spark, path)
    return se.effective_counter(f.catalog, f.last_success).select(
        *STAT_KEY, "catalog_counter", "logged_counter", "effective_counter"
    )


def modification_velocity(spark: SparkSession, path: str) -> DataFrame:
    f = fleet(spark, path)
    return se.modification_velocity(se.effective_counter(f.catalog, f.last_success), f.as_of)


def qualify_never_updated(spark: SparkSession, path: str) -> DataFrame:
    f = fleet(spark, path)
    return se.qualify_never_updated(f.catalog, f.table("partitions"))


def tag_critical(spark: SparkSession, path: str) -> DataFrame:
    return se.tag_critical(fleet(spark, path).catalog, TAG_CRITICAL_PATTERNS)


def catalog_advisories(spark: SparkSession, path: str) -> DataFrame:
    return se.catalog_advisories(fleet(spark, path).catalog)


def mop_up_candidates(spark: SparkSession, path: str) -> DataFrame:
    f = fleet(spark, path)
    return se.mop_up_candidates(f.catalog, f.runs, f.refresh, config.MOP_UP_MIN_SECONDS)


def qualification_counts(spark: SparkSession, path: str) -> DataFrame:
    return se.qualification_counts(fleet(spark, path).window_refresh)


def maintenance_worklist(spark: SparkSession, path: str) -> DataFrame:
    """Write the sequenced worklist of refresh commands (a dry run: nothing is refreshed)."""
    f = fleet(spark, path)
    work = se.maintenance_worklist(
        f.catalog, f.table("databases"), f.table("partitions"), f.last_success, config.MODIFICATION_THRESHOLD
    )
    out = new_output_dir(spark, "worklist")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    work.repartitionByRange(parts, "server", "sequence").sortWithinPartitions("server", "sequence").write.mode("overwrite").parquet(out)
    return spark.read.schema(work.schema).parquet(out)


def qualify_statistics(spark: SparkSession, path: str, **settings) -> DataFrame:
    """Every statistic due for refresh, and why."""
    return _due(spark, path, **settings).select(*STAT_KEY, "effective_counter", "qualify_reason")


def _due(spark: SparkSession, path: str, **settings) -> DataFrame:
    f = fleet(spark, path)
    return se.qualify_statistics(f.catalog, f.table("databases"), f.table("partitions"), f.last_success, f.as_of, **settings)


def select_named_stats(spark: SparkSession, path: str, references: str = NAMED_STATS) -> DataFrame:
    return se.select_named_stats(fleet(spark, path).catalog, references, EXCLUDE_STATS)


def ascending_key_boost(spark: SparkSession, path: str) -> DataFrame:
    return rk.ascending_key_boost(fleet(spark, path).catalog)


def write_worklist(spark: SparkSession, path: str, preset: str = "NIGHTLY", qualify: dict | None = None, **settings) -> DataFrame:
    """Write a preset's worklist as sequenced refresh commands (a dry run: nothing is refreshed).

    ``settings`` replace those of the preset by name; ``qualify`` is passed to
    ``qualify_statistics``.
    """
    f = fleet(spark, path)
    chosen = replace(config.PRESETS[preset], **settings)
    due = _due(spark, path, **{"tiered": chosen.tiered is not False, **(qualify or {})})
    speed = se.modification_velocity(se.effective_counter(f.catalog, f.last_success), f.as_of).select(*STAT_KEY, "velocity")
    due = (
        due.withColumn("modification_counter", F.col("effective_counter"))
        .withColumn("ratio", F.when(F.col("stat_filter").isNotNull(), F.try_divide("unfiltered_rows", "rows")))
        .join(workload_boost(spark, path).select(*STAT_KEY, "boost"), STAT_KEY, "left")
        .join(rk.estimate_duration(f.refresh).select(*STAT_KEY, "estimate_ms"), STAT_KEY, "left")
        .join(resolve_sample_rate(spark, path).select(*STAT_KEY, "sample_pct"), STAT_KEY, "left")
        .join(speed, STAT_KEY, "left")
        .withColumn("estimate_ms", F.coalesce("estimate_ms", F.lit(0)).cast("bigint"))
        .withColumn("boost", F.coalesce("boost", F.lit(0)).cast("bigint"))
    )
    if chosen.sample_pct is not None:
        due = due.withColumn("sample_pct", F.lit(float(chosen.sample_pct)))
    whole_pct = F.when(F.col("sample_pct").isNotNull(), F.greatest(F.floor("sample_pct"), F.lit(1)))
    work = rk.preset_worklist(due, chosen.sort_order, chosen.time_limit_s).select(
        *STAT_KEY, "sequence", "qualify_reason", "effective_counter", "boost", "estimate_ms", "in_budget", "sample_pct",
        se.refresh_command(whole_pct).alias("command"),
    )
    out = new_output_dir(spark, "worklist")
    work.repartitionByRange("server", "sequence").sortWithinPartitions("server", "sequence").write.mode("overwrite").parquet(out)
    return spark.read.schema(work.schema).parquet(out)


def _ranked(spark: SparkSession, path: str) -> DataFrame:
    f = fleet(spark, path)
    cand = f.catalog.filter(F.col("modification_counter") > 0)
    return rk.rank_candidates(cand, RANK_CRITICAL_PATTERNS, "MODIFICATION_COUNTER")


def rank_candidates(spark: SparkSession, path: str) -> DataFrame:
    return _ranked(spark, path).select(*STAT_KEY, "modification_counter", "is_critical", F.col("rank").cast("int"))


def estimate_duration(spark: SparkSession, path: str) -> DataFrame:
    return rk.estimate_duration(fleet(spark, path).refresh)


def rank_tables(spark: SparkSession, path: str) -> DataFrame:
    f = fleet(spark, path)
    return rk.rank_tables(_ranked(spark, path), rk.estimate_duration(f.refresh)).select(
        "server", "database_name", "schema_name", "object_name", F.col("best_rank").cast("int"),
        "total_estimate_ms", F.col("table_rank").cast("int"),
    )


def budget_coverage(spark: SparkSession, path: str) -> DataFrame:
    f = fleet(spark, path)
    return rk.budget_coverage(_ranked(spark, path), rk.estimate_duration(f.refresh), BUDGET_SECONDS).select(
        *STAT_KEY, F.col("rank").cast("int"), "estimate_ms", "cumulative_ms", "deferred", "fits"
    )


def remaining_backlog(spark: SparkSession, path: str) -> DataFrame:
    f = fleet(spark, path)
    return rk.remaining_backlog(_ranked(spark, path), latest_run(f.runs), f.refresh, config.REMAINING_CAP)


def adaptive_sample(spark: SparkSession, path: str) -> DataFrame:
    f = fleet(spark, path)
    return rk.adaptive_sample(f.catalog, f.refresh)


def first_scan_cap(spark: SparkSession, path: str) -> DataFrame:
    f = fleet(spark, path)
    return rk.first_scan_cap(f.catalog, f.table("partitions"), f.refresh, config.FIRST_SCAN_CAP_ROWS)


def resolve_sample_rate(spark: SparkSession, path: str) -> DataFrame:
    f = fleet(spark, path)
    slow = rk.adaptive_sample(f.catalog, f.refresh)
    first = rk.first_scan_cap(f.catalog, f.table("partitions"), f.refresh, config.FIRST_SCAN_CAP_ROWS)
    return rk.resolve_sample_rate(f.catalog, RANK_CRITICAL_PATTERNS, slow, first)


def plan_metrics(spark: SparkSession, path: str) -> DataFrame:
    f = fleet(spark, path)
    return wl.plan_metrics(f.table("plan_runtime"), f.as_of - timedelta(hours=config.RECENT_HOURS), config.MIN_EXECUTIONS)


def plan_wait_metrics(spark: SparkSession, path: str) -> DataFrame:
    return wl.plan_wait_metrics(fleet(spark, path).table("plan_waits"))


def top_plans(spark: SparkSession, path: str) -> DataFrame:
    return wl.top_plans(plan_metrics(spark, path), config.TOP_PLANS).select(
        "server", "database_name", "plan_id", "cpu_ms", F.col("rank").cast("int")
    )


def plan_table_refs(spark: SparkSession, path: str) -> DataFrame:
    """Tables each plan touches; malformed plans are written to a quarantine table."""
    refs, quarantine = wl.plan_table_refs(fleet(spark, path).table("plans"))
    quarantine.write.mode("overwrite").parquet(new_output_dir(spark, "plan_quarantine"))
    return refs


def _boosts(spark: SparkSession, path: str, statistics: DataFrame) -> DataFrame:
    """The workload behind some statistics; plan XML is parsed only for the top plans."""
    top, key = top_plans(spark, path), ["server", "database_name", "plan_id"]
    refs, _ = wl.plan_table_refs(fleet(spark, path).table("plans").join(top.select(*key), key, "left_semi"))
    return wl.workload_boost(statistics, top, refs)


def workload_boost(spark: SparkSession, path: str) -> DataFrame:
    return _boosts(spark, path, fleet(spark, path).catalog)


def cached_workload_boost(spark: SparkSession, path: str, metric: str = "CPU") -> DataFrame:
    f = fleet(spark, path)
    fresh_from = f.as_of - timedelta(days=7)
    return wl.cached_workload_boost(f.catalog, f.refresh, lambda misses: _boosts(spark, path, misses), metric, fresh_from)


def forced_plans_at_risk(spark: SparkSession, path: str) -> DataFrame:
    f = fleet(spark, path)
    ok = f.window_refresh.filter(F.col("end_time").isNotNull() & ~F.col("failed"))
    tables = ok.select("server", "database_name", "schema_name", "object_name")
    return wl.forced_plans_at_risk(f.table("plans"), f.table("plan_deps"), tables)


def plan_feedback_exposure(spark: SparkSession, path: str) -> DataFrame:
    f = fleet(spark, path)
    return wl.plan_feedback_exposure(f.table("plan_feedback"), f.as_of - timedelta(hours=config.RECENT_HOURS))


def workload_data_status(spark: SparkSession, path: str) -> DataFrame:
    f = fleet(spark, path)
    return wl.workload_data_status(f.table("databases"), f.table("plan_runtime"), f.as_of - timedelta(hours=config.RECENT_HOURS))


def forced_plan_failure_delta(spark: SparkSession, path: str) -> DataFrame:
    """Failures of manually forced plans per database since the snapshot taken before."""
    f = fleet(spark, path)
    return wl.forced_plan_failure_delta(f.table("plans_before"), f.table("plans"))


def explain_forced_plan_failures(spark: SparkSession, path: str) -> DataFrame:
    """Whether statistics refreshes touched the tables of forced plans that fail more than before."""
    f = fleet(spark, path)
    failing = wl.new_forced_failures(f.table("plans_before"), f.table("plans"))
    return wl.explain_forced_plan_failures(failing, f.table("plan_deps"), f.refresh)


def refresh_impact(spark: SparkSession, path: str) -> DataFrame:
    """Whether queries got cheaper after the statistics of their tables were refreshed."""
    f = fleet(spark, path)
    refs = f.memo("plan_refs", lambda: wl.plan_table_refs(f.table("plans"))[0])
    return wl.refresh_impact(f.refresh, refs, f.table("plan_runtime"))


# Reference SQL over the input tables as views, stating what the jobs above return.
PLAN_METRICS_SQL = """
SELECT server, database_name, plan_id, sum(executions) AS executions, sum(cpu_ms) AS cpu_ms,
       sum(duration_ms) AS duration_ms, sum(logical_reads) AS logical_reads, sum(physical_reads) AS physical_reads,
       sum(tempdb_pages) AS tempdb_pages, sum(memory_grant_kb) AS memory_grant_kb,
       sum(cpu_ms) / sum(executions) AS avg_cpu_ms, sum(memory_grant_kb) / sum(executions) AS avg_memory_kb
FROM plan_runtime WHERE interval_end > TIMESTAMP '2026-11-24 00:00:00'
GROUP BY server, database_name, plan_id HAVING sum(executions) >= 100
"""

PLAN_WAIT_METRICS_SQL = """
SELECT server, database_name, plan_id,
       sum(CASE WHEN wait_category IN (5, 6, 17, 21) THEN wait_ms ELSE 0 END) AS waits_ms,
       sum(CASE WHEN wait_category = 1 THEN wait_ms ELSE 0 END) AS wait_cpu_ms
FROM plan_waits GROUP BY server, database_name, plan_id
"""

FILTERED_DRIFT_SQL = """
SELECT DISTINCT server, database_name, schema_name, object_name, statistics_name,
       CASE WHEN rows <> 0 THEN unfiltered_rows / rows END AS ratio,
       coalesce(CASE WHEN rows <> 0 THEN unfiltered_rows / rows END > 2.0, false) AS drifted
FROM stat_catalog WHERE stat_filter IS NOT NULL
"""

QUALIFY_NEVER_UPDATED_SQL = """
WITH t AS (SELECT server, database_name, schema_name, object_name, sum(rows) AS table_rows FROM partitions GROUP BY ALL)
SELECT DISTINCT c.server, c.database_name, c.schema_name, c.object_name, c.statistics_name, t.table_rows
FROM stat_catalog c JOIN t USING (server, database_name, schema_name, object_name)
WHERE c.last_updated IS NULL AND t.table_rows > 0
"""

CATALOG_ADVISORIES_SQL = """
WITH c AS (SELECT DISTINCT * FROM stat_catalog)
SELECT server, database_name, schema_name, object_name, statistics_name, 'ROW_LEVEL_SECURITY' AS advisory FROM c WHERE has_rls
UNION ALL SELECT server, database_name, schema_name, object_name, statistics_name, 'WIDE_STATISTIC' FROM c WHERE column_count > 8
UNION ALL SELECT server, database_name, schema_name, object_name, statistics_name, 'FILTER_MISMATCH' FROM c
  WHERE stat_filter IS NOT NULL AND stat_filter IS DISTINCT FROM index_filter
UNION ALL SELECT server, database_name, schema_name, object_name, statistics_name, 'COLUMNSTORE' FROM c WHERE columnstore_kind IS NOT NULL
UNION ALL SELECT server, database_name, schema_name, object_name, statistics_name, 'COMPUTED_COLUMN' FROM c WHERE has_computed
"""

WORKLOAD_DATA_STATUS_SQL = """
WITH d AS (SELECT DISTINCT * FROM databases WHERE NOT is_system),
r AS (SELECT DISTINCT server, database_name FROM plan_runtime WHERE interval_end > TIMESTAMP '2026-11-24 00:00:00')
SELECT d.server, d.database_name,
  CASE WHEN query_capture_mode IS NULL THEN 'QS_OFF'
       WHEN upper(query_capture_mode) = 'NONE' THEN 'CAPTURE_NONE'
       WHEN readonly_reason <> 0 THEN 'READ_ONLY'
       WHEN r.server IS NULL THEN 'NO_RECENT_DATA'
       WHEN coalesce(upper(wait_stats_capture_mode) = 'ON', false) = false THEN 'WAITS_OFF'
       ELSE 'AVAILABLE' END AS status,
  d.readonly_reason
FROM d LEFT JOIN r USING (server, database_name)
"""


TAG_CRITICAL_SQL = """
SELECT DISTINCT server, database_name, schema_name, object_name, statistics_name,
       (lower(object_name) LIKE 'order%' OR lower(object_name) LIKE 'payment%' OR lower(object_name) LIKE '%history') AS is_critical
FROM stat_catalog
"""

FILTER_OBJECTS_SQL = """
SELECT DISTINCT server, database_name, schema_name, object_name, statistics_name FROM stat_catalog
WHERE NOT is_system AND NOT is_stretch AND NOT lower(object_name) LIKE '%staging%' AND NOT lower(statistics_name) LIKE '_wa_sys%'
"""

SELECT_DATABASES_SQL = """
SELECT DISTINCT server, database_name FROM databases
WHERE NOT is_system AND NOT lower(database_name) LIKE 'archive%' AND NOT lower(database_name) LIKE '%audit%'
"""

RANK_CANDIDATES_SQL = """
WITH c AS (SELECT DISTINCT server, database_name, schema_name, object_name, statistics_name, modification_counter,
                  (lower(object_name) LIKE 'order%' OR lower(object_name) LIKE 'payment%') AS is_critical
           FROM stat_catalog WHERE modification_counter > 0)
SELECT *, row_number() OVER (PARTITION BY server ORDER BY is_critical DESC, modification_counter DESC,
                             database_name, schema_name, object_name, statistics_name)::INTEGER AS rank
FROM c
"""

from statwarden.plans.diagnostics import _BASE, _BASE_X, _KEY

_LAST_OK = f"""last_ok AS (
  SELECT {_KEY}, arg_max(start_time, (start_time, id)) AS last_start, arg_max_null(modification_counter, (start_time, id)) AS logged_counter
  FROM refresh WHERE end_time IS NOT NULL AND NOT failed GROUP BY ALL),
cat AS (SELECT DISTINCT * FROM stat_catalog),
eff AS (
  SELECT c.*, l.last_start, l.logged_counter, coalesce(c.modification_counter, 0) AS catalog_counter,
         CASE WHEN l.logged_counter IS NOT NULL AND l.logged_counter <= coalesce(c.modification_counter, 0)
              THEN coalesce(c.modification_counter, 0) - l.logged_counter ELSE coalesce(c.modification_counter, 0) END AS effective_counter
  FROM cat c LEFT JOIN last_ok l USING (server, database_name, schema_name, object_name, statistics_name))"""

EFFECTIVE_COUNTER_SQL = f"""{_BASE}, {_LAST_OK}
SELECT {_KEY}, catalog_counter, logged_counter, effective_counter FROM eff"""

MODIFICATION_VELOCITY_SQL = f"""{_BASE}, {_LAST_OK}
SELECT {_KEY}, effective_counter, (epoch_us(TIMESTAMP '2026-12-01') - epoch_us(last_start)) / 3600000000.0 AS hours,
       effective_counter / nullif((epoch_us(TIMESTAMP '2026-12-01') - epoch_us(last_start)) / 3600000000.0, 0) AS velocity
FROM eff"""

_RANKED = """ranked AS (
  SELECT DISTINCT server, database_name, schema_name, object_name, statistics_name, modification_counter,
         (lower(object_name) LIKE 'order%' OR lower(object_name) LIKE 'payment%') AS is_critical
  FROM stat_catalog WHERE modification_counter > 0),
ranked2 AS (SELECT *, row_number() OVER (PARTITION BY server ORDER BY is_critical DESC, modification_counter DESC,
                  database_name, schema_name, object_name, statistics_name)::INTEGER AS rank FROM ranked)"""

_ESTIMATES = f"""est AS (
  SELECT {_KEY}, max(duration_ms) AS estimate_ms FROM (
    SELECT * FROM refresh WHERE end_time IS NOT NULL AND NOT failed AND duration_ms IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY start_time DESC, id DESC) <= 10) GROUP BY ALL)"""

BUDGET_COVERAGE_SQL = f"""{_BASE}, {_RANKED}, {_ESTIMATES},
b AS (SELECT r.*, coalesce(e.estimate_ms, 0) AS estimate_ms, coalesce(e.estimate_ms, 0) > 3600000 AS deferred
      FROM ranked2 r LEFT JOIN est e USING (server, database_name, schema_name, object_name, statistics_name))
SELECT {_KEY}, rank, estimate_ms,
       sum(CASE WHEN deferred THEN 0 ELSE estimate_ms END) OVER (PARTITION BY server ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS cumulative_ms,
       deferred,
       NOT deferred AND sum(CASE WHEN deferred THEN 0 ELSE estimate_ms END) OVER (PARTITION BY server ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) <= 3600000 AS fits
FROM b"""

RANK_TABLES_SQL = f"""{_BASE}, {_RANKED}, {_ESTIMATES},
t AS (SELECT server, database_name, schema_name, object_name, min(rank) AS best_rank, sum(coalesce(e.estimate_ms, 0))::BIGINT AS total_estimate_ms
      FROM ranked2 r LEFT JOIN est e USING (server, database_name, schema_name, object_name, statistics_name) GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY server ORDER BY best_rank, total_estimate_ms DESC, database_name, schema_name, object_name)::INTEGER AS table_rank
FROM t"""

MAINTENANCE_WORKLIST_SQL = f"""{_BASE}, {_LAST_OK},
tr AS (SELECT server, database_name, schema_name, object_name, sum(rows) AS table_rows FROM partitions GROUP BY ALL),
q AS (
  SELECT e.*, CASE WHEN e.last_updated IS NULL AND coalesce(tr.table_rows, 0) > 0 THEN 'NEVER_UPDATED'
                   WHEN e.effective_counter >= 5000 THEN 'THRESHOLD' END AS qualify_reason
  FROM eff e LEFT JOIN tr USING (server, database_name, schema_name, object_name)
  WHERE NOT e.is_system AND NOT e.is_stretch AND NOT e.no_recompute
    AND EXISTS (SELECT 1 FROM databases d WHERE d.server = e.server AND d.database_name = e.database_name AND NOT d.is_system))
SELECT {_KEY}, effective_counter, qualify_reason,
       row_number() OVER (PARTITION BY server ORDER BY qualify_reason <> 'NEVER_UPDATED', effective_counter DESC,
                          database_name, schema_name, object_name, statistics_name)::INTEGER AS sequence,
       'UPDATE STATISTICS [' || replace(database_name, ']', ']]') || '].[' || replace(schema_name, ']', ']]') || '].['
         || replace(object_name, ']', ']]') || '] ([' || replace(statistics_name, ']', ']]') || '])' AS command
FROM q WHERE qualify_reason IS NOT NULL"""

_SLOW = f"""slow AS (SELECT {_KEY} FROM refresh WHERE end_time IS NOT NULL AND NOT failed GROUP BY ALL HAVING max(duration_ms) > 600000),
adaptive AS (SELECT DISTINCT c.server, c.database_name, c.schema_name, c.object_name, c.statistics_name, c.rows,
                    CASE WHEN c.rows > 100000000 THEN 100.0 * 10000000 / c.rows ELSE 10.0 END AS sample_pct
             FROM stat_catalog c JOIN slow USING (server, database_name, schema_name, object_name, statistics_name)),
ok AS (SELECT DISTINCT {_KEY} FROM refresh WHERE end_time IS NOT NULL AND NOT failed),
ptab AS (SELECT server, database_name, schema_name, object_name, sum(rows) AS part_rows FROM partitions GROUP BY ALL),
first AS (
  SELECT DISTINCT c.server, c.database_name, c.schema_name, c.object_name, c.statistics_name,
         coalesce(c.rows, p.part_rows)::BIGINT AS size, greatest(1.0, 100.0 * 50000000 / coalesce(c.rows, p.part_rows)) AS sample_pct
  FROM stat_catalog c LEFT JOIN ptab p USING (server, database_name, schema_name, object_name)
  WHERE NOT EXISTS (SELECT 1 FROM ok WHERE ok.server = c.server AND ok.database_name = c.database_name AND ok.schema_name = c.schema_name
                    AND ok.object_name = c.object_name AND ok.statistics_name = c.statistics_name)
    AND coalesce(c.rows, p.part_rows) > 50000000)"""

ADAPTIVE_SAMPLE_SQL = f"{_BASE}, {_SLOW} SELECT * FROM adaptive"
FIRST_SCAN_CAP_SQL = f"{_BASE}, {_SLOW} SELECT * FROM first"

RESOLVE_SAMPLE_RATE_SQL = f"""{_BASE}, {_SLOW}
SELECT DISTINCT c.server, c.database_name, c.schema_name, c.object_name, c.statistics_name,
  CASE WHEN lower(c.object_name) LIKE 'order%' OR lower(c.object_name) LIKE 'payment%' THEN 'CRITICAL'
       WHEN a.sample_pct IS NOT NULL THEN 'SLOW' WHEN f.sample_pct IS NOT NULL THEN 'FIRST_SCAN'
       WHEN c.persisted_sample_pct IS NOT NULL THEN 'PERSISTED' ELSE 'AUTO' END AS source,
  CASE WHEN lower(c.object_name) LIKE 'order%' OR lower(c.object_name) LIKE 'payment%' THEN 100.0
       WHEN a.sample_pct IS NOT NULL THEN a.sample_pct WHEN f.sample_pct IS NOT NULL THEN f.sample_pct
       ELSE c.persisted_sample_pct END AS sample_pct
FROM stat_catalog c
LEFT JOIN adaptive a USING (server, database_name, schema_name, object_name, statistics_name)
LEFT JOIN first f USING (server, database_name, schema_name, object_name, statistics_name)"""

TOP_PLANS_SQL = f"""WITH m AS ({PLAN_METRICS_SQL})
SELECT server, database_name, plan_id, cpu_ms,
       row_number() OVER (PARTITION BY server, database_name ORDER BY cpu_ms DESC, plan_id)::INTEGER AS rank
FROM m QUALIFY rank <= 500"""

_NEW_FAILURES_SQL = """taken AS (SELECT server, database_name, max(captured_at) AS since FROM plans_before GROUP BY ALL),
earlier AS (SELECT server, database_name, plan_id, arg_max(force_failure_count, captured_at) AS n FROM plans_before WHERE plan_forcing_type = 1 GROUP BY ALL),
failing AS (
  SELECT p.*, t.since, p.force_failure_count - CASE WHEN e.n <= p.force_failure_count THEN e.n ELSE 0 END AS new_failures
  FROM (SELECT DISTINCT server, database_name, plan_id, query_text, force_failure_count, last_force_failure_reason FROM plans WHERE plan_forcing_type = 1) p
  JOIN taken t USING (server, database_name) LEFT JOIN earlier e USING (server, database_name, plan_id))"""

EXPLAIN_FORCED_PLAN_FAILURES_SQL = f"""{_BASE}, {_NEW_FAILURES_SQL},
touching AS (
  SELECT f.server, f.database_name, f.plan_id, r.id, r.end_time FROM failing f
  JOIN refresh r ON r.server = f.server AND r.database_name = f.database_name AND r.end_time >= f.since AND NOT r.failed
  WHERE CASE WHEN EXISTS (SELECT 1 FROM plan_deps d WHERE d.server = f.server AND d.database_name = f.database_name AND d.plan_id = f.plan_id)
        THEN EXISTS (SELECT 1 FROM plan_deps d WHERE d.server = f.server AND d.database_name = f.database_name AND d.plan_id = f.plan_id
                     AND lower(d.schema_name) = lower(r.schema_name) AND lower(d.object_name) = lower(r.object_name))
        ELSE contains(lower(f.query_text), '[' || lower(replace(r.schema_name, ']', ']]')) || '].[' || lower(replace(r.object_name, ']', ']]')) || ']') END)
SELECT f.server, f.database_name, f.plan_id, f.new_failures, f.last_force_failure_reason, f.since, count(t.id) AS refreshes, max(t.end_time) AS last_refresh
FROM failing f LEFT JOIN touching t USING (server, database_name, plan_id) WHERE f.new_failures > 0 GROUP BY ALL"""

FORCED_PLAN_FAILURE_DELTA_SQL = f"""WITH {_NEW_FAILURES_SQL}
SELECT server, database_name, since, count(*) AS failing_plans, sum(new_failures)::BIGINT AS failure_delta,
       arg_max(last_force_failure_reason, (new_failures, plan_id)) AS sample_reason
FROM failing WHERE new_failures > 0 GROUP BY server, database_name, since"""

REFRESH_IMPACT_SQL = f"""{_BASE},
objects AS (SELECT DISTINCT server, database_name, plan_id, unnest(regexp_extract_all(plan_xml, '<Object [^>]*>')) AS tag FROM plans WHERE plan_xml LIKE '%</PlanDoc>'),
refs AS (SELECT DISTINCT server, database_name, plan_id, lower(replace(regexp_extract(tag, 'Schema="\\[([^"]*)\\]"', 1), ']]', ']')) AS s,
                lower(replace(regexp_extract(tag, 'Table="\\[([^"]*)\\]"', 1), ']]', ']')) AS o FROM objects),
windows AS (SELECT server, run_label, database_name, schema_name, object_name, min(start_time) AS refreshed_from, max(end_time) AS refreshed_to
            FROM refresh WHERE end_time IS NOT NULL AND NOT failed AND run_label IS NOT NULL GROUP BY ALL),
sides AS (
  SELECT w.*, r.database_name AS plan_db, r.plan_id, (t.interval_end <= refreshed_from) AS early, t.cpu_ms, t.executions FROM windows w
  JOIN refs r ON r.server = w.server AND lower(r.database_name) = lower(w.database_name) AND r.s = lower(w.schema_name) AND r.o = lower(w.object_name)
  JOIN plan_runtime t ON t.server = r.server AND t.database_name = r.database_name AND t.plan_id = r.plan_id
   AND (t.interval_end BETWEEN refreshed_from - INTERVAL 168 HOUR AND refreshed_from
        OR t.interval_end BETWEEN refreshed_to + INTERVAL 1 HOUR AND refreshed_to + INTERVAL 169 HOUR)),
both_sides AS (SELECT * FROM sides QUALIFY count(DISTINCT early) OVER (PARTITION BY server, run_label, database_name, schema_name, object_name, plan_db, plan_id) = 2),
summed AS (SELECT server, run_label, database_name, schema_name, object_name, refreshed_from, refreshed_to, count(DISTINCT (plan_db, plan_id)) AS plans,
                  (sum(cpu_ms) FILTER (WHERE early))::DOUBLE / nullif(sum(executions) FILTER (WHERE early), 0) AS before_cpu_ms,
                  (sum(cpu_ms) FILTER (WHERE NOT early))::DOUBLE / nullif(sum(executions) FILTER (WHERE NOT early), 0) AS after_cpu_ms
           FROM both_sides GROUP BY ALL)
SELECT *, CASE WHEN before_cpu_ms >= 0.1 AND after_cpu_ms IS NOT NULL THEN least(1000.0, 100 * (after_cpu_ms - before_cpu_ms) / before_cpu_ms) END AS change_pct FROM summed"""
