"""Jobs over captured trace events: capture rules, summaries, pairing and spills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statwarden.operators import trace as tr
from statwarden.plans.context import fleet


def _captured(spark: SparkSession, path: str) -> DataFrame:
    f = fleet(spark, path)
    return tr.capture_filter(f.table("trace_events"), f.table("wait_map"))


def capture_filter(spark: SparkSession, path: str) -> DataFrame:
    return _captured(spark, path)


def resolve_wait_types(spark: SparkSession, path: str) -> DataFrame:
    return tr.resolve_wait_types(fleet(spark, path).table("wait_map"))


def event_list(spark: SparkSession, path: str) -> DataFrame:
    return tr.event_list(_captured(spark, path))


def event_counts(spark: SparkSession, path: str) -> DataFrame:
    return tr.event_counts(_captured(spark, path))


def spill_events(spark: SparkSession, path: str) -> DataFrame:
    """Spills of statistics refreshes, matched to a logged refresh or not."""
    return tr.spill_events(capture_filter(spark, path))


def refresh_waits(spark: SparkSession, path: str) -> DataFrame:
    """How long each refresh waited for locks, disk, parallel workers and the network."""
    return tr.refresh_waits(capture_filter(spark, path), fleet(spark, path).refresh)


def wait_summary(spark: SparkSession, path: str) -> DataFrame:
    return tr.wait_summary(_captured(spark, path))


def pair_statements(spark: SparkSession, path: str) -> DataFrame:
    return tr.pair_statements(_captured(spark, path))


def spill_attribution(spark: SparkSession, path: str) -> DataFrame:
    f = fleet(spark, path)
    return tr.spill_attribution(_captured(spark, path), tr.server_zones(f.table("inventory")), f.refresh, f.as_of)


def context_tags(spark: SparkSession, path: str) -> DataFrame:
    f = fleet(spark, path)
    return tr.context_tags(f.table("trace_events"), f.refresh)


# Reference SQL over the input tables as views, stating what the jobs above return.
_CAPTURED_SQL = """
WITH waits AS (
  SELECT DISTINCT server, upper(trim(map_value)) AS w FROM wait_map
  WHERE name = 'wait_types' AND upper(trim(map_value)) IN
    ('LCK_M_SCH_S','LCK_M_SCH_M','LCK_M_U','LCK_M_X','PAGEIOLATCH_SH','PAGEIOLATCH_EX','CXPACKET','NETWORK_IO')
), ev AS (
  SELECT e.*, coalesce(lower(sql_text) LIKE '%update statistics%', false) AS refresh_text,
         coalesce(lower(sql_text) LIKE '%usp_refreshstats%', false) AS proc_text,
         w.w IS NOT NULL AS listed
  FROM trace_events e LEFT JOIN waits w ON w.server = e.server AND w.w = upper(e.wait_type)
)
SELECT server, event_name, event_time, session_id, database_name, sql_text, context_info, duration_us, cpu_us,
       logical_reads, wait_type, sort_warning_type, severity, error_number
FROM ev WHERE
  (event_name IN ('sp_statement_starting','sql_statement_starting') AND refresh_text)
  OR (event_name = 'sp_statement_completed' AND (refresh_text OR proc_text))
  OR (event_name = 'sql_statement_completed' AND refresh_text AND coalesce(duration_us > 10000000, false))
  OR (event_name = 'error_reported' AND coalesce(severity >= 11 OR error_number IN (1222,1205,3621,8115), false))
  OR (event_name = 'wait_completed' AND coalesce(duration_us > 1000000, false) AND listed)
  OR (event_name IN ('sort_warning','hash_warning') AND refresh_text)
  OR event_name IN ('lock_escalation','attention','xml_deadlock_report')
"""

CAPTURE_FILTER_SQL = _CAPTURED_SQL

EVENT_COUNTS_SQL = f"""
SELECT server, event_name, count(*) AS event_count FROM ({_CAPTURED_SQL}) GROUP BY server, event_name
"""

WAIT_SUMMARY_SQL = f"""
SELECT server, wait_type, count(*) AS wait_count, sum(duration_us) // 1000 AS total_duration_ms,
       (sum(duration_us) // count(*)) // 1000 AS avg_duration_ms
FROM ({_CAPTURED_SQL}) WHERE event_name = 'wait_completed' GROUP BY server, wait_type
"""

RESOLVE_WAIT_TYPES_SQL = """
WITH s AS (SELECT DISTINCT server FROM wait_map),
n AS (SELECT unnest(['LCK_M_SCH_S','LCK_M_SCH_M','LCK_M_U','LCK_M_X','PAGEIOLATCH_SH','PAGEIOLATCH_EX','CXPACKET','NETWORK_IO']) AS wait_name),
k AS (SELECT server, upper(trim(map_value)) AS wait_name, min(map_key) AS map_key FROM wait_map WHERE name = 'wait_types' GROUP BY ALL)
SELECT s.server, n.wait_name, k.map_key, k.map_key IS NOT NULL AS resolved
FROM s CROSS JOIN n LEFT JOIN k ON k.server = s.server AND k.wait_name = n.wait_name
"""

EVENT_LIST_SQL = f"""
SELECT server, event_name, event_time, session_id, database_name, duration_us // 1000 AS duration_ms,
       cpu_us // 1000 AS cpu_ms, logical_reads, substring(sql_text, 1, 200) AS sql_text
FROM (SELECT DISTINCT * FROM ({_CAPTURED_SQL}))
"""

PAIR_STATEMENTS_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM ({_CAPTURED_SQL})),
s AS (SELECT server, session_id, substring(sql_text, 1, 200) AS k, event_time FROM c WHERE event_name = 'sp_statement_starting'),
e AS (SELECT server, session_id, substring(sql_text, 1, 200) AS k, event_time FROM c WHERE event_name = 'sp_statement_completed')
SELECT s.server, s.session_id, s.k AS sql_text, s.event_time AS start_time, e.event_time AS end_time,
       epoch_us(e.event_time) // 1000 - epoch_us(s.event_time) // 1000 AS duration_ms
FROM s LEFT JOIN e ON e.server = s.server AND e.session_id = s.session_id AND e.k = s.k AND e.event_time >= s.event_time
"""
