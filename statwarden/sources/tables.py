"""Declared schemas of the input tables and a reader that never infers them.

Each table is one Parquet dataset under a folder, named after the table. Reading
with a declared schema keeps column pruning and filter pushdown intact and makes
a missing column read as NULL instead of failing half-way through a sweep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, B, D = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.DoubleType()
NTZ, TS = T.TimestampNTZType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STAT_KEY = ["server", "database_name", "schema_name", "object_name", "statistics_name"]
TABLE_KEY = ["server", "database_name", "schema_name", "object_name"]
RUN_KEY = ["server", "run_label"]

_KEY_FIELDS = [(c, S) for c in STAT_KEY]

SCHEMAS: dict[str, T.StructType] = {
    "inventory": _schema(("server", S), ("time_zone", S)),
    "databases": _schema(
        ("server", S), ("database_name", S), ("is_system", B), ("in_availability_group", B),
        ("readonly_reason", I), ("query_capture_mode", S), ("wait_stats_capture_mode", S),
    ),
    "stat_catalog": _schema(
        *_KEY_FIELDS, ("rows", L), ("unfiltered_rows", L), ("page_count", L),
        ("modification_counter", L), ("last_updated", NTZ), ("persisted_sample_pct", D),
        ("column_count", I), ("stat_filter", S), ("index_filter", S), ("columnstore_kind", S),
        ("no_recompute", B), ("auto_created", B), ("is_system", B), ("is_stretch", B),
        ("is_heap", B), ("has_rls", B), ("has_computed", B), ("is_ascending", B),
    ),
    "partitions": _schema(
        ("server", S), ("database_name", S), ("schema_name", S), ("object_name", S),
        ("partition_number", I), ("rows", L),
    ),
    "command_log": _schema(
        *_KEY_FIELDS, ("id", L), ("command", S), ("command_type", S), ("start_time", NTZ),
        ("end_time", NTZ), ("extended_info", S), ("error_number", I), ("error_message", S),
    ),
    "trace_events": _schema(
        ("server", S), ("event_name", S), ("event_time", TS), ("session_id", I),
        ("database_name", S), ("sql_text", S), ("context_info", S), ("duration_us", L),
        ("cpu_us", L), ("logical_reads", L), ("wait_type", S), ("sort_warning_type", S),
        ("severity", I), ("error_number", I),
    ),
    "wait_map": _schema(("server", S), ("name", S), ("map_key", I), ("map_value", S)),
    "plans": _schema(
        ("server", S), ("database_name", S), ("plan_id", L), ("plan_xml", S), ("query_text", S),
        ("plan_forcing_type", I), ("force_failure_count", L), ("last_force_failure_reason", S),
    ),
    "plans_before": _schema(
        ("server", S), ("database_name", S), ("plan_id", L), ("plan_forcing_type", I), ("force_failure_count", L), ("captured_at", NTZ),
    ),
    "plan_runtime": _schema(
        ("server", S), ("database_name", S), ("plan_id", L), ("interval_end", NTZ),
        ("executions", L), ("cpu_ms", L), ("duration_ms", L), ("logical_reads", L),
        ("physical_reads", L), ("memory_grant_kb", L), ("tempdb_pages", L),
    ),
    "plan_waits": _schema(
        ("server", S), ("database_name", S), ("plan_id", L), ("wait_category", I), ("wait_ms", L),
    ),
    "plan_feedback": _schema(
        ("server", S), ("database_name", S), ("plan_id", L), ("state", S), ("updated_at", NTZ),
    ),
    "plan_deps": _schema(
        ("server", S), ("database_name", S), ("plan_id", L), ("schema_name", S), ("object_name", S),
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table; the schema is declared for the maintenance tables."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))
