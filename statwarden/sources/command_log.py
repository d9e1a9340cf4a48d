"""Reading the maintenance command log.

The log is extracted from every server as it stands, so a row can arrive twice:
as an exact repeat, or as an earlier open copy (no end time yet) next to its
closed copy. Every reader here first keeps one copy per (server, id), the
closed one when there is one, and only then parses the XML payload of the few
columns it needs. Filters on ``command_type`` run before the shuffle, so each
reader only moves its own kind of row.

Payloads are parsed with ``from_xml`` against a declared schema of strings.
An absent element reads as NULL, an empty or ``xsi:nil`` element as '' which we
turn into NULL, and a payload that is not well-formed reads as NULL in every
field while its text lands in ``_corrupt_record`` for quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statwarden import config
from statwarden.functions.columns import blank_to_null, flag, safe_duration_ms

CORRUPT = "_corrupt_record"

PARAMETER_FIELDS = ["RunLabel", "Version", *config.RUN_SETTINGS]
SUMMARY_FIELDS = [
    "RunLabel", "StopReason", "StatsFound", "StatsProcessed", "StatsSucceeded", "StatsFailed",
    "StatsRemaining", "StatsToctou", "QSEnrichmentSkipped", "WarningsCodes",
    "ForcedPlanFailureDelta", "DurationSeconds", "DelayWaitMs", "AgRedoWaitMs",
    "RetryBackoffMs", "QueueClaimMs",
]
REFRESH_FIELDS = [
    "RunLabel", "ModificationCounter", "QualifyReason", "FromMopUp", "IsCritical",
    "CriticalSampleOverride", "ProcessingPosition", "Rows", "PageCount", "SamplePct", "IsHeap",
    "QSMetric", "QSPlanCount", "QSBoost", "QSCpuMs", "QSExecutions", "QSMemoryGrantKb",
    "QSTempdbPages",
]
DENIED_FIELDS = ["SessionId", "HolderSessionId", "HolderLoginTime", "AcquiredAt"]
REMAINING_STAT_FIELDS = ["Database", "Schema", "Table", "Statistic", "Position"]

_EPOCH_NTZ = "TIMESTAMP_NTZ'0001-01-01 00:00:00'"


def string_schema(fields: list[str]) -> T.StructType:
    return T.StructType(
        [T.StructField(f, T.StringType(), True) for f in fields]
        + [T.StructField(CORRUPT, T.StringType(), True)]
    )


def parse_payload(col: Column | str, fields: list[str]) -> Column:
    """Parse an XML payload into a struct of string fields (plus the corrupt record)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.from_xml(
        c, string_schema(fields), {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
    )


def field(struct_col: str, name: str) -> Column:
    """A payload field with '' read as NULL."""
    return blank_to_null(F.col(f"{struct_col}.{name}"))


ROWS_PER_TASK = 200_000


def parts_for(rows: DataFrame) -> int | None:
    """In how many parts a task gets about ``ROWS_PER_TASK`` rows at most; None where the session's own number does."""
    parts = -(-rows.count() // ROWS_PER_TASK)
    return parts if parts > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def latest_copy(df: DataFrame, keys: tuple[str, ...] = ("server", "id"), parts: int | None = None) -> DataFrame:
    """One row per log key; a copy with an end time beats an open copy.

    Copies agree on every other column, so whichever copy wins among equals is
    the same row. The aggregate is keyed by (server, id), which is unique per
    row, so even the hottest server spreads over all partitions.

    Rows are dealt out by key first. Otherwise every task would sort all it
    reads before the shuffle as well, though hardly any copies meet there.
    ``parts`` is their number where the session's would make them too large.
    """
    rest = [c for c in df.columns if c not in keys]
    order = F.coalesce(F.col("end_time"), F.expr(_EPOCH_NTZ))
    return (
        df.repartition(*(keys if parts is None else (parts, *keys)))
        .groupBy(*keys)
        .agg(F.max_by(F.struct(*rest), order).alias("__row"))
        .select(*keys, "__row.*")
    )


def log_rows(log: DataFrame, command_type: str, parts: int | None = None) -> DataFrame:
    """Deduplicated log rows of one command type."""
    return latest_copy(log.filter(F.col("command_type") == F.lit(command_type)), parts=parts)


def is_skip(message: Column) -> Column:
    """Rows that record a skipped statistic rather than an attempt."""
    return F.coalesce(message.startswith("SKIPPED:") | (message == F.lit("TOCTOU_SKIP")), F.lit(False))


def refresh_rows(log: DataFrame, parts: int | None = None) -> DataFrame:
    """Typed refresh rows, skips included: one row per (server, id) of UPDATE_STATISTICS.

    ``skipped`` marks skips. Tables that grow by extracts keep them, as a row
    first seen open can turn out to be a skip. ``corrupt_payload`` holds a
    payload that was not well-formed; the payload's fields are then all NULL.
    """
    rows = log_rows(log, config.REFRESH, parts)
    p = "p"
    parsed = rows.withColumn(p, parse_payload("extended_info", REFRESH_FIELDS))
    return parsed.select(
        "server", "database_name", "schema_name", "object_name", "statistics_name", "id",
        field(p, "RunLabel").alias("run_label"),
        "start_time", "end_time",
        safe_duration_ms("start_time", "end_time").alias("duration_ms"),
        "error_number",
        F.col("error_number").isNotNull().alias("failed"),
        field(p, "ModificationCounter").try_cast("bigint").alias("modification_counter"),
        field(p, "QualifyReason").alias("qualify_reason"),
        flag(field(p, "FromMopUp")).alias("from_mop_up"),
        flag(field(p, "IsCritical")).alias("is_critical"),
        field(p, "ProcessingPosition").try_cast("int").alias("position"),
        field(p, "SamplePct").try_cast("int").alias("sample_pct"),
        field(p, "PageCount").try_cast("bigint").alias("page_count"),
        field(p, "QSMetric").alias("qs_metric"),
        field(p, "QSCpuMs").try_cast("bigint").alias("qs_cpu_ms"),
        flag(field(p, "IsHeap")).alias("is_heap"),
        # Columns beyond the published refresh-row table, used by the checks.
        field(p, "Rows").try_cast("bigint").alias("rows"),
        field(p, "QSPlanCount").try_cast("int").alias("qs_plan_count"),
        field(p, "QSBoost").try_cast("double").alias("qs_boost"),
        field(p, "QSExecutions").try_cast("bigint").alias("qs_executions"),
        field(p, "QSMemoryGrantKb").try_cast("bigint").alias("qs_memory_grant_kb"),
        field(p, "QSTempdbPages").try_cast("bigint").alias("qs_tempdb_pages"),
        "error_message",
        F.col(f"{p}.{CORRUPT}").isNotNull().alias("payload_corrupt"),
        F.when(F.col(f"{p}.{CORRUPT}").isNotNull(), F.col("extended_info")).alias("corrupt_payload"),
        is_skip(F.col("error_message")).alias("skipped"),
    )


def refresh_attempts(log: DataFrame) -> DataFrame:
    """Refresh rows without skips (``SKIPPED: …`` and ``TOCTOU_SKIP`` messages); failures stay."""
    return refresh_rows(log).filter(~F.col("skipped")).drop("skipped", "corrupt_payload")


REFRESH_COLUMNS = [
    "server", "database_name", "schema_name", "object_name", "statistics_name", "id", "run_label",
    "start_time", "end_time", "duration_ms", "error_number", "failed", "modification_counter",
    "qualify_reason", "from_mop_up", "is_critical", "position", "sample_pct", "page_count",
    "qs_metric", "qs_cpu_ms", "is_heap",
]


def run_starts(log: DataFrame) -> DataFrame:
    """START markers with their parsed settings; starts without a label are dropped."""
    p = "p"
    rows = log_rows(log, config.RUN_START).withColumn(p, parse_payload("extended_info", PARAMETER_FIELDS))
    settings = [field(p, f).alias(f"set_{f}") for f in config.RUN_SETTINGS]
    return rows.select(
        "server",
        field(p, "RunLabel").alias("run_label"),
        F.col("id").alias("start_id"),
        "start_time",
        field(p, "Version").alias("version"),
        *settings,
    ).filter(F.col("run_label").isNotNull())


def run_ends(log: DataFrame) -> DataFrame:
    """END markers with their parsed summary (real and synthetic ones)."""
    p = "p"
    rows = log_rows(log, config.RUN_END).withColumn(p, parse_payload("extended_info", SUMMARY_FIELDS))
    return rows.select(
        "server",
        field(p, "RunLabel").alias("run_label"),
        F.col("id").alias("end_id"),
        F.col("start_time").alias("end_time"),
        field(p, "StopReason").alias("stop_reason"),
        field(p, "StatsFound").try_cast("int").alias("found"),
        field(p, "StatsProcessed").try_cast("int").alias("processed"),
        field(p, "StatsRemaining").try_cast("int").alias("remaining"),
        field(p, "StatsSucceeded").try_cast("int").alias("succeeded_logged"),
        field(p, "StatsFailed").try_cast("int").alias("failed_logged"),
        field(p, "WarningsCodes").alias("warning_codes"),
        flag(field(p, "QSEnrichmentSkipped")).alias("qs_enrichment_skipped"),
        field(p, "ForcedPlanFailureDelta").try_cast("int").alias("forced_plan_failure_delta"),
        field(p, "DurationSeconds").try_cast("bigint").alias("duration_s_logged"),
        *[field(p, f).try_cast("bigint").alias(f) for f in ["DelayWaitMs", "AgRedoWaitMs", "RetryBackoffMs", "QueueClaimMs"]],
    ).filter(F.col("run_label").isNotNull())


def remaining_lists(log: DataFrame) -> DataFrame:
    """One row per statistic named in a run's remaining list."""
    schema = T.StructType(
        [
            T.StructField("RunLabel", T.StringType()),
            T.StructField("Truncated", T.StringType()),
            T.StructField(
                "Stat",
                T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in REMAINING_STAT_FIELDS])),
            ),
            T.StructField(CORRUPT, T.StringType()),
        ]
    )
    rows = log_rows(log, config.RUN_REMAINING).withColumn(
        "p", F.from_xml("extended_info", schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
    )
    return rows.select(
        "server",
        F.col("id").alias("remaining_id"),
        blank_to_null(F.col("p.RunLabel")).alias("run_label"),
        flag(F.col("p.Truncated")).alias("truncated"),
        F.explode("p.Stat").alias("s"),
    ).select(
        "server", "remaining_id", "run_label", "truncated",
        F.col("s.Database").alias("database_name"),
        F.col("s.Schema").alias("schema_name"),
        F.col("s.Table").alias("object_name"),
        F.col("s.Statistic").alias("statistics_name"),
        F.col("s.Position").try_cast("int").alias("position"),
    ).filter(F.col("run_label").isNotNull())


def denied_starts(log: DataFrame) -> DataFrame:
    """Refused run starts with the session that held the run lock."""
    p = "p"
    rows = log_rows(log, config.RUN_DENIED).withColumn(p, parse_payload("extended_info", DENIED_FIELDS))
    return rows.select(
        "server", "id",
        F.col("start_time").alias("denied_at"),
        field(p, "SessionId").try_cast("int").alias("session_id"),
        field(p, "HolderSessionId").try_cast("int").alias("holder_session_id"),
        field(p, "HolderLoginTime").try_cast("timestamp_ntz").alias("holder_login_time"),
        field(p, "AcquiredAt").try_cast("timestamp_ntz").alias("acquired_at"),
    )


def corrupt_payloads(rows: DataFrame) -> DataFrame:
    """Quarantine: the ``refresh_rows`` whose payload is not well-formed, with server and id."""
    return rows.filter(F.col("corrupt_payload").isNotNull()).select(
        "server", "id", "start_time", F.col("corrupt_payload").alias("payload")
    )
