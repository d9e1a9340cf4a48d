"""Captured trace events: capture rules, summaries, statement pairing and spills.

Trace rows arrive from lossy, re-polled ring buffers, so exact repeats are
common; each operator says whether repeats count. Joins between events and
refreshes are keyed by server plus a finer key (session and statement text, or
database and a time bin), never by server alone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statwarden import config
from statwarden.functions.columns import ntz
from statwarden.operators.intervals import overlap_join

EVENT_COLUMNS = [
    "server", "event_name", "event_time", "session_id", "database_name", "sql_text", "context_info",
    "duration_us", "cpu_us", "logical_reads", "wait_type", "sort_warning_type", "severity", "error_number",
]
REFRESH_TEXT = "update statistics"
PROCEDURE_NAME = "usp_refreshstats"


def monitored_waits(wait_map: DataFrame) -> DataFrame:
    """Per server, the monitored wait names its build lists (ignoring case)."""
    return (
        wait_map.filter(F.col("name") == "wait_types")
        .select("server", F.upper(F.trim("map_value")).alias("wait_name"))
        .filter(F.col("wait_name").isin(*config.MONITORED_WAITS))
        .distinct()
    )


def resolve_wait_types(wait_map: DataFrame) -> DataFrame:
    """Eight rows per server: the build's key for each monitored wait, NULL if unknown."""
    keys = (
        wait_map.filter(F.col("name") == "wait_types")
        .groupBy("server", F.upper(F.trim("map_value")).alias("wait_name"))
        .agg(F.min("map_key").alias("map_key"))
    )
    servers = wait_map.select("server").distinct().select(
        "server", F.explode(F.array(*[F.lit(w) for w in config.MONITORED_WAITS])).alias("wait_name")
    )
    return servers.join(keys, ["server", "wait_name"], "left").select(
        "server", "wait_name", "map_key", F.col("map_key").isNotNull().alias("resolved")
    )


def _refresh_text() -> Column:
    return F.coalesce(F.lower("sql_text").contains(REFRESH_TEXT), F.lit(False))


def capture_filter(events: DataFrame, wait_map: DataFrame) -> DataFrame:
    """Keep the events the capture session would record; repeats stay."""
    name = F.col("event_name")
    text = _refresh_text()
    proc = F.coalesce(F.lower("sql_text").contains(PROCEDURE_NAME), F.lit(False))
    waits = monitored_waits(wait_map).withColumn("listed", F.lit(True))
    df = events.withColumn("__wait", F.upper("wait_type")).join(
        waits.withColumnRenamed("wait_name", "__wait"), ["server", "__wait"], "left"
    )
    keep = (
        (name.isin("sp_statement_starting", "sql_statement_starting") & text)
        | ((name == "sp_statement_completed") & (text | proc))
        | ((name == "sql_statement_completed") & text & F.coalesce(F.col("duration_us") > 10_000_000, F.lit(False)))
        | (
            (name == "error_reported")
            & F.coalesce((F.col("severity") >= 11) | F.col("error_number").isin(*config.CAPTURED_ERRORS), F.lit(False))
        )
        | (
            (name == "wait_completed")
            & F.coalesce(F.col("duration_us") > 1_000_000, F.lit(False))
            & F.coalesce(F.col("listed"), F.lit(False))
        )
        | (name.isin("sort_warning", "hash_warning") & text)
        | name.isin("lock_escalation", "attention", "xml_deadlock_report")
    )
    return df.filter(keep).select(*EVENT_COLUMNS)


def event_list(captured: DataFrame, text_chars: int = 200) -> DataFrame:
    return (
        captured.distinct()
        .select(
            "server", "event_name", "event_time", "session_id", "database_name",
            F.expr("duration_us div 1000").alias("duration_ms"), F.expr("cpu_us div 1000").alias("cpu_ms"),
            "logical_reads", F.substring("sql_text", 1, text_chars).alias("sql_text"),
        )
        .orderBy(F.col("event_time").desc())
    )


def event_counts(captured: DataFrame) -> DataFrame:
    return (
        captured.groupBy("server", "event_name").agg(F.count(F.lit(1)).alias("event_count"))
        .orderBy(F.col("event_count").desc(), "server", "event_name")
    )


def wait_summary(captured: DataFrame) -> DataFrame:
    waits = captured.filter(F.col("event_name") == "wait_completed")
    return (
        waits.groupBy("server", "wait_type")
        .agg(F.count(F.lit(1)).alias("wait_count"), F.sum("duration_us").alias("total_us"))
        .select(
            "server", "wait_type", "wait_count",
            F.expr("total_us div 1000").alias("total_duration_ms"),
            F.expr("(total_us div wait_count) div 1000").alias("avg_duration_ms"),
        )
        .orderBy(F.col("total_duration_ms").desc(), "server", "wait_type")
    )


def pair_statements(captured: DataFrame, text_chars: int = 200) -> DataFrame:
    """Every completion at or after each start with the same session and text key."""
    rows = captured.distinct().withColumn("key", F.substring("sql_text", 1, text_chars))
    starts = rows.filter(F.col("event_name") == "sp_statement_starting").select(
        "server", "session_id", F.col("key").alias("sql_text"), F.col("event_time").alias("start_time")
    )
    ends = rows.filter(F.col("event_name") == "sp_statement_completed").select(
        F.col("server").alias("e_server"), F.col("session_id").alias("e_session"), F.col("key").alias("e_key"),
        F.col("event_time").alias("end_time"),
    )
    cond = (
        (F.col("server") == F.col("e_server")) & (F.col("session_id") == F.col("e_session"))
        & (F.col("sql_text") == F.col("e_key")) & (F.col("end_time") >= F.col("start_time"))
    )
    return starts.join(ends, cond, "left").select(
        "server", "session_id", "sql_text", "start_time", "end_time",
        (F.unix_millis("end_time") - F.unix_millis("start_time")).alias("duration_ms"),
    )


def utc_to_local(ts: Column, zone: Column) -> Column:
    """A UTC instant as wall-clock time in the given IANA zone (TIMESTAMP_NTZ)."""
    utc_wall = F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
    return F.convert_timezone(F.lit("UTC"), zone, utc_wall)


def server_zones(inventory: DataFrame) -> DataFrame:
    """Cleaned server names (trimmed, lower-case) with their non-NULL zone."""
    return (
        inventory.select(F.lower(F.regexp_replace("server", r"^\s+|\s+$", "")).alias("lserver"), "time_zone")
        .filter((F.col("lserver") != "") & F.col("time_zone").isNotNull())
        .groupBy("lserver")
        .agg(F.min("time_zone").alias("time_zone"))
    )


def spill_attribution(captured: DataFrame, zones: DataFrame, refresh: DataFrame, as_of: datetime) -> DataFrame:
    """Match each spill to every refresh of its server and database running at that moment."""
    spills = (
        captured.filter(F.col("event_name").isin("sort_warning", "hash_warning"))
        .distinct()
        .withColumn("lserver", F.lower("server"))
        .join(zones, "lserver")
        .select(
            F.col("server").alias("s_server"), F.col("event_name").alias("spill_event"),
            F.col("session_id").alias("s_session"), F.lower("database_name").alias("s_ldb"),
            F.col("sql_text").alias("s_text"), F.col("event_time").alias("s_utc"),
            utc_to_local(F.col("event_time"), F.col("time_zone")).alias("event_time_local"),
        )
        .withColumn("s_end", F.col("event_time_local"))
    )
    rows = refresh.select(
        F.col("server").alias("r_server"), F.lower("database_name").alias("r_ldb"), F.col("id").alias("log_id"),
        "database_name", "schema_name", "object_name", "statistics_name", "start_time", "end_time",
        F.coalesce("end_time", ntz(as_of)).alias("r_end"),
    )
    matches = overlap_join(
        spills, rows, [("s_server", "r_server"), ("s_ldb", "r_ldb")], ("event_time_local", "s_end"), ("start_time", "r_end")
    )
    spill_id = ["s_server", "spill_event", "s_session", "s_ldb", "s_text", "s_utc"]
    return matches.withColumn("match_count", F.count(F.lit(1)).over(Window.partitionBy(*spill_id))).select(
        F.col("s_server").alias("server"), "spill_event",
        F.when(F.col("spill_event") == "sort_warning", F.lit("PRIMARY")).otherwise(F.lit("SECONDARY")).alias("evidence_class"),
        "event_time_local", F.col("s_session").alias("session_id"), "log_id", "database_name", "schema_name",
        "object_name", "statistics_name", "start_time", "end_time", "match_count",
    )


def spill_events(captured: DataFrame, text_chars: int = 300) -> DataFrame:
    """Spills of refreshes, latest first: sort spills are proof, hash spills context."""
    spills = captured.filter(F.col("event_name").isin("sort_warning", "hash_warning")).distinct()
    return spills.select(
        "server", F.col("event_name").alias("spill_event"),
        F.when(F.col("event_name") == "sort_warning", F.lit("PRIMARY")).otherwise(F.lit("SECONDARY")).alias("evidence_class"),
        "event_time", "session_id", "database_name", "sort_warning_type", "context_info",
        F.substring("sql_text", 1, text_chars).alias("sql_text"),
    ).orderBy(F.col("event_time").desc())


def refresh_waits(captured: DataFrame, refresh: DataFrame) -> DataFrame:
    """What each refresh waited for, by the tag its waits carry.

    Waits without a refresh are summed in one row per server, so no time is lost.
    """
    waits = captured.filter(F.col("event_name") == "wait_completed").distinct()
    tags = read_tags(waits).select(*waits.columns, "run_label", "position")
    first = refresh.groupBy("server", "run_label", "position").agg(
        F.min(F.struct(F.col("id").alias("log_id"), "database_name", "schema_name", "object_name", "statistics_name", "duration_ms")).alias("row")
    )
    kind = F.upper("wait_type")
    groups = {
        "lock_us": kind.startswith("LCK_M_"), "io_us": kind.startswith("PAGEIOLATCH_"),
        "parallel_us": kind == "CXPACKET", "network_us": kind == "NETWORK_IO",
    }
    summed = tags.groupBy("server", "run_label", "position").agg(
        F.count(F.lit(1)).alias("waits"), *[F.sum(F.when(c, F.col("duration_us")).otherwise(0)).alias(n) for n, c in groups.items()]
    )
    # A row can carry several tags' waits, and the rest of a server shares one row.
    out = summed.join(first, ["server", "run_label", "position"], "left").groupBy("server", "row").agg(
        F.sum("waits").alias("waits"), *[F.sum(n).alias(n) for n in groups]
    )
    waited = sum((F.col(n) for n in groups), F.lit(0))
    return out.select("server", "row.*", "waits", *groups).withColumn(
        "wait_pct", F.try_divide(F.lit(100.0) * waited, F.lit(1000) * F.col("duration_ms"))
    )


def read_tags(events: DataFrame) -> DataFrame:
    """Add what a ``run|position|total|statistic`` tag says; all NULL for events without a proper one."""
    parts = F.split("context_info", r"\|")
    position, total = F.get(parts, F.lit(1)).try_cast("int"), F.get(parts, F.lit(2)).try_cast("int")
    proper = (F.size(parts) == 4) & position.isNotNull() & total.isNotNull()
    return events.withColumns({
        "run_label": F.when(proper, F.get(parts, F.lit(0))), "position": F.when(proper, position),
        "total": F.when(proper, total), "tag_statistic": F.when(proper, F.get(parts, F.lit(3))),
    })


def context_tags(events: DataFrame, refresh: DataFrame) -> DataFrame:
    """Read ``run|position|total|statistic`` tags and join them to their refresh rows."""
    tagged = read_tags(events).filter(F.col("position").isNotNull())
    per_tag = tagged.distinct().groupBy("server", "run_label", "position").agg(
        F.min("total").alias("total"), F.min("tag_statistic").alias("tag_statistic"),
        F.count(F.lit(1)).alias("event_count"),
    )
    ids = refresh.groupBy("server", "run_label", "position").agg(F.min("id").alias("log_id"))
    return per_tag.join(ids, ["server", "run_label", "position"], "left")


TRACE_DOC_SCHEMA = T.StructType(
    [
        T.StructField(
            "event",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("_name", T.StringType()),
                        T.StructField("_timestamp", T.StringType()),
                        T.StructField(
                            "data",
                            T.ArrayType(
                                T.StructType(
                                    [
                                        T.StructField("_name", T.StringType()),
                                        T.StructField("value", T.StringType()),
                                        T.StructField("text", T.StringType()),
                                    ]
                                )
                            ),
                        ),
                        T.StructField(
                            "action",
                            T.ArrayType(
                                T.StructType(
                                    [T.StructField("_name", T.StringType()), T.StructField("value", T.StringType())]
                                )
                            ),
                        ),
                    ]
                )
            ),
        ),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)


def _named(arr: Column, name: str, field: str) -> Column:
    return F.get(F.filter(arr, lambda x: x["_name"] == F.lit(name)), 0)[field]


def shred_trace_events(documents: DataFrame) -> DataFrame:
    """One typed row per ``<event>`` of each ring-buffer document (``server``, ``document``)."""
    parsed = documents.select(
        "server",
        F.from_xml(
            "document", TRACE_DOC_SCHEMA,
            {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record", "ignoreSurroundingSpaces": "false"},
        ).alias("d"),
    )
    ev = parsed.select("server", F.explode("d.event").alias("e"))
    data, action = F.col("e.data"), F.col("e.action")
    return ev.select(
        "server",
        F.col("e._name").alias("event_name"),
        F.to_timestamp(F.col("e._timestamp")).alias("event_time"),
        _named(action, "session_id", "value").try_cast("int").alias("session_id"),
        _named(action, "database_name", "value").alias("database_name"),
        _named(action, "sql_text", "value").alias("sql_text"),
        _named(action, "context_info", "value").alias("context_info"),
        _named(data, "duration", "value").try_cast("bigint").alias("duration_us"),
        _named(data, "cpu_time", "value").try_cast("bigint").alias("cpu_us"),
        _named(data, "logical_reads", "value").try_cast("bigint").alias("logical_reads"),
        _named(data, "wait_type", "text").alias("wait_type"),
        _named(data, "sort_warning_type", "text").alias("sort_warning_type"),
        _named(data, "severity", "value").try_cast("int").alias("severity"),
        _named(data, "error_number", "value").try_cast("int").alias("error_number"),
    )
