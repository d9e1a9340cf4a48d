"""Reconstructing maintenance runs from START and END markers.

A run is a START row; its END rows join on (server, run label). A run can have
a real END and a synthetic ``KILLED`` one written later for an orphan; the real
one wins. Everything here is keyed by (server, run_label), so joins spread over
all partitions; windows partitioned by server only ever see run-level rows,
whose count per server is bounded by the maintenance schedule.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statwarden import config
from statwarden.functions.columns import hours_between, millis_between, ntz, safe_duration_ms, split_list, version_at_least, version_key
from statwarden.operators.intervals import overlap_join

RUN_COLUMNS = [
    "server", "run_label", "start_time", "end_time", "status", "is_killed", "stop_reason",
    "found", "processed", "remaining", "version", "time_limit_s", "sort_order", "parallel", "mop_up",
]


def build_runs(starts: DataFrame, ends: DataFrame) -> DataFrame:
    """One row per run, joined to its chosen END.

    Chosen END: one that is not ``KILLED`` beats a ``KILLED`` one, then the
    highest id. ``status`` is 'Completed' when any END exists, else 'KILLED';
    ``is_killed`` is true with no END or a chosen END that says KILLED.
    """
    end_cols = [c for c in ends.columns if c not in ("server", "run_label")]
    real = F.coalesce(F.col("stop_reason") != F.lit("KILLED"), F.lit(True))
    chosen = (
        ends.groupBy("server", "run_label")
        .agg(
            F.max_by(F.struct(*end_cols), F.struct(real.cast("int"), F.col("end_id"))).alias("e"),
            F.count(F.lit(1)).alias("end_rows"),
        )
        .select("server", "run_label", "end_rows", "e.*")
    )
    # One START per label: the earliest, should a label ever be logged twice.
    first_start = Window.partitionBy("server", "run_label").orderBy("start_time", "start_id")
    starts1 = starts.withColumn("__rn", F.row_number().over(first_start)).filter("__rn = 1").drop("__rn")
    joined = starts1.join(chosen, ["server", "run_label"], "left")
    has_end = F.col("end_rows").isNotNull()
    return joined.select(
        "server", "run_label", "start_time", "end_time",
        F.when(has_end, F.lit("Completed")).otherwise(F.lit("KILLED")).alias("status"),
        (~has_end | F.coalesce(F.col("stop_reason") == F.lit("KILLED"), F.lit(False))).alias("is_killed"),
        "stop_reason", "found", "processed", "remaining", "version",
        F.col("set_TimeLimit").try_cast("int").alias("time_limit_s"),
        F.col("set_SortOrder").alias("sort_order"),
        F.when(F.col("set_StatsInParallel").isNotNull(), F.upper("set_StatsInParallel") == F.lit("Y")).alias("parallel"),
        F.when(F.col("set_MopUpPass").isNotNull(), F.upper("set_MopUpPass") == F.lit("Y")).alias("mop_up"),
        # Beyond the published columns: what the checks read.
        has_end.alias("has_end"),
        "start_id", "end_id",
        *[c for c in starts.columns if c.startswith("set_")],
        "warning_codes", "qs_enrichment_skipped", "DelayWaitMs", "AgRedoWaitMs", "RetryBackoffMs", "QueueClaimMs",
    )


def in_window(runs: DataFrame, start: datetime) -> DataFrame:
    return runs.filter(F.col("start_time") >= ntz(start))


def ended_runs(runs: DataFrame) -> DataFrame:
    """Runs whose chosen END exists and is not KILLED."""
    return runs.filter(F.col("has_end") & ~F.col("is_killed"))


def run_intervals(runs: DataFrame, refresh: DataFrame) -> DataFrame:
    """Each run's interval: start to END, else to its last refresh activity, else its start."""
    activity = refresh.groupBy("server", "run_label").agg(
        F.max(F.greatest("start_time", "end_time")).alias("last_activity")
    )
    return with_interval_end(runs, activity)


def with_interval_end(runs: DataFrame, activity: DataFrame) -> DataFrame:
    """Runs with ``interval_end``, from a table with the ``last_activity`` of each run."""
    return runs.join(activity.select("server", "run_label", "last_activity"), ["server", "run_label"], "left").withColumn(
        "interval_end", F.coalesce("end_time", "last_activity", "start_time")
    )


def worker_groups(intervals: DataFrame) -> DataFrame:
    """Ordered pairs of distinct parallel runs of one server whose intervals overlap."""
    par = intervals.filter(F.col("parallel") == F.lit(True)).select("server", "run_label", "start_time", "interval_end")
    a = par.select(*[F.col(c).alias(f"a_{c}") for c in par.columns])
    b = par.select(*[F.col(c).alias(f"b_{c}") for c in par.columns])
    pairs = overlap_join(
        a, b, [("a_server", "b_server")], ("a_start_time", "a_interval_end"), ("b_start_time", "b_interval_end"),
        extra=F.col("a_run_label") != F.col("b_run_label"),
    )
    return pairs.select(
        F.col("a_server").alias("server"), F.col("a_run_label").alias("run_label"), F.col("b_run_label").alias("peer_label")
    )


def completion_pct(runs: DataFrame, groups: DataFrame) -> DataFrame:
    """How complete each run with an END was; parallel workers count as one job."""
    with_end = runs.filter("has_end")
    peers = (
        groups.join(
            runs.select("server", F.col("run_label").alias("peer_label"), F.col("processed").alias("p_processed"), F.col("found").alias("p_found")),
            ["server", "peer_label"],
        )
        .groupBy("server", "run_label")
        .agg(F.sum("p_processed").alias("peer_processed"), F.max("p_found").alias("peer_found"))
    )
    df = with_end.join(peers, ["server", "run_label"], "left")
    serial = F.when(
        (F.col("found") > 0) & F.col("processed").isNotNull(), F.lit(100.0) * F.col("processed") / F.col("found")
    )
    group_processed = F.when(
        F.col("processed").isNotNull() | F.col("peer_processed").isNotNull(),
        F.coalesce(F.col("processed"), F.lit(0)) + F.coalesce(F.col("peer_processed"), F.lit(0)),
    )
    group_found = F.greatest("found", "peer_found")
    parallel = F.when(
        F.coalesce(F.col("remaining"), F.lit(0)) == 0, F.lit(100.0)
    ).otherwise(F.least(F.lit(100.0), F.try_divide(F.lit(100.0) * group_processed, group_found)))
    pct = F.when(F.col("stop_reason") == F.lit("PARALLEL_COMPLETE"), parallel).otherwise(serial)
    return df.select("server", "run_label", pct.cast("double").alias("completion_pct"))


def close_orphans(runs: DataFrame, as_of: datetime, hours: int = 24) -> DataFrame:
    """Derived KILLED END rows for old runs that never logged any END."""
    nxt = Window.partitionBy("server").orderBy("start_time", "run_label")
    return (
        runs.withColumn("next_start", F.lead("start_time").over(nxt))
        .filter(~F.col("has_end") & (F.col("start_time") < ntz(as_of - timedelta(hours=hours))))
        .select(
            "server", "run_label", "start_time",
            F.lit("KILLED").alias("stop_reason"),
            F.coalesce("next_start", ntz(as_of)).alias("closed_at"),
        )
    )


def in_progress(refresh: DataFrame, as_of: datetime) -> DataFrame:
    """Refreshes that started and never finished: still running, or left by a killed run."""
    return refresh.filter(F.col("end_time").isNull()).select(
        "server", "database_name", "schema_name", "object_name", "statistics_name", "id", "run_label",
        "start_time", hours_between("start_time", ntz(as_of)).alias("open_hours"),
    )


def refresh_counts(refresh: DataFrame) -> DataFrame:
    """Per run: refresh rows, successes, failures and summed duration, in one pass."""
    return refresh.groupBy("server", "run_label").agg(
        F.count(F.lit(1)).alias("refreshes"),
        F.count_if(F.col("end_time").isNotNull() & F.col("error_number").isNull()).alias("succeeded"),
        F.count_if(F.col("error_number").isNotNull()).alias("failed"),
        F.sum(F.coalesce("duration_ms", F.lit(0))).alias("refresh_ms"),
        F.sum("duration_ms").alias("timed_ms"),
        F.count("duration_ms").alias("timed_rows"),
        F.count_if(F.col("qs_plan_count") > 0).alias("workload_rows"),
        F.count_if(F.col("from_mop_up") == F.lit(True)).alias("mop_up_rows"),
        F.count_if(F.col("from_mop_up") == F.lit(False)).alias("priority_rows"),
        F.count_if(F.col("qs_cpu_ms").isNotNull()).alias("cpu_rows"),
        F.count_if(F.col("qs_boost").isNotNull()).alias("boost_rows"),
        F.max("position").alias("max_position"),
    )


def run_summary(runs: DataFrame, counts: DataFrame) -> DataFrame:
    """Status line of each finished run: ERROR, WARNING or SUCCESS."""
    df = ended_runs(runs).join(counts, ["server", "run_label"], "left")
    s = F.coalesce("succeeded", F.lit(0))
    f = F.coalesce("failed", F.lit(0))
    df = df.withColumn("succeeded", s).withColumn("failed", f).withColumn("processed_rows", s + f)
    status = (
        F.when((F.col("failed") > 0) | ((F.col("found") > 0) & (F.col("processed_rows") == 0)), F.lit("ERROR"))
        .when(F.col("remaining") > 0, F.lit("WARNING"))
        .otherwise(F.lit("SUCCESS"))
    )
    df = df.withColumn("status", status)
    message = F.format_string(
        "%s: found %s, processed %d (%d succeeded, %d failed), remaining %s",
        F.col("status"),
        F.coalesce(F.col("found").cast("string"), F.lit("unknown")),
        F.col("processed_rows"), F.col("succeeded"), F.col("failed"),
        F.coalesce(F.col("remaining").cast("string"), F.lit("unknown")),
    )
    return df.select(
        "server", "run_label", "found", "succeeded", "failed",
        F.col("processed_rows").alias("processed"), "remaining", "status", message.alias("status_message"),
    )


def run_warning_codes(runs: DataFrame) -> DataFrame:
    """One row per run and warning code, codes trimmed and upper-cased."""
    return (
        ended_runs(runs)
        .select("server", "run_label", F.explode(split_list(F.upper("warning_codes"), "|")).alias("code"))
        .dropDuplicates(["server", "run_label", "code"])
    )


def failure_streaks(runs: DataFrame, refresh: DataFrame) -> DataFrame:
    """Longest streak of consecutive failed refreshes per run (gaps and islands)."""
    w = Window.partitionBy("server", "run_label").orderBy(F.col("position").asc_nulls_last(), "id")
    rows = refresh.select("server", "run_label", "position", "id", "failed").join(
        runs.select("server", "run_label", "stop_reason"), ["server", "run_label"]
    )
    islands = rows.withColumn("grp", F.sum(F.when(F.col("failed"), 0).otherwise(1)).over(w))
    streaks = (
        islands.filter("failed")
        .groupBy("server", "run_label", "grp")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("server", "run_label")
        .agg(F.max("n").alias("peak"))
    )
    per_run = rows.select("server", "run_label", "stop_reason").dropDuplicates(["server", "run_label"])
    df = per_run.join(streaks, ["server", "run_label"], "left")
    peak = F.coalesce("peak", F.lit(0)).cast("int")
    stopped = F.coalesce(F.col("stop_reason").isin("FAIL_FAST", "CONSECUTIVE_FAILURES"), F.lit(False))
    return df.select("server", "run_label", peak.alias("peak_streak"), ((peak >= 3) & ~stopped).alias("elevated"))


def denied_runs(denied: DataFrame, runs: DataFrame) -> DataFrame:
    """Refused starts with the run that held the lock: the latest run started at or before."""
    marks = runs.select(
        "server", F.col("start_time").alias("t"), F.lit(0).alias("kind"), "run_label",
        F.lit(None).cast("bigint").alias("id"),
    )
    asks = denied.select("server", F.col("denied_at").alias("t"), F.lit(1).alias("kind"), F.lit(None).cast("string").alias("run_label"), "id")
    w = Window.partitionBy("server").orderBy("t", "kind", "run_label").rowsBetween(Window.unboundedPreceding, 0)
    holder = (
        marks.unionByName(asks)
        .withColumn("holder_run", F.last("run_label", ignorenulls=True).over(w))
        .filter("kind = 1")
        .select("server", "id", "holder_run")
    )
    return denied.join(holder, ["server", "id"], "left").select(
        "server", "id", "denied_at", "session_id", "holder_session_id", "holder_login_time", "acquired_at", "holder_run"
    )


def run_detail(window_runs: DataFrame, counts: DataFrame) -> DataFrame:
    df = window_runs.join(counts.select("server", "run_label", "refreshes"), ["server", "run_label"], "left")
    return df.select(
        "server", "run_label", "start_time",
        safe_duration_ms("start_time", "end_time").alias("duration_ms"),
        "found", "processed", "remaining",
        F.coalesce("refreshes", F.lit(0)).alias("refreshes"),
        "stop_reason", "is_killed", "version", "time_limit_s",
    )


def overlap_ms(a_start: str, a_end: str, b_start: str, b_end: str):
    return millis_between(F.greatest(a_start, b_start), F.least(a_end, b_end))


def version_gate(df: DataFrame, version: str) -> DataFrame:
    return df.filter(F.coalesce(version_at_least("version", version), F.lit(False)))


def version_keys(runs: DataFrame) -> DataFrame:
    """Number the versions in the log from the oldest on, and tell which runs have what later versions added.

    A version that is not made of whole numbers and dots is unknown.
    """
    key = F.when(F.col("version").rlike(r"\A[0-9]+(\.[0-9]+)*\z"), version_key("version"))
    keyed = runs.select("server", "run_label", "version", key.alias("key"))
    numbers = keyed.filter(F.col("key").isNotNull()).select("key").distinct().withColumn(
        "version_order", F.row_number().over(Window.orderBy("key"))
    )
    gates = {"from_2_15": config.VERSION_FULL_PARAMETERS, "from_3_7_0": config.VERSION_THRESHOLD_HALVING, "from_3_8_5": config.VERSION_IDLE_MEASURED}
    return keyed.join(numbers, "key", "left").select(
        "server", "run_label", "version", "version_order",
        *[F.coalesce(F.col("key") >= version_key(F.lit(v)), F.lit(False)).alias(n) for n, v in gates.items()],
    )
