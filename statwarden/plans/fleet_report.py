"""Fleet-level jobs: grading, findings, cross-server comparison, result sets,
export, pseudonymised sharing and the whole sweep.

Every job reads the tables of one folder; per-server work happens in Spark, and
only fixed-size parameter tables (weights, overrides) are built on the driver.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statwarden import config
from statwarden.functions.columns import ntz, version_at_least
from statwarden.operators import checks as ck
from statwarden.operators import findings as fd
from statwarden.operators import grading as gr
from statwarden.operators import privacy as pv
from statwarden.plans import diagnostics as dg
from statwarden.plans.context import Fleet, fleet, new_output_dir
from statwarden.plans.storage import append_missing, table_dir
from statwarden.sources import fleet as fl

log = logging.getLogger(__name__)

SEED = "fleet-2026"
GRADE_OVERRIDES = {"SPEED": "IGNORE", "COMPLETION": "B"}
USER_WEIGHTS = {"COMPLETION": 50.0}

# The checks that summaries by severity and the most widespread issues count; all others are in the report too.
HEADLINE_CHECKS = [
    "killed_runs", "repeated_failures", "time_limit_exhaustion", "silent_noop_run",
    "stale_backlog", "long_running_stats", "overlapping_runs", "critical_no_match",
]


# ---------------------------------------------------------------- fleet reading


def read_fleet(spark: SparkSession, path: str) -> DataFrame:
    f = fleet(spark, path)
    servers, _ = fl.read_fleet(f.table("inventory"), f.log)
    return servers


def collection_status(spark: SparkSession, path: str) -> DataFrame:
    """Per listed server: COMPLETE or FAILED; every server failing is an error."""
    status = fl.collection_status(read_fleet(spark, path))
    totals = status.agg(
        F.count_if(F.col("status") == "COMPLETE").alias("complete"), F.count_if(F.col("status") == "FAILED").alias("failed")
    ).first()
    if totals["complete"] == 0:
        raise RuntimeError(f"no listed server delivered maintenance data ({totals['failed']} failed)")
    log.info("collection: %d complete, %d failed", totals["complete"], totals["failed"])
    out = new_output_dir(spark, "collection_status")
    status.withColumn("complete_servers", F.lit(totals["complete"])).withColumn(
        "failed_servers", F.lit(totals["failed"])
    ).write.mode("overwrite").parquet(out)
    return status


# ---------------------------------------------------------------- findings


def _check_frames(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    return {name: getattr(dg, name)(spark, path) for name in config.FINDING_CATEGORIES}


def findings(spark: SparkSession, path: str) -> DataFrame:
    """The rows of all checks as findings, one schema for all."""

    def build() -> list[DataFrame]:
        return [fd.to_findings(name, df) for name, df in _check_frames(spark, path).items()]

    return fleet(spark, path).memo("findings", build)


def headline_findings(spark: SparkSession, path: str) -> DataFrame:
    return findings(spark, path).filter(F.col("finding").isin(HEADLINE_CHECKS))


def version_skew(spark: SparkSession, path: str) -> DataFrame:
    return fd.version_skew(ck.latest_run(fleet(spark, path).runs))


def time_limit_drift(spark: SparkSession, path: str) -> DataFrame:
    return fd.time_limit_drift(ck.latest_run(fleet(spark, path).runs))


def fleet_findings(spark: SparkSession, path: str) -> DataFrame:
    def build() -> DataFrame:
        cross = fd.cross_findings(version_skew(spark, path), time_limit_drift(spark, path))
        return fd.fleet_findings(findings(spark, path), cross)

    return fleet(spark, path).memo("fleet_findings", build)


def severity_counts(spark: SparkSession, path: str) -> DataFrame:
    return fd.severity_counts(headline_findings(spark, path))


def group_findings(spark: SparkSession, path: str) -> DataFrame:
    return fd.group_findings(headline_findings(spark, path).select("server", "severity", "category", "finding"))


def top_issues(spark: SparkSession, path: str) -> DataFrame:
    return fd.top_issues(headline_findings(spark, path)).select(
        "severity", "category", "finding", "findings", "servers", F.col("rank").cast("int")
    )


def evidence_rollup(spark: SparkSession, path: str) -> DataFrame:
    return fd.evidence_rollup(fleet_findings(spark, path))


# ---------------------------------------------------------------- grading


def category_scores(spark: SparkSession, path: str) -> DataFrame:
    f = fleet(spark, path)
    return f.memo("category_scores", lambda: gr.category_scores(f.window_runs, f.completion, f.run_counts))


def overall_score(spark: SparkSession, path: str, weights: dict[str, float] | None = None) -> DataFrame:
    return gr.overall_score(category_scores(spark, path), gr.weights_frame(spark, weights or USER_WEIGHTS))


def apply_grade_overrides(spark: SparkSession, path: str, overrides: dict[str, str] | None = None) -> DataFrame:
    adjusted = gr.apply_grade_overrides(category_scores(spark, path), overrides or GRADE_OVERRIDES, spark)
    return gr.overall_with_overrides(adjusted, gr.weights_frame(spark))


def dashboard(spark: SparkSession, path: str) -> DataFrame:
    def build() -> DataFrame:
        scores = category_scores(spark, path)
        overall = gr.overall_score(scores, gr.weights_frame(spark))
        capped = dg.time_limit_exhaustion(spark, path).select("server")
        return gr.dashboard(scores, overall, capped)

    return fleet(spark, path).memo("dashboard", build)


def _run_scores(f: Fleet) -> DataFrame:
    return gr.run_scores(f.runs, f.completion, f.run_counts)


def append_health_history(spark: SparkSession, path: str, fleet_name: str | None = None) -> DataFrame:
    """Append one record per newly ended run; already stored runs are never added again.

    New runs are found by the (server, run_label) guard against the stored
    table; a run that started before the latest stored start but ended since is
    still new, so the start-time watermark only narrows the stored rows read.
    The log is read as it is now; ``fleet_name`` lets extracts in different
    folders share a history.
    """
    target = table_dir(spark, "health_history", fleet_name or path)
    scores = _run_scores(Fleet(spark, path)).withColumn("captured_at", F.current_timestamp())
    cols = ["server", "run_label", "run_start", "captured_at", "health_score", "overall_grade", "completion_pct"]
    append_missing(spark, scores.select(*cols), target, ["server", "run_label", "run_start"])
    return spark.read.schema(scores.select(*cols).schema).parquet(target)


def health_trend(spark: SparkSession, path: str) -> DataFrame:
    w = Window.partitionBy("server").orderBy("run_start", "run_label")
    s = _run_scores(fleet(spark, path))
    return s.select(
        "server", "run_label", "run_start", "health_score", "overall_grade",
        (F.col("health_score") - F.lag("health_score").over(w)).alias("change_since_prior"),
    )


def fleet_scoreboard(spark: SparkSession, path: str) -> DataFrame:
    return fd.fleet_scoreboard(dashboard(spark, path), findings(spark, path))


# ---------------------------------------------------------------- result sets

RESULT_SET_NAMES = {
    1: "Dashboard", 2: "Recommendations", 3: "RunHealth", 4: "RunDetail", 5: "TopTables", 6: "FailingStats",
    7: "LongRunning", 8: "ParamHistory", 9: "ObfuscationMap", 10: "EfficacyTrend", 11: "EfficacyDetail",
    12: "HighCpuPositions", 13: "QSCorrelation",
}


def _pascal(name: str) -> str:
    return "".join(p[:1].upper() + p[1:] for p in name.split("_"))


def _named(df: DataFrame, renames: dict[str, str] | None = None) -> DataFrame:
    renames = renames or {}
    return df.select(*[F.col(c).alias(renames.get(c, _pascal(c))) for c in df.columns])


def result_sets(spark: SparkSession, path: str) -> dict[int, DataFrame]:
    """The thirteen result sets of a sweep, with their identifying column names; each is built once."""
    f = fleet(spark, path)
    return {rid: f.memo(f"result_set:{rid}", (lambda d=df: d)) for rid, df in _result_sets(spark, path).items()}


def _result_sets(spark: SparkSession, path: str) -> dict[int, DataFrame]:
    f = fleet(spark, path)
    dash = dashboard(spark, path).drop("position")
    params = ck.parameter_changes(f.runs)
    corr = ck.cpu_correlation(f.refresh, f.window_start).withColumn(
        "cpu_trend",
        F.when(F.col("change_pct") < -5, "IMPROVING").when(F.col("change_pct") > 5, "REGRESSING").when(
            F.col("change_pct").isNotNull(), "STABLE"
        ),
    )
    tmap = pv.token_map(f.catalog, f.runs.select("server"), SEED).select(
        F.col("server_name").alias("server"), "object_type", "original_name", "obfuscated_name"
    )
    return {
        1: _named(dash),
        2: _named(fleet_findings(spark, path)),
        3: _named(dg.run_health(spark, path)),
        4: _named(dg.run_detail(spark, path)),
        5: _named(dg.top_tables(spark, path)),
        6: _named(dg.failing_stats(spark, path)),
        7: _named(dg.long_running_detail(spark, path)),
        8: _named(params),
        9: _named(tmap),
        10: _named(dg.efficacy_weekly(spark, path)),
        11: _named(dg.efficacy_per_run(spark, path)),
        12: _named(dg.high_cpu_positions(spark, path), {"position": "ProcessingPosition"}),
        13: _named(corr, {"change_pct": "CpuChangePct"}),
    }


def result_envelope(spark: SparkSession, path: str) -> DataFrame:
    """All result sets stacked as (ResultSetID, RowNum, RowData); empty ones get an UNAVAILABLE marker that tells why."""
    return fleet(spark, path).memo("result_envelope", lambda: _envelope(spark, path))


def _envelope(spark: SparkSession, path: str) -> list[DataFrame]:
    sets = result_sets(spark, path)
    parts, present = [], []
    for rid, df in sets.items():
        w = Window.partitionBy("Server").orderBy(*df.columns)
        parts.append(df.select(
            F.lit(rid).alias("ResultSetID"), "Server", F.row_number().over(w).alias("RowNum"),
            F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("RowData"),
        ))
        present.append(df.select("Server", F.lit(rid).alias("ResultSetID")))
    f = fleet(spark, path)
    logged = f.log.select("server").distinct().withColumn("reason", F.lit("NO_ROWS"))
    key = F.lower(F.trim("server"))
    silent = f.table("inventory").filter(key != "").select("server").distinct().join(
        logged.select(key.alias("key")), key == F.col("key"), "left_anti"
    ).withColumn("reason", F.lit("NO_COMMANDLOG_DATA"))
    ids = F.array(*[F.lit(i) for i in range(3, 14)])
    markers = (
        logged.unionByName(silent).select(F.col("server").alias("Server"), "reason", F.explode(ids).alias("ResultSetID"))
        .join(reduce(DataFrame.unionByName, present).distinct(), ["Server", "ResultSetID"], "left_anti")
        .select(
            "ResultSetID", "Server", F.lit(1).alias("RowNum"),
            F.to_json(F.struct(F.lit("UNAVAILABLE").alias("DataStatus"), F.col("reason").alias("Reason"))).alias("RowData"),
        )
    )
    return [*parts, markers]


def route_result_rows(spark: SparkSession, path: str) -> DataFrame:
    """Assign JSON rows to a result set by the columns they carry; unmatched rows get NULL.

    A row belongs to the result set all of whose columns it has; of several, to
    the one with the most columns.
    """
    rows = result_envelope(spark, path).filter(~F.col("RowData").contains('"DataStatus"'))
    keys = F.json_object_keys("RowData")
    routed = F.lit(None).cast("int")
    for rid, df in sorted(result_sets(spark, path).items(), key=lambda item: len(item[1].columns)):
        missing = F.array_except(F.array(*map(F.lit, df.columns)), keys)
        routed = F.when(F.size(missing) == 0, F.lit(rid)).otherwise(routed)
    names = F.create_map(*[x for rid, n in RESULT_SET_NAMES.items() for x in (F.lit(rid), F.lit(n))])
    return rows.select(
        "Server", F.col("ResultSetID").alias("source_id"), "RowNum", routed.alias("routed_id"),
        names[routed].alias("result_set"), routed.isNull().alias("unmatched"),
    )


def union_result_sets(spark: SparkSession, path: str) -> DataFrame:
    """Union per-version result frames whose columns differ, ``Server`` first.

    Runs logged before complete parameters (version 2.15) carry fewer columns;
    each version family is one frame. A frame's own ``Server`` column (here the
    run's own tag) becomes ``Server_RS``.
    """
    f = fleet(spark, path)
    old = f.runs.filter(~F.coalesce(version_at_least("version", config.VERSION_FULL_PARAMETERS), F.lit(False))).select(
        "server", F.col("run_label").alias("RunLabel"), F.col("stop_reason").alias("StopReason")
    )
    new = f.runs.filter(F.coalesce(version_at_least("version", config.VERSION_FULL_PARAMETERS), F.lit(False))).select(
        "server", F.col("run_label").alias("RunLabel"), F.col("version").alias("Version"),
        F.col("time_limit_s").alias("TimeLimit"), F.col("stop_reason").alias("StopReason"),
        F.upper("server").alias("Tag"),
    )
    new = new.toDF(*[("Server" if c == "Tag" else c) for c in new.columns])
    return union_frames([old, new])


def union_frames(frames: list[DataFrame], server_col: str = "server") -> DataFrame:
    """Union frames with differing columns in first-seen order, server first.

    A frame's own column named exactly ``Server`` (other than the server key)
    becomes ``Server_RS``. Renames are positional, so names that differ only in
    case never collide.
    """
    order: list[str] = []
    prepared = []
    for df in frames:
        names = ["Server" if c == server_col else ("Server_RS" if c == "Server" else c) for c in df.columns]
        d = df.toDF(*names)
        prepared.append(d)
        for c in names:
            if c != "Server" and c not in order:
                order.append(c)
    out = prepared[0]
    for d in prepared[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out.select("Server", *order)


def server_digest(spark: SparkSession, path: str) -> DataFrame:
    started = fleet(spark, path).runs.select("server", "run_label", "start_time")
    results = {
        "dashboard": dashboard(spark, path).drop("position"),
        "efficacy_weekly": dg.efficacy_weekly(spark, path),
        "run_detail": dg.run_detail(spark, path),
        "top_tables": dg.top_tables(spark, path),
        "failing_stats": dg.failing_stats(spark, path),
        "long_running_detail": dg.long_running_detail(spark, path),
        "run_health": dg.run_health(spark, path),
        "parameter_changes": dg.parameter_changes(spark, path).join(started, ["server", "run_label"]),
        "efficacy_per_run": dg.efficacy_per_run(spark, path).join(started, ["server", "run_label"]),
        "high_cpu_positions": dg.high_cpu_positions(spark, path),
        "findings": findings(spark, path),
    }
    return fd.server_digest(results)


# ---------------------------------------------------------------- pseudonymisation

# Columns of checks that hold several tables' names in one value.
NAME_LISTS = ["top_tables", "tables"]


def server_tokens(spark: SparkSession, path: str, seed: str = SEED) -> DataFrame:
    return pv.server_tokens(fleet(spark, path).log.select("server"), seed)


def object_tokens(spark: SparkSession, path: str, seed: str = SEED) -> DataFrame:
    return pv.object_tokens(fleet(spark, path).catalog, seed)


def pattern_tokens(spark: SparkSession, path: str, seed: str = SEED) -> DataFrame:
    return pv.pattern_tokens(fleet(spark, path).runs, seed)


def token_map(spark: SparkSession, path: str, seed: str = SEED) -> DataFrame:
    """Append this sweep's token map to the map table, kept apart from shareable output."""
    f = fleet(spark, path)
    tmap = pv.token_map(f.catalog, f.log.select("server"), seed)
    target = table_dir(spark, "token_map", path)
    append_missing(spark, tmap, target, ["server_name", "object_type", "original_name"])
    return spark.read.schema(tmap.schema).parquet(target)


def _shareable_refresh(spark: SparkSession, path: str, seed: str) -> DataFrame:
    f = fleet(spark, path)
    return pv.tokenise_names(
        f.refresh.select("server", "database_name", "schema_name", "object_name", "statistics_name", "id"), seed
    )


def decode_tokens(spark: SparkSession, path: str, seed: str = SEED) -> DataFrame:
    f = fleet(spark, path)
    tmap = pv.token_map(f.catalog, f.log.select("server"), seed)
    return pv.decode_tokens(_shareable_refresh(spark, path, seed), tmap).select(
        "server", "database_name", "schema_name", "object_name", "statistics_name", "id"
    )


def _shareable_findings(spark: SparkSession, path: str, seed: str) -> DataFrame:
    """Findings formatted after tokenising, so no real name reaches the text; ``real_server`` is for audits only.

    Lists of table names are left out. Findings across servers name servers by their tokens.
    """
    parts = []
    for name, df in _check_frames(spark, path).items():
        tok = pv.tokenise_names(df.drop(*NAME_LISTS), seed)
        if "pattern" in df.columns:
            tok = tok.withColumn("pattern", pv.pattern_token(F.col("pattern"), seed))
        parts.append(fd.to_findings(name, tok))
    latest = pv.tokenise_names(ck.latest_run(fleet(spark, path).runs).select("server", "version", "time_limit_s"), seed)
    parts.append(fd.cross_findings(fd.version_skew(latest), fd.time_limit_drift(latest)))
    names = server_tokens(spark, path, seed).select(F.col("server").alias("real_server"), F.col("token").alias("_token"))
    return reduce(DataFrame.unionByName, parts).join(names, F.col("server") == F.col("_token"), "left").drop("_token")


def audit_tokens(spark: SparkSession, path: str, seed: str = SEED) -> DataFrame:
    f = fleet(spark, path)
    shared = _shareable_findings(spark, path, seed).select(
        F.col("real_server").alias("server"), F.concat_ws(" ", "server", "evidence").alias("text")
    )
    tmap = pv.token_map(f.catalog, f.log.select("server"), seed)
    return pv.audit_tokens(shared, tmap)


# ---------------------------------------------------------------- recommendations


def recommended_config(spark: SparkSession, path: str) -> DataFrame:
    """One configuration per server from its findings.

    Critical findings beat warnings, which beat the current settings; where
    checks disagree the choice is listed as a caveat. A silent no-op blocks
    switching parallel workers on; an empty priority pass halves the
    modification threshold from 3.7.0 and advises an upgrade below it; workload
    ordering is kept where rank by position cannot be judged.
    """
    f = fleet(spark, path)
    latest = ck.latest_run(f.runs)
    flags = {
        "exhausted": dg.time_limit_exhaustion(spark, path),
        "parallel_opportunity": dg.parallel_opportunity(spark, path),
        "noop": dg.silent_noop_run(spark, path),
        "not_effective": dg.workload_not_effective(spark, path),
        "rank_unreliable": dg.parallel_rank_unreliable(spark, path),
        "backlog": dg.stale_backlog(spark, path),
        "mopup_ineffective": dg.mopup_ineffective(spark, path),
        "priority_empty": dg.priority_pass_empty(spark, path),
        "long_running": dg.long_running_stats(spark, path),
    }
    df = latest.select("server", "version", "time_limit_s", "sort_order", "parallel", "mop_up", "set_ModificationThreshold")
    for name, frame in flags.items():
        df = df.join(frame.select("server").distinct().withColumn(name, F.lit(True)), "server", "left")
        df = df.withColumn(name, F.coalesce(F.col(name), F.lit(False)))
    improving = dg.workload_cpu_trend(spark, path).filter(F.col("trend") == "IMPROVING").select("server").withColumn("improving", F.lit(True))
    contended = dg.lock_timeout_ineffective(spark, path).select("server", F.col("top_tables").alias("lock_hint"))
    mode_limit = (
        f.window_runs.filter(F.col("time_limit_s").isNotNull())
        .groupBy("server").agg(F.mode(F.round(F.col("time_limit_s") / 60) * 60, True).cast("int").alias("mode_limit"))
    )
    df = df.join(improving, "server", "left").join(contended, "server", "left").join(mode_limit, "server", "left")
    improving_c = F.coalesce(F.col("improving"), F.lit(False))
    want_parallel = F.col("exhausted") | F.col("parallel_opportunity")
    parallel = F.when(want_parallel & ~F.col("noop"), F.lit(True)).otherwise(F.coalesce("parallel", F.lit(False)))
    sort = (
        F.when(F.col("not_effective") & ~F.col("rank_unreliable"), F.lit("MODIFICATION_COUNTER"))
        .when(improving_c, F.lit("QUERY_STORE"))
        .otherwise(F.coalesce("sort_order", F.lit("MODIFICATION_COUNTER")))
    )
    mop = F.when(F.col("mopup_ineffective"), F.lit(False)).when(F.col("backlog"), F.lit(True)).otherwise(F.coalesce("mop_up", F.lit(False)))
    threshold = F.coalesce(F.col("set_ModificationThreshold").try_cast("int"), F.lit(config.MODIFICATION_THRESHOLD))
    halving = F.coalesce(version_at_least("version", config.VERSION_THRESHOLD_HALVING), F.lit(False))
    threshold = F.when(F.col("priority_empty") & halving, (threshold / 2).cast("int")).otherwise(threshold)
    limit = F.coalesce("mode_limit", "time_limit_s")
    notes = F.array_compact(F.array(
        F.when(want_parallel & F.col("noop"), F.lit("parallel workers not enabled: runs complete without refreshing anything")),
        F.when(F.col("priority_empty") & ~halving, F.lit("upgrade to 3.7.0 or later so mop-up can lower the threshold")),
        F.when(F.col("backlog") & F.col("mopup_ineffective"), F.lit("mop-up is off although work is left: it never refreshed anything")),
        F.when(F.col("lock_hint").isNotNull(), F.concat(F.lit("contended tables: "), F.array_join("lock_hint", ", "))),
        F.when(F.col("long_running"), F.lit("sample long-running statistics at 10 percent")),
    ))
    example = F.concat(
        F.lit("EXEC dbo.usp_RefreshStats @TimeLimit = "), F.coalesce(limit.cast("string"), F.lit("NULL")),
        F.lit(", @SortOrder = N'"), sort, F.lit("', @StatsInParallel = N'"), F.when(parallel, "Y").otherwise("N"),
        F.lit("', @MopUpPass = N'"), F.when(mop, "Y").otherwise("N"),
        F.lit("', @ModificationThreshold = "), threshold.cast("string"),
    )
    return df.select(
        "server", limit.alias("time_limit_s"), sort.alias("sort_order"), parallel.alias("stats_in_parallel"),
        mop.alias("mop_up"), threshold.alias("modification_threshold"), notes.alias("notes"), example.alias("example_call"),
    )


# ---------------------------------------------------------------- live progress


def run_progress(spark: SparkSession, path: str, min_done: int = 5) -> DataFrame:
    """Done of total per run across its workers, with an estimated finish after ``min_done`` completions."""
    from statwarden.operators.trace import context_tags

    f = fleet(spark, path)
    totals = context_tags(f.table("trace_events"), f.refresh).groupBy("server", "run_label").agg(F.max("total").alias("tag_total"))
    members = f.runs.select("server", "run_label", F.col("run_label").alias("member")).unionByName(
        f.worker_groups.select("server", "run_label", F.col("peer_label").alias("member"))
    )
    done_rows = f.refresh.filter(F.col("end_time").isNotNull()).select(
        "server", F.col("run_label").alias("member"), "duration_ms", "end_time"
    )
    per_member = done_rows.groupBy("server", "member").agg(
        F.count(F.lit(1)).alias("done"), F.sum("duration_ms").alias("ms"), F.count("duration_ms").alias("timed"),
        F.max("end_time").alias("last_end"),
    )
    known = f.runs.select("server", F.col("run_label").alias("member"), "found").join(
        totals.withColumnRenamed("run_label", "member"), ["server", "member"], "left"
    )
    agg = members.join(per_member, ["server", "member"], "left").join(known, ["server", "member"], "left").groupBy("server", "run_label").agg(
        F.max(F.coalesce("tag_total", "found")).alias("largest_total"),
        F.count(F.lit(1)).alias("workers"), F.sum(F.coalesce("done", F.lit(0))).alias("done"),
        F.sum("ms").alias("ms"), F.sum("timed").alias("timed"), F.max("last_end").alias("last_end"),
    )
    df = agg.join(f.runs.select("server", "run_label", "has_end"), ["server", "run_label"])
    # Workers share one list of work, and some learn of it late: the largest total counts, and never less than is done.
    total = F.greatest("largest_total", F.when(F.col("largest_total").isNotNull(), F.col("done")))
    left = F.greatest(total - F.col("done"), F.lit(0))
    mean_ms = F.try_divide(F.col("ms"), F.col("timed"))
    eta = F.when(
        (F.col("done") >= min_done) & (left > 0) & mean_ms.isNotNull(),
        F.timestamp_add("MILLISECOND", (mean_ms * left).cast("bigint"), F.col("last_end")),
    )
    return df.select(
        "server", "run_label", "workers", "done", total.alias("total"),
        F.try_divide(F.lit(100.0) * F.col("done"), total).alias("pct_done"), eta.alias("eta"),
        F.col("has_end").alias("finished"),
    )


# ---------------------------------------------------------------- export and sweep


def fleet_export(spark: SparkSession, path: str) -> DataFrame:
    """One fleet-wide CSV dataset per non-empty result set, one JSON document per server.

    Returns the per-server documents (server, json) with severity totals and
    explicit NULLs; the token map is never exported.
    """
    base = new_output_dir(spark, "export")
    sets = result_sets(spark, path)
    for rid, df in sets.items():
        if rid == 9 or df.isEmpty():
            continue
        df.write.mode("overwrite").option("header", True).csv(f"{base}/csv/{RESULT_SET_NAMES[rid]}")
    nested = None
    for rid, df in sets.items():
        if rid == 9:
            continue
        part = df.groupBy("Server").agg(
            F.collect_list(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})).alias("rows")
        ).select("Server", F.lit(RESULT_SET_NAMES[rid]).alias("name"), "rows")
        nested = part if nested is None else nested.unionByName(part)
    totals = findings(spark, path).groupBy(F.col("server").alias("Server")).agg(
        *[F.count_if(F.col("severity") == s).alias(s) for s in config.SEVERITY_ORDER]
    )
    docs = (
        nested.groupBy("Server")
        .agg(F.map_from_entries(F.collect_list(F.struct("name", F.concat(F.lit("["), F.array_join("rows", ","), F.lit("]"))))).alias("sets"))
        .join(totals, "Server", "left")
        .select(
            F.col("Server").alias("server"),
            F.concat(
                F.lit('{"Server":'), F.expr("substring(to_json(array(Server)), 2, length(to_json(array(Server))) - 2)"),
                F.lit(',"Totals":'),
                F.to_json(F.struct(*[F.coalesce(F.col(s), F.lit(0)).alias(s) for s in config.SEVERITY_ORDER])),
                F.lit(',"ResultSets":{'),
                F.array_join(F.transform(F.map_entries("sets"), lambda e: F.concat(F.lit('"'), e["key"], F.lit('":'), e["value"])), ","),
                F.lit("}}"),
            ).alias("json"),
        )
    )
    docs.write.mode("overwrite").parquet(f"{base}/json_docs")
    docs = spark.read.parquet(f"{base}/json_docs")
    docs.select("json").write.mode("overwrite").text(f"{base}/json")
    return docs


def fleet_diagnosis(spark: SparkSession, path: str) -> DataFrame:
    """The whole sweep: listed servers, runs, checks, grades, findings, result sets and history.

    Writes findings, the scoreboard and the result envelope under a fresh output
    folder, appends the health history, and returns the fleet findings.
    """
    read_fleet(spark, path)
    base = new_output_dir(spark, "diagnosis")
    ff = fleet_findings(spark, path)
    ff.write.mode("overwrite").parquet(f"{base}/findings")
    fleet_scoreboard(spark, path).write.mode("overwrite").parquet(f"{base}/scoreboard")
    result_envelope(spark, path).write.mode("overwrite").parquet(f"{base}/result_sets")
    append_health_history(spark, path)
    return spark.read.parquet(f"{base}/findings")


def recommendations(spark: SparkSession, path: str) -> DataFrame:
    """All findings with severity and remedy, most severe first."""
    order = F.when(F.col("severity") == "CRITICAL", 0).when(F.col("severity") == "WARNING", 1).otherwise(2)
    return fleet_findings(spark, path).orderBy(order, "server", "category", "finding")


# Reference SQL over the input tables as views, stating what some jobs above return.
SERVER_TOKENS_SQL = """
SELECT DISTINCT server, 'SRV_' || upper(substring(sha256('fleet-2026|' || upper(server)), 1, 8)) AS token FROM command_log
"""

READ_FLEET_SQL = """
WITH inv AS (SELECT lower(regexp_replace(server, '^\\s+|\\s+$', '', 'g')) AS server_key, time_zone FROM inventory),
s AS (SELECT server_key, min(time_zone) AS time_zone FROM inv WHERE server_key <> '' GROUP BY ALL),
l AS (SELECT lower(regexp_replace(server, '^\\s+|\\s+$', '', 'g')) AS server_key, count(*) AS n FROM command_log GROUP BY ALL)
SELECT s.server_key, s.time_zone, coalesce(l.n, 0) AS log_rows FROM s LEFT JOIN l USING (server_key)
"""

COLLECTION_STATUS_SQL = f"""
SELECT server_key, CASE WHEN log_rows > 0 THEN 'COMPLETE' ELSE 'FAILED' END AS status, log_rows FROM ({READ_FLEET_SQL})
"""
