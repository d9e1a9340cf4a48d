"""Diagnostic checks over runs and refresh attempts.

Each check returns finding rows with a ``severity``. Inputs are the runs table
(one row per run) and the refresh attempts (one row per attempt). Aggregates of
refresh rows are keyed by statistic or by run, never by server alone before
aggregating, so the hottest server's rows still spread over many tasks; the
per-server results are small and grouping them is cheap.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statwarden import config
from statwarden.functions.columns import like_ci, minutes_between, ntz, split_list, version_at_least, version_key
from statwarden.operators.intervals import overlap_join
from statwarden.operators.ordering import add_positions
from statwarden.operators.runs import ended_runs, millis_between

STAT_KEY = ["server", "database_name", "schema_name", "object_name", "statistics_name"]
TABLE_KEY = ["server", "database_name", "schema_name", "object_name"]


def _sev(name: str) -> Column:
    return F.lit(name).alias("severity")


def _latest(order_cols: list[str], partition: list[str] | None = None) -> Window:
    return Window.partitionBy(*(partition or ["server"])).orderBy(*[F.col(c).desc() for c in order_cols])


def killed_runs(window_runs: DataFrame) -> DataFrame:
    return (
        window_runs.groupBy("server")
        .agg(F.count_if("is_killed").alias("killed_runs"), F.count(F.lit(1)).alias("total_runs"))
        .filter("killed_runs > 0")
        .select("server", "killed_runs", "total_runs", _sev("CRITICAL"))
    )


def repeated_failures(window_refresh: DataFrame, threshold: int = 3) -> DataFrame:
    return (
        window_refresh.filter("failed")
        .groupBy(*STAT_KEY)
        .agg(
            F.count(F.lit(1)).alias("fail_count"),
            F.max_by("error_number", F.struct("start_time", "id")).alias("last_error_number"),
        )
        .filter(F.col("fail_count") >= threshold)
        .select(*STAT_KEY, "fail_count", "last_error_number", _sev("CRITICAL"))
    )


def time_limit_exhaustion(window_runs: DataFrame, pct: float = 80.0) -> DataFrame:
    return (
        ended_runs(window_runs)
        .groupBy("server")
        .agg(
            F.count_if(F.col("stop_reason") == "TIME_LIMIT").alias("time_limit_runs"),
            F.count(F.lit(1)).alias("ended_runs"),
        )
        .filter((F.col("ended_runs") > 0) & (F.col("time_limit_runs") > F.lit(pct / 100.0) * F.col("ended_runs")))
        .select(
            "server", "time_limit_runs", "ended_runs",
            (F.lit(100.0) * F.col("time_limit_runs") / F.col("ended_runs")).alias("pct"), _sev("CRITICAL"),
        )
    )


def degrading_throughput(
    runs: DataFrame, counts: DataFrame, as_of: datetime, days: int = 7, days_back: int = 30,
    slowdown: float = 1.5, min_runs: int = 5,
) -> DataFrame:
    """Seconds per statistic of the last ``days`` against the adjacent ``days`` before."""
    if days_back < 2 * days:
        raise ValueError(f"days_back ({days_back}) must cover two windows of {days} days")
    recent_from, prior_from = as_of - timedelta(days=days), as_of - timedelta(days=2 * days)
    side = (
        F.when((F.col("start_time") >= ntz(recent_from)) & (F.col("start_time") < ntz(as_of)), F.lit("recent"))
        .when((F.col("start_time") >= ntz(prior_from)) & (F.col("start_time") < ntz(recent_from)), F.lit("prior"))
    )
    df = runs.withColumn("side", side).filter(F.col("side").isNotNull()).join(
        counts.select("server", "run_label", "timed_ms", "timed_rows"), ["server", "run_label"], "left"
    )
    agg = df.groupBy("server").agg(
        *[
            F.count_if(F.col("side") == s).alias(f"{s}_runs")
            for s in ("prior", "recent")
        ],
        *[
            F.sum(F.when(F.col("side") == s, F.col("timed_ms"))).alias(f"{s}_ms")
            for s in ("prior", "recent")
        ],
        *[
            F.sum(F.when(F.col("side") == s, F.col("timed_rows"))).alias(f"{s}_rows")
            for s in ("prior", "recent")
        ],
    )

    def sps(s: str) -> Column:
        return F.col(f"{s}_ms") / F.lit(1000.0) / F.col(f"{s}_rows")

    return (
        agg.filter((F.col("prior_rows") > 0) & (F.col("recent_rows") > 0))
        .withColumn("prior_sec_per_stat", sps("prior"))
        .withColumn("recent_sec_per_stat", sps("recent"))
        .filter(F.col("recent_sec_per_stat") >= F.lit(slowdown) * F.col("prior_sec_per_stat"))
        .select(
            "server", "prior_sec_per_stat", "recent_sec_per_stat", "prior_runs", "recent_runs",
            F.when((F.col("prior_runs") >= min_runs) & (F.col("recent_runs") >= min_runs), F.lit("CRITICAL"))
            .otherwise(F.lit("WARNING"))
            .alias("severity"),
        )
    )


def successful(refresh: DataFrame) -> DataFrame:
    return refresh.filter(F.col("end_time").isNotNull() & ~F.col("failed"))


def sample_rate_degradation(refresh: DataFrame) -> DataFrame:
    w = Window.partitionBy(*STAT_KEY).orderBy(F.col("start_time").desc(), F.col("id").desc())
    ranked = successful(refresh).filter(F.col("sample_pct").isNotNull()).withColumn("rn", F.row_number().over(w))
    return (
        ranked.groupBy(*STAT_KEY)
        .agg(
            F.max(F.when(F.col("rn") == 1, F.col("sample_pct"))).alias("latest_sample_pct"),
            F.max(F.when(F.col("rn") > 1, F.col("sample_pct"))).alias("prior_max_sample_pct"),
        )
        .filter(F.col("latest_sample_pct") < F.col("prior_max_sample_pct") / F.lit(2.0))
        .select(*STAT_KEY, "latest_sample_pct", "prior_max_sample_pct", _sev("CRITICAL"))
    )


def _noop_candidates(window_runs: DataFrame, intervals: DataFrame, refresh: DataFrame, processed: Column) -> DataFrame:
    """Completed runs that found work and processed none, with no other worker or refresh inside."""
    cand = (
        window_runs.filter((F.col("stop_reason") == "COMPLETED") & (F.col("found") > 0) & processed)
        .select("server", "run_label", "found")
        .join(intervals.select("server", "run_label", "start_time", "interval_end"), ["server", "run_label"])
    )
    c = cand.select(*[F.col(x).alias(f"c_{x}") for x in cand.columns])
    busy = intervals.filter(F.col("processed") > 0).select(
        F.col("server").alias("o_server"), F.col("run_label").alias("o_run_label"),
        F.col("start_time").alias("o_start"), F.col("interval_end").alias("o_end"),
    )
    by_worker = overlap_join(
        c, busy, [("c_server", "o_server")], ("c_start_time", "c_interval_end"), ("o_start", "o_end"),
        extra=F.col("c_run_label") != F.col("o_run_label"),
    ).select("c_server", "c_run_label")
    points = refresh.select(
        F.col("server").alias("r_server"), F.col("start_time").alias("r_start"), F.col("start_time").alias("r_end")
    )
    by_refresh = overlap_join(
        c, points, [("c_server", "r_server")], ("c_start_time", "c_interval_end"), ("r_start", "r_end")
    ).select("c_server", "c_run_label")
    excluded = by_worker.unionByName(by_refresh)
    return c.join(excluded, ["c_server", "c_run_label"], "left_anti").select(
        F.col("c_server").alias("server"), F.col("c_run_label").alias("run_label"), F.col("c_found").alias("found")
    )


def silent_noop_run(window_runs: DataFrame, intervals: DataFrame, refresh: DataFrame) -> DataFrame:
    return _noop_candidates(window_runs, intervals, refresh, F.col("processed") == 0).select(
        "server", "run_label", "found", _sev("CRITICAL")
    )


def noop_unconfirmed(window_runs: DataFrame, intervals: DataFrame, refresh: DataFrame) -> DataFrame:
    return _noop_candidates(window_runs, intervals, refresh, F.col("processed").isNull()).select(
        "server", "run_label", "found", _sev("INFO")
    )


def long_running_stats(window_refresh: DataFrame, minutes: int = 10) -> DataFrame:
    return (
        window_refresh.filter(F.col("duration_ms") > minutes * 60_000)
        .groupBy(*STAT_KEY)
        .agg(
            F.count(F.lit(1)).alias("long_refreshes"),
            F.max("duration_ms").alias("max_duration_ms"),
            F.avg("duration_ms").alias("avg_duration_ms"),
            F.max("rows").alias("max_rows"),
        )
        .select(*STAT_KEY, "long_refreshes", "max_duration_ms", "avg_duration_ms", "max_rows", _sev("WARNING"))
    )


def stale_backlog(window_runs: DataFrame, share: float = 0.5) -> DataFrame:
    not_killed = window_runs.filter(~F.col("is_killed"))
    considered = (F.col("found") > 0) & F.col("remaining").isNotNull()
    agg = not_killed.groupBy("server").agg(
        F.count_if(considered).alias("runs"),
        F.avg(F.when(considered, F.col("remaining") / F.col("found"))).alias("mean_remaining_share"),
        F.bool_and(F.coalesce(F.col("processed") == 0, F.lit(False))).alias("all_noop"),
    )
    return agg.filter((F.col("runs") > 0) & (F.col("mean_remaining_share") > share) & ~F.col("all_noop")).select(
        "server", "runs", "mean_remaining_share", _sev("WARNING")
    )


def overlapping_runs(window_intervals: DataFrame) -> DataFrame:
    cols = ["server", "run_label", "start_time", "interval_end", "parallel"]
    a = window_intervals.select(*[F.col(c).alias(f"a_{c}") for c in cols])
    b = window_intervals.select(*[F.col(c).alias(f"b_{c}") for c in cols])
    both_parallel = F.coalesce(F.col("a_parallel"), F.lit(False)) & F.coalesce(F.col("b_parallel"), F.lit(False))
    pairs = overlap_join(
        a, b, [("a_server", "b_server")], ("a_start_time", "a_interval_end"), ("b_start_time", "b_interval_end"),
        extra=(F.col("a_run_label") < F.col("b_run_label")) & ~both_parallel,
    )
    return pairs.select(
        F.col("a_server").alias("server"), F.col("a_run_label").alias("run_a"), F.col("b_run_label").alias("run_b"),
        millis_between(F.greatest("a_start_time", "b_start_time"), F.least("a_interval_end", "b_interval_end")).alias("overlap_ms"),
        _sev("WARNING"),
    )


def excessive_overhead(window_runs: DataFrame, counts: DataFrame, pct: float = 40.0, min_stats: int = 50) -> DataFrame:
    df = ended_runs(window_runs).join(counts, ["server", "run_label"]).filter(F.col("refreshes") >= min_stats)
    idle = sum(F.coalesce(F.col(c), F.lit(0)) for c in ["DelayWaitMs", "AgRedoWaitMs", "RetryBackoffMs", "QueueClaimMs"])
    df = (
        df.withColumn("run_ms", millis_between("start_time", "end_time"))
        .withColumn("idle_ms", idle.cast("bigint"))
        .withColumn("idle_measured", F.coalesce(version_at_least("version", config.VERSION_IDLE_MEASURED), F.lit(False)))
        .withColumn(
            "overhead_pct",
            F.try_divide(F.lit(100.0) * (F.col("run_ms") - F.col("refresh_ms") - F.col("idle_ms")), F.col("run_ms")),
        )
    )
    return df.filter(F.col("overhead_pct") > pct).select(
        "server", "run_label", "run_ms", F.col("refresh_ms").cast("bigint").alias("refresh_ms"), "idle_ms",
        "idle_measured", "overhead_pct",
    )


def perpetually_skipped(runs: DataFrame, remaining: DataFrame, n: int = 3) -> DataFrame:
    w = _latest(["start_time", "run_label"])
    last = (
        ended_runs(runs).withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= n)
        .select("server", "run_label")
    )
    enough = last.groupBy("server").count().filter(F.col("count") == n).select("server")
    lists = remaining.join(last.join(enough, "server", "left_semi"), ["server", "run_label"], "left_semi")
    return (
        lists.groupBy(*STAT_KEY)
        .agg(F.count_distinct("run_label").alias("runs"), F.avg("position").alias("avg_position"))
        .filter(F.col("runs") == n)
        .select(*STAT_KEY, "avg_position")
        .orderBy(F.col("avg_position").desc(), *STAT_KEY)
    )


def recurring_safety_stop(window_runs: DataFrame, min_runs: int = 2) -> DataFrame:
    return (
        window_runs.filter(F.col("stop_reason").isin(*config.SAFETY_STOPS))
        .groupBy("server", "stop_reason")
        .agg(F.count(F.lit(1)).alias("runs"))
        .filter(F.col("runs") >= min_runs)
        .select("server", "stop_reason", "runs", _sev("WARNING"))
    )


def recurring_warnings(window_codes: DataFrame, min_runs: int = 2) -> DataFrame:
    return (
        window_codes.groupBy("server", "code")
        .agg(F.count_distinct("run_label").alias("runs"))
        .filter(F.col("runs") >= min_runs)
        .select(
            "server", "code", "runs",
            F.when(F.col("code").isin(*config.ENVIRONMENTAL_WARNING_CODES), F.lit("WARNING"))
            .otherwise(F.lit("INFO"))
            .alias("severity"),
        )
    )


def latest_run(runs: DataFrame, tiebreak_desc: bool = False) -> DataFrame:
    """The newest run per server by start time; ties by run label."""
    order = [F.col("start_time").desc(), F.col("run_label").desc()]
    w = Window.partitionBy("server").orderBy(*order)
    return runs.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def critical_patterns(runs: DataFrame) -> DataFrame:
    """Critical-table patterns of each server's latest run from version 2.15 on."""
    latest = latest_run(runs.filter(F.coalesce(version_at_least("version", config.VERSION_FULL_PARAMETERS), F.lit(False))))
    return latest.select(
        "server", "run_label", F.explode(split_list("set_CriticalTables")).alias("pattern")
    ).dropDuplicates(["server", "pattern"])


def critical_no_match(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    pats = critical_patterns(runs)
    names = catalog.select(F.col("server").alias("n_server"), F.lower("object_name").alias("lname")).distinct()
    matched = pats.join(names, (F.col("server") == F.col("n_server")) & like_ci("lname", "pattern"), "left_semi")
    return pats.join(matched, ["server", "pattern"], "left_anti").select("server", "run_label", "pattern", _sev("WARNING"))


def lock_timeout_ineffective(window_runs: DataFrame, window_refresh: DataFrame) -> DataFrame:
    latest = latest_run(window_runs).filter(F.col("set_LockTimeout").isNotNull()).select("server")
    runs_in = window_runs.select("server", "run_label")
    locks = (
        window_refresh.filter(F.col("error_number") == config.LOCK_TIMEOUT_ERROR)
        .join(runs_in, ["server", "run_label"], "left_semi")
        .groupBy(*TABLE_KEY)
        .agg(F.count_distinct("run_label").alias("runs"))
        .filter("runs >= 2")
        .join(latest, "server", "left_semi")
        .withColumn("name", F.concat_ws(".", "database_name", "schema_name", "object_name"))
    )
    return locks.groupBy("server").agg(
        F.count(F.lit(1)).alias("contended_tables"),
        F.slice(
            F.transform(
                F.array_sort(F.collect_list(F.struct((-F.col("runs")).alias("neg"), F.col("name")))),
                lambda s: s["name"],
            ),
            1, 3,
        ).alias("top_tables"),
    ).select("server", "contended_tables", "top_tables", _sev("WARNING"))


def _consecutive(runs: DataFrame, settings: list[str]) -> DataFrame:
    w = Window.partitionBy("server").orderBy("start_time", "run_label")
    gated = runs.filter(F.coalesce(version_at_least("version", config.VERSION_FULL_PARAMETERS), F.lit(False)))
    for s in settings:
        gated = gated.withColumn(f"prev_{s}", F.lag(f"set_{s}").over(w))
    return gated.withColumn("has_prev", F.lag("run_label").over(w).isNotNull())


def parameter_churn(window_runs: DataFrame, min_pairs: int = 4) -> DataFrame:
    df = _consecutive(window_runs, config.CHURN_SETTINGS).filter("has_prev")
    changed = F.lit(False)
    for s in config.CHURN_SETTINGS:
        changed = changed | ~F.col(f"set_{s}").eqNullSafe(F.col(f"prev_{s}"))
    return (
        df.groupBy("server")
        .agg(F.count(F.lit(1)).alias("pairs"), F.count_if(changed).alias("changed_pairs"))
        .filter((F.col("pairs") >= min_pairs) & (F.col("changed_pairs") > F.col("pairs") / 2))
        .select("server", "pairs", "changed_pairs", _sev("WARNING"))
    )


def parameter_changes(runs: DataFrame) -> DataFrame:
    df = _consecutive(runs, config.RUN_SETTINGS).filter("has_prev")
    rows = F.array(
        *[
            F.struct(F.lit(s).alias("setting"), F.col(f"prev_{s}").alias("old_value"), F.col(f"set_{s}").alias("new_value"))
            for s in config.RUN_SETTINGS
        ]
    )
    return (
        df.select("server", "run_label", F.explode(rows).alias("c"))
        .select("server", "run_label", "c.*")
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def mopup_ineffective(window_runs: DataFrame, counts: DataFrame, min_runs: int = 3) -> DataFrame:
    df = window_runs.filter(F.col("mop_up") == F.lit(True)).join(
        counts.select("server", "run_label", "mop_up_rows"), ["server", "run_label"], "left"
    )
    return (
        df.filter(F.coalesce("mop_up_rows", F.lit(0)) == 0)
        .groupBy("server")
        .agg(F.count(F.lit(1)).alias("mopup_runs"))
        .filter(F.col("mopup_runs") >= min_runs)
        .select("server", "mopup_runs", _sev("WARNING"))
    )


def _workload_runs(window_runs: DataFrame, require_store: bool) -> DataFrame:
    c = F.col("sort_order") == F.lit("QUERY_STORE")
    if require_store:
        c = c & (F.upper("set_QueryStore") == F.lit("Y"))
    return window_runs.filter(c)


def parallel_rank_unreliable(window_runs: DataFrame, counts: DataFrame) -> DataFrame:
    wl = _workload_runs(window_runs, False).join(counts.select("server", "run_label", "cpu_rows"), ["server", "run_label"], "left")
    return (
        wl.groupBy("server")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.bool_and(F.coalesce(F.col("parallel"), F.lit(False))).alias("all_parallel"),
            F.sum(F.coalesce("cpu_rows", F.lit(0))).alias("cpu_rows"),
        )
        .filter(F.col("all_parallel") & (F.col("cpu_rows") > 0))
        .select("server", "runs", _sev("INFO"))
    )


def workload_not_effective(window_runs: DataFrame, window_refresh: DataFrame, counts: DataFrame) -> DataFrame:
    wl = _workload_runs(window_runs, True)
    informed = (
        window_refresh.filter((F.coalesce("from_mop_up", F.lit(False)) == F.lit(False)) & (F.col("qs_plan_count") > 0))
        .select("server", "run_label")
        .distinct()
    )
    runs_agg = wl.join(informed, ["server", "run_label"], "left_semi").select("server").distinct()
    candidates = wl.join(runs_agg, "server", "left_anti")
    out = candidates.groupBy("server").agg(
        F.count(F.lit(1)).alias("runs"),
        F.bool_and(F.coalesce(F.col("qs_enrichment_skipped"), F.lit(False))).alias("skipped"),
    ).select(
        "server", "runs",
        F.when(F.col("skipped"), F.lit("ENRICHMENT_SKIPPED")).otherwise(F.lit("NO_PLANS")).alias("reason"),
        _sev("WARNING"),
    )
    unreliable = parallel_rank_unreliable(window_runs, counts).select("server")
    return out.join(unreliable, "server", "left_anti").unionByName(
        out.filter(F.col("reason") == "ENRICHMENT_SKIPPED").join(unreliable, "server", "left_semi")
    )


def _top_workload_rows(run_refresh: DataFrame, n: int = 10) -> DataFrame:
    w = Window.partitionBy("server", "run_label").orderBy(F.col("qs_boost").desc(), F.col("position").asc_nulls_last(), "id")
    return run_refresh.filter(F.col("qs_boost").isNotNull()).withColumn("wrank", F.row_number().over(w)).filter(F.col("wrank") <= n)


def high_impact_deprioritized(window_runs: DataFrame, refresh: DataFrame, counts: DataFrame) -> DataFrame:
    latest = latest_run(_workload_runs(window_runs, False)).select("server", "run_label")
    rows = refresh.join(latest, ["server", "run_label"], "left_semi")
    top = _top_workload_rows(rows).join(counts.select("server", "run_label", "max_position"), ["server", "run_label"])
    late = F.col("position") > F.col("max_position") / F.lit(2.0)
    return (
        top.groupBy("server", "run_label")
        .agg(F.count_if(late).alias("late_count"), F.count(F.lit(1)).alias("top_count"))
        .filter("late_count > 0")
        .select("server", "run_label", "late_count", "top_count", _sev("WARNING"))
    )


def workload_efficacy(runs: DataFrame, refresh: DataFrame, counts: DataFrame) -> DataFrame:
    eligible = _workload_runs(runs, False).join(counts.filter("boost_rows > 0"), ["server", "run_label"], "left_semi")
    latest = latest_run(eligible).select("server", "run_label", F.col("start_time").alias("run_start"))
    rows = refresh.join(latest.select("server", "run_label"), ["server", "run_label"], "left_semi")
    top = _top_workload_rows(rows).join(latest, ["server", "run_label"])
    ok = F.col("end_time").isNotNull() & ~F.col("failed")
    return top.groupBy("server", "run_label", "run_start").agg(
        F.count(F.lit(1)).alias("top_count"),
        F.count_if(ok).alias("refreshed"),
        F.max(F.when(ok, F.col("start_time"))).alias("last_start"),
    ).select("server", "run_label", "top_count", "refreshed", minutes_between("run_start", "last_start").alias("minutes_to_last"))


def failure_clustering(window_refresh: DataFrame, min_failures: int = 3) -> DataFrame:
    by_error = window_refresh.filter("failed").groupBy("server", "error_number").agg(F.count(F.lit(1)).alias("failures"))
    w = Window.partitionBy("server")
    return (
        by_error.withColumn("total_failures", F.sum("failures").over(w))
        .filter((F.col("total_failures") >= min_failures) & (F.col("failures") > F.col("total_failures") / 2))
        .select(
            "server", "error_number", "failures", "total_failures",
            (F.col("failures") / F.col("total_failures")).alias("share"), _sev("INFO"),
        )
    )


def workload_inflection(runs: DataFrame, counts: DataFrame) -> DataFrame:
    w = Window.partitionBy("server").orderBy("start_time", "run_label")
    df = runs.withColumn("prev_sort", F.lag("sort_order").over(w)).withColumn("seq", F.row_number().over(w))
    infl = (
        df.filter((F.col("sort_order") == "QUERY_STORE") & ~F.col("prev_sort").eqNullSafe(F.lit("QUERY_STORE")))
        .groupBy("server")
        .agg(F.min_by(F.struct("run_label", "seq"), "seq").alias("i"))
        .select("server", F.col("i.run_label").alias("inflection_run"), F.col("i.seq").alias("i_seq"))
    )
    sides = df.join(infl, "server").join(counts.select("server", "run_label", "timed_ms", "timed_rows"), ["server", "run_label"], "left")
    after = F.col("seq") >= F.col("i_seq")
    agg = sides.groupBy("server", "inflection_run").agg(
        F.sum(F.when(~after, F.col("timed_ms"))).alias("b_ms"), F.sum(F.when(~after, F.col("timed_rows"))).alias("b_rows"),
        F.sum(F.when(after, F.col("timed_ms"))).alias("a_ms"), F.sum(F.when(after, F.col("timed_rows"))).alias("a_rows"),
    )

    def sps(p: str) -> Column:
        return F.when(F.col(f"{p}_rows") > 0, F.col(f"{p}_ms") / F.lit(1000.0) / F.col(f"{p}_rows"))

    return agg.select("server", "inflection_run", sps("b").alias("before_sec_per_stat"), sps("a").alias("after_sec_per_stat"))


def cpu_correlation(refresh: DataFrame, since: datetime, baseline_floor: int = 100, cap: float = 1000.0) -> DataFrame:
    rows = successful(refresh).filter((F.col("start_time") >= ntz(since)) & F.col("qs_cpu_ms").isNotNull())
    order = F.struct("start_time", "id")
    agg = rows.groupBy(*STAT_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by("qs_cpu_ms", order).alias("baseline_cpu_ms"),
        F.max_by("qs_cpu_ms", order).alias("latest_cpu_ms"),
    ).filter("n >= 2")
    change = F.least(
        F.lit(cap), F.lit(100.0) * (F.col("latest_cpu_ms") - F.col("baseline_cpu_ms")) / F.col("baseline_cpu_ms")
    )
    return agg.select(
        *STAT_KEY, "baseline_cpu_ms", "latest_cpu_ms",
        F.when(F.col("baseline_cpu_ms") >= baseline_floor, change).alias("change_pct"),
    )


def workload_cpu_trend(correlation: DataFrame, refresh: DataFrame, threshold: float = 5.0) -> DataFrame:
    rows = correlation.filter(F.col("change_pct").isNotNull())
    agg = rows.groupBy("server").agg(
        F.count_if(F.col("change_pct") < -threshold).alias("improving"),
        F.count_if((F.col("change_pct") >= -threshold) & (F.col("change_pct") <= threshold)).alias("stable"),
        F.count_if(F.col("change_pct") > threshold).alias("regressing"),
        F.median("change_pct").alias("median_change_pct"),
        F.count(F.lit(1)).alias("n"),
    )
    avail = agg.select(
        "server", "improving", "stable", "regressing", F.col("median_change_pct").cast("double").alias("median_change_pct"),
        F.when(F.col("improving") > F.col("n") / 2, F.lit("IMPROVING"))
        .when(F.col("regressing") > F.col("n") / 2, F.lit("REGRESSING"))
        .otherwise(F.lit("STABLE"))
        .alias("trend"),
        F.lit("AVAILABLE").alias("data_status"),
    )
    with_cpu = refresh.filter(F.col("qs_cpu_ms").isNotNull()).select("server").distinct()
    missing = with_cpu.join(avail, "server", "left_anti").select(
        "server", F.lit(0).cast("bigint").alias("improving"), F.lit(0).cast("bigint").alias("stable"),
        F.lit(0).cast("bigint").alias("regressing"), F.lit(None).cast("double").alias("median_change_pct"),
        F.lit(None).cast("string").alias("trend"), F.lit("INSUFFICIENT_HISTORY").alias("data_status"),
    )
    return avail.unionByName(missing)


def workload_concentration(window_refresh: DataFrame, share: float = 0.8) -> DataFrame:
    load = (
        window_refresh.filter(F.col("qs_cpu_ms").isNotNull())
        .groupBy(*STAT_KEY)
        .agg(F.max("qs_cpu_ms").alias("load"))
    )
    ranked = add_positions(load, "server", [F.col("load").desc(), *map(F.col, STAT_KEY[1:])], "k", {"cum": F.col("load")})
    total = load.groupBy("server").agg(F.sum("load").alias("total"), F.count(F.lit(1)).alias("total_stats"))
    return (
        ranked.join(total, "server").groupBy("server", "total", "total_stats")
        .agg(F.min(F.when(F.col("cum") >= F.lit(share) * F.col("total"), F.col("k"))).cast("bigint").alias("stats_to_80"))
        .filter("total > 0")
        .select("server", "stats_to_80", "total_stats")
    )


def parallel_opportunity(window_runs: DataFrame, min_runs: int = 2) -> DataFrame:
    c = ~F.coalesce(F.col("parallel"), F.lit(False)) & (F.col("stop_reason") == "TIME_LIMIT") & (F.col("remaining") > 0)
    return (
        window_runs.filter(c).groupBy("server").agg(F.count(F.lit(1)).alias("runs"))
        .filter(F.col("runs") >= min_runs).select("server", "runs", _sev("INFO"))
    )


def heap_time_budget(window_refresh: DataFrame, share: float = 0.5) -> DataFrame:
    return (
        window_refresh.filter(F.col("duration_ms").isNotNull())
        .groupBy("server")
        .agg(
            F.sum(F.when(F.col("is_heap") == F.lit(True), F.col("duration_ms")).otherwise(0)).alias("heap_ms"),
            F.sum("duration_ms").alias("total_ms"),
        )
        .filter(F.col("heap_ms") > F.lit(share) * F.col("total_ms"))
        .select("server", "heap_ms", "total_ms", (F.col("heap_ms") / F.col("total_ms")).alias("share"), _sev("INFO"))
    )


def critical_coverage(window_refresh: DataFrame) -> DataFrame:
    return (
        window_refresh.filter(F.col("is_critical") == F.lit(True))
        .groupBy("server")
        .agg(
            F.count(F.lit(1)).alias("critical_refreshes"),
            F.count_if(F.col("end_time").isNotNull() & ~F.col("failed")).alias("succeeded"),
            F.avg("position").alias("mean_position"),
        )
    )


def secondary_by_design(window_runs: DataFrame) -> DataFrame:
    return (
        window_runs.filter((F.col("stop_reason") == "AG_SECONDARY") & F.coalesce(F.col("found") == 0, F.lit(True)))
        .groupBy("server").agg(F.count(F.lit(1)).alias("runs")).select("server", "runs", _sev("INFO"))
    )


def priority_pass_empty(window_runs: DataFrame, counts: DataFrame) -> DataFrame:
    return (
        window_runs.join(counts, ["server", "run_label"])
        .filter((F.col("mop_up_rows") > 0) & (F.col("priority_rows") == 0))
        .select(
            "server", "run_label", F.col("mop_up_rows").alias("mopup_refreshes"), "version",
            version_at_least("version", config.VERSION_THRESHOLD_HALVING).alias("threshold_halving_supported"),
        )
    )


def version_history(runs: DataFrame) -> DataFrame:
    per = runs.groupBy("server", "version").agg(
        F.min("start_time").alias("first_start"), F.max("start_time").alias("last_start"), F.count(F.lit(1)).alias("runs")
    )
    newest = (
        runs.filter(F.col("version").isNotNull())
        .groupBy("server")
        .agg(F.max_by("version", F.struct(version_key("version"), "version")).alias("newest"))
    )
    return per.join(newest, "server", "left").select(
        "server", "version", "first_start", "last_start", "runs",
        F.coalesce(F.col("version") == F.col("newest"), F.lit(False)).alias("is_latest"),
    )


def coverage_drift(runs: DataFrame, refresh: DataFrame, as_of: datetime, days: int = 7, drop: float = 20.0) -> DataFrame:
    recent_from, prior_from = as_of - timedelta(days=days), as_of - timedelta(days=2 * days)
    side = (
        F.when((F.col("run_start") >= ntz(recent_from)) & (F.col("run_start") < ntz(as_of)), F.lit("recent"))
        .when((F.col("run_start") >= ntz(prior_from)) & (F.col("run_start") < ntz(recent_from)), F.lit("prior"))
    )
    rows = refresh.join(runs.select("server", "run_label", F.col("start_time").alias("run_start")), ["server", "run_label"]).withColumn("side", side)
    agg = rows.filter(F.col("side").isNotNull()).groupBy("server").agg(
        *[F.count_if(F.col("side") == s).alias(f"{s}_n") for s in ("prior", "recent")],
        *[F.count_if((F.col("side") == s) & (F.col("qs_plan_count") > 0)).alias(f"{s}_w") for s in ("prior", "recent")],
    )
    return (
        agg.filter((F.col("prior_n") > 0) & (F.col("recent_n") > 0))
        .withColumn("prior_pct", F.lit(100.0) * F.col("prior_w") / F.col("prior_n"))
        .withColumn("recent_pct", F.lit(100.0) * F.col("recent_w") / F.col("recent_n"))
        .filter(F.col("prior_pct") - F.col("recent_pct") >= drop)
        .select("server", "prior_pct", "recent_pct", _sev("INFO"))
    )


def mopup_missing_pagecount(window_refresh: DataFrame) -> DataFrame:
    mop = window_refresh.filter(F.col("from_mop_up") == F.lit(True))
    missing = F.coalesce(F.col("page_count") == 0, F.lit(True))
    return (
        mop.groupBy("server")
        .agg(F.count_if(missing).alias("rows"), F.count(F.lit(1)).alias("mopup_rows"))
        .filter("rows > 0")
        .select("server", "rows", "mopup_rows", _sev("INFO"))
    )


def suboptimal_parameters(runs: DataFrame) -> DataFrame:
    latest = latest_run(runs.filter(F.coalesce(version_at_least("version", config.VERSION_FULL_PARAMETERS), F.lit(False))))
    no_limit = F.col("time_limit_s").isNull()
    tier_off = F.coalesce(F.upper("set_TieredThresholds") == F.lit("N"), F.lit(False))
    return latest.filter(no_limit | tier_off).select(
        "server", "run_label", no_limit.alias("no_time_limit"), tier_off.alias("tiering_off"), _sev("WARNING")
    )


def _features() -> dict[str, Column]:
    """Optional features and the START setting that switches each on."""
    return {
        "FIRST_SCAN_CAP": F.col("set_FirstTimeFullScanCapRows").isNotNull(),
        "CRITICAL_TABLES": F.col("set_CriticalTables").isNotNull(),
        "MOP_UP": F.upper("set_MopUpPass") == F.lit("Y"),
        "WORKLOAD_ORDER": F.upper("set_QueryStore") == F.lit("Y"),
        "PARALLEL": F.upper("set_StatsInParallel") == F.lit("Y"),
    }


def unused_features(window_runs: DataFrame) -> DataFrame:
    gated = window_runs.filter(F.coalesce(version_at_least("version", config.VERSION_FULL_PARAMETERS), F.lit(False)))
    features = _features()
    used = gated.groupBy("server").agg(
        *[F.bool_or(F.coalesce(c, F.lit(False))).alias(name) for name, c in features.items()]
    )
    stack = F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).alias("on")) for n in features])
    never = used.select("server", F.explode(stack).alias("f")).filter(~F.col("f.on")).select("server", F.col("f.feature").alias("feature"))
    integrity = (
        window_runs.filter(F.col("stop_reason") == "IO_CORRUPTION").select("server").distinct()
        .select("server", F.lit("INTEGRITY_CHECK").alias("feature"))
    )
    return never.unionByName(integrity).select("server", "feature", _sev("INFO"))


def parameter_history_note(changes: DataFrame, runs: DataFrame) -> DataFrame:
    """Per server: how many settings changed, in how many runs, which ones and when last."""
    dated = changes.join(runs.select("server", "run_label", "start_time"), ["server", "run_label"])
    return dated.groupBy("server").agg(
        F.count(F.lit(1)).alias("changes"), F.count_distinct("run_label").alias("changed_runs"),
        F.array_sort(F.collect_set("setting")).alias("settings"), F.max("start_time").alias("last_change"),
    ).withColumn("severity", F.lit("INFO"))


def top_cost_note(top_tables: DataFrame, timed_refresh: DataFrame, n: int = 3) -> DataFrame:
    """Per server: its ``n`` costliest tables and their share of all refresh time."""
    name = F.concat_ws(".", "database_name", "schema_name", "object_name")
    top = top_tables.filter(F.col("rank") <= n).groupBy("server").agg(
        F.array_sort(F.collect_list(F.struct("rank", name.alias("name")))).alias("ranked"), F.sum("total_duration_sec").alias("top_sec")
    )
    every = timed_refresh.groupBy("server").agg((F.sum("duration_ms") / F.lit(1000.0)).alias("all_sec"))
    return top.join(every, "server").select(
        "server", F.col("ranked.name").alias("tables"), F.try_divide(F.lit(100.0) * F.col("top_sec"), F.col("all_sec")).alias("share_pct"),
        _sev("INFO"),
    )


def run_health_trend(runs: DataFrame, completion: DataFrame) -> DataFrame:
    """Per server and week from Monday on: runs, kills, completion, and how long runs that ended took."""
    day = F.to_date("start_time")
    seconds = F.timestamp_diff("MICROSECOND", F.col("start_time"), F.col("end_time")) / F.lit(1_000_000.0)
    df = runs.join(completion.select("server", "run_label", "completion_pct"), ["server", "run_label"], "left")
    return df.groupBy("server", F.date_sub(day, F.weekday(day)).alias("week_start")).agg(
        F.count(F.lit(1)).alias("runs"), F.count_if("is_killed").alias("killed_runs"),
        F.avg("completion_pct").alias("avg_completion_pct"), F.avg(F.when(~F.col("is_killed"), seconds)).alias("avg_duration_sec"),
    )


def health_metrics_long(health: DataFrame) -> DataFrame:
    """Run health as text, one row per metric; missing values read N/A."""
    counts, shares = ["total_runs", "killed_runs", "completed_runs"], ["avg_completion_pct", "workload_coverage_pct"]
    texts = [F.col(c).cast("string").alias(c) for c in counts] + [F.round(c, 1).cast("decimal(20,1)").cast("string").alias(c) for c in shares]
    long = health.select("server", *texts).unpivot("server", counts + shares, "metric", "value")
    return long.withColumn("value", F.coalesce("value", F.lit("N/A")))
