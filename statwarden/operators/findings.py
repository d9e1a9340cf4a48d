"""Turning check outputs into findings rows, and fleet-wide finding summaries.

Checks produce typed columns. A finding row adds the category, the finding
name, an evidence text built from those columns and a remedy in our own words.
Evidence is formatted from whatever columns a check carries, after any
pseudonymisation, so a shareable copy never formats a real name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statwarden import config

FINDING_COLUMNS = ["server", "severity", "category", "finding", "evidence", "recommendation", "example_call"]
NAME_COLUMNS = ["database_name", "schema_name", "object_name", "statistics_name"]

RECOMMENDATIONS = {
    "killed_runs": ("Give runs a time limit shorter than the maintenance window so they end on their own.",
                    "EXEC dbo.usp_RefreshStats @TimeLimit = 3600"),
    "repeated_failures": ("Investigate the statistic's table for locks or corruption; exclude it until fixed.",
                          "EXEC dbo.usp_RefreshStats @ExcludeStatistics = N'<name>'"),
    "time_limit_exhaustion": ("Raise the time limit, order by workload, or run workers in parallel.",
                              "EXEC dbo.usp_RefreshStats @StatsInParallel = N'Y'"),
    "silent_noop_run": ("Runs find work but refresh nothing: check permissions and the qualification settings.", ""),
    "stale_backlog": ("Most qualifying work is left over: raise the budget or the modification threshold.",
                      "EXEC dbo.usp_RefreshStats @TimeLimit = 7200"),
    "long_running_stats": ("Sample these statistics instead of scanning them fully.",
                           "EXEC dbo.usp_RefreshStats @LongRunningSamplePercent = 10"),
    "overlapping_runs": ("Schedule runs so they do not overlap unless they are workers of one parallel job.", ""),
    "critical_no_match": ("Fix or remove the critical-table pattern; it matches no table.", ""),
    "degrading_throughput": ("Refreshes take longer than before: look for growth, contention or slower disks.", ""),
    "sample_rate_degradation": ("Persist the sample rate, or state one, so that later refreshes do not sample less.", ""),
    "suboptimal_parameters": ("Set a time limit and leave tiered thresholds on.",
                              "EXEC dbo.usp_RefreshStats @TimeLimit = 3600, @TieredThresholds = 1"),
    "workload_not_effective": ("Order by modifications; the workload order changes nothing here.",
                               "EXEC dbo.usp_RefreshStats @SortOrder = N'MODIFICATION_COUNTER'"),
    "excessive_overhead": ("Much of the run is not spent refreshing: narrow the selection or run less often.", ""),
    "high_impact_deprioritized": ("Order by workload so that the costliest queries' tables come first.",
                                  "EXEC dbo.usp_RefreshStats @SortOrder = N'QUERY_STORE'"),
    "mopup_ineffective": ("The mop-up pass refreshes nothing: switch it off or leave it more time.",
                          "EXEC dbo.usp_RefreshStats @MopUpPass = N'N'"),
    "lock_timeout_ineffective": ("The same tables time out again: refresh them at another hour.", ""),
    "parameter_churn": ("Keep settings stable for some runs, so that their effect can be judged.", ""),
    "perpetually_skipped": ("This statistic never gets its turn: mark its table as critical or raise the budget.", ""),
    "recurring_safety_stop": ("Resolve the condition that keeps stopping the runs.", ""),
    "recurring_warnings": ("Look into warnings about the environment; the others are for information.", ""),
    "failure_clustering": ("One error explains most failures: fix its cause first.", ""),
    "coverage_drift": ("Runs cover less of the qualifying work than before: raise the budget.", ""),
    "parallel_opportunity": ("Let several workers share the work.", "EXEC dbo.usp_RefreshStats @StatsInParallel = N'Y'"),
    "priority_pass_empty": ("Lower the modification threshold; the first pass finds nothing to do.", ""),
    "heap_time_budget": ("Heaps take most of the time: give them clustered indexes, or sample them.",
                         "EXEC dbo.usp_RefreshStats @LongRunningSamplePercent = 10"),
    "mopup_missing_pagecount": ("Upgrade the maintenance procedure; its mop-up pass logs no page counts, so its cost is unknown.", ""),
    "noop_unconfirmed": ("Upgrade the maintenance procedure so that runs log how many statistics they processed.", ""),
    "secondary_by_design": ("Nothing to mend: schedule maintenance on the primary replica only to avoid these runs.", ""),
    "parallel_rank_unreliable": ("Let one run work alone to judge the workload order; parallel workers blur positions.",
                                 "EXEC dbo.usp_RefreshStats @StatsInParallel = N'N'"),
    "unused_features": ("Try the listed features on this server, one at a time.", ""),
    "version_history": ("Compare run health before and after each version change.", ""),
    "workload_efficacy": ("If top statistics come late or not at all, raise the time limit.", "EXEC dbo.usp_RefreshStats @TimeLimit = 7200"),
    "workload_inflection": ("Keep the workload order if refreshes did not slow down after the switch.", ""),
    "workload_cpu_trend": ("Where CPU rose after refreshes, look at the plans of those tables.", ""),
    "workload_concentration": ("Mark the tables of these few statistics as critical, so that they come first.", ""),
    "critical_coverage": ("If critical tables come late, list them first or raise the time limit.", ""),
    "parameter_history_note": ("Before judging a trend, check which settings changed in it.", ""),
    "top_cost_note": ("Sample these tables, or refresh them on a quiet day.", "EXEC dbo.usp_RefreshStats @LongRunningSamplePercent = 10"),
    "run_health_trend": ("Look at the week in which completion fell, and at what changed in it.", ""),
}


def _fmt(c: str) -> Column:
    return F.concat(F.lit(c + "="), F.coalesce(F.col(c).cast("string"), F.lit("NULL")))


def to_findings(check: str, df: DataFrame, category: str | None = None) -> DataFrame:
    """Project one check's rows to the finding schema."""
    names = [c for c in NAME_COLUMNS if c in df.columns]
    metrics = [c for c in df.columns if c not in ("server", "severity", *names)]
    severity = F.col("severity") if "severity" in df.columns else F.lit(config.CHECK_SEVERITIES.get(check, "INFO"))
    obj = F.concat_ws(".", *[F.col(c) for c in names]) if names else F.lit(None).cast("string")
    parts = ([obj] if names else []) + [_fmt(c) for c in metrics]
    rec, example = RECOMMENDATIONS.get(check, ("", ""))
    return df.select(
        "server", severity.alias("severity"),
        F.lit(category or config.FINDING_CATEGORIES.get(check, "OTHER")).alias("category"),
        F.lit(check).alias("finding"),
        F.concat_ws("; ", *parts).alias("evidence"),
        F.lit(rec).alias("recommendation"),
        F.lit(example).alias("example_call"),
    )


def severity_counts(findings: DataFrame) -> DataFrame:
    return findings.agg(
        *[F.count_if(F.col("severity") == s).alias(s.lower()) for s in config.SEVERITY_ORDER]
    )


def _severity_rank(c: Column) -> Column:
    return F.when(c == "CRITICAL", 0).when(c == "WARNING", 1).when(c == "INFO", 2).otherwise(3)


def group_findings(findings: DataFrame) -> DataFrame:
    g = findings.groupBy("severity", "category", "finding").agg(
        F.count(F.lit(1)).alias("findings"),
        F.array_sort(F.collect_set("server")).alias("servers"),
    )
    return g.withColumn("server_count", F.size("servers").cast("bigint")).orderBy(
        _severity_rank(F.col("severity")), F.col("findings").desc(), "category", "finding"
    )


def top_issues(findings: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most widespread issues at the highest severity present."""
    level = findings.filter(F.col("severity").isin("CRITICAL", "WARNING")).agg(
        F.min(_severity_rank(F.col("severity"))).alias("lvl")
    )
    chosen = findings.withColumn("lvl", _severity_rank(F.col("severity"))).join(level, "lvl")
    g = chosen.groupBy("severity", "category", "finding").agg(
        F.count(F.lit(1)).alias("findings"), F.count_distinct("server").alias("servers")
    )
    w = Window.partitionBy("severity").orderBy(F.col("findings").desc(), "category", "finding")
    return g.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def evidence_rollup(findings: DataFrame, first: int = 20) -> DataFrame:
    """Per grouped issue: one shared evidence text, or the first servers' evidence and how many servers are left.

    A server with several findings of an issue shows its first and their number.
    """
    issue = ["severity", "category", "finding", "recommendation", "example_call"]
    stated = findings.filter(F.trim(F.coalesce("evidence", F.lit(""))) != "")
    each = stated.groupBy(*issue, "server").agg(
        F.min("evidence").alias("low"), F.max("evidence").alias("high"), F.count(F.lit(1)).alias("n")
    )
    others = F.when(F.col("n") > 1, F.format_string(" (and %d more)", F.col("n") - 1)).otherwise("")
    text = F.concat("server", F.lit(": "), "low", others)
    placed = each.withColumn("place", F.row_number().over(Window.partitionBy(*issue).orderBy("server")))
    df = placed.groupBy(*issue).agg(
        F.count(F.lit(1)).alias("servers"), F.min("low").alias("low"), F.max("high").alias("high"),
        F.array_sort(F.collect_list(F.when(F.col("place") <= first, F.struct("place", text.alias("text"))))).alias("listed"),
    )
    shared = F.col("low") == F.col("high")
    return df.select(
        "severity", "category", "finding", "servers", F.when(shared, F.col("low")).alias("shared_evidence"),
        F.when(~shared, F.col("listed.text")).alias("server_evidence"),
        F.when(shared, 0).otherwise(F.greatest(F.col("servers") - first, F.lit(0))).cast("bigint").alias("more"),
    )


def fleet_findings(findings: DataFrame, cross: DataFrame) -> DataFrame:
    """All servers' findings plus the cross-server ones; NULL text becomes ''."""
    both = findings.select(*FINDING_COLUMNS).unionByName(cross.select(*FINDING_COLUMNS))
    return both.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in FINDING_COLUMNS])


def version_skew(latest: DataFrame) -> DataFrame:
    from statwarden.functions.columns import version_key

    v = latest.filter(F.col("version").isNotNull() & (F.trim("version") != ""))
    agg = v.agg(
        F.array_sort(F.collect_set(F.struct(version_key("version").alias("k"), F.col("version").alias("v")))).alias("vs"),
        F.count_distinct("server").alias("servers"),
        F.array_sort(F.collect_list(F.concat_ws("=", "server", "version"))).alias("ev"),
    )
    return agg.filter(F.size("vs") >= 2).select(
        F.lit(config.CROSS_SERVER).alias("server"), F.lit("WARNING").alias("severity"),
        F.transform("vs", lambda x: x["v"]).alias("versions"), "servers",
        F.concat(F.lit("Versions in use: "), F.array_join(F.transform("vs", lambda x: x["v"]), ", "),
                 F.lit(" ("), F.array_join("ev", ", "), F.lit(")")).alias("evidence"),
    )


def time_limit_drift(latest: DataFrame) -> DataFrame:
    agg = latest.filter(F.col("time_limit_s").isNotNull()).agg(F.array_sort(F.collect_set("time_limit_s")).alias("limits"))
    return agg.filter(F.size("limits") >= 2).select(
        F.lit(config.CROSS_SERVER).alias("server"), F.lit("INFO").alias("severity"), "limits"
    )


def cross_findings(skew: DataFrame, drift: DataFrame) -> DataFrame:
    a = skew.select(
        "server", "severity", F.lit("CONFIG").alias("category"), F.lit("version_skew").alias("finding"), "evidence",
        F.lit("Upgrade every server to the same maintenance version.").alias("recommendation"),
        F.lit("").alias("example_call"),
    )
    b = drift.select(
        "server", "severity", F.lit("CONFIG").alias("category"), F.lit("time_limit_drift").alias("finding"),
        F.concat(F.lit("Time limits in use: "), F.array_join(F.transform("limits", lambda x: x.cast("string")), ", ")).alias("evidence"),
        F.lit("Align time limits unless servers differ on purpose.").alias("recommendation"),
        F.lit("").alias("example_call"),
    )
    return a.unionByName(b)


def fleet_scoreboard(dashboard: DataFrame, findings: DataFrame) -> DataFrame:
    """Each server's overall score with critical and warning counts; worst first."""
    overall = dashboard.groupBy("server").agg(
        F.min_by(F.struct("score", "grade"), F.when(F.col("category") == "OVERALL", 0).otherwise(1)).alias("o")
    )
    counts = findings.groupBy("server").agg(
        F.count_if(F.col("severity") == "CRITICAL").alias("critical"),
        F.count_if(F.col("severity") == "WARNING").alias("warning"),
    )
    df = overall.join(counts, "server", "left").select(
        "server", F.col("o.score").alias("score"), F.col("o.grade").alias("grade"),
        F.coalesce("critical", F.lit(0)).alias("critical"), F.coalesce("warning", F.lit(0)).alias("warning"),
    )
    return df.orderBy(F.coalesce("score", F.lit(999.0)), F.col("critical").desc(), "server")


DIGEST_LIMITS = {"dashboard": 20, "efficacy_weekly": 8}
LEADING_COLUMNS = {"rank": True, "workload_rank": True, "start_time": False, "run_start": False, "WeekLabel": False}


def server_digest(results: dict[str, DataFrame], default_rows: int = 5) -> DataFrame:
    """Per server and result set: the first rows as JSON for a report, and how many were left out.

    Results with a severity begin with the most severe rows, ranked ones with the
    first rank, dated ones with the newest row.
    """
    out = None
    for name, df in results.items():
        n = DIGEST_LIMITS.get(name, default_rows)
        other = [c for c in df.columns if c != "server"]
        first = [_severity_rank(F.col("severity"))] if "severity" in other else []
        first += [F.col(c).asc_nulls_last() if rising else F.col(c).desc() for c, rising in LEADING_COLUMNS.items() if c in other]
        w = Window.partitionBy("server").orderBy(*first, *other)
        part = (
            df.withColumn("__pos", F.row_number().over(w))
            .withColumn("__rows", F.count(F.lit(1)).over(Window.partitionBy("server")))
            .filter(F.col("__pos") <= n)
            .groupBy("server")
            .agg(
                F.array_sort(F.collect_list(F.struct("__pos", F.to_json(F.struct(*other)).alias("j")))).alias("l"),
                F.max("__rows").alias("__rows"),
            )
            .select(
                "server", F.lit(name).alias("result_set"), F.transform("l", lambda x: x["j"]).alias("rows"),
                F.greatest(F.col("__rows") - n, F.lit(0)).alias("omitted"),
            )
        )
        out = part if out is None else out.unionByName(part)
    return out
