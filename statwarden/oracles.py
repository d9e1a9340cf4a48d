"""Reference SQL (DuckDB dialect) by job name, collected from beside each job's code.

Each statement recomputes a job's result from the plain input columns, with
its own XML handling, over the input tables registered as views under their
names; the tests compare the Spark jobs with them.
"""

from __future__ import annotations

from statwarden.plans import catalog, comparisons, diagnostics, fleet_report, refresh_cache, trace

ORACLES: dict[str, str] = {
    "build_runs": diagnostics.BUILD_RUNS_SQL,
    "killed_runs": diagnostics.KILLED_RUNS_SQL,
    "ingest_command_log": diagnostics.INGEST_COMMAND_LOG_SQL,
    "capture_filter": trace.CAPTURE_FILTER_SQL,
    "event_counts": trace.EVENT_COUNTS_SQL,
    "wait_summary": trace.WAIT_SUMMARY_SQL,
    "resolve_wait_types": trace.RESOLVE_WAIT_TYPES_SQL,
    "plan_metrics": catalog.PLAN_METRICS_SQL,
    "plan_wait_metrics": catalog.PLAN_WAIT_METRICS_SQL,
    "filtered_drift": catalog.FILTERED_DRIFT_SQL,
    "qualify_never_updated": catalog.QUALIFY_NEVER_UPDATED_SQL,
    "catalog_advisories": catalog.CATALOG_ADVISORIES_SQL,
    "workload_data_status": catalog.WORKLOAD_DATA_STATUS_SQL,
    "repeated_failures": diagnostics.REPEATED_FAILURES_SQL,
    "time_limit_exhaustion": diagnostics.TIME_LIMIT_EXHAUSTION_SQL,
    "latest_run": diagnostics.LATEST_RUN_SQL,
    "run_detail": diagnostics.RUN_DETAIL_SQL,
    "top_tables": diagnostics.TOP_TABLES_SQL,
    "estimate_duration": diagnostics.ESTIMATE_DURATION_SQL,
    "in_progress": diagnostics.IN_PROGRESS_SQL,
    "heap_time_budget": diagnostics.HEAP_TIME_BUDGET_SQL,
    "critical_coverage": diagnostics.CRITICAL_COVERAGE_SQL,
    "qualification_counts": diagnostics.QUALIFICATION_COUNTS_SQL,
    "failure_clustering": diagnostics.FAILURE_CLUSTERING_SQL,
    "parallel_opportunity": diagnostics.PARALLEL_OPPORTUNITY_SQL,
    "secondary_by_design": diagnostics.SECONDARY_BY_DESIGN_SQL,
    "tag_critical": catalog.TAG_CRITICAL_SQL,
    "filter_objects": catalog.FILTER_OBJECTS_SQL,
    "select_databases": catalog.SELECT_DATABASES_SQL,
    "rank_candidates": catalog.RANK_CANDIDATES_SQL,
    "worker_groups": diagnostics.WORKER_GROUPS_SQL,
    "completion_pct": diagnostics.COMPLETION_PCT_SQL,
    "overlapping_runs": diagnostics.OVERLAPPING_RUNS_SQL,
    "silent_noop_run": diagnostics.SILENT_NOOP_RUN_SQL,
    "noop_unconfirmed": diagnostics.NOOP_UNCONFIRMED_SQL,
    "run_summary": diagnostics.RUN_SUMMARY_SQL,
    "long_running_stats": diagnostics.LONG_RUNNING_STATS_SQL,
    "failing_stats": diagnostics.FAILING_STATS_SQL,
    "sample_rate_degradation": diagnostics.SAMPLE_RATE_DEGRADATION_SQL,
    "degrading_throughput": diagnostics.DEGRADING_THROUGHPUT_SQL,
    "excessive_overhead": diagnostics.EXCESSIVE_OVERHEAD_SQL,
    "recurring_safety_stop": diagnostics.RECURRING_SAFETY_STOP_SQL,
    "run_warning_codes": diagnostics.RUN_WARNING_CODES_SQL,
    "cpu_correlation": diagnostics.CPU_CORRELATION_SQL,
    "workload_concentration": diagnostics.WORKLOAD_CONCENTRATION_SQL,
    "coverage_drift": diagnostics.COVERAGE_DRIFT_SQL,
    "suboptimal_parameters": diagnostics.SUBOPTIMAL_PARAMETERS_SQL,
    "version_history": diagnostics.VERSION_HISTORY_SQL,
    "mopup_missing_pagecount": diagnostics.MOPUP_MISSING_PAGECOUNT_SQL,
    "effective_counter": catalog.EFFECTIVE_COUNTER_SQL,
    "modification_velocity": catalog.MODIFICATION_VELOCITY_SQL,
    "budget_coverage": catalog.BUDGET_COVERAGE_SQL,
    "rank_tables": catalog.RANK_TABLES_SQL,
    "maintenance_worklist": catalog.MAINTENANCE_WORKLIST_SQL,
    "adaptive_sample": catalog.ADAPTIVE_SAMPLE_SQL,
    "first_scan_cap": catalog.FIRST_SCAN_CAP_SQL,
    "resolve_sample_rate": catalog.RESOLVE_SAMPLE_RATE_SQL,
    "top_plans": catalog.TOP_PLANS_SQL,
    "event_list": trace.EVENT_LIST_SQL,
    "pair_statements": trace.PAIR_STATEMENTS_SQL,
    "denied_runs": diagnostics.DENIED_RUNS_SQL,
    "close_orphans": diagnostics.CLOSE_ORPHANS_SQL,
    "priority_pass_empty": diagnostics.PRIORITY_PASS_EMPTY_SQL,
    "mopup_ineffective": diagnostics.MOPUP_INEFFECTIVE_SQL,
    "long_running_detail": diagnostics.LONG_RUNNING_DETAIL_SQL,
    "server_tokens": fleet_report.SERVER_TOKENS_SQL,
    "read_fleet": fleet_report.READ_FLEET_SQL,
    "collection_status": fleet_report.COLLECTION_STATUS_SQL,
    "critical_no_match": diagnostics.CRITICAL_NO_MATCH_SQL,
    "failure_streaks": diagnostics.FAILURE_STREAKS_SQL,
    "parameter_churn": diagnostics.PARAMETER_CHURN_SQL,
    "unused_features": diagnostics.UNUSED_FEATURES_SQL,
    "refresh_update_cache": refresh_cache.REFRESH_UPDATE_CACHE_SQL,
    "forced_plan_failure_delta": catalog.FORCED_PLAN_FAILURE_DELTA_SQL,
    "explain_forced_plan_failures": catalog.EXPLAIN_FORCED_PLAN_FAILURES_SQL,
    "refresh_impact": catalog.REFRESH_IMPACT_SQL,
    "parallel_gain": comparisons.PARALLEL_GAIN_SQL,
    "quiet_window": comparisons.QUIET_WINDOW_SQL,
}

JOBS = {
    "build_runs": diagnostics.build_runs,
    "killed_runs": diagnostics.killed_runs,
    "ingest_command_log": diagnostics.ingest_command_log,
    "capture_filter": trace.capture_filter,
    "event_counts": trace.event_counts,
    "wait_summary": trace.wait_summary,
    "resolve_wait_types": trace.resolve_wait_types,
    "plan_metrics": catalog.plan_metrics,
    "plan_wait_metrics": catalog.plan_wait_metrics,
    "filtered_drift": catalog.filtered_drift,
    "qualify_never_updated": catalog.qualify_never_updated,
    "catalog_advisories": catalog.catalog_advisories,
    "workload_data_status": catalog.workload_data_status,
    "repeated_failures": diagnostics.repeated_failures,
    "time_limit_exhaustion": diagnostics.time_limit_exhaustion,
    "latest_run": diagnostics.latest_run,
    "run_detail": diagnostics.run_detail,
    "top_tables": diagnostics.top_tables,
    "estimate_duration": catalog.estimate_duration,
    "in_progress": diagnostics.in_progress,
    "heap_time_budget": diagnostics.heap_time_budget,
    "critical_coverage": diagnostics.critical_coverage,
    "qualification_counts": catalog.qualification_counts,
    "failure_clustering": diagnostics.failure_clustering,
    "parallel_opportunity": diagnostics.parallel_opportunity,
    "secondary_by_design": diagnostics.secondary_by_design,
    "tag_critical": catalog.tag_critical,
    "filter_objects": catalog.filter_objects,
    "select_databases": catalog.select_databases,
    "rank_candidates": catalog.rank_candidates,
    "worker_groups": diagnostics.worker_groups,
    "completion_pct": diagnostics.completion_pct,
    "overlapping_runs": diagnostics.overlapping_runs,
    "silent_noop_run": diagnostics.silent_noop_run,
    "noop_unconfirmed": diagnostics.noop_unconfirmed,
    "run_summary": diagnostics.run_summary,
    "long_running_stats": diagnostics.long_running_stats,
    "failing_stats": diagnostics.failing_stats,
    "sample_rate_degradation": diagnostics.sample_rate_degradation,
    "degrading_throughput": diagnostics.degrading_throughput,
    "excessive_overhead": diagnostics.excessive_overhead,
    "recurring_safety_stop": diagnostics.recurring_safety_stop,
    "run_warning_codes": diagnostics.run_warning_codes,
    "cpu_correlation": diagnostics.cpu_correlation,
    "workload_concentration": diagnostics.workload_concentration,
    "coverage_drift": diagnostics.coverage_drift,
    "suboptimal_parameters": diagnostics.suboptimal_parameters,
    "version_history": diagnostics.version_history,
    "mopup_missing_pagecount": diagnostics.mopup_missing_pagecount,
    "effective_counter": catalog.effective_counter,
    "modification_velocity": catalog.modification_velocity,
    "budget_coverage": catalog.budget_coverage,
    "rank_tables": catalog.rank_tables,
    "maintenance_worklist": catalog.maintenance_worklist,
    "adaptive_sample": catalog.adaptive_sample,
    "first_scan_cap": catalog.first_scan_cap,
    "resolve_sample_rate": catalog.resolve_sample_rate,
    "top_plans": catalog.top_plans,
    "event_list": trace.event_list,
    "pair_statements": trace.pair_statements,
    "denied_runs": diagnostics.denied_runs,
    "close_orphans": diagnostics.close_orphans,
    "priority_pass_empty": diagnostics.priority_pass_empty,
    "mopup_ineffective": diagnostics.mopup_ineffective,
    "long_running_detail": diagnostics.long_running_detail,
    "server_tokens": fleet_report.server_tokens,
    "read_fleet": fleet_report.read_fleet,
    "collection_status": fleet_report.collection_status,
    "critical_no_match": diagnostics.critical_no_match,
    "failure_streaks": diagnostics.failure_streaks,
    "parameter_churn": diagnostics.parameter_churn,
    "unused_features": diagnostics.unused_features,
    "refresh_update_cache": refresh_cache.refresh_update_cache,
    "forced_plan_failure_delta": catalog.forced_plan_failure_delta,
    "explain_forced_plan_failures": catalog.explain_forced_plan_failures,
    "refresh_impact": catalog.refresh_impact,
    "parallel_gain": comparisons.parallel_gain,
    "quiet_window": comparisons.quiet_window,
}
