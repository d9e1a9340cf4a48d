"""Constants and defaults shared by the operators.

Every threshold that the maintenance procedure documents, and every one we had
to choose ourselves, lives here so that a caller can override it.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timedelta

# The moment an analysis is taken "as of"; operators never read the clock.
AS_OF = datetime(2026, 12, 1, 0, 0, 0)

# History window of the diagnostic checks, in days before AS_OF.
DAYS_BACK = 30
# Width of each side of the throughput comparison, in days.
THROUGHPUT_DAYS = 7


def window_start(as_of: datetime = AS_OF, days_back: int = DAYS_BACK) -> datetime:
    return as_of - timedelta(days=days_back)


# Command types written by the maintenance procedure.
RUN_START = "STATS_RUN_START"
RUN_END = "STATS_RUN_END"
REFRESH = "UPDATE_STATISTICS"
RUN_REMAINING = "STATS_RUN_REMAINING"
RUN_DENIED = "STATS_RUN_DENIED"

# Stop reasons that a safety gate raises.
SAFETY_STOPS = [
    "TEMPDB_PRESSURE",
    "AG_REDO_QUEUE",
    "LOG_SPACE_HIGH",
    "IO_CORRUPTION",
    "FAIL_FAST",
    "CONSECUTIVE_FAILURES",
    "BATCH_LIMIT",
]

# Lock-related error numbers.
LOCK_TIMEOUT_ERROR = 1222

# Version gates: complete START parameters, threshold halving in mop-up, measured idle time.
VERSION_FULL_PARAMETERS = "2.15"
VERSION_THRESHOLD_HALVING = "3.7.0"
VERSION_IDLE_MEASURED = "3.8.5"

# The eight wait types the trace session watches.
MONITORED_WAITS = [
    "LCK_M_SCH_S",
    "LCK_M_SCH_M",
    "LCK_M_U",
    "LCK_M_X",
    "PAGEIOLATCH_SH",
    "PAGEIOLATCH_EX",
    "CXPACKET",
    "NETWORK_IO",
]

# Error numbers the trace session always captures, whatever their severity.
CAPTURED_ERRORS = [1222, 1205, 3621, 8115]

# Workload-store wait categories: lock and I/O waits, and CPU waits.
WAIT_CATEGORIES = [5, 6, 17, 21]
CPU_WAIT_CATEGORY = 1

# START settings compared between consecutive runs.
RUN_SETTINGS = [
    "TimeLimit",
    "SortOrder",
    "QueryStore",
    "QueryStoreMetric",
    "ModificationThreshold",
    "TieredThresholds",
    "StatsInParallel",
    "MopUpPass",
    "LockTimeout",
    "FirstTimeFullScanCapRows",
    "CriticalTables",
]
CHURN_SETTINGS = [
    "TimeLimit",
    "SortOrder",
    "QueryStore",
    "ModificationThreshold",
    "TieredThresholds",
    "StatsInParallel",
    "MopUpPass",
]

# Warning codes logged at run end that describe the environment (they warn);
# every other code is informational.
ENVIRONMENTAL_WARNING_CODES = [
    "AG_LAG",
    "HIGH_VLF",
    "LOG_REUSE_WAIT",
    "LONG_BLOCKING",
    "LOW_MEMORY",
    "SLOW_IO",
    "TEMPDB_LOW",
]

# Category of each finding in fleet reports.
FINDING_CATEGORIES = {
    "killed_runs": "RUNS",
    "repeated_failures": "FAILURES",
    "time_limit_exhaustion": "BUDGET",
    "silent_noop_run": "RUNS",
    "stale_backlog": "BACKLOG",
    "long_running_stats": "DURATION",
    "overlapping_runs": "RUNS",
    "critical_no_match": "CONFIG",
    "degrading_throughput": "DURATION",
    "sample_rate_degradation": "SAMPLING",
    "suboptimal_parameters": "CONFIG",
    "workload_not_effective": "WORKLOAD",
    "excessive_overhead": "DURATION",
    "high_impact_deprioritized": "WORKLOAD",
    "mopup_ineffective": "BUDGET",
    "lock_timeout_ineffective": "FAILURES",
    "parameter_churn": "CONFIG",
    "perpetually_skipped": "BACKLOG",
    "recurring_safety_stop": "RUNS",
    "recurring_warnings": "ENVIRONMENT",
    "unused_features": "CONFIG",
    "version_history": "CONFIG",
    "workload_efficacy": "WORKLOAD",
    "workload_inflection": "WORKLOAD",
    "workload_cpu_trend": "WORKLOAD",
    "workload_concentration": "WORKLOAD",
    "parallel_rank_unreliable": "WORKLOAD",
    "failure_clustering": "FAILURES",
    "coverage_drift": "BACKLOG",
    "parallel_opportunity": "BUDGET",
    "mopup_missing_pagecount": "SAMPLING",
    "heap_time_budget": "DURATION",
    "critical_coverage": "BACKLOG",
    "noop_unconfirmed": "RUNS",
    "secondary_by_design": "RUNS",
    "priority_pass_empty": "BUDGET",
    "parameter_history_note": "CONFIG",
    "top_cost_note": "DURATION",
    "run_health_trend": "RUNS",
}

# Severity of the checks that do not state one per row; other such checks inform.
CHECK_SEVERITIES = {"excessive_overhead": "WARNING", "perpetually_skipped": "WARNING"}

SEVERITY_ORDER = ["CRITICAL", "WARNING", "INFO"]

# Grading (our own formulas; the procedure does not publish them).
DEFAULT_WEIGHTS = {"COMPLETION": 30.0, "RELIABILITY": 25.0, "SPEED": 20.0, "WORKLOAD": 25.0}
GRADE_FLOORS = [("A", 90.0), ("B", 75.0), ("C", 55.0), ("D", 40.0)]
FORCED_GRADE_SCORES = {"A": 95.0, "B": 82.0, "C": 65.0, "D": 47.0, "F": 20.0}
# Seconds per statistic up to which each speed score applies; slower scores 20.
SPEED_STEPS = [(1.0, 90.0), (5.0, 75.0), (15.0, 55.0), (60.0, 40.0)]
SPEED_FLOOR = 20.0
WORKLOAD_OFF_SCORE = 50.0

# Pseudonymisation
SERVER_TOKEN_PREFIX = "SRV_"
TOKEN_DIGITS = 8
KEPT_STAT_PREFIXES = ["IX_", "PK_", "_WA_Sys_"]
CROSS_SERVER = "CROSS-SERVER"


@dataclass(frozen=True)
class Preset:
    """A named bundle of run settings; an explicit setting beats the preset."""

    name: str
    time_limit_s: int | None
    sort_order: str
    metric: str | None
    mop_up: bool
    sample_pct: int | None
    slow_stat_minutes: int | None
    tiered: bool | None


PRESETS = {
    "DEFAULT": Preset("DEFAULT", 18000, "MODIFICATION_COUNTER", None, False, None, None, True),
    "NIGHTLY": Preset("NIGHTLY", 3600, "QUERY_STORE", "CPU", True, None, 10, True),
    "WEEKLY_FULL": Preset("WEEKLY_FULL", 14400, "QUERY_STORE", "CPU", True, 100, 30, True),
    "OLTP_LIGHT": Preset("OLTP_LIGHT", 1800, "MODIFICATION_COUNTER", None, False, None, None, None),
    "WAREHOUSE": Preset("WAREHOUSE", None, "ROWS", None, False, 100, None, None),
}


@dataclass(frozen=True)
class Thresholds:
    """Diagnostic thresholds, with the documented defaults."""

    long_running_minutes: int = 10
    failure_threshold: int = 3
    time_limit_exhaustion_pct: float = 80.0
    throughput_slowdown: float = 1.5
    min_runs_per_side: int = 5
    top_n: int = 20
    efficacy_days: int = 14
    overhead_pct: float = 40.0
    overhead_min_stats: int = 50
    backlog_share: float = 0.5
    skipped_runs: int = 3
    coverage_drop_points: float = 20.0
    concentration_share: float = 0.8
    cpu_change_pct: float = 5.0
    extra: dict = field(default_factory=dict)


THRESHOLDS = Thresholds()

# Selection defaults.
MODIFICATION_THRESHOLD = 5000
FILTERED_DRIFT_FACTOR = 2.0
TOP_PLANS = 500
MIN_EXECUTIONS = 100
RECENT_HOURS = 168
SLOW_STAT_SAMPLE_PCT = 10.0
SAMPLED_ROWS_CAP = 10_000_000
LARGE_TABLE_ROWS = 100_000_000
FIRST_SCAN_CAP_ROWS = 50_000_000
MOP_UP_MIN_SECONDS = 60
REMAINING_CAP = 500
