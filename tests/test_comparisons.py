"""Parallel jobs, quiet hours, presets and sweeps on small rows made up for the tests."""

from __future__ import annotations

import random
from datetime import timedelta

from statwarden import config
from statwarden.operators import comparisons as cp
from statwarden.plans import comparisons, fleet_report
from statwarden.plans.context import Fleet
from tests.conftest import end_row, refresh_row, start_row, ts

INTERVALS = "server string, run_label string, parallel boolean, start_time timestamp_ntz, interval_end timestamp_ntz"


def test_overlapping_workers_form_one_job(spark):
    """A long run joins workers that never meet, over several days; touching intervals overlap; an early end counts as the start."""
    day = ts("2026-11-01 00:00")
    hours = {"a": (0, 60), "b": (1, 2), "c": (30, 31), "d": (60, 61), "e": (62, 50), "f": (62.5, 63)}
    rows = [("s", k, True, day + timedelta(hours=a), day + timedelta(hours=b)) for k, (a, b) in hours.items()]
    rows += [("s", "serial", False, day, day + timedelta(hours=90)), ("t", "a", True, day, day)]
    refresh = spark.createDataFrame([("s", "a", 3000), ("s", "b", 1000), ("s", "b", None), ("s", "f", 500)], "server string, run_label string, duration_ms long")
    found = {(r.server, r.job_start): r for r in cp.parallel_gain(spark.createDataFrame(rows, INTERVALS), refresh).collect()}
    hour = 3_600_000
    assert {(k[0], r.workers, r.refreshes, r.busy_ms, r.wall_ms) for k, r in found.items()} == {
        ("s", 4, 2, 4000, 61 * hour), ("s", 1, 0, 0, 0), ("s", 1, 1, 500, hour // 2), ("t", 1, 0, 0, 0),
    }
    first = found["s", day]
    assert (first.speedup, first.largest_share_pct) == (4000 / (61 * hour), 75.0)
    assert found["t", day].speedup is None and found["t", day].largest_share_pct is None


def test_quiet_window_passes_midnight(spark):
    """An interval that ends at midnight belongs to 23 o'clock; a server without load is left out, one without runs has no current window."""
    load = [("a", ts("2026-11-01 00:00") + timedelta(hours=h + 1), 1 if h in (22, 23, 0, 1, 2) else 10) for h in range(24)]
    load += [("idle", ts("2026-11-01 05:00"), 0), ("b", ts("2026-11-01 05:00"), 7), ("b", ts("2026-11-01 05:00"), 7)]
    runs = [("a", ts(f"2026-11-0{d} 0{h}:30")) for d, h in [(1, 4), (2, 4), (3, 3), (4, 3), (5, 1)]]
    found = cp.quiet_window(
        spark.createDataFrame(load, "server string, interval_end timestamp_ntz, cpu_ms long"), spark.createDataFrame(runs, "server string, start_time timestamp_ntz")
    )
    assert {tuple(r) for r in found.collect()} == {("a", 22, 100 * 5 / 195, 3, 100 * 50 / 195), ("b", 5, 0.0, None, None)}


def test_presets_equal_brute_force(spark):
    rng = random.Random(2)
    fields = ["server", "database_name", "schema_name", "object_name", "statistics_name", "effective_counter", "boost", "rows", "estimate_ms"]
    rows = [
        (rng.choice("ab"), "d", "s", f"t{i % 7}", f"x{i}", rng.choice([None, 0, 5, 9]), rng.randint(0, 3), rng.choice([None, 0, 10, 99]), rng.choice([0, 900_000, 1_700_000, 4_000_000, 20_000_000]))
        for i in range(80)
    ] + [("c", "d", "s", "t", "x", 1, 0, 1, 5)]
    types = "server string, database_name string, schema_name string, object_name string, statistics_name string, effective_counter long, boost long, rows long, estimate_ms long"
    got = {(r.server, r.preset): tuple(r)[2:] for r in cp.compare_presets(spark.createDataFrame(rows, types), list(config.PRESETS.values())).collect()}
    due = [dict(zip(fields, r)) for r in rows]

    def down(value):
        return -1 * (-1 if value is None else value)

    orders = {
        "MODIFICATION_COUNTER": lambda r: (down(r["effective_counter"]),),
        "QUERY_STORE": lambda r: (-r["boost"], down(r["effective_counter"])),
        "ROWS": lambda r: (-(r["rows"] or 0),),
    }
    expected = {}
    for preset in config.PRESETS.values():
        limit = float("inf") if preset.time_limit_s is None else preset.time_limit_s * 1000
        for server in "abc":
            mine = [r for r in due if r["server"] == server]
            used, covered = 0, []
            for r in sorted(mine, key=lambda r: (*orders[preset.sort_order](r), r["object_name"], r["statistics_name"])):
                if r["estimate_ms"] <= limit:
                    used += r["estimate_ms"]
                    if used <= limit:
                        covered.append(r)
            boost = sum(r["boost"] for r in mine)
            share = 100.0 * sum(r["boost"] for r in covered) / boost if boost else None
            expected[server, preset.name] = (len(mine), len(covered), sum(r["estimate_ms"] for r in mine), sum(r["estimate_ms"] for r in covered), share)
    assert got == expected


def test_sweeps_a_week_apart(spark, log_frame, tmp_path):
    """One run was killed long ago, one since; a failing refresh was still open last week, so its third failure is new."""
    rows = [start_row("old", "r1", "2026-10-28 01:00", 1), start_row("both", "r1", "2026-11-10 01:00", 1), start_row("new", "r1", "2026-11-25 01:00", 1)]
    rows += [start_row("fails", "r1", "2026-11-20 01:00", 1), end_row("fails", "r1", "2026-11-20 02:00", 2)]
    for k, end in enumerate(["2026-11-20 01:10", "2026-11-20 01:20", "2026-11-24 00:00"]):
        rows.append(refresh_row("fails", "r1", 10 + k, "2026-11-20 01:05", end, error=1222, message="made-up lock timeout"))
    log_frame(rows + rows[:4]).write.parquet(f"{tmp_path}/command_log.parquet")
    catalog = "server string, database_name string, schema_name string, object_name string, statistics_name string"
    spark.createDataFrame([], catalog).write.parquet(f"{tmp_path}/stat_catalog.parquet")
    found = {(r.server, r.finding): (r.before_rows, r.now_rows, r.status, r.severity) for r in comparisons.compare_sweeps(spark, str(tmp_path)).collect()}
    assert found["old", "killed_runs"] == (1, 0, "GONE", "CRITICAL")
    assert found["both", "killed_runs"] == (1, 1, "STAYS", "CRITICAL")
    assert found["new", "killed_runs"] == (0, 1, "NEW", "CRITICAL")
    assert found["fails", "repeated_failures"] == (0, 1, "NEW", "CRITICAL")


def test_a_sweep_counts_the_headline_findings(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    now = {(r.server, r.finding): r.now_rows for r in comparisons.compare_sweeps(spark, folder).filter("now_rows > 0").collect()}
    findings = fleet_report.headline_findings(spark, folder).groupBy("server", "finding").count()
    assert now == {(r.server, r.finding): r["count"] for r in findings.collect()}
    assert Fleet(spark, folder).log.count() > comparisons.EarlierFleet(spark, folder, ts("2026-11-24")).log.count() > 0
