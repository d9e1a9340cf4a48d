"""Reading the log and reconstructing runs, on small rows built here."""

from __future__ import annotations


from statwarden.operators import runs as rn
from statwarden.sources import command_log as cl
from tests.conftest import end_row, refresh_row, start_row


def _runs(log):
    return {r["run_label"]: r for r in rn.build_runs(cl.run_starts(log), cl.run_ends(log)).collect()}


def test_start_without_end_is_killed(log_frame):
    runs = _runs(log_frame([start_row("s", "R1", "2026-11-02 01:00:00", 1)]))
    assert runs["R1"]["status"] == "KILLED" and runs["R1"]["is_killed"]


def test_synthetic_killed_end_counts_as_completed_but_killed(log_frame):
    log = log_frame([
        start_row("s", "R1", "2026-11-02 01:00:00", 1),
        end_row("s", "R1", "2026-11-03 01:00:00", 2, reason="KILLED", found=None, processed=None, remaining=None),
    ])
    r = _runs(log)["R1"]
    assert r["status"] == "Completed" and r["is_killed"] and r["processed"] is None


def test_real_end_beats_synthetic_one(log_frame):
    log = log_frame([
        start_row("s", "R1", "2026-11-02 01:00:00", 1),
        end_row("s", "R1", "2026-11-02 02:00:00", 5, reason="TIME_LIMIT", found=20, processed=12, remaining=8),
        end_row("s", "R1", "2026-11-03 01:00:00", 9, reason="KILLED", found=None, processed=None, remaining=None),
    ])
    r = _runs(log)["R1"]
    assert r["stop_reason"] == "TIME_LIMIT" and not r["is_killed"] and r["remaining"] == 8


def test_empty_elements_read_as_null_not_zero(log_frame):
    log = log_frame([
        start_row("s", "R1", "2026-11-02 01:00:00", 1, extra="<TimeLimit></TimeLimit><StatsInParallel>Y</StatsInParallel>"),
        end_row("s", "R1", "2026-11-02 02:00:00", 2, processed=None),
    ])
    r = _runs(log)["R1"]
    assert r["time_limit_s"] is None and r["processed"] is None and r["parallel"] is True


def test_closed_copy_wins_and_skips_are_dropped(log_frame):
    log = log_frame([
        refresh_row("s", "R1", 10, "2026-11-02 01:00:00", None),
        refresh_row("s", "R1", 10, "2026-11-02 01:00:00", "2026-11-02 01:00:05"),
        refresh_row("s", "R1", 11, "2026-11-02 01:00:06", None),
        refresh_row("s", "R1", 11, "2026-11-02 01:00:06", "2026-11-02 01:00:07", message="SKIPPED: dropped"),
        refresh_row("s", "R1", 12, "2026-11-02 01:00:08", "2026-11-02 01:00:09", message="TOCTOU_SKIP"),
        refresh_row("s", "R1", 13, "2026-11-02 01:00:10", "2026-11-02 01:00:11", error=1205, message="deadlock"),
    ])
    rows = {r["id"]: r for r in cl.refresh_attempts(log).collect()}
    assert sorted(rows) == [10, 13]
    assert rows[10]["duration_ms"] == 5000 and not rows[10]["failed"]
    assert rows[13]["failed"]


def test_malformed_payload_reads_null_and_is_quarantined(log_frame):
    # A payload cut off mid-element, as extracts sometimes are (made up for the test).
    row = list(refresh_row("s", "R1", 20, "2026-11-02 01:00:00", "2026-11-02 01:00:01"))
    row[10] = "<ExtendedInfo><RunLabel>R1</RunLabel><ProcessingPos"
    log = log_frame([tuple(row)])
    r = cl.refresh_attempts(log).first()
    assert r["run_label"] is None and r["position"] is None and r["payload_corrupt"]
    assert cl.corrupt_payloads(cl.refresh_rows(log)).count() == 1


def test_span_beyond_32_bits_has_null_duration(log_frame):
    log = log_frame([refresh_row("s", "R1", 30, "2026-10-01 00:00:00", "2026-10-31 00:00:00")])
    assert cl.refresh_attempts(log).first()["duration_ms"] is None


def test_completion_of_parallel_workers_counts_the_group(log_frame, spark):
    extra = "<StatsInParallel>Y</StatsInParallel>"
    log = log_frame([
        start_row("s", "A", "2026-11-02 01:00:00", 1, extra=extra),
        start_row("s", "B", "2026-11-02 01:05:00", 2, extra=extra),
        end_row("s", "A", "2026-11-02 02:00:00", 3, reason="PARALLEL_COMPLETE", found=100, processed=30, remaining=50),
        end_row("s", "B", "2026-11-02 02:10:00", 4, reason="PARALLEL_COMPLETE", found=100, processed=20, remaining=50),
    ])
    runs = rn.build_runs(cl.run_starts(log), cl.run_ends(log))
    refresh = cl.refresh_attempts(log)
    groups = rn.worker_groups(rn.run_intervals(runs, refresh))
    assert sorted((r["run_label"], r["peer_label"]) for r in groups.collect()) == [("A", "B"), ("B", "A")]
    pct = {r["run_label"]: r["completion_pct"] for r in rn.completion_pct(runs, groups).collect()}
    assert pct == {"A": 50.0, "B": 50.0}


def test_failure_streak_and_elevation(log_frame):
    rows = [start_row("s", "R", "2026-11-02 01:00:00", 1), end_row("s", "R", "2026-11-02 03:00:00", 99)]
    pattern = [None, 1205, 1205, 1205, None, 1222]
    for i, err in enumerate(pattern, start=1):
        rows.append(refresh_row("s", "R", 10 + i, f"2026-11-02 01:0{i}:00", f"2026-11-02 01:0{i}:30", position=i, error=err))
    log = log_frame(rows)
    runs = rn.build_runs(cl.run_starts(log), cl.run_ends(log))
    r = rn.failure_streaks(runs, cl.refresh_attempts(log)).first()
    assert r["peak_streak"] == 3 and r["elevated"]


def test_version_order_is_numeric(spark):
    from statwarden.functions.columns import version_at_least

    df = spark.createDataFrame([("3.11.2",), ("3.8.5",), ("2.14",), (None,)], "v string")
    got = {r["v"]: r["ok"] for r in df.select("v", version_at_least("v", "3.8.5").alias("ok")).collect()}
    assert got == {"3.11.2": True, "3.8.5": True, "2.14": False, None: None}


def test_close_orphans_uses_next_start(log_frame):
    from datetime import datetime

    log = log_frame([
        start_row("s", "R1", "2026-11-02 01:00:00", 1),
        start_row("s", "R2", "2026-11-03 01:00:00", 2),
        end_row("s", "R2", "2026-11-03 02:00:00", 3),
    ])
    runs = rn.build_runs(cl.run_starts(log), cl.run_ends(log))
    rows = rn.close_orphans(runs, datetime(2026, 12, 1)).collect()
    assert [(r["run_label"], str(r["closed_at"])) for r in rows] == [("R1", "2026-11-03 01:00:00")]
