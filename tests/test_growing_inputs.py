"""Jobs that load later extracts or follow a stream, on small rows built here, and the interval join they use."""

from __future__ import annotations

import random
from datetime import date

import pandas as pd
from pyspark.sql import functions as F

from statwarden.operators.intervals import overlap_join
from statwarden.plans import diagnostics, fleet_report
from statwarden.plans.context import Fleet, small_broadcasts
from statwarden.sources import command_log as cl
from statwarden.streaming import jobs
from tests.conftest import end_row, refresh_row, start_row, ts

EARLY = [
    start_row("s", "R1", "2026-11-02 01:00:00", 1),
    refresh_row("s", "R1", 2, "2026-11-02 01:01:00", None),
    refresh_row("s", "R1", 3, "2026-11-02 01:02:00", None),
    end_row("s", "R1", "2026-11-02 02:00:00", 4),
    start_row("s", "R2", "2026-11-03 01:00:00", 5),
]
LATER = [
    refresh_row("s", "R1", 2, "2026-11-02 01:01:00", "2026-11-02 01:03:00"),
    refresh_row("s", "R1", 3, "2026-11-02 01:02:00", "2026-11-02 01:02:00", message="SKIPPED: no change"),
    end_row("s", "R2", "2026-11-03 02:00:00", 6),
]


def _ended(history):
    return sorted(r["run_label"] for r in history.collect())


def test_later_extract_completes_the_tables(spark, log_frame, tmp_path):
    first, second = f"{tmp_path}/monday", f"{tmp_path}/tuesday"
    log_frame(EARLY).write.parquet(f"{first}/command_log.parquet")
    log_frame(EARLY + LATER).write.parquet(f"{second}/command_log.parquet")
    name = str(tmp_path)
    assert {r["id"] for r in diagnostics.ingest_command_log(spark, first, name).collect()} == {2, 3}
    assert _ended(fleet_report.append_health_history(spark, first, name)) == ["R1"]
    for _ in range(2):
        rows = diagnostics.ingest_command_log(spark, second, name).collect()
        # Row 3 was open at first and turned out to be a skip.
        assert [(r["id"], r["duration_ms"]) for r in rows] == [(2, 120_000)]
        assert _ended(fleet_report.append_health_history(spark, second, name)) == ["R1", "R2"]


def test_same_folder_is_read_anew(spark, log_frame, tmp_path):
    folder = f"{tmp_path}/log"
    log_frame(EARLY).write.parquet(f"{folder}/command_log.parquet")
    assert _ended(fleet_report.append_health_history(spark, folder)) == ["R1"]
    log_frame(LATER).write.mode("append").parquet(f"{folder}/command_log.parquet")
    assert _ended(fleet_report.append_health_history(spark, folder)) == ["R1", "R2"]


def test_streams_accept_ends_before_starts_and_a_stop_between(spark, log_frame, tmp_path):
    folder = f"{tmp_path}/log"

    def arrive(rows):
        log_frame(rows).coalesce(1).write.mode("append").parquet(folder)
        history = jobs.stream_health_history(spark, folder, f"{tmp_path}/p", f"{tmp_path}/h", f"{tmp_path}/hc")
        loaded = jobs.stream_ingest_command_log(spark, folder, f"{tmp_path}/i", f"{tmp_path}/q", f"{tmp_path}/ic")
        runs = jobs.stream_run_monitor(spark, folder, f"{tmp_path}/m", f"{tmp_path}/mc")
        return _ended(history), {r["id"] for r in loaded.collect()}, {(r["run_label"], r["status"], r["refreshes_done"]) for r in runs.collect()}

    arrive([end_row("s", "R1", "2026-11-02 02:00:00", 4), start_row("s", "R0", "2026-11-01 01:00:00", 0), EARLY[2]])
    ended, ids, runs = arrive([*EARLY, *LATER])
    assert ended == ["R1", "R2"]
    assert ids == {2}
    assert runs == {("R0", "KILLED", 0), ("R1", "COMPLETED", 1), ("R2", "COMPLETED", 0)}


def test_overlaps_equal_a_comparison_of_all_pairs(spark):
    def intervals(prefix, rows):
        columns = f"{prefix}k string, {prefix}s timestamp_ntz, {prefix}e timestamp_ntz"
        return spark.createDataFrame([(k, ts(s), ts(e) if e else None) for k, s, e in rows], columns)

    rows = [
        ("a", "2026-01-01", "2026-12-31"), ("a", "2026-03-01", "2026-03-01"), ("a", "2026-03-01", "2026-06-01 05:00:00"),
        ("a", "2026-06-01 05:00:00", "2026-06-02"), ("a", "2026-06-03", "2026-06-01"), ("a", "2026-02-01", None),
        ("b", "2026-03-01", "2026-03-02"), ("b", "2026-03-02 00:00:01", "2026-03-02 00:00:02"),
    ]
    left, right = intervals("l", rows), intervals("r", rows[::-1])
    found = overlap_join(left, right, [("lk", "rk")], ("ls", "le"), ("rs", "re"))
    wanted = left.join(right, F.expr("lk = rk AND ls <= re AND rs <= le AND (ls >= rs AND rs <= re OR ls < rs AND ls <= le)"))
    assert found.exceptAll(wanted).isEmpty() and wanted.exceptAll(found).isEmpty()
    assert found.count() > 8


def _mixed_log():
    """Serial and parallel runs of two servers, with refreshes that arrive open, closed, repeated and as skips."""
    rows = []
    for n in range(12):
        server, day, worker = "ab"[n % 2], 2 + n // 4, n % 4 // 2
        at, label, parallel = f"2026-11-{day:02d} 0{1 + worker}:", f"R{n}", "<StatsInParallel>Y</StatsInParallel>" if day != 3 else ""
        rows.append(start_row(server, label, at + "00:00", 100 * n, extra=f"{parallel}<SortOrder>QUERY_STORE</SortOrder>"))
        for k in range(1, 7):
            end = None if k == 5 else f"2026-11-{day:02d} 0{2 + worker}:{k * n % 60:02d}:30"
            extra = f"<QSPlanCount>{k % 2}</QSPlanCount>"
            rows.append(refresh_row(server, label, 100 * n + k, at + f"{k:02d}:00", None, extra=extra))
            rows += [refresh_row(server, label, 100 * n + k, at + f"{k:02d}:00", end, message="SKIPPED: x" if k == 3 else None, extra=extra)] * (1 + k % 2)
        if n % 5 != 4:
            rows.append(end_row(server, label, f"2026-11-{day:02d} 0{3 + worker}:10:00", 100 * n + 50, reason="PARALLEL_COMPLETE" if parallel else "COMPLETED", found=9 + n, processed=n, remaining=n % 3))
    return rows


def test_streamed_scores_equal_those_of_the_whole_log_in_any_order(spark, log_frame, tmp_path):
    rows = _mixed_log()
    log_frame(rows).write.parquet(f"{tmp_path}/whole/command_log.parquet")
    columns = ["server", "run_label", "run_start", "health_score", "overall_grade", "completion_pct"]
    wanted = sorted(map(tuple, fleet_report.append_health_history(spark, f"{tmp_path}/whole").select(*columns).collect()))
    assert len(wanted) == 10 and len({r[3] for r in wanted}) > 5
    random.seed(5)
    random.shuffle(rows)
    for part in (rows[:30], rows[30:45], rows[45:150], rows[150:]):
        log_frame(part).coalesce(1).write.mode("append").parquet(f"{tmp_path}/log")
        if part is not rows[:30]:
            found = jobs.stream_health_history(spark, f"{tmp_path}/log", f"{tmp_path}/p", f"{tmp_path}/h", f"{tmp_path}/c", files_per_batch=1)
    assert sorted(map(tuple, found.select(*columns).collect())) == wanted


def test_interval_join_sends_no_side_whole(spark):
    left = spark.createDataFrame([("s", ts("2026-11-02 01:00:00"), ts("2026-11-02 03:00:00"))], "lk string, ls timestamp_ntz, le timestamp_ntz")
    right = left.toDF("rk", "rs", "re")
    found = overlap_join(left, right, [("lk", "rk")], ("ls", "le"), ("rs", "re"))
    assert found.count() == 1 and "Broadcast" not in found._jdf.queryExecution().sparkPlan().toString()


def test_stored_tables_send_only_small_ones_to_the_driver(spark, tmp_path):
    name = "spark.sql.autoBroadcastJoinThreshold"
    own, rows = spark.conf.get(name), spark.range(1000)
    with small_broadcasts(spark, "100b"):
        with small_broadcasts(spark, "100b"):
            pass
        assert "Broadcast" not in rows.join(spark.range(500), "id")._jdf.queryExecution().sparkPlan().toString()
    assert spark.conf.get(name) == own
    stored = Fleet(spark, str(tmp_path)).memo("parts", lambda: [rows, spark.range(5)])
    assert stored.count() == 1005 and len(stored._jdf.queryExecution().sparkPlan().collectLeaves().mkString(" ").split("FileScan")) == 2


def test_first_load_does_not_read_the_partitioned_table_back(spark, log_frame, tmp_path):
    log_frame(EARLY + LATER).write.parquet(f"{tmp_path}/log/command_log.parquet")
    loaded = diagnostics.ingest_command_log(spark, f"{tmp_path}/log")
    assert not [f for f in loaded.inputFiles() if "start_date=" in f]
    assert {r["id"] for r in loaded.collect()} == {2}


def test_log_copies_are_sorted_in_parts_of_bounded_size(spark, log_frame, monkeypatch):
    log = log_frame(EARLY + LATER)
    plan = cl.latest_copy(log)._jdf.queryExecution().executedPlan().toString()
    # Nothing is sorted below the shuffle, where a task holds as much as it reads.
    assert plan.count("Exchange") == 1 and "Sort" in plan and "Sort" not in plan.split("Exchange")[1]
    assert cl.parts_for(log) is None
    monkeypatch.setattr(cl, "ROWS_PER_TASK", 1)
    parts = cl.parts_for(log)
    rows = cl.refresh_rows(log, parts)
    assert parts == 8 and rows.rdd.getNumPartitions() == 8
    assert sorted(map(tuple, rows.collect())) == sorted(map(tuple, cl.refresh_rows(log).collect()))


def test_completed_run_is_not_reported_again_at_its_timeout():
    class State:
        exists, hasTimedOut, get = False, False, None

        def update(self, value):
            self.exists, self.get = True, value

        def setTimeoutTimestamp(self, moment):
            self.timeout = moment

        def getCurrentWatermarkMs(self):
            return 0

    rows = [(1, jobs.STARTED, None), (2, jobs.REFRESHED, None), (2, jobs.REFRESHED, None), (3, jobs.ENDED, "COMPLETED")]
    for n, status, days in ((3, "KILLED", 1), (4, "COMPLETED", 30)):
        state = State()
        batch = pd.DataFrame(rows[:n], columns=["id", "kind", "stop_reason"]).assign(start_time=pd.Timestamp("2026-11-02"))
        (report,) = jobs._monitor(("s", "R1"), [batch], state)
        assert (report["status"][0], report["refreshes_done"][0]) == (status, 1)
        assert pd.Timestamp(state.timeout, unit="ms") == pd.Timestamp("2026-11-02") + pd.Timedelta(days=days)
        state.hasTimedOut = True
        assert len(list(jobs._monitor(("s", "R1"), [], state))) == (status == "KILLED")
