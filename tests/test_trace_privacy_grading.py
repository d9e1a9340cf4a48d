"""Trace capture and pairing, pseudonymisation and grading, on rows built here."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from statwarden.operators import trace as tr
from statwarden.sources.tables import SCHEMAS


def _events(spark, rows):
    full = []
    for r in rows:
        base = {c: None for c in SCHEMAS["trace_events"].fieldNames()}
        base.update({"server": "s", "session_id": 1, "database_name": "db"})
        base.update(r)
        full.append(base)
    return spark.createDataFrame(full, SCHEMAS["trace_events"])


def _wait_map(spark, names):
    return spark.createDataFrame([("s", "wait_types", i, n) for i, n in enumerate(names)], SCHEMAS["wait_map"])


T0 = datetime(2026, 11, 2, 1, 0, 0)


def test_wait_threshold_is_strict_and_needs_a_listed_wait(spark):
    ev = _events(spark, [
        {"event_name": "wait_completed", "event_time": T0, "duration_us": 1_000_000, "wait_type": "LCK_M_X"},
        {"event_name": "wait_completed", "event_time": T0, "duration_us": 1_000_001, "wait_type": "LCK_M_X"},
        {"event_name": "wait_completed", "event_time": T0, "duration_us": 5_000_000, "wait_type": "NETWORK_IO"},
    ])
    kept = tr.capture_filter(ev, _wait_map(spark, ["lck_m_x"])).collect()
    assert [r["duration_us"] for r in kept] == [1_000_001]


def test_capture_rules_for_text_and_errors(spark):
    ev = _events(spark, [
        {"event_name": "sp_statement_starting", "event_time": T0, "sql_text": "update Statistics [a] ([b])"},
        {"event_name": "sp_statement_starting", "event_time": T0, "sql_text": "select 1"},
        {"event_name": "sp_statement_completed", "event_time": T0, "sql_text": "EXEC dbo.usp_RefreshStats"},
        {"event_name": "error_reported", "event_time": T0, "severity": 10, "error_number": 1222},
        {"event_name": "error_reported", "event_time": T0, "severity": 10, "error_number": 50000},
        {"event_name": "attention", "event_time": T0},
    ])
    kept = tr.capture_filter(ev, _wait_map(spark, [])).count()
    assert kept == 4


def test_pairs_every_later_completion(spark):
    text = "UPDATE STATISTICS [db].[dbo].[T] ([IX])"
    ev = _events(spark, [
        {"event_name": "sp_statement_starting", "event_time": T0, "sql_text": text},
        {"event_name": "sp_statement_completed", "event_time": T0.replace(minute=1), "sql_text": text},
        {"event_name": "sp_statement_starting", "event_time": T0.replace(minute=2), "sql_text": text},
        {"event_name": "sp_statement_completed", "event_time": T0.replace(minute=3), "sql_text": text},
    ])
    pairs = tr.pair_statements(tr.capture_filter(ev, _wait_map(spark, [])))
    assert pairs.count() == 3
    assert pairs.filter(F.col("end_time").isNull()).count() == 0


def test_spills_match_at_both_ends_and_inside_open_rows(spark, log_frame):
    from tests.conftest import refresh_row

    log = log_frame([
        refresh_row("s", "R", 1, "2026-11-02 01:00:00", "2026-11-02 01:10:00"),
        refresh_row("s", "R", 2, "2026-11-02 02:00:00", None),
    ])
    from statwarden.sources import command_log as cl

    text = "update statistics x"
    ev = _events(spark, [
        {"event_name": "sort_warning", "event_time": datetime(2026, 11, 2, 1, 0, 0), "sql_text": text},
        {"event_name": "sort_warning", "event_time": datetime(2026, 11, 2, 1, 10, 0), "sql_text": text, "session_id": 2},
        {"event_name": "hash_warning", "event_time": datetime(2026, 11, 20, 0, 0, 0), "sql_text": text},
    ])
    zones = spark.createDataFrame([(" S ", "UTC")], "server string, time_zone string")
    got = tr.spill_attribution(tr.capture_filter(ev, _wait_map(spark, [])), tr.server_zones(zones), cl.refresh_attempts(log), datetime(2026, 12, 1))
    assert sorted(r["log_id"] for r in got.collect()) == [1, 1, 2]
