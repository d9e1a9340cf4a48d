"""Shared fixtures: one local Spark session, the test-data folder and builders of small log rows."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import SparkSession

from statwarden.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="statwarden-tests-")
    s = (
        SparkSession.builder.master("local[4]")
        .appName("statwarden-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", os.path.join(work, "work"))
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def start_row(server, label, at, rid, version="3.11.2", extra=""):
    xml = f"<Parameters><RunLabel>{label}</RunLabel><Version>{version}</Version>{extra}</Parameters>"
    return (server, None, None, None, None, rid, "EXECUTE dbo.usp_RefreshStats", "STATS_RUN_START", ts(at), ts(at), xml, None, None)


def end_row(server, label, at, rid, reason="COMPLETED", found=10, processed=10, remaining=0, extra=""):
    parts = [f"<RunLabel>{label}</RunLabel>", f"<StopReason>{reason}</StopReason>"]
    for tag, v in [("StatsFound", found), ("StatsProcessed", processed), ("StatsRemaining", remaining)]:
        if v is not None:
            parts.append(f"<{tag}>{v}</{tag}>")
    xml = "<Summary>" + "".join(parts) + extra + "</Summary>"
    return (server, None, None, None, None, rid, "run finished", "STATS_RUN_END", ts(at), ts(at), xml, None, None)


def refresh_row(server, label, rid, start, end, stat=("db", "dbo", "T", "IX_T"), position=1, error=None, message=None, extra=""):
    xml = f"<ExtendedInfo><RunLabel>{label}</RunLabel><ProcessingPosition>{position}</ProcessingPosition>{extra}</ExtendedInfo>"
    return (
        server, *stat, rid, "UPDATE STATISTICS", "UPDATE_STATISTICS", ts(start),
        ts(end) if end else None, xml, error, message,
    )


@pytest.fixture
def log_frame(spark):
    def make(rows):
        return spark.createDataFrame(rows, SCHEMAS["command_log"])

    return make
