"""Spark jobs against independent reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import math
import os
from datetime import datetime

import duckdb
import pytest

from statwarden.oracles import JOBS, ORACLES

TABLES = [
    "command_log", "stat_catalog", "partitions", "databases", "trace_events", "wait_map", "plans",
    "plan_runtime", "plan_waits", "plan_deps", "plan_feedback", "plans_before", "inventory", "lineitem",
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} folder")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    expected = con.execute(ORACLES[name])
    cols = [d[0] for d in expected.description]
    want = _rows(expected.fetchall())
    got_df = JOBS[name](spark, path).select(*cols)
    got = _rows([tuple(r) for r in got_df.collect()])
    assert len(got) == len(want)
    assert got == want
