"""Statistics kept per partition, sampled ones, and the cache of refresh rows, on small rows built here."""

from __future__ import annotations

import random

import numpy as np
import pytest
from statwarden.plans.refresh_cache import CACHE_COLUMNS, read_cache, sweep_into_cache
from tests.conftest import refresh_row, start_row


def _table(spark, rows):
    return spark.createDataFrame(rows, "partition string, arrived timestamp_ntz, v double, name string")


def _log():
    rows = [start_row("s", "R", "2026-11-02 01:00:00", 1)]
    for i in range(2, 40):
        at, end = f"2026-11-{2 + i % 5:02d} 01:{i:02d}:00", f"2026-11-{2 + i % 5:02d} 02:{i:02d}:00"
        extra = f"<Rows>{i}</Rows><QSBoost>{i}.5</QSBoost><QSMemoryGrantKb/>"
        closed = refresh_row("s", "R", i, at, end, message="SKIPPED: no change" if i % 9 == 0 else None, extra=extra)
        rows += [refresh_row("s", "R", i, at, None, extra=extra), closed] if i % 3 == 0 else [closed]
    return rows


def test_cache_does_not_depend_on_how_the_log_arrived(spark, log_frame, tmp_path):
    log = _log()
    whole = sorted(map(tuple, sweep_into_cache(log_frame(log), f"{tmp_path}/whole").collect()))
    assert len(whole) == 34 and {r[CACHE_COLUMNS.index("table_rows")] for r in whole} == {r[5] for r in whole}
    for seed in range(3):
        random.seed(seed)
        # Open copies come first, as in a log that is extracted while refreshes run.
        order = sorted(range(len(log)), key=lambda k: (log[k][5] + random.randint(0, 20), k))
        cuts = sorted(random.sample(range(1, len(log)), 2)) + [len(log)]
        for cut in cuts:
            extract = [log[k] for k in order[:cut]]
            random.shuffle(extract)
            found = sweep_into_cache(log_frame(extract), f"{tmp_path}/{seed}")
        assert sorted(map(tuple, found.collect())) == whole
        files = len(found.inputFiles())
        assert sorted(map(tuple, sweep_into_cache(log_frame(log), f"{tmp_path}/{seed}").collect())) == whole
        assert len(read_cache(spark, f"{tmp_path}/{seed}").inputFiles()) <= files + 1


def test_older_cache_gains_columns_for_its_rows(spark, log_frame, tmp_path):
    log, cache = _log(), f"{tmp_path}/cache"
    sweep_into_cache(log_frame(log[:20]), cache, CACHE_COLUMNS[:-6])
    grown = sorted(map(tuple, sweep_into_cache(log_frame(log), cache).collect()))
    assert grown == sorted(map(tuple, sweep_into_cache(log_frame(log), f"{tmp_path}/new").collect()))
