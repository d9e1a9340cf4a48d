"""Physical-plan properties of the join-heavy jobs: no cartesian products, no
nested-loop joins, and no Python UDFs in batch plans."""

from __future__ import annotations

import os

import pytest

from statwarden.plans import catalog, diagnostics, trace

JOBS = [
    diagnostics.critical_no_match, diagnostics.overlapping_runs, diagnostics.worker_groups,
    diagnostics.silent_noop_run, diagnostics.denied_runs, diagnostics.lock_timeout_ineffective,
    catalog.forced_plans_at_risk, catalog.mop_up_candidates, catalog.workload_boost, catalog.maintenance_worklist,
    trace.spill_attribution, trace.pair_statements, trace.context_tags,
]
BANNED = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_has_no_pair_explosion_or_python(spark, data_dir, job):
    df = job(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [b for b in BANNED if b in plan]
