"""Qualification, ordering, version order, the fleet report and leak audits, on rows made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import functions as F

from statwarden import config
from statwarden.operators import findings as fd
from statwarden.operators import ranking as rk
from statwarden.operators import runs as rn
from statwarden.operators import selection as se
from statwarden.operators.ordering import add_positions
from statwarden.plans import catalog, diagnostics, fleet_report
from tests.conftest import ts

KEY = "server string, database_name string, schema_name string, object_name string, statistics_name string"


def _statistics(spark, rows):
    """A catalog of one table each: name, changes, rows, rows without the filter, filter, last update, flag."""
    schema = f"{KEY}, modification_counter long, rows long, unfiltered_rows long, stat_filter string, last_updated timestamp_ntz, no_recompute boolean"
    made = [("s", "d", "dbo", r[0], "IX", *r[1:]) for r in rows]
    return spark.createDataFrame(made, schema).withColumns({"is_system": F.lit(False), "is_stretch": F.lit(False)})


def test_first_reason_that_holds_qualifies(spark):
    new, old = datetime(2026, 11, 30), datetime(2026, 11, 24)
    cat = _statistics(spark, [
        ("never", 0, 10, 10, None, None, False), ("empty", 0, 0, 0, None, None, False),
        ("drifted", 1, 10, 21, "[A]=1", new, False), ("near_drift", 1, 10, 20, "[A]=1", new, False),
        ("count", 5000, 10**9, 10**9, None, new, False), ("tier", 2500, 10_000, 10_000, None, new, True),
        ("below_tier", 2499, 10_000, 10_000, None, new, False), ("stale", 1, 10, 10, None, old, False),
        ("unchanged", 0, 10, 10, None, old, False),
    ])
    databases = spark.createDataFrame([("s", "d", False)], "server string, database_name string, is_system boolean")
    parts = cat.select(*se.TABLE_KEY, "rows")
    last = spark.createDataFrame([], f"{KEY}, last_refresh_start timestamp_ntz, logged_counter long")

    def due(**settings):
        df = se.qualify_statistics(cat, databases, parts, last, config.AS_OF, **settings)
        return {r.object_name: r.qualify_reason for r in df.collect()}

    assert due() == {"never": "NEVER_UPDATED", "drifted": "FILTERED_DRIFT", "count": "THRESHOLD", "tier": "TIERED", "stale": "STALE_HOURS"}
    assert due(no_recompute="ONLY") == {"tier": "TIERED"}
    assert due(filtered="ONLY") == {"drifted": "FILTERED_DRIFT"}
    assert "count" not in due(all_limits=True) and due(threshold=2500, all_limits=True)["tier"] == "THRESHOLD+TIERED"


def test_positions_of_a_hot_server_come_from_several_ranges(spark):
    rows = spark.range(5000).select(F.when(F.col("id") < 4900, "hot").otherwise("cold").alias("server"), "id")
    out = add_positions(rows, "server", [F.col("id").desc()], "n", {"upto": F.col("id")}).cache()
    assert out.filter("server = 'hot'").select(F.spark_partition_id()).distinct().count() > 1
    wrong = out.filter("(server = 'hot' AND n != 4900 - id) OR (server = 'cold' AND n != 5000 - id)")
    assert wrong.isEmpty() and out.agg(F.max("upto")).first()[0] == sum(range(4900))


def test_budget_skips_only_what_can_never_fit(spark):
    due = spark.createDataFrame(
        [("s", "d", "dbo", t, "IX", b, 1, e, False) for t, b, e in [("a", 9, 600), ("b", 8, 1001), ("c", 7, 400), ("d", 6, 1)]],
        f"{KEY}, boost long, modification_counter long, estimate_ms long, goes_first boolean",
    )
    placed = rk.preset_worklist(due, "QUERY_STORE", 1).orderBy("sequence").collect()
    assert [(r.object_name, r.in_budget) for r in placed] == [("a", True), ("b", False), ("c", True), ("d", False)]


def test_versions_compare_as_numbers_over_all_parts(spark):
    versions = ["3.11.2", "3.8", "3.8.0", "3.8.5", "3.8.5.2026.1", "2.9", "beta", None]
    runs = spark.createDataFrame([("s", str(i), v) for i, v in enumerate(versions)], "server string, run_label string, version string")
    out = {r.version: (r.version_order, r.from_2_15, r.from_3_8_5) for r in rn.version_keys(runs).collect()}
    assert out == {
        "2.9": (1, False, False), "3.8": (2, True, False), "3.8.0": (2, True, False), "3.8.5": (3, True, True),
        "3.8.5.2026.1": (4, True, True), "3.11.2": (5, True, True), "beta": (None, False, False), None: (None, False, False),
    }


def test_evidence_lists_servers_not_rows(spark):
    rows = [(f"s{i:02}", "INFO", "RUNS", "x", f"n={i}-{k}", "", "") for i in range(22) for k in range(3)]
    issue = fd.evidence_rollup(spark.createDataFrame(rows, fd.FINDING_COLUMNS)).first()
    assert (issue.servers, len(issue.server_evidence), issue.more) == (22, 20, 2)
    assert issue.server_evidence[1] == "s01: n=1-0 (and 2 more)"


def test_report_holds_the_rows_of_every_check(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    counts = {r.finding: r["count"] for r in fleet_report.findings(spark, folder).groupBy("finding").count().collect()}
    for check in config.FINDING_CATEGORIES:
        assert counts.get(check, 0) == getattr(diagnostics, check)(spark, folder).count(), check


def test_shared_results_keep_no_real_name(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    assert fleet_report.audit_tokens(spark, folder).filter("issue = 'LEAK' AND object_type IN ('SERVER', 'TABLE')").isEmpty()


def test_presets_and_their_overrides_give_a_numbered_worklist(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    due = catalog.qualify_statistics(spark, folder).count()
    for preset in config.PRESETS:
        work = catalog.write_worklist(spark, folder, preset)
        assert work.count() == due if config.PRESETS[preset].tiered is not False else True
        assert work.groupBy("server").agg(F.max("sequence").alias("last"), F.count("*").alias("n")).where("last != n").isEmpty()
    assert catalog.write_worklist(spark, folder, "NIGHTLY", sample_pct=100).where("command NOT LIKE '%WITH FULLSCAN'").isEmpty()


def test_every_check_has_a_remedy():
    assert set(config.CHECK_SEVERITIES) | set(config.FINDING_CATEGORIES) <= set(fd.RECOMMENDATIONS) | {"version_skew", "time_limit_drift"}


def test_digest_begins_with_what_matters_most(spark):
    found = spark.createDataFrame([("s", "INFO", "a"), ("s", "WARNING", "b"), ("s", "CRITICAL", "c"), ("s", "INFO", "d")], "server string, severity string, finding string")
    ranked = spark.createDataFrame([("s", "x", 3), ("s", "y", 1), ("s", "z", 2)], "server string, database_name string, workload_rank int")
    dated = spark.createDataFrame([("s", f"R{i}", ts(f"2026-11-0{i} 01:00:00")) for i in range(1, 4)], "server string, run_label string, start_time timestamp_ntz")
    digest = {r.result_set: r for r in fd.server_digest({"findings": found, "positions": ranked, "changes": dated}, 2).collect()}
    first = {name: [list(json.loads(x).values()) for x in r.rows] for name, r in digest.items()}
    assert [x[1] for x in first["findings"]] == ["c", "b"] and digest["findings"].omitted == 2
    assert [x[0] for x in first["positions"]] == ["y", "z"] and [x[0] for x in first["changes"]] == ["R3", "R2"]


def test_only_statistics_without_a_fresh_score_are_scored(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    cached = catalog.cached_workload_boost(spark, folder)
    counts = {r["source"]: r["count"] for r in cached.groupBy("source").count().collect()}
    assert counts["CACHE"] > 0 and sum(counts.values()) == catalog.fleet(spark, folder).catalog.count()
    computed = cached.where("source = 'COMPUTED'").drop("source")
    whole = catalog.workload_boost(spark, folder).select(*computed.columns[:-1], F.col("boost").cast("double"))
    assert computed.exceptAll(whole).isEmpty()
