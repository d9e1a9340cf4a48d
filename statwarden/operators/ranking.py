"""Ranking candidates, estimating refresh time and choosing sample rates.

Rankings are per server, so they use a window partitioned by server over
statistic-level rows (one per catalog statistic, not per log row). Everything
feeding them is aggregated per statistic first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statwarden.functions.columns import like_any_ci
from statwarden.operators.ordering import add_positions

STAT_KEY = ["server", "database_name", "schema_name", "object_name", "statistics_name"]
TABLE_KEY = ["server", "database_name", "schema_name", "object_name"]


def order_columns(order: str):
    o = order.upper()
    if o == "MODIFICATION_COUNTER":
        return [F.col("modification_counter").desc_nulls_last()]
    if o == "ROWS":
        return [F.col("rows").desc_nulls_last()]
    if o == "PAGE_COUNT":
        return [F.col("page_count").desc_nulls_last()]
    if o == "DAYS_STALE":
        return [F.col("last_updated").asc_nulls_first()]
    if o == "QUERY_STORE":
        return [F.col("boost").desc_nulls_last(), F.col("modification_counter").desc_nulls_last()]
    if o == "FILTERED_DRIFT":
        return [F.col("ratio").desc_nulls_last()]
    if o == "MODIFICATION_VELOCITY":
        return [F.col("velocity").desc_nulls_last()]
    if o == "AUTO_CREATED":
        return [F.col("auto_created").asc(), F.col("modification_counter").desc_nulls_last()]
    if o == "RANDOM":
        return [F.md5(F.concat_ws("|", *STAT_KEY))]
    raise ValueError(f"unknown order {order}")


def rank_candidates(
    candidates: DataFrame, critical_patterns: list[str] | None = None, order: str = "MODIFICATION_COUNTER"
) -> DataFrame:
    """Rank per server: critical tables first (when patterns are given), then the order, then the key."""
    crit = like_any_ci("object_name", critical_patterns or [])
    df = candidates.withColumn("is_critical", crit)
    return add_positions(df, "server", [F.col("is_critical").desc(), *order_columns(order), *map(F.col, STAT_KEY[1:])], "rank")


def ascending_key_boost(catalog: DataFrame) -> DataFrame:
    """Rank modified statistics with those on ever-growing keys first: their newest values are in no histogram yet."""
    df = catalog.filter(F.col("modification_counter") > 0).select(
        *STAT_KEY, "modification_counter", F.coalesce("is_ascending", F.lit(False)).alias("boosted")
    )
    return add_positions(df, "server", [F.col("boosted").desc(), F.col("modification_counter").desc(), *map(F.col, STAT_KEY[1:])], "rank")


def preset_worklist(due: DataFrame, order: str, time_limit_s: int | None) -> DataFrame:
    """Number the statistics due on each server and mark what fits the time budget.

    ``due`` has ``estimate_ms``. A statistic that alone exceeds the budget is
    left out of it and takes no time from the others.
    """
    limit = F.lit(None).cast("bigint") if time_limit_s is None else F.lit(time_limit_s * 1000).cast("bigint")
    possible = F.coalesce(F.col("estimate_ms") <= limit, F.lit(True))
    by = [F.col("goes_first").desc(), *order_columns(order), *map(F.col, STAT_KEY[1:])]
    placed = add_positions(due, "server", by, "sequence", {"planned_ms": F.when(possible, F.col("estimate_ms")).otherwise(0)})
    return placed.withColumn("in_budget", possible & F.coalesce(F.col("planned_ms") <= limit, F.lit(True)))


def estimate_duration(refresh: DataFrame, last_n: int = 10) -> DataFrame:
    """Longest of each statistic's last ``last_n`` successful timed refreshes."""
    ok = refresh.filter(F.col("end_time").isNotNull() & ~F.col("failed") & F.col("duration_ms").isNotNull())
    w = Window.partitionBy(*STAT_KEY).orderBy(F.col("start_time").desc(), F.col("id").desc())
    return (
        ok.withColumn("rn", F.row_number().over(w))
        .filter(F.col("rn") <= last_n)
        .groupBy(*STAT_KEY)
        .agg(F.max("duration_ms").alias("estimate_ms"), F.count(F.lit(1)).cast("int").alias("samples"))
    )


def rank_tables(ranked: DataFrame, estimates: DataFrame) -> DataFrame:
    df = ranked.join(estimates.select(*STAT_KEY, "estimate_ms"), STAT_KEY, "left")
    t = df.groupBy(*TABLE_KEY).agg(
        F.min("rank").alias("best_rank"),
        F.sum(F.coalesce("estimate_ms", F.lit(0))).cast("bigint").alias("total_estimate_ms"),
    )
    return add_positions(t, "server", [F.col("best_rank"), F.col("total_estimate_ms").desc(), *map(F.col, TABLE_KEY[1:])], "table_rank")


def budget_coverage(ranked: DataFrame, estimates: DataFrame, time_limit_s: int | None, batch_limit: int | None = None) -> DataFrame:
    """Mark the ranked prefix that fits the budget; statistics larger than it are deferred."""
    budget_ms = None if time_limit_s is None else time_limit_s * 1000
    df = ranked.join(estimates.select(*STAT_KEY, "estimate_ms"), STAT_KEY, "left").withColumn(
        "estimate_ms", F.coalesce("estimate_ms", F.lit(0)).cast("bigint")
    )
    deferred = F.lit(False) if budget_ms is None else F.col("estimate_ms") > budget_ms
    df = df.withColumn("deferred", deferred)
    taken = {"cumulative_ms": F.when(~F.col("deferred"), F.col("estimate_ms")).otherwise(0), "_taken": F.when(~F.col("deferred"), 1).otherwise(0)}
    df = add_positions(df, "server", [F.col("rank"), *map(F.col, STAT_KEY[1:])], "_position", taken).drop("_position")
    fits = ~F.col("deferred")
    if budget_ms is not None:
        fits = fits & (F.col("cumulative_ms") <= budget_ms)
    if batch_limit is not None:
        fits = fits & (F.col("_taken") <= batch_limit)
    return df.withColumn("fits", fits).drop("_taken")


def remaining_backlog(ranked: DataFrame, latest: DataFrame, refresh: DataFrame, cap: int = 500) -> DataFrame:
    """Candidates the latest run did not reach, at most ``cap`` listed, with a truncation flag."""
    done = refresh.join(latest.select("server", "run_label"), ["server", "run_label"], "left_semi").select(*STAT_KEY).distinct()
    left = ranked.join(latest.select("server", "run_label"), "server").join(done, STAT_KEY, "left_anti")
    left = add_positions(left, "server", [F.col("rank"), *map(F.col, STAT_KEY[1:])], "pos")
    name = F.concat_ws(".", *STAT_KEY[1:])
    agg = left.groupBy("server", "run_label").agg(
        F.count(F.lit(1)).alias("remaining_count"),
        F.array_sort(F.collect_list(F.when(F.col("pos") <= cap, F.struct("pos", name.alias("n"))))).alias("s"),
    )
    out = agg.select(
        "server", "run_label", "remaining_count", (F.col("remaining_count") > cap).alias("truncated"),
        F.transform("s", lambda x: x["n"]).alias("stats"),
    )
    empty = latest.select("server", "run_label").join(agg.select("server"), "server", "left_anti").select(
        "server", "run_label", F.lit(0).cast("bigint").alias("remaining_count"), F.lit(False).alias("truncated"),
        F.array().cast("array<string>").alias("stats"),
    )
    return out.unionByName(empty)


def slow_statistics(refresh: DataFrame, minutes: int = 10) -> DataFrame:
    ok = refresh.filter(F.col("end_time").isNotNull() & ~F.col("failed"))
    return ok.groupBy(*STAT_KEY).agg(F.max("duration_ms").alias("max_ms")).filter(F.col("max_ms") > minutes * 60_000)


def adaptive_sample(
    catalog: DataFrame, refresh: DataFrame, minutes: int = 10, percent: float = 10.0,
    large_rows: int = 100_000_000, sampled_cap: int = 10_000_000,
) -> DataFrame:
    slow = slow_statistics(refresh, minutes).select(*STAT_KEY)
    rate = F.when(F.col("rows") > large_rows, F.lit(100.0) * sampled_cap / F.col("rows")).otherwise(F.lit(percent))
    return catalog.join(slow, STAT_KEY, "left_semi").select(*STAT_KEY, "rows", rate.cast("double").alias("sample_pct"))


def first_scan_cap(catalog: DataFrame, partitions: DataFrame, refresh: DataFrame, cap_rows: int = 50_000_000) -> DataFrame:
    ok = refresh.filter(F.col("end_time").isNotNull() & ~F.col("failed")).select(*STAT_KEY).distinct()
    tables = partitions.groupBy(*TABLE_KEY).agg(F.sum("rows").alias("part_rows"))
    df = catalog.join(ok, STAT_KEY, "left_anti").join(tables, TABLE_KEY, "left")
    size = F.coalesce(F.col("rows"), F.col("part_rows"))
    return (
        df.withColumn("size", size.cast("bigint"))
        .filter(F.col("size") > cap_rows)
        .select(*STAT_KEY, "size", F.greatest(F.lit(1.0), F.lit(100.0) * cap_rows / F.col("size")).alias("sample_pct"))
    )


def resolve_sample_rate(catalog: DataFrame, critical_patterns: list[str], slow: DataFrame, first: DataFrame) -> DataFrame:
    """One rate per statistic: critical, then slow, then first scan, then persisted, else automatic."""
    df = (
        catalog.join(slow.select(*STAT_KEY, F.col("sample_pct").alias("slow_pct")), STAT_KEY, "left")
        .join(first.select(*STAT_KEY, F.col("sample_pct").alias("first_pct")), STAT_KEY, "left")
        .withColumn("crit", like_any_ci("object_name", critical_patterns))
        .withColumn("is_slow", F.col("slow_pct").isNotNull() | F.lit(False))
    )
    source = (
        F.when(F.col("crit"), F.lit("CRITICAL"))
        .when(F.col("slow_pct").isNotNull(), F.lit("SLOW"))
        .when(F.col("first_pct").isNotNull(), F.lit("FIRST_SCAN"))
        .when(F.col("persisted_sample_pct").isNotNull(), F.lit("PERSISTED"))
        .otherwise(F.lit("AUTO"))
    )
    pct = (
        F.when(F.col("crit"), F.lit(100.0))
        .when(F.col("slow_pct").isNotNull(), F.col("slow_pct"))
        .when(F.col("first_pct").isNotNull(), F.col("first_pct"))
        .otherwise(F.col("persisted_sample_pct"))
    )
    return df.select(*STAT_KEY, source.alias("source"), pct.cast("double").alias("sample_pct"))
