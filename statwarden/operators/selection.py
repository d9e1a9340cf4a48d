"""Selecting and qualifying statistics for refresh, from the catalog snapshot.

The catalog has one row per statistic. Joins to the log go through small
per-statistic aggregates (the latest successful refresh of each statistic),
keyed by the full statistic key, schema included, so two tables of the same
name in different schemas keep separate histories.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statwarden.functions.columns import hours_between, like_any_ci, millis_between, ntz
from statwarden.operators.ordering import add_positions

STAT_KEY = ["server", "database_name", "schema_name", "object_name", "statistics_name"]
TABLE_KEY = ["server", "database_name", "schema_name", "object_name"]


def _keyword(token: str) -> Column | None:
    t = token.upper()
    if t == "USER_DATABASES":
        return ~F.col("is_system")
    if t == "SYSTEM_DATABASES":
        return F.col("is_system")
    if t == "ALL_DATABASES":
        return F.lit(True)
    if t == "AVAILABILITY_GROUP_DATABASES":
        return F.col("in_availability_group")
    return None


def select_databases(databases: DataFrame, spec: str) -> DataFrame:
    """Resolve a selection spec: keywords, LIKE patterns and ``-pattern`` exclusions.

    Matching ignores case; an exclusion wins over any inclusion.
    """
    include, exclude = F.lit(False), F.lit(False)
    for raw in spec.split(","):
        token = raw.strip()
        if not token:
            continue
        if token.startswith("-"):
            exclude = exclude | like_any_ci("database_name", [token[1:].strip()])
            continue
        kw = _keyword(token)
        include = include | (kw if kw is not None else like_any_ci("database_name", [token]))
    return (
        databases.filter(F.coalesce(include, F.lit(False)) & ~F.coalesce(exclude, F.lit(False)))
        .select("server", "database_name")
        .distinct()
    )


def filter_objects(
    catalog: DataFrame,
    exclude_tables: list[str] | None = None,
    exclude_stats: list[str] | None = None,
    tables: list[str] | None = None,
    drop_columnstore: list[str] | None = None,
) -> DataFrame:
    """Statistics maintenance may touch: no system or Stretch tables, exclusions applied."""
    c = ~F.col("is_system") & ~F.col("is_stretch")
    if tables:
        c = c & like_any_ci("object_name", tables)
    if exclude_tables:
        c = c & ~like_any_ci("object_name", exclude_tables)
    if exclude_stats:
        c = c & ~like_any_ci("statistics_name", exclude_stats)
    if drop_columnstore:
        c = c & ~F.coalesce(F.col("columnstore_kind").isin(*drop_columnstore), F.lit(False))
    return catalog.filter(c)


def filtered_drift(catalog: DataFrame, factor: float = 2.0) -> DataFrame:
    ratio = F.when(F.col("rows") != 0, F.col("unfiltered_rows") / F.col("rows"))
    return catalog.filter(F.col("stat_filter").isNotNull()).select(
        *STAT_KEY, ratio.alias("ratio"), F.coalesce(ratio > factor, F.lit(False)).alias("drifted")
    )


def last_success(refresh: DataFrame) -> DataFrame:
    """Per statistic, its latest successful refresh (by start time, then id)."""
    ok = refresh.filter(F.col("end_time").isNotNull() & ~F.col("failed"))
    return ok.groupBy(*STAT_KEY).agg(
        F.max_by(F.struct("start_time", "id", "modification_counter"), F.struct("start_time", "id")).alias("last")
    ).select(
        *STAT_KEY,
        F.col("last.start_time").alias("last_refresh_start"),
        F.col("last.modification_counter").alias("logged_counter"),
    )


def effective_counter(catalog: DataFrame, last: DataFrame) -> DataFrame:
    """Modifications since the last logged refresh; the raw counter without history or after a reset."""
    df = catalog.join(last, STAT_KEY, "left")
    cat = F.coalesce(F.col("modification_counter"), F.lit(0)).cast("bigint")
    eff = F.when(
        F.col("logged_counter").isNotNull() & (F.col("logged_counter") <= cat), cat - F.col("logged_counter")
    ).otherwise(cat)
    return df.withColumn("catalog_counter", cat).withColumn("effective_counter", eff)


def modification_velocity(counters: DataFrame, as_of: datetime) -> DataFrame:
    hours = hours_between("last_refresh_start", ntz(as_of))
    return counters.select(
        *STAT_KEY, "effective_counter", hours.alias("hours"),
        F.when(hours != 0, F.col("effective_counter") / hours).alias("velocity"),
    )


def table_rows(partitions: DataFrame) -> DataFrame:
    return partitions.groupBy(*TABLE_KEY).agg(F.sum("rows").alias("table_rows"))


def qualify_never_updated(catalog: DataFrame, partitions: DataFrame) -> DataFrame:
    return (
        catalog.filter(F.col("last_updated").isNull())
        .join(table_rows(partitions), TABLE_KEY, "left")
        .withColumn("table_rows", F.coalesce("table_rows", F.lit(0)).cast("bigint"))
        .filter(F.col("table_rows") > 0)
        .select(*STAT_KEY, "table_rows")
    )


def tier_limit(rows: Column) -> Column:
    """Changes after which a table of that many rows is due: a base of 500 and a share that falls with its size."""
    n = F.coalesce(rows, F.lit(0)).cast("double")
    share = F.when(n <= 500, 0.0).when(n <= 10_000, 0.20).when(n <= 100_000, 0.15).when(n <= 1_000_000, 0.10).otherwise(0.05)
    return F.lit(500.0) + n * share


def qualify_statistics(
    catalog: DataFrame, databases: DataFrame, partitions: DataFrame, last: DataFrame, as_of: datetime, *,
    threshold: int | None = 5000, change_pct: float | None = None, tiered: bool = True, all_limits: bool = False,
    stale_hours: int | None = 168, drift_factor: float = 2.0, no_recompute: str = "BOTH", filtered: str = "INCLUDE",
) -> DataFrame:
    """Statistics due for refresh, each with the first reason that holds.

    The limits on changes are a count, a percentage of the rows and the tier of
    the table's size; one of them is enough, or ``all_limits`` that are set must
    be reached. ``no_recompute`` is ``ONLY``, ``NONE`` or ``BOTH``. ``filtered``
    is ``INCLUDE``, ``EXCLUDE``, ``ONLY`` or ``DRIFTED_FIRST``, for which
    ``goes_first`` marks the statistics to put ahead. Catalog columns stay.
    """
    modes = {"BOTH": F.lit(True), "NONE": ~F.col("no_recompute"), "ONLY": F.col("no_recompute")}
    has_filter = F.col("stat_filter").isNotNull()
    kinds = {"INCLUDE": F.lit(True), "DRIFTED_FIRST": F.lit(True), "EXCLUDE": ~has_filter, "ONLY": has_filter}
    user_dbs = databases.filter(~F.col("is_system")).select("server", "database_name").distinct()
    scope = filter_objects(catalog).filter(modes[no_recompute] & kinds[filtered]).join(user_dbs, ["server", "database_name"], "left_semi")
    df = effective_counter(scope, last).join(table_rows(partitions), TABLE_KEY, "left")

    changes = F.col("effective_counter")
    limits = []
    if threshold is not None:
        limits.append(("THRESHOLD", changes >= threshold))
    if change_pct is not None:
        limits.append(("PERCENT", changes >= F.coalesce("rows", F.lit(0)) * change_pct / 100))
    if tiered:
        limits.append(("TIERED", changes >= tier_limit(F.col("rows"))))
    if all_limits and limits:
        reached = F.lit(True)
        for _, c in limits:
            reached = reached & c
        limits = [("+".join(name for name, _ in limits), reached)]
    drifted = has_filter & F.coalesce((F.col("rows") != 0) & (F.col("unfiltered_rows") / F.nullif("rows", F.lit(0)) > drift_factor), F.lit(False))
    reason = F.when(F.col("last_updated").isNull() & (F.col("table_rows") > 0), F.lit("NEVER_UPDATED"))
    for name, c in [("FILTERED_DRIFT", drifted), *limits]:
        reason = reason.when((changes > 0) & c, F.lit(name))
    if stale_hours is not None:
        reason = reason.when((changes > 0) & (F.col("last_updated") <= ntz(as_of - timedelta(hours=stale_hours))), F.lit("STALE_HOURS"))
    df = df.withColumn("qualify_reason", reason).withColumn("goes_first", drifted & F.lit(filtered == "DRIFTED_FIRST"))
    return df.filter(F.col("qualify_reason").isNotNull())


def select_named_stats(catalog: DataFrame, references: str, exclude_stats: list[str] | None = None) -> DataFrame:
    """Statistics named as ``schema.table.statistic``, however few changes they have.

    Exclusions hold for them too, and so does the flag that forbids recomputing.
    """
    named = F.lit(False)
    for reference in references.split(","):
        parts = [p.strip().lower() for p in reference.split(".")]
        if len(parts) == 3:
            same = [F.lower(c) == p for c, p in zip(["schema_name", "object_name", "statistics_name"], parts)]
            named = named | (same[0] & same[1] & same[2])
    allowed = ~F.col("no_recompute") & ~like_any_ci("statistics_name", exclude_stats or [])
    return catalog.filter(named & allowed).select(*STAT_KEY)


def tag_critical(catalog: DataFrame, patterns: list[str]) -> DataFrame:
    return catalog.select(*STAT_KEY, like_any_ci("object_name", patterns).alias("is_critical"))


def catalog_advisories(catalog: DataFrame, wide_columns: int = 8) -> DataFrame:
    checks = [
        ("ROW_LEVEL_SECURITY", F.col("has_rls")),
        ("WIDE_STATISTIC", F.col("column_count") > wide_columns),
        (
            "FILTER_MISMATCH",
            F.col("stat_filter").isNotNull() & ~F.col("stat_filter").eqNullSafe(F.col("index_filter")),
        ),
        ("COLUMNSTORE", F.col("columnstore_kind").isNotNull()),
        ("COMPUTED_COLUMN", F.col("has_computed")),
    ]
    flags = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in checks]))
    return catalog.select(*STAT_KEY, F.explode(flags).alias("advisory"))


def mop_up_candidates(catalog: DataFrame, runs: DataFrame, refresh: DataFrame, min_seconds: int = 60) -> DataFrame:
    """Per server's latest mop-up run with time left: modified statistics it has not refreshed."""
    w = Window.partitionBy("server").orderBy(F.col("start_time").desc(), F.col("run_label").desc())
    latest = (
        runs.filter((F.col("mop_up") == F.lit(True)) & F.col("has_end"))
        .withColumn("rn", F.row_number().over(w))
        .filter("rn = 1")
    )
    left_s = F.col("time_limit_s") - millis_between("start_time", "end_time") / F.lit(1000.0)
    chosen = latest.filter(F.col("time_limit_s").isNull() | (left_s >= min_seconds)).select("server", "run_label")
    done = refresh.join(chosen, ["server", "run_label"], "left_semi").select(*STAT_KEY, "run_label")
    cand = catalog.filter(F.col("modification_counter") > 0).join(chosen, "server")
    return cand.join(done, STAT_KEY + ["run_label"], "left_anti").select(*STAT_KEY, "run_label")


def qualification_counts(refresh: DataFrame) -> DataFrame:
    return refresh.groupBy("server", "qualify_reason").agg(F.count(F.lit(1)).alias("refreshes"))


def bracket(name: Column) -> Column:
    """Quote an identifier in brackets, doubling any closing bracket."""
    return F.concat(F.lit("["), F.replace(name, F.lit("]"), F.lit("]]")), F.lit("]"))


def refresh_command(sample_pct: Column | None = None) -> Column:
    target = F.concat_ws(".", bracket(F.col("database_name")), bracket(F.col("schema_name")), bracket(F.col("object_name")))
    cmd = F.concat(F.lit("UPDATE STATISTICS "), target, F.lit(" ("), bracket(F.col("statistics_name")), F.lit(")"))
    if sample_pct is None:
        return cmd
    return F.when(sample_pct.isNull(), cmd).otherwise(
        F.concat(cmd, F.when(sample_pct >= 100, F.lit(" WITH FULLSCAN")).otherwise(
            F.concat(F.lit(" WITH SAMPLE "), sample_pct.cast("string"), F.lit(" PERCENT"))
        ))
    )


def maintenance_worklist(
    catalog: DataFrame, databases: DataFrame, partitions: DataFrame, last: DataFrame, threshold: int = 5000
) -> DataFrame:
    """Qualifying statistics in refresh order, one refresh command each."""
    user_dbs = databases.filter(~F.col("is_system")).select("server", "database_name").distinct()
    cand = (
        catalog.filter(~F.col("is_system") & ~F.col("is_stretch") & ~F.col("no_recompute"))
        .join(user_dbs, ["server", "database_name"], "left_semi")
    )
    counters = effective_counter(cand, last).join(table_rows(partitions), TABLE_KEY, "left")
    reason = F.when(
        F.col("last_updated").isNull() & (F.coalesce("table_rows", F.lit(0)) > 0), F.lit("NEVER_UPDATED")
    ).when(F.col("effective_counter") >= threshold, F.lit("THRESHOLD"))
    q = counters.withColumn("qualify_reason", reason).filter(F.col("qualify_reason").isNotNull())
    order = [F.col("qualify_reason") != "NEVER_UPDATED", F.col("effective_counter").desc(), *map(F.col, STAT_KEY[1:])]
    numbered = add_positions(q.select(*STAT_KEY, "effective_counter", "qualify_reason", refresh_command().alias("command")), "server", order, "sequence")
    return numbered.select(*STAT_KEY, "effective_counter", "qualify_reason", "sequence", "command")
