"""A lasting cache of parsed refresh rows, so that a sweep parses only what is new.

The cache is a Parquet table that only grows. A row is parsed again when its
cached copy was still open, or was written before the cache had all of today's
columns; the later copy then counts. Skips are kept, too, as a row first seen
open can turn out to be one, but they are left out when the cache is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statwarden import config
from statwarden.plans.context import Fleet
from statwarden.plans.diagnostics import INGEST_COMMAND_LOG_SQL, _xml_field
from statwarden.plans.storage import read_or_none, table_dir
from statwarden.sources import command_log as cl

ADDED_COLUMNS = ["table_rows", "qs_plan_count", "qs_boost", "qs_executions", "qs_memory_grant_kb", "qs_tempdb_pages"]
CACHE_COLUMNS = [*cl.REFRESH_COLUMNS, *ADDED_COLUMNS]


def read_cache(spark: SparkSession, cache: str, columns: list[str] = CACHE_COLUMNS) -> DataFrame:
    """The cached refresh rows, one per (server, id): the closed copy, and of equal ones the one with most columns."""
    stored = spark.read.option("mergeSchema", "true").parquet(cache).drop("start_date")
    rest = [c for c in stored.columns if c not in ("server", "id")]
    order = F.struct(F.col("end_time").isNotNull(), "columns")
    latest = stored.groupBy("server", "id").agg(F.max_by(F.struct(*rest), order).alias("row")).select("server", "id", "row.*")
    return latest.where(~F.col("skipped")).select(*columns)


def sweep_into_cache(log: DataFrame, cache: str, columns: list[str] = CACHE_COLUMNS) -> DataFrame:
    """Add a log extract to the cache and return the cache.

    ``columns`` are those the cache should have; a cache written with fewer
    gains the others, also for its earlier rows if the extract still has them.
    Only the days that the extract covers are compared with the cache.
    """
    spark = log.sparkSession
    rows = log.where(F.col("command_type") == config.REFRESH)
    held = read_or_none(spark, cache)
    if held is not None:
        span = rows.agg(F.to_date(F.min("start_time")).alias("first"), F.to_date(F.max("start_time")).alias("last")).first()
        known = held.where(F.col("start_date").between(span["first"], span["last"])).groupBy("server", "id").agg(
            F.max(F.col("end_time").isNotNull()).alias("closed"), F.max("columns").alias("held_columns")
        )
        news = F.isnull("closed") | (~F.col("closed") & F.col("end_time").isNotNull()) | (F.col("held_columns") < len(columns))
        rows = rows.join(known, ["server", "id"], "left").where(news).select(*log.columns)
    parsed = cl.refresh_rows(rows).withColumnRenamed("rows", "table_rows")
    kept = parsed.select(*columns, "skipped", F.lit(len(columns)).alias("columns"), F.to_date("start_time").alias("start_date"))
    kept.repartition("start_date").write.mode("append").partitionBy("start_date").parquet(cache)
    return read_cache(spark, cache, columns)


def refresh_update_cache(spark: SparkSession, path: str, fleet_name: str | None = None) -> DataFrame:
    """Every refresh attempt of the log with all its payload fields, parsed once and served from the cache later.

    Extracts in different folders share a cache when given one ``fleet_name``.
    """
    return sweep_into_cache(Fleet(spark, path).log, table_dir(spark, "refresh_cache", fleet_name or path))


_ADDED_SQL = ", ".join(
    f"{_xml_field(tag, kind)} AS {name}"
    for tag, kind, name in [
        ("Rows", "BIGINT", "table_rows"), ("QSPlanCount", "INTEGER", "qs_plan_count"), ("QSBoost", "DOUBLE", "qs_boost"),
        ("QSExecutions", "BIGINT", "qs_executions"), ("QSMemoryGrantKb", "BIGINT", "qs_memory_grant_kb"), ("QSTempdbPages", "BIGINT", "qs_tempdb_pages"),
    ]
)
REFRESH_UPDATE_CACHE_SQL = INGEST_COMMAND_LOG_SQL.replace("AS is_heap\n", f"AS is_heap, {_ADDED_SQL}\n")
