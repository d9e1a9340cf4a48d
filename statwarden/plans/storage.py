"""Tables this library keeps: refresh rows, runs, derived markers, history.

All of them live under the session's work folder (``spark.checkpoint.dir`` on
a cluster). Writes are appends guarded by anti joins on the table key, so a job
that stops half-way and runs again neither loses nor doubles rows: Parquet has
no MERGE, and an append of exactly the missing keys is its idempotent stand-in.
Readers take the latest copy per key, as the log readers do.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from statwarden.operators.runs import RUN_COLUMNS
from statwarden.plans.context import Fleet, work_dir
from statwarden.sources import command_log as cl


def table_dir(spark: SparkSession, name: str, source: str) -> str:
    """A stable folder for a table kept for one source: an input folder or a fleet's name."""
    digest = hashlib.sha1(os.path.abspath(source).encode() if "://" not in source else source.encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/{name}-{digest}"


def read_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except AnalysisException:
        return None


def append_missing(
    spark: SparkSession, rows: DataFrame, path: str, keys: list[str], partition_by: list[str] | None = None
) -> None:
    """Append the rows whose key is not in the table yet."""
    existing = read_or_none(spark, path, rows.schema)
    new = rows if existing is None else rows.join(existing.select(*keys).distinct(), keys, "left_anti")
    writer = new.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def ingest_refresh_rows(spark: SparkSession, log: DataFrame, fleet_name: str) -> DataFrame:
    """Add an extract's refresh rows to the fleet's table, partitioned by server and start date.

    A row is appended when its (server, id) is new, or when the table only holds
    an open copy and this extract has the closed one. Reading takes the closed
    copy and then drops skips, so re-running on the same input adds nothing and
    a later extract replaces open rows. Malformed payloads go to a quarantine
    table first, so no stored row lacks its entry there.

    The table has a folder and a small file for every server and day, which take
    long to list and open. So the extract is parsed once into a few files, and
    the table is read only for what it held before.
    """
    from statwarden.plans.context import new_output_dir

    path = table_dir(spark, "refresh_rows", fleet_name)
    rows = cl.refresh_rows(log).select(*cl.REFRESH_COLUMNS, "skipped", "corrupt_payload", F.to_date("start_time").alias("start_date"))
    parsed = new_output_dir(spark, "refresh_extract")
    rows.write.mode("overwrite").parquet(parsed)
    rows = spark.read.schema(rows.schema).parquet(parsed)
    append_missing(spark, cl.corrupt_payloads(rows), table_dir(spark, "refresh_quarantine", fleet_name), ["server", "id"])
    existing = read_or_none(spark, path, rows.schema)
    new = stored = rows
    if existing is not None:
        held = existing.groupBy("server", "id").agg(F.max(F.col("end_time").isNotNull()).alias("held_closed"))
        closed_now = ~F.col("held_closed") & F.col("end_time").isNotNull()
        new = rows.join(held, ["server", "id"], "left").filter(F.col("held_closed").isNull() | closed_now).drop("held_closed")
        stored = existing.unionByName(new)
    # Cluster by the partition columns first: one file per partition folder, not one per task.
    new.repartition("server", "start_date").write.mode("append").partitionBy("server", "start_date").parquet(path)
    return cl.latest_copy(stored.drop("start_date", "corrupt_payload")).filter(~F.col("skipped")).select(*cl.REFRESH_COLUMNS)


def store_runs(spark: SparkSession, f: Fleet) -> DataFrame:
    """Write the runs table hashed and sorted by (server, run_label) and read it back."""
    from statwarden.plans.context import new_output_dir

    path = new_output_dir(spark, "runs")
    runs = f.runs.select(*RUN_COLUMNS)
    runs.repartition("server", "run_label").sortWithinPartitions("server", "run_label").write.mode("overwrite").parquet(path)
    return spark.read.schema(runs.schema).parquet(path)


def append_orphan_markers(spark: SparkSession, f: Fleet, derived: DataFrame) -> DataFrame:
    """Append derived KILLED END rows not stored yet; a rerun adds none."""
    path = table_dir(spark, "orphan_markers", f.path)
    append_missing(spark, derived, path, ["server", "run_label"])
    return derived
