"""The tables of one fleet folder, and the derived tables every job shares.

Most jobs read the same two derived tables: refresh attempts and runs. Building
them means a shuffle of the whole log and XML parsing, so a ``Fleet`` builds
each once per Spark session and writes it as a Parquet table under the work
folder (``spark.checkpoint.dir`` when the cluster names one), then reads it
back. That cuts the lineage: later plans start from a file scan with pruning
and pushdown, and a lost executor never forces the log to be parsed again.
"""

from __future__ import annotations

import os
import tempfile
import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from statwarden import config
from statwarden.operators import runs as run_ops
from statwarden.sources import command_log as cl
from statwarden.sources.tables import read_table

_lock = threading.Lock()
_fleets: dict[tuple[str, str, datetime], "Fleet"] = {}
_BROADCAST_LIMIT = "spark.sql.autoBroadcastJoinThreshold"
JOBS_AT_ONCE = 4
_limited: dict[SparkSession, list] = {}


def work_dir(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints this library writes.

    Uses ``spark.checkpoint.dir`` when set; otherwise (local runs and tests)
    takes a new private folder and records it as the checkpoint directory.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    with _lock:
        conf = spark.conf.get("spark.checkpoint.dir", None)
        if conf:
            return conf.rstrip("/")
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
        path = tempfile.mkdtemp(prefix="statwarden-")
        spark.conf.set("spark.checkpoint.dir", path)
        spark.sparkContext.setCheckpointDir(os.path.join(path, "rdd-checkpoints"))
        return path


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's output under the work folder."""
    base = work_dir(spark)
    if base.startswith("file:") or "://" not in base:
        local = base.removeprefix("file:")
        os.makedirs(local, exist_ok=True)
        return tempfile.mkdtemp(prefix=f"{name}-", dir=local)
    from uuid import uuid4

    return f"{base}/{name}-{uuid4().hex}"


@contextmanager
def small_broadcasts(spark: SparkSession, limit: str = "1m") -> Iterator[None]:
    """Meanwhile, joins send only tables under ``limit`` to the driver and on to all tasks.

    One job can join dozens of tables that grow with the log, and each passes the
    driver. The session's own limit returns when the last job of several ends.
    """
    with _lock:
        uses = _limited.setdefault(spark, [0, spark.conf.get(_BROADCAST_LIMIT)])
        uses[0] += 1
        if uses[0] == 1 and uses[1] != "-1":
            spark.conf.set(_BROADCAST_LIMIT, limit)
    try:
        yield
    finally:
        with _lock:
            uses[0] -= 1
            if not uses[0]:
                spark.conf.set(_BROADCAST_LIMIT, _limited.pop(spark)[1])


class Fleet:
    """Lazy access to the tables of one folder and the shared derived tables."""

    def __init__(self, spark: SparkSession, path: str, as_of: datetime = config.AS_OF):
        self.spark = spark
        self.path = path
        self.as_of = as_of
        self.window_start = config.window_start(as_of)
        self._memo: dict[str, DataFrame] = {}

    def store(self, name: str, *parts: DataFrame) -> DataFrame:
        """Write a derived table, or several with the same columns as one, to the work folder and read it back.

        The read-back plan is a plain file scan: it keeps later plans short,
        survives lost executors without recomputation, and gets column pruning
        and filter pushdown like any input table. Each part is a job of its own,
        as every task of a union would report to the driver on the plans of all.
        """
        out = new_output_dir(self.spark, name.replace(":", "_"))
        folders = [f"{out}/{k}" for k in range(len(parts))]
        with small_broadcasts(self.spark), ThreadPoolExecutor(JOBS_AT_ONCE) as pool:
            list(pool.map(lambda part, folder: part.write.parquet(folder), parts, folders))
        return self.spark.read.schema(parts[0].schema).parquet(*folders)

    def memo(self, name: str, build) -> DataFrame:
        """Build a shared result, or a list of its parts, once per session and store it."""
        with _lock:
            df = self._memo.get(name)
        if df is None:
            built = build()
            df = self.store(name, *(built if isinstance(built, list) else [built]))
            with _lock:
                df = self._memo.setdefault(name, df)
        return df

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path, name)

    @cached_property
    def log(self) -> DataFrame:
        return self.table("command_log")

    @cached_property
    def refresh(self) -> DataFrame:
        """Refresh attempts, persisted: the largest derived table."""
        return self.store("refresh", cl.refresh_attempts(self.log))

    @cached_property
    def runs(self) -> DataFrame:
        """All runs with their chosen END, persisted."""
        return self.store("runs", run_ops.build_runs(cl.run_starts(self.log), cl.run_ends(self.log)))

    @cached_property
    def catalog(self) -> DataFrame:
        """The catalog snapshot, one row per statistic key."""
        from statwarden.sources.tables import STAT_KEY

        return self.store("derived", self.table("stat_catalog").dropDuplicates(STAT_KEY))

    @cached_property
    def last_success(self) -> DataFrame:
        from statwarden.operators.selection import last_success

        return self.store("derived", last_success(self.refresh))

    @cached_property
    def window_runs(self) -> DataFrame:
        return run_ops.in_window(self.runs, self.window_start)

    @cached_property
    def window_refresh(self) -> DataFrame:
        from statwarden.functions.columns import ntz
        from pyspark.sql import functions as F

        return self.refresh.filter(F.col("start_time") >= ntz(self.window_start))

    @cached_property
    def run_counts(self) -> DataFrame:
        return self.store("derived", run_ops.refresh_counts(self.refresh))

    @cached_property
    def intervals(self) -> DataFrame:
        return self.store("derived", run_ops.run_intervals(self.runs, self.refresh))

    @cached_property
    def worker_groups(self) -> DataFrame:
        return self.store("derived", run_ops.worker_groups(self.intervals))

    @cached_property
    def completion(self) -> DataFrame:
        return self.store("derived", run_ops.completion_pct(self.runs, self.worker_groups))


def fleet(spark: SparkSession, path: str, as_of: datetime = config.AS_OF) -> Fleet:
    """The shared ``Fleet`` of a folder within this Spark session."""
    key = (spark.sparkContext.applicationId, os.path.abspath(path) if "://" not in path else path, as_of)
    with _lock:
        f = _fleets.get(key)
        if f is None or f.spark is not spark:
            f = Fleet(spark, path, as_of)
            _fleets[key] = f
        return f
