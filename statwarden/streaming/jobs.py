"""Live monitoring with Structured Streaming.

Each job reads a folder of extract files as a stream, runs until the data
available now is processed (``trigger(availableNow=True)``), and can be
stopped and restarted at any point: progress lives in a checkpoint folder and
every sink write is keyed by batch id, so a replayed batch overwrites its own
output instead of adding to it. Readers take the latest value per key.
"""

from __future__ import annotations

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from statwarden import config
from statwarden.operators import trace as tr
from statwarden.sources import command_log as cl
from statwarden.sources.tables import SCHEMAS

# The stateful functions below run in Python workers, which need not have this
# package installed; pickling this module by value ships them with the job.
cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))


def _batch_sink(out: str):
    """foreachBatch writer: each batch id owns one sub-folder, overwritten on replay."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return write


def _latest(spark: SparkSession, out: str, schema: T.StructType, key: list[str]) -> DataFrame:
    """Latest value per key over all batch folders of a sink."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    rows = spark.read.schema(full).parquet(out)
    rest = [c for c in schema.fieldNames() if c not in key]
    return rows.groupBy(*key).agg(F.max_by(F.struct(*rest), "batch_id").alias("r")).select(*key, "r.*")


def _read(spark: SparkSession, table: str, folder: str, files_per_batch: int | None) -> DataFrame:
    """A folder of extract files as a stream; all new files make one micro-batch unless a number is given."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _run(query) -> None:
    """Wait until a stream has read all its input, however long that takes."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_event_summary(
    spark: SparkSession, events_dir: str, wait_map: DataFrame, out: str, checkpoint: str,
    size: str = "5 minutes", lateness: str = "1 day", files_per_batch: int | None = None,
) -> DataFrame:
    """Captured events per server, 5-minute event-time window and event name; waits also summed.

    Repeats across buffer polls are dropped within the watermark. Update mode
    emits each window as it changes, so the stored table is complete when the
    available data has been processed.
    """
    events = _read(spark, "trace_events", events_dir, files_per_batch)
    captured = tr.capture_filter(events.withWatermark("event_time", lateness), wait_map)
    deduped = captured.dropDuplicates(tr.EVENT_COLUMNS)
    agg = deduped.groupBy("server", F.window("event_time", size).alias("w"), "event_name").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.sum(F.when(F.col("event_name") == "wait_completed", F.col("duration_us"))).alias("wait_us"),
    ).select(
        "server", F.col("w.start").alias("window_start"), "event_name", "event_count",
        F.when(F.col("event_name") == "wait_completed", F.expr("wait_us div 1000")).alias("total_wait_ms"),
    )
    q = (
        agg.writeStream.outputMode("update").foreachBatch(_batch_sink(out))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    _run(q)
    schema = T.StructType(
        [
            T.StructField("server", T.StringType()), T.StructField("window_start", T.TimestampType()),
            T.StructField("event_name", T.StringType()), T.StructField("event_count", T.LongType()),
            T.StructField("total_wait_ms", T.LongType()),
        ]
    )
    return _latest(spark, out, schema, ["server", "window_start", "event_name"])


INGEST_COLUMNS = [
    "server", "database_name", "schema_name", "object_name", "statistics_name", "id", "run_label",
    "start_time", "end_time", "duration_ms", "error_number", "failed",
]


def stream_ingest_command_log(
    spark: SparkSession, log_dir: str, out: str, quarantine: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Refresh rows upserted by (server, id): a row first seen open is replaced by its closed copy.

    Each batch's rows are stored under its batch id; the table reads the closed
    copy of each key when one exists, as the batch reader of the log does, and
    then drops skips.
    Malformed payloads go to the quarantine folder, also keyed by batch.
    """
    log = _read(spark, "command_log", log_dir, files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = cl.refresh_rows(batch, cl.parts_for(batch))
        rows.select(*INGEST_COLUMNS, "skipped").write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        cl.corrupt_payloads(rows).write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")

    q = log.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    _run(q)
    stored = spark.read.parquet(out).drop("batch_id")
    return cl.latest_copy(stored, parts=cl.parts_for(stored)).filter(~F.col("skipped")).select(*INGEST_COLUMNS)


MONITOR_STATE = T.StructType(
    [
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("first_seen", T.TimestampNTZType()),
        T.StructField("real_end", T.BooleanType()),
        T.StructField("stop_reason", T.StringType()),
        T.StructField("done_ids", T.ArrayType(T.LongType())),
    ]
)
MONITOR_OUT = "server string, run_label string, status string, refreshes_done long, stop_reason string, event_time timestamp"


# What the monitor is told of a row, as a number.
STARTED, ENDED, REFRESHED = 1, 2, 3


def _monitor(key, batches, state: GroupState):
    """Per run: START seen, real END seen, finished refresh ids; KILLED until a real END arrives.

    Runs on executors, once for each run of a batch. Most runs have few rows, so
    it works on plain arrays: every operation on a frame costs more than they do.
    """
    import pandas as pd

    server, label = key

    def after(moment, days: int) -> int:
        return int((pd.Timestamp(moment) + pd.Timedelta(days=days)).tz_localize("UTC").timestamp() * 1000)

    def report(start, real, reason, done):
        return pd.DataFrame(
            {"server": [server], "run_label": [label], "status": ["COMPLETED" if real else "KILLED"],
             "refreshes_done": [len(done)], "stop_reason": [reason if real else "KILLED"], "event_time": [pd.Timestamp(start)]}
        )

    if state.hasTimedOut:
        start, seen, real, reason, done = state.get
        if state.getCurrentWatermarkMs() < after(seen, 30):
            # Past the run timeout: report, but keep the state a while so a late real END still replaces KILLED.
            state.setTimeoutTimestamp(after(seen, 30))
        else:
            state.remove()
        if start is not None and not real:
            yield report(start, real, reason, done or [])
        return
    start, seen, real, reason, done = state.get if state.exists else (None, None, False, None, [])
    done = set(done or [])
    for pdf in batches:
        kinds, ids, times = pdf["kind"].to_numpy(), pdf["id"].to_numpy(), pdf["start_time"].to_numpy()
        first = pd.Timestamp(times.min())
        seen = first if seen is None else min(seen, first)
        starts = times[kinds == STARTED]
        if len(starts):
            first = pd.Timestamp(starts.min())
            start = first if start is None else min(start, first)
        ends = kinds == ENDED
        if ends.any() and not real:
            real, reason = True, pdf["stop_reason"].to_numpy()[ends][ids[ends].argmax()]
            reason = None if pd.isna(reason) else reason
        done.update(ids[kinds == REFRESHED].tolist())
    state.update((start, seen, real, reason, sorted(done)))
    # A completed run has nothing to report at the run timeout; its state just ends later.
    due = after(seen, 30) if real and start is not None else after(seen if start is None else start, 1)
    state.setTimeoutTimestamp(max(due, state.getCurrentWatermarkMs() + 1))
    if start is not None or real:
        # Without a START, it is still to come, or came so long ago that its state is gone.
        yield report(start, real, reason, done)


def stream_run_monitor(spark: SparkSession, log_dir: str, out: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Progress of each run from the log stream; a run is KILLED until a real END arrives.

    State per run key holds the START time, whether a real END arrived and the
    ids of finished refreshes (so repeated rows count once). It is kept for 30
    days of event time, for runs without a START, too; a real END arriving even
    later replaces KILLED in the stored table.
    """
    log = _read(spark, "command_log", log_dir, files_per_batch)
    kinds = log.filter(F.col("command_type").isin(config.RUN_START, config.RUN_END, config.REFRESH))
    p = "p"
    parsed = kinds.withColumn(p, cl.parse_payload("extended_info", ["RunLabel", "StopReason"])).withColumn("stop_reason", cl.field(p, "StopReason"))
    kind = F.col("command_type")
    real_end = (kind == config.RUN_END) & ~F.col("stop_reason").eqNullSafe(F.lit("KILLED"))
    told = F.when(kind == config.RUN_START, STARTED).when(real_end, ENDED).when((kind == config.REFRESH) & F.col("end_time").isNotNull(), REFRESHED)
    parsed = parsed.where(~cl.is_skip(F.col("error_message"))).select(
        "server", cl.field(p, "RunLabel").alias("run_label"), "id", F.coalesce(told, F.lit(0)).alias("kind"), "start_time",
        F.when(real_end, F.col("stop_reason")).alias("stop_reason"), F.col("start_time").cast("timestamp").alias("ts"),
    ).where("run_label IS NOT NULL")
    out_df = (
        parsed.withWatermark("ts", "1 day")
        .groupBy("server", "run_label")
        .applyInPandasWithState(_monitor, MONITOR_OUT, MONITOR_STATE.simpleString(), "update", GroupStateTimeout.EventTimeTimeout)
    )
    q = (
        out_df.writeStream.outputMode("update").foreachBatch(_batch_sink(out))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    _run(q)
    # Every update of a run is stored: once completed it stays so, and only runs whose START was seen count.
    updates = spark.read.schema(f"{MONITOR_OUT}, batch_id long").parquet(out)
    best = F.struct(F.col("status") == "COMPLETED", "batch_id")
    return (
        updates.groupBy("server", "run_label")
        .agg(
            F.max_by("status", best).alias("status"), F.max("refreshes_done").alias("refreshes_done"),
            F.max_by("stop_reason", best).alias("stop_reason"), F.max("event_time").alias("started"),
        )
        .filter(F.col("started").isNotNull()).drop("started")
    )


HISTORY = "server string, run_label string, run_start timestamp_ntz, captured_at timestamp, health_score double, overall_grade string, completion_pct double"


def stream_health_history(
    spark: SparkSession, log_dir: str, parsed: str, history: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Health history kept current from the log stream, one record per run with an END.

    Each batch stores its own parsed rows, by batch id. Refresh rows are summed
    up by run and day, and only days with new rows are summed up again, so late
    and closed copies replace what they correct. The runs of the servers that
    sent something are then scored from these sums, as a late row can also
    change the scores of parallel workers. New and changed records are added,
    and a reader takes a run's latest one. So the history is that of the whole
    log, in whatever order and batches it came, also after a stop.
    """
    from statwarden.operators import grading as gr
    from statwarden.operators import runs as rn

    log = _read(spark, "command_log", log_dir, files_per_batch)
    run = ["server", "run_label"]

    def write(batch: DataFrame, batch_id: int) -> None:
        def kept(name: str, rows: DataFrame, *by: str) -> tuple[DataFrame, DataFrame]:
            """This batch's rows of one kind, and those of all batches so far."""
            own, read = f"{parsed}/{name}/batch_id={batch_id}", spark.read.schema(T.StructType([*rows.schema.fields, T.StructField("batch_id", T.LongType())]))
            rows.write.mode("overwrite").partitionBy(*by).parquet(own)
            return spark.read.schema(rows.schema).parquet(own), read.parquet(f"{parsed}/{name}").where(F.col("batch_id") <= batch_id)

        new_starts, starts = kept("starts", cl.run_starts(batch))
        new_ends, ends = kept("ends", cl.run_ends(batch))
        refresh = cl.refresh_rows(batch, cl.parts_for(batch)).where("run_label IS NOT NULL").drop("corrupt_payload")
        new_refresh, refresh = kept("refresh", refresh.withColumn("day", F.date_format("start_time", "yyyy-MM-dd")), "day")
        days = [r["day"] for r in new_refresh.select("day").distinct().collect()]
        attempts = cl.latest_copy(refresh.drop("batch_id").where(F.col("day").isin(days)).join(new_refresh.select(*run, "day").distinct(), [*run, "day"], "left_semi"))
        # A skip still replaces its open copy, and a day can be left without any attempt.
        attempt = attempts.select(*run, "day", *(F.when(~F.col("skipped"), F.col(c)).alias(c) for c in attempts.columns if c not in (*run, "day")))
        sums = rn.refresh_counts(attempt.withColumn("run_label", F.struct("run_label", "day")).where("id IS NOT NULL"))
        activity = attempt.groupBy(*run, "day").agg(F.max(F.greatest("start_time", "end_time")).alias("last_activity"))
        by_day = activity.join(sums.select("server", F.col("run_label.run_label"), F.col("run_label.day"), *sums.columns[2:]), [*run, "day"], "left")
        _, by_day = kept("days", by_day)

        servers = new_starts.select("server").union(new_ends.select("server")).union(new_refresh.select("server")).distinct()
        own = [c for c in by_day.columns if c not in (*run, "day", "batch_id")]
        latest = by_day.join(servers, "server", "left_semi").groupBy(*run, "day").agg(F.max_by(F.struct(*own), "batch_id").alias("r")).select(*run, "r.*")
        highest = ("last_activity", "max_position")
        totals = latest.groupBy(*run).agg(*(F.max(c).alias(c) if c in highest else F.sum(c).alias(c) for c in own))
        runs = rn.build_runs(
            starts.drop("batch_id").join(servers, "server", "left_semi").dropDuplicates(["server", "start_id"]),
            ends.drop("batch_id").join(servers, "server", "left_semi").dropDuplicates(["server", "end_id"]),
        )
        completion = rn.completion_pct(runs, rn.worker_groups(rn.with_interval_end(runs, totals)))
        scores = gr.run_scores(runs, completion, totals)
        values = ["run_start", "health_score", "overall_grade", "completion_pct"]
        if batch_id:
            known = _latest_records(spark, history, batch_id - 1).select(*run, F.struct(*values).alias("known"))
            scores = scores.join(known, run, "left").where(~F.struct(*values).eqNullSafe(F.col("known")))
        records = scores.withColumn("captured_at", F.current_timestamp()).select(*T.StructType.fromDDL(HISTORY).fieldNames())
        records.write.mode("overwrite").parquet(f"{history}/batch_id={batch_id}")

    q = log.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    _run(q)
    return _latest_records(spark, history)


def _latest_records(spark: SparkSession, history: str, upto: int | None = None) -> DataFrame:
    """A run's latest record of the history, as it stood after a batch."""
    rows = spark.read.schema(f"{HISTORY}, batch_id long").parquet(history)
    rows = rows if upto is None else rows.where(F.col("batch_id") <= upto)
    names = T.StructType.fromDDL(HISTORY).fieldNames()
    return rows.groupBy("server", "run_label").agg(F.max_by(F.struct(*names[2:]), "batch_id").alias("r")).select("server", "run_label", "r.*")


def stream_pair_statements(
    spark: SparkSession, events_dir: str, wait_map: DataFrame, out: str, checkpoint: str,
    max_hours: int = 6, lateness: str = "1 day", text_chars: int = 200, files_per_batch: int | None = None,
) -> DataFrame:
    """Each captured statement start with its earliest completion within ``max_hours``.

    Starts and completions are joined as two streams, within the time a
    statement may take. A start without a completion appears, with NULL, once
    the watermark has passed that time.
    """

    def captured(event_name: str) -> DataFrame:
        events = _read(spark, "trace_events", events_dir, files_per_batch).filter(F.col("event_name") == event_name)
        return tr.capture_filter(events.withWatermark("event_time", lateness), wait_map)

    text = F.substring("sql_text", 1, text_chars)
    starts = captured("sp_statement_starting").select("server", "session_id", text.alias("sql_text"), F.col("event_time").alias("start_time"))
    ends = captured("sp_statement_completed").select(
        F.col("server").alias("e_server"), F.col("session_id").alias("e_session"), text.alias("e_text"), F.col("event_time").alias("end_time")
    )
    in_time = F.expr(f"end_time >= start_time AND end_time <= start_time + INTERVAL {int(max_hours)} HOURS")
    same = (F.col("server") == F.col("e_server")) & (F.col("session_id") == F.col("e_session")) & (F.col("sql_text") == F.col("e_text"))
    paired = starts.join(ends, same & in_time, "leftOuter").select("server", "session_id", "sql_text", "start_time", "end_time")
    q = paired.writeStream.outputMode("append").foreachBatch(_batch_sink(out)).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    _run(q)
    first = spark.read.parquet(out).groupBy("server", "session_id", "sql_text", "start_time").agg(F.min("end_time").alias("end_time"))
    return first.withColumn("duration_ms", F.unix_millis("end_time") - F.unix_millis("start_time"))
