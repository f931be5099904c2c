"""Streaming jobs over the event table read as a stream in arrival order.

Each job takes the stream source (a folder or glob of Parquet files with the
``analytics_events`` schema), a state folder and a checkpoint folder, runs
until the available files are processed (or keeps running), and returns the
current result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import keys
from starmart.operators.sessions import SESSION_COLUMNS, seconds_between
from starmart.plans.snapshots import exists, list_dirs
from starmart.sources.tables import ANALYTICS_EVENTS
from starmart.streaming.counters import CounterTable
from starmart.streaming.runner import file_stream, run_batches

DAILY_USAGE_COLUMNS = ["date", "tool_name", "total_events", "file_uploads", "processing_started",
                       "downloads", "errors", "unique_sessions", "unique_users", "page_views"]


def _count_type(name: str):
    return keys.is_type(F.col("event_type"), name).cast("bigint")


def daily_usage_counters(state_dir: str, compact_every: int = 50) -> CounterTable:
    """Date x tool counters in the shape of the published daily usage feed."""
    return CounterTable(
        state_dir, keys=["date", "tool_name"], partition=F.col("date"),
        additive={"total_events": F.lit(1).cast("bigint"),
                  "file_uploads": _count_type(keys.UPLOAD),
                  "processing_started": _count_type(keys.PROCESSING),
                  "downloads": _count_type(keys.DOWNLOAD),
                  "errors": _count_type(keys.ERROR),
                  "page_views": _count_type(keys.PAGE_VIEW)},
        distinct={"unique_sessions": F.col("session_id"), "unique_users": F.col("user_id")},
        where=F.col("date").isNotNull() & F.col("tool_name").isNotNull(),
        compact_every=compact_every)


def hourly_event_counters(state_dir: str, compact_every: int = 50) -> CounterTable:
    """Events and distinct sessions per (hour of timestamp, exact event type)."""
    return CounterTable(
        state_dir, keys=["event_hour", "event_type"], partition=F.to_date("event_hour"),
        additive={"events": F.lit(1).cast("bigint")},
        distinct={"sessions": F.col("session_id")},
        where=F.col("event_hour").isNotNull(), compact_every=compact_every)


def streaming_daily_tool_usage(spark: SparkSession, source: str, state_dir: str,
                               checkpoint_dir: str, max_files_per_trigger: int | None = None,
                               available_now: bool = True, compact_every: int = 50) -> DataFrame:
    table = daily_usage_counters(state_dir, compact_every)
    stream = file_stream(spark, source, ANALYTICS_EVENTS, max_files_per_trigger)
    run_batches(stream, table.process, checkpoint_dir, available_now=available_now)
    return table.read_result(spark).select(*DAILY_USAGE_COLUMNS)


def streaming_hourly_events(spark: SparkSession, source: str, state_dir: str,
                            checkpoint_dir: str, max_files_per_trigger: int | None = None,
                            available_now: bool = True, compact_every: int = 50) -> DataFrame:
    table = hourly_event_counters(state_dir, compact_every)
    stream = (file_stream(spark, source, ANALYTICS_EVENTS, max_files_per_trigger)
              .withColumn("event_hour", F.date_trunc("hour", F.col("timestamp")).cast("timestamp_ntz")))
    run_batches(stream, table.process, checkpoint_dir, available_now=available_now)
    return table.read_result(spark).select("event_hour", "event_type", "events", "sessions")


# --- session summaries --------------------------------------------------------

def _latest_per_session(changes: DataFrame) -> DataFrame:
    cols = [c for c in changes.columns if c not in ("session_id", "batch_id")]
    return (changes.groupBy("session_id")
            .agg(F.max_by(F.struct(*cols, "batch_id"), F.col("batch_id")).alias("_r"))
            .select("session_id", "_r.*"))


def _newest_compaction(spark: SparkSession, state_dir: str, upto: int | None = None) -> int | None:
    done = [int(d.split("=", 1)[1]) for d in list_dirs(spark, f"{state_dir}/compacted")
            if d.startswith("upto=")]
    done = [m for m in done if (upto is None or m <= upto)
            and exists(spark, f"{state_dir}/compacted/upto={m}/_DONE")]
    return max(done) if done else None


def _session_changes(spark: SparkSession, state_dir: str, upto: int | None = None) -> DataFrame:
    """Changed rows after the newest compaction, plus that compaction."""
    base = _newest_compaction(spark, state_dir, upto)
    changes = spark.read.parquet(f"{state_dir}/changes")
    if upto is not None:
        changes = changes.where(F.col("batch_id") <= upto)
    if base is None:
        return changes
    compacted = spark.read.parquet(f"{state_dir}/compacted/upto={base}/sessions")
    return changes.where(F.col("batch_id") > base).unionByName(compacted)


def _session_changes_writer(state_dir: str, compact_every: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").parquet(f"{state_dir}/changes/batch_id={batch_id}"))
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            spark = batch.sparkSession
            root = f"{state_dir}/compacted/upto={batch_id}"
            if exists(spark, f"{root}/_DONE"):
                return  # a replayed batch: never read and overwrite one folder
            (_latest_per_session(_session_changes(spark, state_dir, batch_id))
             .write.mode("overwrite").parquet(f"{root}/sessions"))
            spark.createDataFrame([(batch_id,)], "upto long").write.mode("overwrite") \
                .parquet(f"{root}/_DONE")
    return write


def read_session_summaries(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current summary per session: its latest changed row (merge on read over
    the newest compaction and the batches after it)."""
    latest = _latest_per_session(_session_changes(spark, state_dir))
    return (latest
            .withColumn("duration_seconds", seconds_between(F.col("session_start"),
                                                            F.col("session_end")))
            .withColumn("converted", F.col("downloads") > 0)
            .withColumn("tools", F.size("tool_set").cast("bigint"))
            .select(*SESSION_COLUMNS))


def streaming_session_summary(spark: SparkSession, source: str, state_dir: str,
                              checkpoint_dir: str, max_files_per_trigger: int | None = None,
                              available_now: bool = True, compact_every: int = 50) -> DataFrame:
    """Per-session summaries kept in Spark's state store; each micro-batch emits
    the sessions it changed (update mode), appended under its batch id.

    The per-session state is bounded: counters plus the set of tools the
    session used.  Late rows update their session's start, end and counts;
    sessions spanning midnight are one key.
    """
    et = F.col("event_type")
    stream = file_stream(spark, source, ANALYTICS_EVENTS, max_files_per_trigger)
    summaries = (stream.where(F.col("session_id").isNotNull())
                 .groupBy("session_id")
                 .agg(F.min("user_id").alias("user_id"),
                      F.min("timestamp").alias("session_start"),
                      F.max("timestamp").alias("session_end"),
                      F.count(F.lit(1)).alias("events"),
                      F.count_if(keys.is_type(et, keys.UPLOAD)).alias("uploads"),
                      F.count_if(keys.is_type(et, keys.DOWNLOAD)).alias("downloads"),
                      F.count_if(keys.is_type(et, keys.ERROR)).alias("errors"),
                      F.collect_set("tool_name").alias("tool_set")))
    run_batches(summaries, _session_changes_writer(state_dir, compact_every), checkpoint_dir,
                output_mode="update", available_now=available_now)
    return read_session_summaries(spark, state_dir)
