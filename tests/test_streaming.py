"""Streaming jobs: stopping and resuming, replayed batches and late rows give
the same final tables as the batch queries over all rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.operators import facts, sessions
from starmart.sources import read_source
from starmart.streaming import jobs as streaming
from tests.compare import diff, rows_of_spark
from tests.conftest import data_dir


def _land(events, folder, parts):
    """Write the events as ``parts`` files in arrival (id) order, one per call."""
    bucket = F.floor(F.col("id") * parts / (F.max("id").over(Window.partitionBy()) + 1))
    tagged = events.withColumn("_part", bucket)
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part-{i:03d}")
        tagged.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


@pytest.fixture(scope="module")
def events(spark):
    return read_source(spark, data_dir("odd"), "analytics_events")


def _run_in_two_sessions(spark, events, scratch, job):
    """Land half the files, run, land the rest (late rows included), run again."""
    landing = os.path.join(scratch, "landing")
    pieces = _land(events, os.path.join(scratch, "staged"), 6)
    os.makedirs(landing)
    for i, p in enumerate(pieces):
        os.rename(p, os.path.join(landing, f"part-{i:03d}"))
        if i == 2:
            job(spark, f"{landing}/*", f"{scratch}/state", f"{scratch}/checkpoint", 1)
    return job(spark, f"{landing}/*", f"{scratch}/state", f"{scratch}/checkpoint", 1)


def test_daily_usage_stream_equals_batch(spark, events, scratch):
    def job(*args):
        # Compacting every two batches exercises reads across a compaction.
        return streaming.streaming_daily_tool_usage(*args, compact_every=2)
    got = _run_in_two_sessions(spark, events, scratch, job)
    assert os.path.isdir(os.path.join(scratch, "state", "compacted", "upto=4"))
    want = facts.derive_daily_tool_usage(events)
    assert not diff(rows_of_spark(got), rows_of_spark(want.select(*got.columns)))


def test_session_stream_equals_batch(spark, events, scratch):
    def job(*args):
        return streaming.streaming_session_summary(*args, compact_every=2)
    got = _run_in_two_sessions(spark, events, scratch, job)
    assert os.path.isdir(os.path.join(scratch, "state", "compacted", "upto=4"))
    want = sessions.session_durations(events)
    assert not diff(rows_of_spark(got), rows_of_spark(want.select(*got.columns)))


def test_hourly_stream_replay_changes_nothing(spark, events, scratch):
    got = _run_in_two_sessions(spark, events, scratch, streaming.streaming_hourly_events)
    table = streaming.hourly_event_counters(f"{scratch}/state")
    # With one file per trigger the last batch holds the last file; replaying it
    # under the same batch id (as after a crash) must leave the result unchanged.
    last = spark.read.parquet(f"{scratch}/state/increments").agg(F.max("batch_id")).first()[0]
    replay = spark.read.parquet(f"{scratch}/landing/part-005").withColumn(
        "event_hour", F.date_trunc("hour", F.col("timestamp")).cast("timestamp_ntz"))
    before = rows_of_spark(got)
    table.process(replay, last)
    assert rows_of_spark(table.read_result(spark).select(*got.columns)) == before
    want = (events.where(F.col("timestamp").isNotNull())
            .groupBy(F.date_trunc("hour", "timestamp").cast("timestamp_ntz").alias("event_hour"),
                     "event_type")
            .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("session_id").alias("sessions")))
    assert not diff(before, rows_of_spark(want))
