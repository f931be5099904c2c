"""Measures that clients send may add up to more than a long holds."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart.operators import facts, usage
from starmart.sources.tables import ANALYTICS_EVENTS, DAILY_TOOL_USAGE

HUGE = 9_000_000_000_000_000_000


def _events(spark):
    # Made up for the test: two uploads and two processing starts of one session.
    rows = spark.range(4).select(
        "id", F.lit("merge").alias("tool_name"), F.lit("s").alias("session_id"),
        F.when(F.col("id") < 2, "file_upload_started").otherwise("processing_started").alias("event_type"),
        F.lit("2025-01-01").alias("date"), F.lit("2025-01-01 00:00:00").alias("timestamp"),
        F.lit(f'{{"file_size": {HUGE}, "processing_time_ms": {HUGE}}}').alias("properties"))
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in ANALYTICS_EVENTS.fields])


def test_sums_beyond_a_long(spark):
    events = _events(spark)
    assert [(r.uploads, r.total_bytes) for r in usage.file_size_buckets(events).collect()] == [(2, None)]
    times = usage.processing_time_stats(events).first()
    assert (times.n, times.mean_ms, times.max_ms) == (2, float(HUGE), HUGE)
    feed = {"id": 1, "date": "2025-01-01", "tool_name": "merge", "updated_at": "2025-01-02 00:00:00"}
    daily = spark.range(1).select(*[F.lit(feed.get(f.name)).cast(f.dataType).alias(f.name) for f in DAILY_TOOL_USAGE.fields])
    averages = facts.kpi_performance_averages(daily, events).first()
    assert averages.avg_file_size_bytes == averages.avg_processing_time_ms == float(HUGE)
