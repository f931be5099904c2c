"""Explicit schemas of the four raw inputs and a reader that enforces them.

Reading with a declared schema (never inference) keeps the plans stable as
files arrive and lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starmart.session import configure

ANALYTICS_EVENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("tool_name", T.StringType()),
    T.StructField("tool_category", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("date", T.DateType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("properties", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

DAILY_TOOL_USAGE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("tool_name", T.StringType()),
    T.StructField("total_events", T.LongType()),
    T.StructField("file_uploads", T.LongType()),
    T.StructField("processing_started", T.LongType()),
    T.StructField("downloads", T.LongType()),
    T.StructField("errors", T.LongType()),
    T.StructField("unique_sessions", T.LongType()),
    T.StructField("unique_users", T.LongType()),
    T.StructField("page_views", T.LongType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

SESSION_ANALYSIS = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("first_seen", T.TimestampNTZType()),
    T.StructField("last_seen", T.TimestampNTZType()),
    T.StructField("events", T.LongType()),
    T.StructField("downloads", T.LongType()),
    T.StructField("device", T.StringType()),
])

EVENT_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("source_table", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("row_offset", T.LongType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

SOURCE_SCHEMAS = {
    "analytics_events": ANALYTICS_EVENTS,
    "daily_tool_usage": DAILY_TOOL_USAGE,
    "session_analysis": SESSION_ANALYSIS,
    "event_pages": EVENT_PAGES,
    "feed_pages": EVENT_PAGES,
}


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``source_dir`` with its declared schema."""
    configure(spark)
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(source_path(source_dir, name))
