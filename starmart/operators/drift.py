"""Reconciliation of the published daily feed against counts derived from events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.facts import derive_daily_tool_usage, kpi_columns, ranked_daily_usage


def daily_usage_drift(daily: DataFrame, events: DataFrame) -> DataFrame:
    """Feed (latest version per date and tool) versus event-derived counters.

    A full outer join on (date, tool_name); ``status`` is feed_only,
    events_only, match (three pairs equal, NULL equal to NULL) or differ.
    """
    latest = ranked_daily_usage(daily).where(F.col("_status") == "latest")
    feed = kpi_columns(latest, None, with_averages=False, keep=("tool_name",)).select(
        "date", "tool_name", F.col("total_events").alias("feed_events"),
        F.col("total_uploads").alias("feed_uploads"),
        F.col("total_downloads").alias("feed_downloads"), F.lit(True).alias("_f"))
    derived = derive_daily_tool_usage(events).select(
        "date", "tool_name", F.col("total_events").alias("event_events"),
        F.col("file_uploads").alias("event_uploads"),
        F.col("downloads").alias("event_downloads"), F.lit(True).alias("_e"))
    j = feed.join(derived, ["date", "tool_name"], "full_outer")
    same = (F.col("feed_events").eqNullSafe(F.col("event_events"))
            & F.col("feed_uploads").eqNullSafe(F.col("event_uploads"))
            & F.col("feed_downloads").eqNullSafe(F.col("event_downloads")))
    status = (F.when(F.col("_e").isNull(), "feed_only").when(F.col("_f").isNull(), "events_only")
              .when(same, "match").otherwise("differ"))
    return j.select("date", "tool_name", "feed_events", "event_events", "feed_uploads",
                    "event_uploads", "feed_downloads", "event_downloads", status.alias("status"))


def feed_republication(daily: DataFrame) -> DataFrame:
    """Date x tool pairs of the daily feed that were published more than once.

    Per pair: distinct versions (by id), first and last publication time, and
    downloads in the first and the latest version (latest ``updated_at``, then
    largest id), so late revisions of published numbers are visible.
    """
    versions = daily.where(F.col("date").isNotNull() & F.col("tool_name").isNotNull()) \
                    .dropDuplicates(["id"])
    order = F.struct("updated_at", "id")
    return (versions.groupBy("date", "tool_name")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.min("updated_at").alias("first_published"),
                 F.max("updated_at").alias("last_published"),
                 F.min_by("downloads", order).alias("first_downloads"),
                 F.max_by("downloads", order).alias("latest_downloads"))
            .where(F.col("versions") > 1)
            .withColumn("downloads_change", F.col("latest_downloads") - F.col("first_downloads")))
