"""Visits, emitted once each as soon as they are over.

A visit is a stretch of a session's events without a pause of 30 minutes or
more.  The state store holds one row per open visit.  When the watermark (the
latest event time less ``LATENESS``) passes a visit's last event by the pause,
the visit is appended to the output and leaves the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import keys
from starmart.sources.tables import ANALYTICS_EVENTS
from starmart.streaming.runner import file_stream

PAUSE = "30 minutes"
#: How long a visit stays open for events that arrive late.
LATENESS = "1 day"
VISITS = ("session_id string, visit_start timestamp_ntz, visit_end timestamp_ntz, user_id string, events long, "
          "uploads long, downloads long, errors long")


def visits(events: DataFrame, lateness: str = LATENESS, pause: str = PAUSE) -> DataFrame:
    """The visits in ``events``, a stream or a table.  Events without a session or a
    time belong to none."""
    def count(event_type: str):
        return F.count_if(keys.is_type(F.col("event_type"), event_type))

    known = (events.where("session_id IS NOT NULL AND timestamp IS NOT NULL")
             .withColumn("time", F.col("timestamp").cast("timestamp")).withWatermark("time", lateness))
    return (known.groupBy("session_id", F.session_window("time", pause).alias("visit"))
            .agg(F.min("timestamp").alias("visit_start"), F.max("timestamp").alias("visit_end"), F.min("user_id").alias("user_id"),
                 F.count(F.lit(1)).alias("events"), count(keys.UPLOAD).alias("uploads"), count(keys.DOWNLOAD).alias("downloads"),
                 count(keys.ERROR).alias("errors"))
            .drop("visit"))


def stream_finished_visits(spark: SparkSession, source: str, visits_dir: str, checkpoint_dir: str,
                           max_files_per_trigger: int | None = None, lateness: str = LATENESS) -> DataFrame:
    """Process the event files at ``source`` that are new, and return all visits finished so far.

    Visits still open wait in ``checkpoint_dir`` for the next call.  An event that
    comes later than ``lateness`` after its visit was emitted starts none;
    ``late_arrivals`` shows how many that would be.
    """
    stream = visits(file_stream(spark, source, ANALYTICS_EVENTS, max_files_per_trigger), lateness)
    (stream.writeStream.format("parquet").outputMode("append").option("path", visits_dir)
     .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(VISITS).parquet(visits_dir)


#: Visits over by the end of the data, as a DuckDB statement over ``analytics_events``.
FINISHED_VISITS_SQL = """WITH e AS (
  SELECT *, coalesce(timestamp - lag(timestamp) OVER w > INTERVAL 30 MINUTE, true) AS starts
  FROM analytics_events WHERE session_id IS NOT NULL AND timestamp IS NOT NULL WINDOW w AS (PARTITION BY session_id ORDER BY timestamp)
), v AS (SELECT *, sum(starts::INT) OVER (PARTITION BY session_id ORDER BY timestamp) AS visit FROM e)
SELECT session_id, min(timestamp) AS visit_start, max(timestamp) AS visit_end, min(user_id) AS user_id, count(*) AS events,
  count(*) FILTER (WHERE event_type = 'file_upload_started') AS uploads, count(*) FILTER (WHERE event_type = 'file_downloaded') AS downloads,
  count(*) FILTER (WHERE event_type = 'error_occurred') AS errors
FROM v GROUP BY session_id, visit
HAVING max(timestamp) + INTERVAL 30 MINUTE <= (SELECT date_trunc('millisecond', max(timestamp)) FROM e) - INTERVAL 1 DAY"""
