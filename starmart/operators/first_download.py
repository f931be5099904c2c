"""How long new users take until their first download.

Users who haven't downloaded yet may still do so.  Leaving them out makes users
look faster than they are, and counting them as lost makes recent ones look
worse.  Here they count for as long as they were observed (Kaplan-Meier).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import keys


def time_to_first_download(events: DataFrame) -> DataFrame:
    """Per month in which users were first seen and day on which one of them first
    downloads: ``(cohort_month, day, at_risk, first_downloads, share_waiting)``.

    ``day`` counts full spans of 24 hours since the user's first event.
    ``at_risk`` are the month's users observed for that long without an earlier
    download; observation ends with the latest event of all.  ``share_waiting``
    estimates the share of users without a download after that day.  Events
    without a user or time are left out.
    """
    known = events.where("user_id IS NOT NULL AND timestamp IS NOT NULL")
    download = F.when(keys.is_type(F.col("event_type"), keys.DOWNLOAD), F.col("timestamp"))
    users = known.groupBy("user_id").agg(F.min("timestamp").alias("seen"), F.min(download).alias("first"))
    end = known.agg(F.max("timestamp")).scalar()
    day = F.timestamp_diff("DAY", F.col("seen"), F.coalesce("first", end)).cast("int")
    days = (users.groupBy(F.trunc("seen", "month").alias("cohort_month"), day.alias("day"))
            .agg(F.count("first").alias("first_downloads"), F.count(F.lit(1)).alias("users")))
    # One row per month and day: small windows, whatever the number of users.
    month = Window.partitionBy("cohort_month").orderBy("day")
    table = days.withColumn("at_risk", F.sum("users").over(month.rowsBetween(0, Window.unboundedFollowing)))
    waiting = F.product(1 - F.col("first_downloads") / F.col("at_risk")).over(month.rowsBetween(Window.unboundedPreceding, 0))
    return (table.select("cohort_month", "day", "at_risk", "first_downloads", waiting.alias("share_waiting"))
            .where("first_downloads > 0"))


#: The same table as a DuckDB statement over ``analytics_events``.
TIME_TO_FIRST_DOWNLOAD_SQL = """WITH k AS (SELECT * FROM analytics_events WHERE user_id IS NOT NULL AND timestamp IS NOT NULL),
u AS (SELECT min(timestamp) AS seen, min(timestamp) FILTER (WHERE event_type = 'file_downloaded') AS first FROM k GROUP BY user_id),
t AS (SELECT date_trunc('month', seen)::DATE AS m, first IS NOT NULL AS got,
  date_sub('day', seen, coalesce(first, (SELECT max(timestamp) FROM k))) AS day FROM u),
l AS (SELECT a.m, a.day, a.n, (SELECT count(*) FROM t WHERE t.m = a.m AND t.day >= a.day) AS at_risk
  FROM (SELECT m, day, count(*) AS n FROM t WHERE got GROUP BY ALL) a)
SELECT a.m AS cohort_month, a.day, a.at_risk, a.n AS first_downloads, product(1 - b.n / b.at_risk) AS share_waiting
FROM l a JOIN l b ON b.m = a.m AND b.day <= a.day GROUP BY ALL"""
