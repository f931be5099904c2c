"""Each tool's category over time.

Clients report a tool's category with every event, and now and then it changes
or is reported wrongly.  A tool's category on a date is its most frequent one of
that date, the smallest on a tie; on a date without any it is the one before.
Reports over past dates should use the category valid then, not today's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import materialize


def daily_categories(events: DataFrame) -> DataFrame:
    """``(tool_name, date, tool_category, events, downloads)`` for every date on which
    a tool was used, with the category valid then.  Events without a tool or a date
    are left out."""
    reported = events.where("tool_name IS NOT NULL AND date IS NOT NULL").groupBy("tool_name", "date", "tool_category").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("event_type") == "file_downloaded").alias("d"))
    # The greatest count, then the smallest name: the least (-count, name) of named ones.
    best = F.min(F.when(F.col("tool_category").isNotNull(), F.struct((-F.col("n")).alias("n"), "tool_category")))
    daily = reported.groupBy("tool_name", "date").agg(best["tool_category"].alias("tool_category"), F.sum("n").alias("events"),
                                                      F.sum("d").alias("downloads"))
    so_far = Window.partitionBy("tool_name").orderBy("date")  # one row per date
    return daily.withColumn("tool_category", F.last("tool_category", ignorenulls=True).over(so_far))


def tool_category_history(events: DataFrame) -> DataFrame:
    """One row per tool and period with one category, from ``valid_from`` up to but
    not including ``valid_to`` (NULL for the latest), with the tool's events and
    downloads in it."""
    by_date = Window.partitionBy("tool_name").orderBy("date")
    changed = F.row_number().over(by_date).eqNullSafe(1) | ~F.col("tool_category").eqNullSafe(F.lag("tool_category").over(by_date))
    periods = (daily_categories(events).withColumn("changed", changed.cast("int"))
               .withColumn("period", F.sum("changed").over(by_date)).groupBy("tool_name", "period")
               .agg(F.first("tool_category").alias("tool_category"), F.min("date").alias("valid_from"),
                    F.sum("events").alias("events"), F.sum("downloads").alias("downloads")))
    following = F.lead("valid_from").over(Window.partitionBy("tool_name").orderBy("valid_from"))
    return periods.select("tool_name", "tool_category", "valid_from", following.alias("valid_to"), "events", "downloads")


def event_categories(events: DataFrame) -> DataFrame:
    """``(id, tool_name, date, reported_category, tool_category)`` for each event: the
    category it came with and the one valid for its tool on its date (NULL without
    a tool or a date)."""
    # Stored first, the small side is broadcast once its size is known; if it is
    # too large for that, a busy tool's day can be split.
    valid = materialize(daily_categories(events).select("tool_name", "date", "tool_category"), "daily-categories")
    return events.select("id", "tool_name", "date", F.col("tool_category").alias("reported_category")).join(
        valid, ["tool_name", "date"], "left").select("id", "tool_name", "date", "reported_category", "tool_category")


_DAILY = """counts AS (SELECT tool_name, date, tool_category, count(*) AS n FROM analytics_events
  WHERE tool_name IS NOT NULL AND date IS NOT NULL GROUP BY ALL),
named AS (SELECT DISTINCT ON (tool_name, date) tool_name, date, tool_category FROM counts WHERE tool_category IS NOT NULL
  ORDER BY tool_name, date, n DESC, tool_category),
days AS (SELECT d.tool_name, d.date, last_value(n.tool_category IGNORE NULLS) OVER (PARTITION BY d.tool_name ORDER BY d.date) AS category
  FROM (SELECT DISTINCT tool_name, date FROM counts) d LEFT JOIN named n ON n.tool_name = d.tool_name AND n.date = d.date)"""

EVENT_CATEGORIES_SQL = f"""WITH {_DAILY}
SELECT e.id, e.tool_name, e.date, e.tool_category AS reported_category, d.category AS tool_category
FROM analytics_events e LEFT JOIN days d ON d.tool_name = e.tool_name AND d.date = e.date"""

TOOL_CATEGORY_HISTORY_SQL = f"""WITH {_DAILY},
starts AS (SELECT tool_name, category, date AS valid_from FROM days
  WINDOW w AS (PARTITION BY tool_name ORDER BY date)
  QUALIFY row_number() OVER w = 1 OR category IS DISTINCT FROM lag(category) OVER w),
periods AS (SELECT *, lead(valid_from) OVER (PARTITION BY tool_name ORDER BY valid_from) AS valid_to FROM starts)
SELECT p.tool_name, p.category AS tool_category, p.valid_from, p.valid_to, count(*) AS events,
  count(*) FILTER (WHERE e.event_type = 'file_downloaded') AS downloads
FROM periods p JOIN analytics_events e ON e.tool_name = p.tool_name AND e.date >= p.valid_from AND (p.valid_to IS NULL OR e.date < p.valid_to)
GROUP BY ALL"""
