"""Distinct users of any span of dates, from small stored summaries.

For every date and tool, and for all tools together, the number of events and a
sketch of the users are stored once.  Sketches merge: the users of a quarter come
from those of its days, each counted once, without reading the events again.
With ``LOG_SIZE`` 12 a sketch takes a few kilobytes, less for few users, and
its estimates have a relative standard error of about 1.6%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.snapshots import finished_dirs, write_table

LOG_SIZE = 12
SCHEMA = "tool_name string, events bigint, users binary, all_tools boolean, date date"


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """``(date, tool_name, all_tools, events, users)``: the summaries to store.  Events
    without a date, tool or user are left out."""
    used = events.where("date IS NOT NULL AND tool_name IS NOT NULL AND user_id IS NOT NULL")
    by_tool = used.groupBy("date", "tool_name").agg(F.count(F.lit(1)).alias("events"), F.hll_sketch_agg("user_id", LOG_SIZE).alias("users"))
    # Sketches of all tools come from those of the single ones.
    together = by_tool.groupBy("date").agg(F.sum("events").alias("events"), F.hll_union_agg("users").alias("users"))
    return by_tool.withColumn("all_tools", F.lit(False)).unionByName(
        together.withColumn("all_tools", F.lit(True)), allowMissingColumns=True).select("tool_name", "events", "users", "all_tools", "date")


class UserSummaries:
    """The summaries kept in ``folder``, by date.

    A refresh writes the dates it names anew and leaves all others alone: pass the
    events of these dates, whole.  Each refresh is a folder of its own, and a date
    counts as the latest finished one has it, so readers never see half of it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def refresh(self, events: DataFrame, number: int) -> None:
        """Store the summaries of all dates of ``events`` as refresh ``number``."""
        write_table(daily_user_sketches(events), f"{self.folder}/refresh={number:012d}", "date")

    def read(self) -> DataFrame:
        done = finished_dirs(self.spark, self.folder)
        stored = self.spark.read.schema(f"{SCHEMA}, refresh string").option("basePath", self.folder).parquet(
            *[f"{self.folder}/{name}" for name in done])
        # One row per date and refresh.
        latest = stored.groupBy("date").agg(F.max("refresh").alias("refresh"))
        return stored.join(latest, ["date", "refresh"]).drop("refresh")


def months_and_quarters(summaries: DataFrame) -> DataFrame:
    """``(period_start, period_end)`` of each calendar month and quarter with rows."""
    found = None
    for unit, months in (("month", 1), ("quarter", 3)):
        start = F.date_trunc(unit, "date").cast("date")
        part = summaries.select(start.alias("period_start"), F.date_sub(F.add_months(start, months), 1).alias("period_end"))
        found = part if found is None else found.unionByName(part)
    return found.distinct()


def unique_users_by_period(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """``(tool_name, period_start, period_end, events, est_users)`` for each of
    ``periods`` (first and last day) and tool with events in it, and for all tools
    together with a NULL ``tool_name``."""
    # Periods that hold a date are few; each is joined by its days.
    days = periods.select("period_start", "period_end", F.explode(F.sequence("period_start", "period_end")).alias("date"))
    return (summaries.join(days, "date").groupBy("tool_name", "all_tools", "period_start", "period_end")
            .agg(F.sum("events").alias("events"), F.hll_sketch_estimate(F.hll_union_agg("users")).alias("est_users"))
            .select("tool_name", "period_start", "period_end", "events", "est_users"))
