"""The four dimensions of the star schema, built from the raw events.

Each builder first reduces the events to one row per dimension member (a
partial-aggregated shuffle on the member key) and only then applies the
per-member expressions, so string work runs once per tool, hour or session
rather than once per event.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import calendar as cal
from starmart.functions import keys
from starmart.functions.properties import with_parsed_properties
from starmart.functions.user_agents import UNKNOWN, browser, device_type, operating_system
from starmart.operators import seeds
from starmart.operators.ordinal import event_order

DIM_TOOLS_COLUMNS = ["tool_key", "tool_name", "tool_category", "tool_display_name",
                     "tool_description", "is_active", "icon_name", "sort_order", "created_at"]
DIM_TIME_COLUMNS = ["time_key", "date", "year", "month", "day", "hour", "day_of_week", "day_name",
                    "month_name", "quarter", "is_weekend", "date_label", "week_start",
                    "month_start", "created_at"]
DIM_SESSIONS_COLUMNS = ["session_key", "session_id", "user_agent", "browser", "operating_system",
                        "device_type", "language", "referrer", "session_start", "created_at"]


def _stamp(run_ts: datetime):
    return keys.stamp(run_ts)


def tools_and_hours(events: DataFrame) -> DataFrame:
    """The distinct pairs of tool and category and of date and hour in ``events``, from
    one pass over them; each row has one pair, and NULLs for the other.

    ``dim_tools`` and ``dim_time`` of it are those of ``events``.
    """
    tool, hour = ["tool_name", "tool_category"], ["date", "hour"]
    return events.groupingSets([tool, hour], *tool, *hour).agg(F.count(F.lit(1)).alias("events")).drop("events")


def dim_tools(events: DataFrame, run_ts: datetime, metadata: DataFrame | None = None) -> DataFrame:
    """One row per distinct non-NULL tool name (exact text).

    The category is the smallest non-NULL category reported with the name, so a
    tool reported under two categories still gets exactly one row.  Icon, sort
    order and description come from ``metadata`` (default: the fixed lookup);
    unknown tools get icon ``tool``, order 50 and ``<name> tool``.
    """
    spark = events.sparkSession
    meta = metadata if metadata is not None else seeds.tool_metadata(spark)
    tools = (events.where(F.col("tool_name").isNotNull())
             .groupBy("tool_name").agg(F.min("tool_category").alias("tool_category")))
    # The lookup holds a handful of fixed rows, so broadcasting it is safe.
    joined = tools.join(F.broadcast(meta), "tool_name", "left")
    return joined.select(
        keys.tool_key(F.col("tool_name")).alias("tool_key"),
        "tool_name",
        "tool_category",
        keys.display_name(F.col("tool_name")).alias("tool_display_name"),
        F.coalesce("tool_description",
                   F.concat("tool_name", F.lit(seeds.DEFAULT_DESCRIPTION_SUFFIX))).alias("tool_description"),
        F.lit(True).alias("is_active"),
        F.coalesce("icon_name", F.lit(seeds.DEFAULT_ICON)).alias("icon_name"),
        F.coalesce("sort_order", F.lit(seeds.DEFAULT_SORT_ORDER)).cast("int").alias("sort_order"),
        _stamp(run_ts).alias("created_at"),
    )


def dim_time(events: DataFrame, run_ts: datetime) -> DataFrame:
    """One row per observed (date, hour) with both parts non-NULL.

    Uses the events' own ``date`` and ``hour`` columns; hours never observed are
    absent (no gap filling).
    """
    pairs = (events.where(F.col("date").isNotNull() & F.col("hour").isNotNull())
             .select("date", "hour").distinct())
    d = F.col("date")
    dow = cal.day_of_week(d)
    return pairs.select(
        keys.time_key(d, F.col("hour")).alias("time_key"),
        d.alias("date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.col("hour").cast("int").alias("hour"),
        dow.alias("day_of_week"),
        cal.day_name(d).alias("day_name"),
        cal.month_name(d).alias("month_name"),
        F.quarter(d).alias("quarter"),
        (dow >= 5).alias("is_weekend"),
        cal.date_label(d).alias("date_label"),
        cal.week_start(d).alias("week_start"),
        cal.month_start(d).alias("month_start"),
        _stamp(run_ts).alias("created_at"),
    )


def dim_event_types(spark: SparkSession, run_ts: datetime) -> DataFrame:
    """The six known event types with category, conversion flag, weight and display attributes."""
    return seeds.event_types(spark).withColumn("created_at", _stamp(run_ts))


def session_state(events: DataFrame) -> DataFrame:
    """Per non-NULL session: ``session_start`` and ``ctx``, the first row with
    non-NULL properties as a struct ordered by event order.

    "First" follows the event order (timestamp, event_id, id; NULLs last).  The
    struct carries a NULL flag before each ordering field because structs sort
    NULL fields first; rows without properties contribute NULL, which ``min``
    ignores.  Both aggregates are minima, so the state of a session can be
    merged from partial states (for example older events and a late batch)
    by taking minima again, and they combine map-side, so a session with very
    many events costs no more shuffle than a small one.
    """
    p = F.col("properties")
    ctx = F.when(p.isNotNull(), F.struct(
        F.col("timestamp").isNull().alias("ts_null"), F.col("timestamp").alias("ts"),
        F.col("event_id").isNull().alias("eid_null"), F.col("event_id").alias("eid"),
        F.col("id").alias("id"), p.alias("properties")))
    return (events.where(F.col("session_id").isNotNull())
            .groupBy("session_id")
            .agg(F.min("timestamp").alias("session_start"), F.min(ctx).alias("ctx")))


def merge_session_states(states: DataFrame) -> DataFrame:
    """Combine partial session states (same columns as ``session_state``)."""
    return states.groupBy("session_id").agg(F.min("session_start").alias("session_start"),
                                            F.min("ctx").alias("ctx"))


def session_context(events: DataFrame) -> DataFrame:
    """Per session: earliest timestamp and the first non-NULL properties text."""
    return session_state(events).select("session_id", "session_start",
                                        F.col("ctx.properties").alias("properties"))


def dim_sessions(events: DataFrame, run_ts: datetime) -> DataFrame:
    """One row per session with start time and context from its first non-NULL properties.

    * No properties at all: text fields ``''``, Unknown browser and OS, Desktop.
    * An object whose user agent is a string or absent: the three text fields
      (``''`` when absent, NULL when JSON null) and the agent's classes.
    * Anything else (invalid JSON, a non-object, a non-string agent): text
      fields ``''`` and all three classes Unknown.
    """
    return dim_sessions_from_state(session_state(events), run_ts)


def dim_sessions_from_state(state: DataFrame, run_ts: datetime) -> DataFrame:
    """Session dimension rows from (possibly merged) session states."""
    ctx = with_parsed_properties(
        state.select("session_id", "session_start", F.col("ctx.properties").alias("properties")))
    p = F.col("_p")
    usable = p["user_agent_is_text"]
    no_ctx = F.col("properties").isNull()
    ua = p["user_agent"]

    def text(field):
        return F.when(no_ctx, F.lit("")).when(usable, p[field]).otherwise(F.lit(""))

    def cls(fn, missing):
        return F.when(no_ctx, F.lit(missing)).when(usable, fn(ua)).otherwise(F.lit(UNKNOWN))

    return ctx.select(
        keys.session_key(F.col("session_id")).alias("session_key"),
        "session_id",
        text("user_agent").alias("user_agent"),
        cls(browser, UNKNOWN).alias("browser"),
        cls(operating_system, UNKNOWN).alias("operating_system"),
        cls(device_type, "Desktop").alias("device_type"),
        text("language").alias("language"),
        text("referrer").alias("referrer"),
        "session_start",
        _stamp(run_ts).alias("created_at"),
    )


__all__ = ["tools_and_hours", "dim_tools", "dim_time", "dim_event_types", "dim_sessions", "dim_sessions_from_state",
           "session_context", "session_state", "merge_session_states", "event_order"]
