"""Dashboard and BI queries over the star schema.

Inputs are the warehouse tables (``kpis`` is the daily KPI fact, ``fact`` the
event fact).  Ratios use ``pct`` (NULL on a zero denominator) and round half
away from zero.  Windows without a partition only ever run over aggregated
rows (tools, categories, four funnel stages or n + 1 KPI rows), never over
events.

Joins to ``dim_time`` and ``dim_event_types`` broadcast the dimension: the
first is bounded by the calendar (days x 24 hours) and the second has six
rows.  ``dim_tools`` and ``dim_sessions`` grow with the data, so their join
strategy is left to adaptive execution, which broadcasts only when the
measured size is under the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.numbers import pct, ratio, sql_round
from starmart.operators import seeds


def _sum(c):
    return F.sum(c).cast("bigint")


def executive_kpis(kpis: DataFrame) -> DataFrame:
    """One row: uploads (named ``total_user_sessions``), processing, downloads,
    overall conversion to 2 places, distinct tools and reporting days."""
    return kpis.agg(
        _sum("total_uploads").alias("total_user_sessions"),
        _sum("total_processing").alias("active_processing"),
        _sum("total_downloads").alias("completed_transactions"),
        pct(F.sum("total_downloads"), F.sum("total_uploads"), 2).alias("overall_conversion_rate"),
        F.countDistinct("tool_key").alias("active_tools"),
        F.countDistinct("date").alias("reporting_days"),
    )


def daily_growth(kpis: DataFrame, latest: int = 7) -> DataFrame:
    """The last ``latest`` (date, tool) rows with uploads, with download growth
    against the previous such row in (date, tool_key) order.

    Only the last ``latest + 1`` rows are needed, so they are taken with a
    distributed top-k first and the ``lag`` runs over that handful of rows.
    """
    kept = kpis.where(F.col("total_uploads") > 0).select(
        "date", "tool_key", "total_uploads", "total_downloads")
    tail = kept.orderBy(F.col("date").desc(), F.col("tool_key").desc()).limit(latest + 1)
    w = Window.orderBy("date", "tool_key")
    with_prev = tail.withColumn("prev", F.lag("total_downloads").over(w)) \
                    .withColumn("_pos", F.row_number().over(w.orderBy(F.col("date").desc(),
                                                                      F.col("tool_key").desc())))
    return (with_prev.where(F.col("_pos") <= latest)
            .orderBy("date", "tool_key")
            .select("date",
                    F.col("total_uploads").alias("initiated_sessions"),
                    F.col("total_downloads").alias("completed_transactions"),
                    pct(F.col("total_downloads"), F.col("total_uploads"), 1).alias("daily_conversion_rate"),
                    F.col("prev").alias("prev_day_downloads"),
                    pct(F.col("total_downloads") - F.col("prev"), F.col("prev"), 1)
                    .alias("growth_rate_percent")))


def tool_performance(kpis: DataFrame, dim_tools: DataFrame) -> DataFrame:
    """Per (display name, category, sort order) with downloads: totals, mean
    daily conversion and the download rank (ties share a rank, leaving gaps)."""
    grouped = (kpis.join(dim_tools.select("tool_key", "tool_display_name", "tool_category",
                                          "sort_order"), "tool_key")
               .groupBy("tool_display_name", "tool_category", "sort_order")
               .agg(_sum("total_downloads").alias("completed_transactions"),
                    _sum("total_uploads").alias("initiated_sessions"),
                    sql_round(F.avg(F.col("upload_to_download_rate").cast("double")), 1)
                    .alias("avg_conversion_rate"),
                    _sum("unique_sessions").alias("total_sessions"))
               .where(F.col("completed_transactions") > 0))
    rank = F.rank().over(Window.orderBy(F.col("completed_transactions").desc()))
    return (grouped.withColumn("performance_rank", rank.cast("int"))
            .orderBy(F.col("completed_transactions").desc(), "sort_order", "tool_display_name")
            .select("tool_display_name", "tool_category", "completed_transactions",
                    "initiated_sessions", "avg_conversion_rate", "total_sessions",
                    "performance_rank"))


def category_performance(kpis: DataFrame, dim_tools: DataFrame) -> DataFrame:
    """Per category: tools, downloads, mean conversion, sessions and share of all downloads."""
    grouped = (kpis.join(dim_tools.select("tool_key", "tool_category"), "tool_key")
               .groupBy("tool_category")
               .agg(F.countDistinct("tool_key").alias("tools_in_category"),
                    _sum("total_downloads").alias("category_transactions"),
                    sql_round(F.avg(F.col("upload_to_download_rate").cast("double")), 1)
                    .alias("avg_category_conversion"),
                    _sum("unique_sessions").alias("category_sessions")))
    total = F.sum("category_transactions").over(Window.partitionBy())
    return (grouped.withColumn("market_share_percent", pct(F.col("category_transactions"), total, 1))
            .orderBy(F.col("category_transactions").desc_nulls_last(), F.col("tool_category").asc_nulls_last()))


def peak_usage(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Per weekday x hour: events, distinct sessions, downloads and completion rate."""
    joined = fact.join(F.broadcast(dim_time.select("time_key", "day_of_week", "day_name", "hour")),
                       "time_key")
    return (joined.groupBy("day_of_week", "day_name", "hour")
            .agg(F.count(F.lit(1)).alias("total_events"),
                 F.countDistinct("session_key").alias("unique_sessions"),
                 F.count_if("download_flag").alias("successful_completions"))
            .withColumn("completion_rate",
                        pct(F.col("successful_completions"), F.col("total_events"), 1))
            .orderBy("day_of_week", "hour")
            .select("hour", "day_name", "total_events", "unique_sessions",
                    "successful_completions", "completion_rate"))


def session_journey(fact: DataFrame, dim_sessions: DataFrame, min_sessions: int = 3) -> DataFrame:
    """Per device x known browser with at least ``min_sessions`` sessions.

    ``avg_completion_rate`` is the unrounded share of the group's *event rows*
    that are downloads.  Events are first reduced to one row per session, so
    the join with the session dimension is session-to-session.
    """
    per_session = (fact.where(F.col("session_key").isNotNull())
                   .groupBy("session_key")
                   .agg(F.count(F.lit(1)).alias("events"),
                        F.count_if("download_flag").alias("downloads")))
    joined = per_session.join(dim_sessions.select("session_key", "device_type", "browser"),
                              "session_key")
    return (joined.where(F.col("browser") != "Unknown")
            .groupBy("device_type", "browser")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 ratio(F.sum("downloads"), F.sum("events")).alias("avg_completion_rate"),
                 _sum("events").alias("total_events"))
            .where(F.col("sessions") >= min_sessions)
            .withColumn("avg_events_per_session",
                        sql_round(ratio(F.col("total_events"), F.col("sessions")), 1))
            .orderBy(F.col("sessions").desc(), "device_type", "browser"))


def conversion_funnel(fact: DataFrame, dim_event_types: DataFrame) -> DataFrame:
    """Four stages (views, uploads, processing, downloads) counted as event rows.

    One scan of the fact with four conditional counts, unpivoted to four rows;
    unknown and NULL event types were filed as page views by the fact.
    """
    typed = fact.select("event_type_key").join(
        F.broadcast(dim_event_types.select("event_type_key", "event_type")), "event_type_key")
    et = F.col("event_type")
    counts = typed.agg(*[F.count_if(et == name).alias(f"s{i}") for i, name in
                         enumerate(["page_view", "file_upload_started", "processing_started",
                                    "file_downloaded"], start=1)])
    stack = ", ".join(f"{i}, '{label}', s{i}" for i, label in enumerate(seeds.FUNNEL_STAGES, start=1))
    stages = counts.select(F.col("s1").alias("first"),
                           F.expr(f"stack(4, {stack}) as (stage_no, stage, users)"))
    w = Window.orderBy("stage_no")
    prev = F.lag("users").over(w)
    drop = prev - F.col("users")
    return (stages.select(
        "stage_no", "stage", F.col("users").cast("bigint").alias("users"),
        F.when(F.col("stage_no") == 1, F.lit(100.0))
         .otherwise(pct(F.col("users"), F.col("first"), 1)).alias("conversion_rate_percent"),
        drop.cast("bigint").alias("drop_off_count"),
        pct(drop, prev, 1).alias("drop_off_rate_percent"))
        .orderBy("stage_no").drop("stage_no"))


def cohort_adoption(fact: DataFrame, dim_tools: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Distinct active sessions per category and date, with a running total over dates.

    A session active on several days counts on each (the running total is of
    daily actives, not of new people).  Events are reduced to distinct sessions
    before the joins, so a popular tool's rows don't meet in one task.
    """
    joined = (fact.select("tool_key", "time_key", "session_key").distinct()
              .join(dim_tools.select("tool_key", "tool_category"), "tool_key")
              .join(F.broadcast(dim_time.select("time_key", "date")), "time_key"))
    daily = joined.groupBy("tool_category", "date").agg(
        F.countDistinct("session_key").alias("new_users"))
    running = Window.partitionBy("tool_category").orderBy("date") \
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (daily.withColumn("cumulative_users", F.sum("new_users").over(running).cast("bigint"))
            .orderBy(F.col("tool_category").asc_nulls_last(), "date"))


def download_anomalies(kpis: DataFrame, history: int = 6, high: float = 2.0,
                       low: float = 0.5) -> DataFrame:
    """Flag download days against the mean of the tool's previous ``history`` download days."""
    days = kpis.where(F.col("total_downloads") > 0).select("date", "tool_key", "total_downloads")
    w = Window.partitionBy("tool_key").orderBy("date").rowsBetween(-history, -1)
    avg = F.avg(F.col("total_downloads").cast("double")).over(w)
    flagged = days.withColumn("rolling_avg_downloads", avg)
    d, a = F.col("total_downloads"), F.col("rolling_avg_downloads")
    flag = (F.when(d > F.lit(high) * a, "High Performance")
            .when(d < F.lit(low) * a, "Low Performance")
            .otherwise("Normal"))
    return (flagged.withColumn("performance_flag", flag)
            .orderBy(F.col("date").desc(), F.col("total_downloads").desc(), "tool_key"))


def health_check(fact: DataFrame, kpis: DataFrame) -> DataFrame:
    """Two profile rows sharing one set of column names.

    For the daily fact, ``unique_sessions`` counts tools, the range is of dates
    (as midnight timestamps) and ``null_tool_keys`` counts rows with more
    downloads than uploads.
    """
    events = fact.agg(
        F.lit("fact_analytics").alias("table_name"),
        F.count(F.lit(1)).alias("total_records"),
        F.countDistinct("session_key").alias("unique_sessions"),
        F.min("created_at").cast("timestamp_ntz").alias("earliest_record"),
        F.max("created_at").cast("timestamp_ntz").alias("latest_record"),
        F.sum(F.when(F.col("tool_key").isNull(), 1).otherwise(0)).cast("bigint").alias("null_tool_keys"))
    daily = kpis.agg(
        F.lit("fact_daily_kpis").alias("table_name"),
        F.count(F.lit(1)).alias("total_records"),
        F.countDistinct("tool_key").alias("unique_sessions"),
        F.min("date").cast("timestamp_ntz").alias("earliest_record"),
        F.max("date").cast("timestamp_ntz").alias("latest_record"),
        F.sum(F.when(F.col("total_downloads") > F.col("total_uploads"), 1).otherwise(0))
         .cast("bigint").alias("null_tool_keys"))
    return events.unionByName(daily)


def platform_kpis(kpis: DataFrame) -> DataFrame:
    """One row of platform totals and the unweighted mean of daily conversion rates."""
    return kpis.agg(
        _sum("total_events").alias("total_events"),
        _sum("total_uploads").alias("total_uploads"),
        _sum("total_processing").alias("total_processing"),
        _sum("total_downloads").alias("total_downloads"),
        _sum("unique_sessions").alias("total_sessions"),
        F.countDistinct("tool_key").alias("active_tools"),
        sql_round(F.avg(F.col("upload_to_download_rate").cast("double")), 1).alias("avg_conversion_rate"))


def top_tools(kpis: DataFrame, dim_tools: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` tools with the most downloads, counting only days with downloads.

    Ties are broken by sort order, then name, so the cut is deterministic.
    """
    grouped = (kpis.where(F.col("total_downloads") > 0)
               .join(dim_tools.select("tool_key", "tool_display_name", "icon_name", "sort_order"),
                     "tool_key")
               .groupBy("tool_display_name", "icon_name", "sort_order")
               .agg(_sum("total_downloads").alias("downloads"),
                    _sum("total_uploads").alias("uploads"),
                    sql_round(F.avg(F.col("upload_to_download_rate").cast("double")), 1)
                    .alias("conversion_rate"),
                    _sum("unique_sessions").alias("sessions")))
    return (grouped.orderBy(F.col("downloads").desc(), "sort_order", "tool_display_name")
            .limit(k)
            .select(F.col("tool_display_name").alias("tool"), "icon_name", "downloads",
                    "uploads", "conversion_rate", "sessions"))


def daily_trends(kpis: DataFrame, dim_time: DataFrame, latest: int = 7,
                 hour_fanout: bool = False) -> DataFrame:
    """Download, upload and processing totals for the ``latest`` dates present in
    both the KPI fact and the time dimension, labelled like ``Jan 05, 2025``.

    With ``hour_fanout`` each sum is multiplied by the date's number of observed
    hours, which is what joining daily rows to the hourly dimension yields.
    The dimension is first reduced to one row per date, so no row is repeated.
    """
    days = dim_time.groupBy("date", "date_label").agg(F.count(F.lit(1)).alias("hours"))
    sums = kpis.groupBy("date").agg(F.sum("total_downloads").alias("d"),
                                    F.sum("total_uploads").alias("u"),
                                    F.sum("total_processing").alias("p"))
    factor = F.col("hours") if hour_fanout else F.lit(1)
    return (sums.join(F.broadcast(days), "date")
            .orderBy(F.col("date").desc()).limit(latest)
            .select(F.col("date_label").alias("date"),
                    (F.col("d") * factor).cast("bigint").alias("downloads"),
                    (F.col("u") * factor).cast("bigint").alias("uploads"),
                    (F.col("p") * factor).cast("bigint").alias("processing")))


def category_downloads(kpis: DataFrame, dim_tools: DataFrame) -> DataFrame:
    """Total downloads per tool category (NULL category is its own row)."""
    return (kpis.join(dim_tools.select("tool_key", "tool_category"), "tool_key")
            .groupBy("tool_category")
            .agg(_sum("total_downloads").alias("completed_transactions"))
            .orderBy(F.col("completed_transactions").desc_nulls_last(),
                     F.col("tool_category").asc_nulls_last()))


def daily_conversion(kpis: DataFrame) -> DataFrame:
    """Every KPI row with its unguarded download conversion (NULL on zero uploads)."""
    return (kpis.select("date",
                        F.col("total_uploads").alias("initiated_sessions"),
                        F.col("total_processing").alias("active_processing"),
                        F.col("total_downloads").alias("completed_transactions"),
                        pct(F.col("total_downloads"), F.col("total_uploads"), 2).alias("conversion_rate"))
            .orderBy(F.col("date").desc()))


def hourly_usage(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Events and distinct sessions per hour of day."""
    return (fact.select("time_key", "session_key")
            .join(F.broadcast(dim_time.select("time_key", "hour")), "time_key")
            .groupBy("hour")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.countDistinct("session_key").alias("sessions"))
            .orderBy(F.col("events").desc(), "hour"))


def tool_error_rates(kpis: DataFrame) -> DataFrame:
    """Per tool: total events, total errors and the error percentage (2 places)."""
    return (kpis.groupBy("tool_key")
            .agg(_sum("total_events").alias("total_events"),
                 _sum("total_errors").alias("total_errors"))
            .withColumn("error_rate", pct(F.col("total_errors"), F.col("total_events"), 2))
            .orderBy(F.col("error_rate").desc_nulls_last(), "tool_key"))
