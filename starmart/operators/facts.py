"""The two facts, the event-derived daily roll-up and the rows the facts leave out.

* ``fact_analytics``: one row per received event (client retries included),
  keyed by its position in event order.  Rows whose properties are a JSON
  non-object are rejected, after numbering, so their keys leave gaps.
* ``fact_daily_kpis``: one row per (date, tool) of the published daily usage
  feed, latest version only, with NULL-safe counters and three guarded rates.
* ``derive_daily_tool_usage``: the same counters computed from raw events.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import keys
from starmart.functions.numbers import guarded_rate
from starmart.functions.properties import (
    is_non_object, may_be_non_object, measured_text, with_parsed_measures, with_parsed_properties)
from starmart.operators.ordinal import with_ordinal

#: What the event fact and its order read of a raw event.
FACT_SOURCE_COLUMNS = ["id", "event_id", "event_type", "user_id", "session_id", "tool_name", "timestamp",
                       "date", "hour", "url", "properties"]
FACT_ANALYTICS_COLUMNS = [
    "analytics_key", "tool_key", "time_key", "session_key", "event_type_key", "event_count",
    "upload_flag", "download_flag", "processing_flag", "error_flag", "file_size_bytes",
    "processing_time_ms", "event_id", "user_id", "url", "created_at"]
FACT_DAILY_KPIS_COLUMNS = [
    "kpi_key", "date", "tool_key", "total_events", "total_uploads", "total_processing",
    "total_downloads", "total_errors", "unique_sessions", "unique_users", "page_views",
    "upload_to_processing_rate", "processing_to_download_rate", "upload_to_download_rate",
    "avg_processing_time_ms", "avg_file_size_bytes", "avg_session_duration_min", "created_at"]
DAILY_USAGE_COLUMNS = ["date", "tool_name", "total_events", "file_uploads", "processing_started",
                       "downloads", "errors", "unique_sessions", "unique_users", "page_views"]
REJECTED_COLUMNS = ["source_table", "row_id", "reject_reason"]

NOT_OBJECT = "properties_not_object"
#: Clients may send any long; sums of them can be larger than a long.
WIDE = "decimal(20,0)"


def event_properties(events: DataFrame) -> DataFrame:
    """Per event row (keyed by ``id``): parse status and the five properties fields."""
    return with_parsed_properties(events.select("id", "properties")).select(
        "id", "_p.parse_status", "_p.user_agent", "_p.language", "_p.referrer",
        "_p.file_size_bytes", "_p.processing_time_ms")


def _light_properties(events: DataFrame) -> DataFrame:
    """``_p`` with only ``parse_status`` told apart as non_object or not, and NULL
    measures: enough to pick the fact's rows without parsing object texts."""
    status = F.when(is_non_object(F.col("properties")), F.lit("non_object")).otherwise(F.lit("object"))
    return events.withColumn("_p", F.struct(
        status.alias("parse_status"),
        F.lit(None).cast("bigint").alias("file_size_bytes"),
        F.lit(None).cast("bigint").alias("processing_time_ms")))


def with_measures(events: DataFrame) -> DataFrame:
    """``events`` plus ``_p``, all that the fact reads of their properties.  For events
    that are stored and become facts more than once."""
    return with_parsed_measures(events)


def staged_events(events: DataFrame, keyed: bool = True, measures: bool = True) -> DataFrame:
    """Events with their ordinal key and parsed properties (``_p``), before rejection.

    With ``keyed=False`` the key is NULL and the numbering (a shuffle and a write) is
    skipped; with ``measures=False`` the two measures are NULL and object-shaped
    properties are not parsed.  Both are for queries that never read those
    columns.  Events that have ``_p`` already (see ``with_measures``) keep it.
    """
    parse = measures and "_p" not in events.columns
    if parse:  # most texts hold no measure, and needn't be sorted and stored
        events = events.withColumn("properties", measured_text(F.col("properties")))
    numbered = (with_ordinal(events, "analytics_key") if keyed
                else events.withColumn("analytics_key", F.lit(None).cast("bigint")))
    if "_p" in events.columns:
        return numbered
    return with_measures(numbered) if parse else _light_properties(numbered)


def _fact_row(run_ts: datetime):
    et = F.col("event_type")
    return [
        F.col("analytics_key"),
        keys.tool_key(F.col("tool_name")).alias("tool_key"),
        keys.time_key(F.col("date"), F.col("hour")).alias("time_key"),
        keys.session_key(F.col("session_id")).alias("session_key"),
        keys.event_type_key(et).alias("event_type_key"),
        F.lit(1).cast("int").alias("event_count"),
        keys.is_type(et, keys.UPLOAD).alias("upload_flag"),
        keys.is_type(et, keys.DOWNLOAD).alias("download_flag"),
        keys.is_type(et, keys.PROCESSING).alias("processing_flag"),
        keys.is_type(et, keys.ERROR).alias("error_flag"),
        F.col("_p.file_size_bytes").alias("file_size_bytes"),
        F.col("_p.processing_time_ms").alias("processing_time_ms"),
        "event_id", "user_id", "url",
        keys.stamp(run_ts).alias("created_at"),
    ]


def fact_analytics_with_rejects(events: DataFrame, run_ts: datetime,
                                extra_columns: tuple[str, ...] = (),
                                keyed: bool = True,
                                measures: bool = True) -> tuple[DataFrame, DataFrame]:
    """(fact, rejected) where rejected has ``source_table, row_id, reject_reason``.

    ``extra_columns`` are source columns carried into the fact for storage
    (for example the day used to partition it on disk).
    """
    source = ["_p" if c == "properties" and "_p" in events.columns else c for c in FACT_SOURCE_COLUMNS]
    staged = staged_events(events.select(*source, *extra_columns), keyed, measures)
    rejected_flag = F.col("_p.parse_status") == "non_object"
    fact = staged.where(~rejected_flag).select(*_fact_row(run_ts),
                                               *[F.col(c).alias(f"_{c}") for c in extra_columns])
    return fact, rejected_events(events)


def rejected_events(events: DataFrame) -> DataFrame:
    """Events whose properties are a JSON non-object.

    Texts starting with ``{`` are filtered out before any parsing, so only the
    few remaining rows are parsed.
    """
    props = F.col("properties")
    candidates = events.select("id", "properties").where(may_be_non_object(props))
    return candidates.where(is_non_object(props)).select(
        F.lit("analytics_events").alias("source_table"),
        F.col("id").alias("row_id"),
        F.lit(NOT_OBJECT).alias("reject_reason"))


def fact_analytics(events: DataFrame, run_ts: datetime, keyed: bool = True,
                   measures: bool = True) -> DataFrame:
    """The event fact; ``keyed=False`` leaves ``analytics_key`` NULL and
    ``measures=False`` the two measures (see ``staged_events``)."""
    return fact_analytics_with_rejects(events, run_ts, keyed=keyed, measures=measures)[0]


def ranked_daily_usage(daily: DataFrame) -> DataFrame:
    """Distinct feed rows (by ``id``) with ``_status``: ``latest``, ``superseded``,
    ``null_date`` or ``null_tool_name``.

    Among rows of one (date, tool) the latest ``updated_at`` wins, then the
    largest ``id``.  The feed grows with dates x tools, not with events, so a
    window over (date, tool) stays cheap.
    """
    distinct = daily.dropDuplicates(["id"])
    valid = F.col("date").isNotNull() & F.col("tool_name").isNotNull()
    latest_first = Window.partitionBy("date", "tool_name").orderBy(
        F.col("updated_at").desc_nulls_last(), F.col("id").desc())
    ranked = distinct.withColumn("_rn", F.when(valid, F.row_number().over(latest_first)))
    status = (F.when(F.col("date").isNull(), F.lit("null_date"))
              .when(F.col("tool_name").isNull(), F.lit("null_tool_name"))
              .when(F.col("_rn") == 1, F.lit("latest"))
              .otherwise(F.lit("superseded")))
    return ranked.withColumn("_status", status).drop("_rn")


def kpi_columns(latest: DataFrame, run_ts: datetime | None,
                with_averages: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Shape latest feed rows into KPI fact rows."""
    def zero(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    up, proc, down = zero("file_uploads"), zero("processing_started"), zero("downloads")
    cols = [
        keys.kpi_key(F.col("date"), F.col("tool_name")).alias("kpi_key"),
        F.col("date"),
        keys.tool_key(F.col("tool_name")).alias("tool_key"),
        F.col("total_events").cast("bigint").alias("total_events"),
        up.alias("total_uploads"),
        proc.alias("total_processing"),
        down.alias("total_downloads"),
        zero("errors").alias("total_errors"),
        F.col("unique_sessions").cast("bigint").alias("unique_sessions"),
        F.col("unique_users").cast("bigint").alias("unique_users"),
        F.col("page_views").cast("bigint").alias("page_views"),
        guarded_rate(proc, up).alias("upload_to_processing_rate"),
        guarded_rate(down, proc).alias("processing_to_download_rate"),
        guarded_rate(down, up).alias("upload_to_download_rate"),
    ]
    if with_averages:
        cols += [F.lit(None).cast("double").alias(c) for c in
                 ("avg_processing_time_ms", "avg_file_size_bytes", "avg_session_duration_min")]
    if run_ts is not None:
        cols.append(keys.stamp(run_ts).alias("created_at"))
    cols += [F.col(c) for c in keep]
    return latest.select(*cols)


def fact_daily_kpis_with_rejects(daily: DataFrame, run_ts: datetime,
                                 keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    ranked = ranked_daily_usage(daily)
    fact = kpi_columns(ranked.where(F.col("_status") == "latest"), run_ts, keep=keep)
    rejects = ranked.where(F.col("_status") != "latest").select(
        F.lit("daily_tool_usage").alias("source_table"),
        F.col("id").alias("row_id"),
        F.col("_status").alias("reject_reason"))
    return fact, rejects


def fact_daily_kpis(daily: DataFrame, run_ts: datetime) -> DataFrame:
    return fact_daily_kpis_with_rejects(daily, run_ts)[0]


def rejected_rows(events: DataFrame, daily: DataFrame, run_ts: datetime) -> DataFrame:
    """Every source row left out of the two facts, with the reason.

    Law: distinct source ids = fact rows + rejected rows, per source table.
    Rejected events are found from the properties alone, so this does not pay
    for numbering the events.
    """
    return rejected_events(events).unionByName(fact_daily_kpis_with_rejects(daily, run_ts)[1])


def derive_daily_tool_usage(events: DataFrame) -> DataFrame:
    """Roll raw events up to (date, tool) in the shape of the published feed.

    All rows count, including rows the event fact rejects and client retries.
    Event types must match exactly (``PAGE_VIEW`` is not a page view).
    """
    et = F.col("event_type")

    def n(name):
        return F.count_if(keys.is_type(et, name))

    return (events.where(F.col("date").isNotNull() & F.col("tool_name").isNotNull())
            .groupBy("date", "tool_name")
            .agg(F.count(F.lit(1)).alias("total_events"),
                 n(keys.UPLOAD).alias("file_uploads"),
                 n(keys.PROCESSING).alias("processing_started"),
                 n(keys.DOWNLOAD).alias("downloads"),
                 n(keys.ERROR).alias("errors"),
                 F.countDistinct("session_id").alias("unique_sessions"),
                 F.countDistinct("user_id").alias("unique_users"),
                 n(keys.PAGE_VIEW).alias("page_views")))


def kpi_performance_averages(daily: DataFrame, events: DataFrame) -> DataFrame:
    """Fill the three averages of the KPI fact from event-level measures.

    Events are reduced to (date, tool) means in one pass before the join, so
    the join is between two small tables.
    """
    ranked = ranked_daily_usage(daily)
    kpis = ranked.where(F.col("_status") == "latest").select(
        keys.kpi_key(F.col("date"), F.col("tool_name")).alias("kpi_key"),
        "date",
        keys.tool_key(F.col("tool_name")).alias("tool_key"),
        "tool_name")
    matching = events.where(F.col("date").isNotNull() & F.col("tool_name").isNotNull())
    p = F.col("_p")
    kept = p["parse_status"] != "non_object"
    parsed = with_parsed_properties(
        matching.select("date", "tool_name", "session_id", "timestamp", "properties"))
    pt = F.when(kept, p["processing_time_ms"])
    fs = F.when(kept, p["file_size_bytes"])
    # One pass: per (date, tool, session) exact integer sums and counts of the
    # measures and the session's time span; then a roll-up per (date, tool).
    # Rows without a session form their own group, which counts for the
    # measures but not for durations.
    per_session = (parsed.groupBy("date", "tool_name", "session_id")
                   .agg(F.sum(pt.cast(WIDE)).alias("pt_sum"), F.count(pt).alias("pt_n"),
                        F.sum(fs.cast(WIDE)).alias("fs_sum"), F.count(fs).alias("fs_n"),
                        (F.unix_micros(F.max("timestamp").cast("timestamp"))
                         - F.unix_micros(F.min("timestamp").cast("timestamp"))).alias("span_us")))
    span = F.when(F.col("session_id").isNotNull(), F.col("span_us"))

    def mean(total, n):
        return F.try_divide(F.sum(total).cast("double"), F.sum(n).cast("double"))

    measures = per_session.groupBy("date", "tool_name").agg(
        mean("pt_sum", "pt_n").alias("avg_processing_time_ms"),
        mean("fs_sum", "fs_n").alias("avg_file_size_bytes"),
        (F.try_divide(F.sum(span).cast("double"), F.count(span).cast("double")) / F.lit(60e6))
        .alias("avg_session_duration_min"))
    return (kpis.join(measures, ["date", "tool_name"], "left")
            .select("kpi_key", "date", "tool_key", "avg_processing_time_ms",
                    "avg_file_size_bytes", "avg_session_duration_min"))
