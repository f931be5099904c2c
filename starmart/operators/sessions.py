"""Session-level analytics over the raw events.

Per-session summaries are plain aggregations (partial aggregation keeps a
very active session cheap).  Questions about order inside a session use
"first X after first Y" aggregates joined back per session, or the bucketed
scans of ``starmart.operators.sequences``, never a single-task window per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import keys
from starmart.functions.numbers import pct
from starmart.operators.sequences import hour_bucket, previous_in_order, running_in_order

SESSION_COLUMNS = ["session_id", "user_id", "session_start", "session_end", "duration_seconds",
                   "events", "uploads", "downloads", "errors", "converted", "tools"]


def _micros(c):
    return F.unix_micros(c.cast("timestamp"))


def seconds_between(start, end):
    """Whole seconds from ``start`` to ``end``, rounded down."""
    return F.floor((_micros(end) - _micros(start)) / F.lit(1_000_000)).cast("bigint")


def session_durations(events: DataFrame) -> DataFrame:
    """One row per non-NULL session: user, start, end, duration and event counts."""
    et = F.col("event_type")
    return (events.where(F.col("session_id").isNotNull())
            .groupBy("session_id")
            .agg(F.min("user_id").alias("user_id"),
                 F.min("timestamp").alias("session_start"),
                 F.max("timestamp").alias("session_end"),
                 F.count(F.lit(1)).alias("events"),
                 F.count_if(keys.is_type(et, keys.UPLOAD)).alias("uploads"),
                 F.count_if(keys.is_type(et, keys.DOWNLOAD)).alias("downloads"),
                 F.count_if(keys.is_type(et, keys.ERROR)).alias("errors"),
                 F.countDistinct("tool_name").alias("tools"))
            .withColumn("duration_seconds", seconds_between(F.col("session_start"),
                                                            F.col("session_end")))
            .withColumn("converted", F.col("downloads") > 0)
            .select(*SESSION_COLUMNS))


def dedupe_session_feed(sessions: DataFrame) -> DataFrame:
    """One row per session from the published snapshots, taken whole.

    Preference: latest ``last_seen`` (NULL earliest), most events, most
    downloads, latest ``first_seen``, smallest user, smallest device (NULLs
    last).  ``min_by`` over one ordering struct combines map-side.
    """
    cols = ["session_id", "user_id", "first_seen", "last_seen", "events", "downloads", "device"]
    order = F.struct(
        F.col("last_seen").isNull(), -_micros(F.col("last_seen")),
        -F.col("events"), -F.col("downloads"),
        F.col("first_seen").isNull(), -_micros(F.col("first_seen")),
        F.col("user_id").isNull(), F.col("user_id"),
        F.col("device").isNull(), F.col("device"))
    return (sessions.groupBy("session_id")
            .agg(F.min_by(F.struct(*cols), order).alias("_row"))
            .select(*[F.col(f"_row.{c}").alias(c) for c in cols]))


def session_feed_drift(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Published snapshot versus event-derived counts, per session (full outer join)."""
    feed = dedupe_session_feed(sessions).select(
        "session_id", F.col("events").alias("feed_events"), F.col("downloads").alias("feed_downloads"))
    derived = session_durations(events).select(
        "session_id", F.col("events").alias("event_events"),
        F.col("downloads").alias("event_downloads"), F.lit(True).alias("_ev"))
    j = feed.withColumn("_fd", F.lit(True)).join(derived, "session_id", "full_outer")
    status = (F.when(F.col("_ev").isNull(), "feed_only")
              .when(F.col("_fd").isNull(), "events_only")
              .when(F.col("feed_events").eqNullSafe(F.col("event_events"))
                    & F.col("feed_downloads").eqNullSafe(F.col("event_downloads")), "match")
              .otherwise("differ"))
    return j.select("session_id", "feed_events", "event_events", "feed_downloads",
                    "event_downloads", status.alias("status"))


def sessionize_missing_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Inferred sessions for events without a session id, per user, by inactivity gap.

    A new session starts at a user's first such row and whenever more than
    ``gap_minutes`` passed since the user's previous such row (exactly the
    gap does not split).  Rows are ordered by (timestamp, id).
    """
    rows = events.where(F.col("session_id").isNull() & F.col("user_id").isNotNull()
                        & F.col("timestamp").isNotNull()).select("id", "user_id", "timestamp")
    order = ["timestamp", "id"]
    bucket = hour_bucket()
    with_prev = previous_in_order(rows, ["user_id"], order, bucket, ["timestamp"])
    gap_us = gap_minutes * 60 * 1_000_000
    starts = (F.col("prev_timestamp").isNull()
              | ((_micros(F.col("timestamp")) - _micros(F.col("prev_timestamp"))) > F.lit(gap_us)))
    flagged = with_prev.withColumn("_start", starts)
    numbered = running_in_order(
        flagged, ["user_id"], order, bucket,
        sums={"_session_no": F.col("_start").cast("bigint")},
        maxes={"_session_start": F.when(F.col("_start"), F.col("timestamp"))})
    return numbered.select(
        "id", "user_id",
        F.concat(F.col("user_id"), F.lit("#"), F.col("_session_no").cast("string")).alias("inferred_session"),
        F.col("_session_start").cast("timestamp_ntz").alias("session_start"))


def _ordered_rows(events: DataFrame, extra_non_null: tuple[str, ...] = ()) -> DataFrame:
    cond = F.col("session_id").isNotNull() & F.col("timestamp").isNotNull()
    for c in extra_non_null:
        cond = cond & F.col(c).isNotNull()
    return events.where(cond)


def _pos():
    return F.struct(F.col("timestamp"), F.col("id"))


def ordered_session_funnel(events: DataFrame) -> DataFrame:
    """Sessions reaching view -> upload -> processing -> download in time order.

    Each stage is the first matching event after the previous stage's first
    event.  One row per session keeps the times found so far, so each stage is
    one scan, and no session's events are ever sorted in one task.
    """
    rows = _ordered_rows(events).select("session_id", "event_type", _pos().alias("pos"))
    names = ["view", "upload", "processing", "download"]
    first_type, *later_types = [keys.PAGE_VIEW, keys.UPLOAD, keys.PROCESSING, keys.DOWNLOAD]
    reached = (rows.where(F.col("event_type") == first_type).groupBy("session_id")
               .agg(F.min("pos").alias("at"), F.lit(1).alias("stage")))
    for stage, event_type in enumerate(later_types, start=2):
        after = rows.where(F.col("event_type") == event_type).select("session_id", "pos")
        reached = (reached.join(after, "session_id", "left").groupBy("session_id", "at", "stage")
                   .agg(F.min(F.when((F.col("stage") == stage - 1) & (F.col("pos") > F.col("at")), F.col("pos"))).alias("next"))
                   .select("session_id", F.coalesce("next", "at").alias("at"),
                           F.when(F.col("next").isNotNull(), stage).otherwise(F.col("stage")).alias("stage")))
    counts = reached.agg(*[F.count_if(F.col("stage") >= i).alias(name) for i, name in enumerate(names, start=1)])
    stack = ", ".join(f"{i}, '{name}', {name}" for i, name in enumerate(names, start=1))
    return (counts.select(F.col("view").alias("_first"), F.expr(f"stack(4, {stack}) as (stage, name, sessions)"))
            .select("stage", "name", "sessions", pct(F.col("sessions"), F.col("_first"), 1).alias("pct_of_stage1"))
            .orderBy("stage"))


def tool_transitions(events: DataFrame) -> DataFrame:
    """Moves from one tool to a different next tool within sessions, counted."""
    rows = _ordered_rows(events, ("tool_name",)).select("id", "session_id", "tool_name",
                                                        "timestamp")
    with_prev = previous_in_order(rows, ["session_id"], ["timestamp", "id"], hour_bucket(),
                                  ["tool_name"])
    moves = with_prev.where(F.col("prev_tool_name").isNotNull()
                            & (F.col("prev_tool_name") != F.col("tool_name")))
    return (moves.groupBy(F.col("prev_tool_name").alias("from_tool"),
                          F.col("tool_name").alias("to_tool"))
            .agg(F.count(F.lit(1)).alias("transitions"),
                 F.countDistinct("session_id").alias("sessions")))


def error_recovery(events: DataFrame) -> DataFrame:
    """Per tool: sessions with an error on it, and those that later downloaded from it."""
    rows = _ordered_rows(events, ("tool_name",))
    et = F.col("event_type")
    per = (rows.groupBy("tool_name", "session_id")
           .agg(F.min(F.when(et == keys.ERROR, _pos())).alias("first_error"),
                F.max(F.when(et == keys.DOWNLOAD, _pos())).alias("last_download"))
           .where(F.col("first_error").isNotNull()))
    recovered = F.coalesce(F.col("last_download") > F.col("first_error"), F.lit(False))
    return (per.groupBy("tool_name")
            .agg(F.count(F.lit(1)).alias("error_sessions"),
                 F.count_if(recovered).alias("recovered_sessions"))
            .withColumn("recovery_pct", pct(F.col("recovered_sessions"), F.col("error_sessions"), 1)))


def referrer_host(referrer):
    """Lower-cased host after ``://``; ``(direct)`` without a referrer, ``(other)`` without ``://``."""
    host = F.lower(F.regexp_extract(referrer, r"://([^/?#]*)", 1))
    return (F.when(referrer.isNull() | (referrer == ""), F.lit("(direct)"))
            .when(~referrer.contains("://"), F.lit("(other)"))
            .otherwise(host))


def referrer_conversion(dim_sessions: DataFrame, durations: DataFrame) -> DataFrame:
    """Sessions and download conversion by referring host."""
    j = dim_sessions.select("session_id", "referrer").join(
        durations.select("session_id", "converted"), "session_id", "left")
    return (j.groupBy(referrer_host(F.col("referrer")).alias("referrer_host"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count_if(F.coalesce(F.col("converted"), F.lit(False))).alias("converted_sessions"))
            .withColumn("conversion_pct", pct(F.col("converted_sessions"), F.col("sessions"), 1)))


def primary_language(language):
    """``en-US`` -> ``en``; ``(unknown)`` when missing or empty."""
    head = F.lower(F.substring_index(language, "-", 1))
    head = F.regexp_replace(head, r"^\s+|\s+$", "")
    return F.when(language.isNull() | (language == ""), F.lit("(unknown)")).otherwise(head)


def language_usage(dim_sessions: DataFrame, durations: DataFrame) -> DataFrame:
    """Sessions, events and downloads by the visitor's primary language."""
    j = dim_sessions.select("session_id", "language").join(
        durations.select("session_id", "events", "downloads"), "session_id", "left")
    return (j.groupBy(primary_language(F.col("language")).alias("primary_language"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.sum("events").cast("bigint").alias("events"),
                 F.sum("downloads").cast("bigint").alias("downloads")))
