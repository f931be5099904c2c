"""Usage, engagement and event-stream hygiene analytics over the raw events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import keys
from starmart.functions.numbers import pct
from starmart.functions.properties import with_parsed_properties
from starmart.operators.facts import WIDE

MICROS = 1_000_000


def _micros(c):
    return F.unix_micros(c.cast("timestamp"))


def daily_active_users(events: DataFrame, exclude_users: Sequence[str] = ()) -> DataFrame:
    """Per date: distinct users and sessions, events and anonymous events.

    ``exclude_users`` (for example monitoring accounts) are dropped first; the
    list is a literal in the plan, so it should stay short.
    """
    rows = events.where(F.col("date").isNotNull())
    if exclude_users:
        rows = rows.where(~F.coalesce(F.col("user_id").isin(list(exclude_users)), F.lit(False)))
    return (rows.groupBy("date")
            .agg(F.countDistinct("user_id").alias("active_users"),
                 F.countDistinct("session_id").alias("active_sessions"),
                 F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("user_id").isNull()).alias("anonymous_events")))


def approx_daily_active_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per date: HyperLogLog++ estimates of distinct users and sessions, exact events."""
    return (events.where(F.col("date").isNotNull())
            .groupBy("date")
            .agg(F.approx_count_distinct("user_id", rsd).alias("est_users"),
                 F.approx_count_distinct("session_id", rsd).alias("est_sessions"),
                 F.count(F.lit(1)).alias("events")))


def approx_distinct_sessions_by_tool(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per tool: exact events and estimated distinct sessions and users."""
    return (events.where(F.col("tool_name").isNotNull())
            .groupBy("tool_name")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.approx_count_distinct("session_id", rsd).alias("est_sessions"),
                 F.approx_count_distinct("user_id", rsd).alias("est_users")))


def _trailing_distinct(pairs: DataFrame, days: int, name: str) -> DataFrame:
    """Distinct users per date d over dates d - days + 1 .. d, for every date.

    Each (user, active date x) covers output dates x .. min(x + days, next
    active date of the user) - 1, so the covered intervals of one user never
    overlap.  Counting covering intervals per date is then a +1/-1 difference
    array summed over dates: no row is repeated ``days`` times.
    """
    w = Window.partitionBy("user_id").orderBy("date")
    spans = pairs.withColumn("_next", F.lead("date").over(w)).withColumn(
        "_end", F.least(F.date_add(F.col("date"), days),
                        F.coalesce(F.col("_next"), F.date_add(F.col("date"), days))))
    deltas = (spans.select(F.col("date").alias("d"), F.lit(1).alias("delta"))
              .unionByName(spans.select(F.col("_end").alias("d"), F.lit(-1).alias("delta")))
              .groupBy("d").agg(F.sum("delta").alias("delta")))
    running = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return deltas.select(F.col("d").alias("date"), F.sum("delta").over(running).cast("bigint").alias(name))


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Per date with events: distinct users that day, in the trailing 7 and 28 days."""
    pairs = (events.where(F.col("date").isNotNull() & F.col("user_id").isNotNull())
             .select("user_id", "date").distinct())
    dau = pairs.groupBy("date").agg(F.count(F.lit(1)).alias("dau"))
    wau = _trailing_distinct(pairs, 7, "wau")
    mau = _trailing_distinct(pairs, 28, "mau")
    return dau.join(wau, "date").join(mau, "date").select("date", "dau", "wau", "mau")


def weekly_retention(events: DataFrame) -> DataFrame:
    """Users by the week of their first activity, and how many are active k weeks later."""
    user_weeks = (events.where(F.col("user_id").isNotNull() & F.col("date").isNotNull())
                  .select("user_id", F.trunc("date", "week").alias("week")).distinct())
    cohorts = user_weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_users"))
    active = (user_weeks.join(cohorts, "user_id")
              .select("cohort_week",
                      (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
              .groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active_users")))
    return (active.join(sizes, "cohort_week")
            .select("cohort_week", "week_offset", "cohort_users", "active_users",
                    pct(F.col("active_users"), F.col("cohort_users"), 1).alias("retention_pct")))


def heavy_users(events: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` users by events, with sessions, active days and share of all rows."""
    per_user = (events.where(F.col("user_id").isNotNull()).groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("events"),
                     F.countDistinct("session_id").alias("sessions"),
                     F.countDistinct("date").alias("active_days")))
    # All rows, anonymous ones included, as a scalar subquery.
    total = events.agg(F.count(F.lit(1))).scalar()
    return (per_user.orderBy(F.col("events").desc(), "user_id").limit(top)
            .select("user_id", "events", "sessions", "active_days",
                    pct(F.col("events"), total, 2).alias("share_pct")))


def late_arrivals(events: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per event date (of ``timestamp``): events, late events and the worst lag."""
    lag = _micros(F.col("received_at")) - _micros(F.col("timestamp"))
    rows = events.where(F.col("timestamp").isNotNull()).select(
        F.to_date("timestamp").alias("event_date"), lag.alias("lag"),
        (F.to_date("received_at") > F.to_date("timestamp")).alias("next_day"))
    return (rows.groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("lag") > late_after_seconds * MICROS).alias("late_events"),
                 F.count_if(F.col("lag") > 86400 * MICROS).alias("day_late_events"),
                 F.floor(F.max("lag") / F.lit(MICROS)).cast("bigint").alias("max_lag_seconds"),
                 F.count_if("next_day").alias("arrived_next_day_or_later")))


def duplicate_event_ids(events: DataFrame) -> DataFrame:
    """Client event ids seen on several rows, and whether all copies agree.

    Repeated ids are found first from a shuffle of the ids alone; only the
    rows of those ids (a small share) are then compared in full.  Copies agree
    when the smallest and largest row (as a struct of every column but ``id``
    and ``received_at``) are equal, NULL equal to NULL: two map-side
    aggregates instead of a distinct.
    """
    keyed = events.where(F.col("event_id").isNotNull())
    repeated = (keyed.groupBy("event_id").agg(F.count(F.lit(1)).alias("copies"))
                .where(F.col("copies") > 1))
    rows = keyed.join(repeated.select("event_id"), "event_id", "left_semi")
    content = F.struct(*[F.col(c) for c in events.columns if c not in ("id", "received_at")])
    return (rows.groupBy("event_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("received_at").alias("first_received"),
                 F.max("received_at").alias("last_received"),
                 F.min(content).alias("_lo"), F.max(content).alias("_hi"))
            .select("event_id", "copies", "first_received", "last_received",
                    F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")))


def tool_category_conflicts(events: DataFrame) -> DataFrame:
    """Tools reported under two or more categories; the dimension keeps the smallest.

    ``collect_set`` holds the distinct categories of one tool, a handful of
    values whatever the number of events.
    """
    return (events.where(F.col("tool_name").isNotNull() & F.col("tool_category").isNotNull())
            .groupBy("tool_name")
            .agg(F.array_sort(F.collect_set("tool_category")).alias("categories"),
                 F.count(F.lit(1)).alias("rows"),
                 F.min("tool_category").alias("chosen_category"))
            .where(F.size("categories") >= 2))


def _processing_times(events: DataFrame) -> DataFrame:
    rows = (events.where(F.col("tool_name").isNotNull()
                         & keys.is_type(F.col("event_type"), keys.PROCESSING))
            .select("tool_name", "properties"))
    return (with_parsed_properties(rows).select("tool_name", F.col("_p.processing_time_ms").alias("ms"))
            .where(F.col("ms").isNotNull()))


def processing_time_stats(events: DataFrame) -> DataFrame:
    """Per tool: count, mean, extremes and exact median and 95th percentile.

    A percentile is the smallest value v with at least q of the tool's values
    <= v.  Values are counted per (tool, value) first, and cumulative counts
    run over each tool's distinct values, so a busy tool costs its number of
    distinct values, not its number of events.
    """
    counts = _processing_times(events).groupBy("tool_name", "ms").agg(F.count(F.lit(1)).alias("c"))
    tool = Window.partitionBy("tool_name")
    upto = tool.orderBy("ms").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ms, cum, n = F.col("ms"), F.col("cum"), F.col("n")
    total = F.sum(ms.cast(WIDE) * F.col("c"))
    return (counts.select("*", F.sum("c").over(upto).alias("cum"), F.sum("c").over(tool).alias("n"))
            .groupBy("tool_name").agg(
                F.max(n).alias("n"), (total.cast("double") / F.max(n)).alias("mean_ms"),
                F.min(ms).alias("min_ms"), F.max(ms).alias("max_ms"),
                F.min(F.when(cum * 100 >= n * 50, ms)).alias("p50_ms"),
                F.min(F.when(cum * 100 >= n * 95, ms)).alias("p95_ms")))


def approx_processing_time_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per tool: exact count and approximate p50, p95 and p99 (Greenwald-Khanna sketches)."""
    times = _processing_times(events)
    q = F.percentile_approx("ms", [0.5, 0.95, 0.99], accuracy)
    return (times.groupBy("tool_name")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("tool_name", "n", F.col("_q")[0].cast("bigint").alias("p50_ms"),
                    F.col("_q")[1].cast("bigint").alias("p95_ms"),
                    F.col("_q")[2].cast("bigint").alias("p99_ms")))


MIB = 1048576
SIZE_BANDS = [(102400, "<100KiB"), (MIB, "100KiB-1MiB"), (10 * MIB, "1-10MiB"),
              (100 * MIB, "10-100MiB")]
TOP_BAND = ">=100MiB"


def size_band(size):
    """The band label of a size in bytes (lower bounds inclusive)."""
    (first_upper, first_label), *rest = SIZE_BANDS
    expr = F.when(size < first_upper, first_label)
    for upper, label in rest:
        expr = expr.when(size < upper, label)
    return expr.otherwise(TOP_BAND)


def file_size_buckets(events: DataFrame) -> DataFrame:
    """Uploads and bytes per tool and file-size band; NULL bytes if they exceed a long."""
    uploads = (events.where(F.col("tool_name").isNotNull()
                            & keys.is_type(F.col("event_type"), keys.UPLOAD))
               .select("tool_name", "properties"))
    rows = (with_parsed_properties(uploads)
            .select("tool_name", F.col("_p.file_size_bytes").alias("size"))
            .where(F.col("size").isNotNull()))
    return (rows.groupBy("tool_name", size_band(F.col("size")).alias("size_band"))
            .agg(F.count(F.lit(1)).alias("uploads"),
                 F.sum(F.col("size").cast(WIDE)).try_cast("bigint").alias("total_bytes")))


def classify_user_agents(events: DataFrame) -> DataFrame:
    """Browser, OS and device class per distinct user agent, with events and sessions."""
    from starmart.functions.user_agents import browser, device_type, operating_system
    rows = (with_parsed_properties(events.select("properties", "session_id"))
            .where((F.col("_p.parse_status") == "object") & F.col("_p.user_agent").isNotNull())
            .select(F.col("_p.user_agent").alias("user_agent"), "session_id"))
    per_agent = rows.groupBy("user_agent").agg(F.count(F.lit(1)).alias("events"),
                                               F.countDistinct("session_id").alias("sessions"))
    ua = F.col("user_agent")
    return per_agent.select("user_agent", browser(ua).alias("browser"),
                            operating_system(ua).alias("operating_system"),
                            device_type(ua).alias("device_type"), "events", "sessions")


def error_codes(events: DataFrame) -> DataFrame:
    """Errors per tool and client error code, with affected sessions and the
    code's share of the tool's errors.

    The code is the string ``error_code`` of the event's properties object;
    ``(none)`` when the properties are not an object or carry no string code.
    """
    from starmart.functions.properties import status_of, text_field, variant_of
    errors = (events.where(F.col("tool_name").isNotNull()
                           & keys.is_type(F.col("event_type"), keys.ERROR))
              .select("tool_name", "session_id", "properties")
              .withColumn("_v", variant_of(F.col("properties"))))
    is_object = status_of(F.col("properties"), F.col("_v")) == "object"
    coded = errors.select("tool_name", "session_id", F.coalesce(
        F.when(is_object, text_field(F.col("_v"), "error_code")), F.lit("(none)")).alias("error_code"))
    per_code = coded.groupBy("tool_name", "error_code").agg(
        F.count(F.lit(1)).alias("errors"), F.countDistinct("session_id").alias("sessions"))
    tool_total = F.sum("errors").over(Window.partitionBy("tool_name"))
    return per_code.withColumn("share_pct", pct(F.col("errors"), tool_total, 1))


def tool_funnel(events: DataFrame) -> DataFrame:
    """Per tool (exact name): page views, uploads, processing starts and downloads
    as event counts, the sessions that uploaded and that downloaded, and
    downloads per hundred uploads (1 place; NULL without uploads).

    Built from raw events, so it can be compared with the published feed.
    """
    et = F.col("event_type")
    sid = F.col("session_id")
    return (events.where(F.col("tool_name").isNotNull())
            .groupBy("tool_name")
            .agg(F.count_if(keys.is_type(et, keys.PAGE_VIEW)).alias("page_views"),
                 F.count_if(keys.is_type(et, keys.UPLOAD)).alias("uploads"),
                 F.count_if(keys.is_type(et, keys.PROCESSING)).alias("processing"),
                 F.count_if(keys.is_type(et, keys.DOWNLOAD)).alias("downloads"),
                 F.countDistinct(F.when(keys.is_type(et, keys.UPLOAD), sid)).alias("uploading_sessions"),
                 F.countDistinct(F.when(keys.is_type(et, keys.DOWNLOAD), sid)).alias("downloading_sessions"))
            .withColumn("downloads_per_100_uploads", pct(F.col("downloads"), F.col("uploads"), 1)))
