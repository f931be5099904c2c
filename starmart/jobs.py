"""One entry point per query: ``job(spark, source_dir) -> DataFrame``.

``source_dir`` holds the raw tables as ``<name>.parquet``.  Each job reads
only the tables it needs, with their declared schemas, and returns a lazy
DataFrame; nothing is collected.  Warehouse tables are built from the raw
tables inside the same plan, stamped with ``RUN_TS`` unless another stamp is
passed, so reruns over the same inputs give identical results.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import dashboards, dimensions, facts, marketing, quality, sessions, usage
from starmart.plans.warehouse import Warehouse, build_warehouse
from starmart.sources import read_source

# Load stamp used when a job is not given one: midnight after the last day of
# the source span, so every event precedes it.
RUN_TS = datetime(2025, 7, 1, 0, 0, 0)
# Moment at which freshness is judged by default: half an hour after the load.
AS_OF = RUN_TS + timedelta(minutes=30)


def _events(spark, d):
    return read_source(spark, d, "analytics_events")


def _daily(spark, d):
    return read_source(spark, d, "daily_tool_usage")


def _sessions(spark, d):
    return read_source(spark, d, "session_analysis")


def warehouse(spark: SparkSession, source_dir: str, run_ts: datetime = RUN_TS,
              keyed: bool = True) -> Warehouse:
    return build_warehouse(_events(spark, source_dir), _daily(spark, source_dir), run_ts, keyed)


def _kpis(spark, d, run_ts=RUN_TS):
    return facts.fact_daily_kpis(_daily(spark, d), run_ts)


def _fact_rows(spark, d, run_ts=RUN_TS):
    """The event fact for queries that read neither ``analytics_key`` nor the two
    measures: no numbering, and object-shaped properties are not parsed."""
    return facts.fact_analytics(_events(spark, d), run_ts, keyed=False, measures=False)


# --- warehouse tables -------------------------------------------------------

def dim_tools(spark, source_dir, run_ts=RUN_TS):
    return dimensions.dim_tools(_events(spark, source_dir), run_ts)


def dim_time(spark, source_dir, run_ts=RUN_TS):
    return dimensions.dim_time(_events(spark, source_dir), run_ts)


def dim_sessions(spark, source_dir, run_ts=RUN_TS):
    return dimensions.dim_sessions(_events(spark, source_dir), run_ts)


def fact_analytics(spark, source_dir, run_ts=RUN_TS):
    return facts.fact_analytics(_events(spark, source_dir), run_ts)


def fact_daily_kpis(spark, source_dir, run_ts=RUN_TS):
    return _kpis(spark, source_dir, run_ts)


def derive_daily_tool_usage(spark, source_dir):
    return facts.derive_daily_tool_usage(_events(spark, source_dir))


def kpi_performance_averages(spark, source_dir):
    return facts.kpi_performance_averages(_daily(spark, source_dir), _events(spark, source_dir))


def event_properties(spark, source_dir):
    return facts.event_properties(_events(spark, source_dir))


def classify_user_agents(spark, source_dir):
    return usage.classify_user_agents(_events(spark, source_dir))


def rejected_rows(spark, source_dir, run_ts=RUN_TS):
    return facts.rejected_rows(_events(spark, source_dir), _daily(spark, source_dir), run_ts)


# --- dashboard queries ------------------------------------------------------

def executive_kpis(spark, source_dir):
    return dashboards.executive_kpis(_kpis(spark, source_dir))


def daily_growth(spark, source_dir):
    return dashboards.daily_growth(_kpis(spark, source_dir))


def tool_performance(spark, source_dir):
    return dashboards.tool_performance(_kpis(spark, source_dir), dim_tools(spark, source_dir))


def category_performance(spark, source_dir):
    return dashboards.category_performance(_kpis(spark, source_dir), dim_tools(spark, source_dir))


def peak_usage(spark, source_dir):
    return dashboards.peak_usage(_fact_rows(spark, source_dir), dim_time(spark, source_dir))


def session_journey(spark, source_dir):
    return dashboards.session_journey(_fact_rows(spark, source_dir),
                                      dim_sessions(spark, source_dir))


def conversion_funnel(spark, source_dir):
    return dashboards.conversion_funnel(_fact_rows(spark, source_dir),
                                        dimensions.dim_event_types(spark, RUN_TS))


def cohort_adoption(spark, source_dir):
    return dashboards.cohort_adoption(_fact_rows(spark, source_dir),
                                      dim_tools(spark, source_dir), dim_time(spark, source_dir))


def download_anomalies(spark, source_dir):
    return dashboards.download_anomalies(_kpis(spark, source_dir))


def health_check(spark, source_dir):
    return dashboards.health_check(_fact_rows(spark, source_dir), _kpis(spark, source_dir))


def platform_kpis(spark, source_dir):
    return dashboards.platform_kpis(_kpis(spark, source_dir))


def top_tools(spark, source_dir):
    return dashboards.top_tools(_kpis(spark, source_dir), dim_tools(spark, source_dir))


def daily_trends(spark, source_dir):
    return dashboards.daily_trends(_kpis(spark, source_dir), dim_time(spark, source_dir))


def daily_trends_fanout(spark, source_dir):
    return dashboards.daily_trends(_kpis(spark, source_dir), dim_time(spark, source_dir),
                                   hour_fanout=True)


def category_downloads(spark, source_dir):
    return dashboards.category_downloads(_kpis(spark, source_dir), dim_tools(spark, source_dir))


def daily_conversion(spark, source_dir):
    return dashboards.daily_conversion(_kpis(spark, source_dir))


def hourly_usage(spark, source_dir):
    return dashboards.hourly_usage(_fact_rows(spark, source_dir), dim_time(spark, source_dir))


def tool_error_rates(spark, source_dir):
    return dashboards.tool_error_rates(_kpis(spark, source_dir))


# --- quality checks ---------------------------------------------------------

def check_primary_keys(spark, source_dir):
    return quality.check_primary_keys(warehouse(spark, source_dir), _daily(spark, source_dir))


def check_row_counts(spark, source_dir):
    return quality.check_row_counts(warehouse(spark, source_dir, keyed=False))


def check_freshness(spark, source_dir, as_of=AS_OF, max_age_seconds=7200):
    return quality.check_freshness(_fact_rows(spark, source_dir), _events(spark, source_dir),
                                   as_of, max_age_seconds)


def check_referential_integrity(spark, source_dir):
    return quality.check_referential_integrity(warehouse(spark, source_dir, keyed=False))


def source_tables(spark, source_dir) -> dict[str, DataFrame]:
    return {"analytics_events": _events(spark, source_dir),
            "daily_tool_usage": _daily(spark, source_dir),
            "session_analysis": _sessions(spark, source_dir)}


def reconcile_counts(spark, source_dir, expected: DataFrame | None = None):
    """Rows read per source against ``expected`` (``table_name, expected``), the
    counts that the sender stated; a table without one is ``unknown``."""
    return quality.reconcile_counts(source_tables(spark, source_dir), expected)


def quality_report(spark, source_dir, as_of=AS_OF, max_age_seconds=7200,
                   warehouse_dir: str | None = None, run_ts=RUN_TS, expected: DataFrame | None = None):
    """Build the warehouse and run every check over the stored tables (each check
    is then a columnar scan, not a rebuild).

    The tables aren't published, so a fault that would stop a refresh, like a
    repeated key, is a failed row here.
    """
    from starmart.plans import refresh
    from starmart.session import new_work_dir, temporary_tables
    events, daily = _events(spark, source_dir), _daily(spark, source_dir)
    target = warehouse_dir or new_work_dir(spark, "quality")
    with temporary_tables(spark):
        snap = refresh.store(spark, refresh.build_for_storage(events, daily, run_ts), target, run_ts)
    wh = refresh.stored_warehouse(spark, snap)
    return quality.quality_report(spark, wh, daily, events, source_tables(spark, source_dir),
                                  expected, as_of, max_age_seconds)


# --- session and usage analytics ---------------------------------------------

def session_durations(spark, source_dir):
    return sessions.session_durations(_events(spark, source_dir))


def dedupe_session_feed(spark, source_dir):
    return sessions.dedupe_session_feed(_sessions(spark, source_dir))


def session_feed_drift(spark, source_dir):
    return sessions.session_feed_drift(_sessions(spark, source_dir), _events(spark, source_dir))


def sessionize_missing_sessions(spark, source_dir):
    return sessions.sessionize_missing_sessions(_events(spark, source_dir))


def ordered_session_funnel(spark, source_dir):
    return sessions.ordered_session_funnel(_events(spark, source_dir))


def tool_transitions(spark, source_dir):
    return sessions.tool_transitions(_events(spark, source_dir))


def error_recovery(spark, source_dir):
    return sessions.error_recovery(_events(spark, source_dir))


def referrer_conversion(spark, source_dir):
    ev = _events(spark, source_dir)
    return sessions.referrer_conversion(dimensions.dim_sessions(ev, RUN_TS),
                                        sessions.session_durations(ev))


def language_usage(spark, source_dir):
    ev = _events(spark, source_dir)
    return sessions.language_usage(dimensions.dim_sessions(ev, RUN_TS),
                                   sessions.session_durations(ev))


def daily_usage_drift(spark, source_dir):
    from starmart.operators.drift import daily_usage_drift as drift
    return drift(_daily(spark, source_dir), _events(spark, source_dir))


def daily_active_users(spark, source_dir, exclude_users=()):
    return usage.daily_active_users(_events(spark, source_dir), exclude_users)


def approx_daily_active_users(spark, source_dir):
    return usage.approx_daily_active_users(_events(spark, source_dir))


def approx_distinct_sessions_by_tool(spark, source_dir):
    return usage.approx_distinct_sessions_by_tool(_events(spark, source_dir))


def rolling_active_users(spark, source_dir):
    return usage.rolling_active_users(_events(spark, source_dir))


def weekly_retention(spark, source_dir):
    return usage.weekly_retention(_events(spark, source_dir))


def heavy_users(spark, source_dir):
    return usage.heavy_users(_events(spark, source_dir))


def late_arrivals(spark, source_dir):
    return usage.late_arrivals(_events(spark, source_dir))


def duplicate_event_ids(spark, source_dir):
    return usage.duplicate_event_ids(_events(spark, source_dir))


def tool_category_conflicts(spark, source_dir):
    return usage.tool_category_conflicts(_events(spark, source_dir))


def processing_time_stats(spark, source_dir):
    return usage.processing_time_stats(_events(spark, source_dir))


def approx_processing_time_quantiles(spark, source_dir):
    return usage.approx_processing_time_quantiles(_events(spark, source_dir))


def file_size_buckets(spark, source_dir):
    return usage.file_size_buckets(_events(spark, source_dir))


# --- refresh, publishing and upserts ----------------------------------------

def full_refresh(spark, source_dir, warehouse_dir: str | None = None, run_ts=RUN_TS):
    """Rebuild the warehouse from ``source_dir`` into a new snapshot.

    ``warehouse_dir`` defaults to a fresh folder under the session's
    checkpoint root.
    """
    from starmart.plans.refresh import full_refresh as refresh
    from starmart.session import new_work_dir
    target = warehouse_dir or new_work_dir(spark, "warehouse")
    return refresh(spark, _events(spark, source_dir), _daily(spark, source_dir), target, run_ts)


def open_latest_snapshot(spark, source_dir, warehouse_dir: str | None = None):
    """Publish a snapshot when no warehouse folder is given, then open the latest
    complete snapshot as views and return the table overview (``table_name``,
    ``row_count``, ``snapshot``) read from the opened tables."""
    from starmart.plans import snapshots
    from starmart.session import new_work_dir
    target = warehouse_dir
    if target is None:
        target = new_work_dir(spark, "warehouse")
        full_refresh(spark, source_dir, target)
    tables = snapshots.open_latest_snapshot(spark, target)
    snap = snapshots.latest_complete_snapshot(spark, target)
    out = None
    for name, df in tables.items():
        part = df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        out = part if out is None else out.unionByName(part)
    return out.withColumn("snapshot", F.lit(snap.rsplit("/", 1)[-1]))


# Default split of the daily feed into a stored part and an update.
MERGE_CUTOFF = datetime(2025, 4, 1, 0, 0, 0)


def merge_daily_usage_updates(spark, source_dir, cutoff=MERGE_CUTOFF, run_ts=RUN_TS):
    """Store the KPI fact of feed rows published before ``cutoff`` and upsert the rest."""
    from starmart.plans.merge import merge_daily_usage_updates as merge
    from starmart.session import new_work_dir
    return merge(spark, _daily(spark, source_dir), cutoff, run_ts, new_work_dir(spark, "daily-merge"))


def _pages(spark, source_dir):
    """Landed pages of all exported tables."""
    return read_source(spark, source_dir, "event_pages").unionByName(read_source(spark, source_dir, "feed_pages"))


def rest_extract(spark, source_dir):
    """How completely the landed export pages cover the three source tables."""
    from starmart.sources.extract import extract_report
    return extract_report(_pages(spark, source_dir))


def scheduled_refresh(spark, source_dir, warehouse_dir: str | None = None, run_ts=RUN_TS, as_of=AS_OF):
    """Add the landed pages to the source tables and publish the warehouse of both."""
    from starmart.plans.scheduled import scheduled_refresh as refresh
    from starmart.session import new_work_dir
    return refresh(spark, source_tables(spark, source_dir), _pages(spark, source_dir),
                   warehouse_dir or new_work_dir(spark, "warehouse"), run_ts, as_of)


def export_quarantine(spark, source_dir):
    """Landed pages and records of all exported tables that can't be ingested."""
    from starmart.sources.event_pages import quarantine
    return quarantine(_pages(spark, source_dir))


def ingest_event_pages(spark, source_dir):
    """Typed event records from the landed REST pages, one per record id."""
    from starmart.sources.event_pages import ingest_event_pages as ingest
    return ingest(read_source(spark, source_dir, "event_pages"))


# --- streaming ------------------------------------------------------------------

def _events_stream_source(source_dir: str) -> str:
    # The event table is one file among others; a glob selects it as a stream source.
    return f"{source_dir.rstrip('/')}/analytics_events[.]parquet"


def _stream_dirs(spark, purpose):
    from starmart.session import new_work_dir
    base = new_work_dir(spark, purpose)
    return f"{base}/state", f"{base}/checkpoint"


def streaming_daily_tool_usage(spark, source_dir):
    from starmart.streaming import jobs as streaming
    state, checkpoint = _stream_dirs(spark, "stream-daily-usage")
    return streaming.streaming_daily_tool_usage(spark, _events_stream_source(source_dir), state,
                                                checkpoint)


def streaming_hourly_events(spark, source_dir):
    from starmart.streaming import jobs as streaming
    state, checkpoint = _stream_dirs(spark, "stream-hourly-events")
    return streaming.streaming_hourly_events(spark, _events_stream_source(source_dir), state,
                                             checkpoint)


def streaming_session_summary(spark, source_dir):
    from starmart.streaming import jobs as streaming
    state, checkpoint = _stream_dirs(spark, "stream-sessions")
    return streaming.streaming_session_summary(spark, _events_stream_source(source_dir), state,
                                               checkpoint)


def incremental_refresh(spark, source_dir, run_ts=RUN_TS):
    """Full refresh of the raw events, then landed event pages applied as a stream."""
    from starmart.streaming.incremental import incremental_refresh as refresh
    from starmart.session import new_work_dir
    base = new_work_dir(spark, "incremental")
    pages = f"{source_dir.rstrip('/')}/event_pages[.]parquet"
    return refresh(spark, _events(spark, source_dir), _daily(spark, source_dir), pages,
                   f"{base}/state", f"{base}/checkpoint", run_ts)


def tool_affinity(spark, source_dir):
    from starmart.operators.affinity import tool_affinity as affinity
    return affinity(_events(spark, source_dir))


def download_forecast(spark, source_dir):
    from starmart.operators.forecast import download_forecast as forecast
    return forecast(_kpis(spark, source_dir))


def session_conversion_model(spark, source_dir):
    from starmart.operators.conversion_model import session_conversion_scores
    return session_conversion_scores(_events(spark, source_dir))


def error_codes(spark, source_dir):
    return usage.error_codes(_events(spark, source_dir))


def feed_republication(spark, source_dir):
    from starmart.operators.drift import feed_republication as republication
    return republication(_daily(spark, source_dir))


def tool_funnel(spark, source_dir):
    return usage.tool_funnel(_events(spark, source_dir))


def campaign_attribution(spark, source_dir):
    return marketing.campaign_attribution(_events(spark, source_dir))


def experiment_results(spark, source_dir):
    return marketing.experiment_results(_events(spark, source_dir))


def tool_category_history(spark, source_dir):
    from starmart.operators.tool_history import tool_category_history as history
    return history(_events(spark, source_dir))


def event_categories(spark, source_dir):
    """Each event with the category that was valid for its tool on its date."""
    from starmart.operators.tool_history import event_categories as categories
    return categories(_events(spark, source_dir))


def unique_users_by_period(spark, source_dir, summaries_dir: str | None = None, periods: DataFrame | None = None):
    """Estimated distinct users per tool and period (calendar months and quarters by
    default).  Summaries stored in ``summaries_dir`` earlier are used as they are."""
    from starmart.operators import period_users
    from starmart.session import new_work_dir
    stored = period_users.UserSummaries(spark, summaries_dir or new_work_dir(spark, "user-summaries"))
    if summaries_dir is None:
        stored.refresh(_events(spark, source_dir), 0)
    summaries = stored.read()
    return period_users.unique_users_by_period(summaries, periods if periods is not None else period_users.months_and_quarters(summaries))


def kpi_cube(spark, source_dir):
    from starmart.operators.kpi_cube import kpi_cube as cube
    return cube(_events(spark, source_dir))


def tool_paths(spark, source_dir):
    from starmart.operators.tool_paths import tool_paths as paths
    return paths(_events(spark, source_dir))


def time_to_first_download(spark, source_dir):
    from starmart.operators.first_download import time_to_first_download as first_download
    return first_download(_events(spark, source_dir))


def download_levels(spark, source_dir):
    from starmart.operators.levels import download_levels as levels
    return levels(_kpis(spark, source_dir))


def finished_visits(spark, source_dir):
    """Visits of the event stream that are over, each emitted once."""
    from starmart.streaming.visits import stream_finished_visits
    visits, checkpoint = _stream_dirs(spark, "stream-visits")
    return stream_finished_visits(spark, _events_stream_source(source_dir), visits, checkpoint)


def live_visits(spark, source_dir):
    """Every visit of the event stream, those open at its end included."""
    from starmart.session import new_work_dir
    from starmart.streaming.live_visits import LiveVisits
    visits = LiveVisits(spark, new_work_dir(spark, "live-visits"))
    visits.follow(_events_stream_source(source_dir))
    return visits.reported().unionByName(visits.open())


def frequent_tool_paths(spark, source_dir):
    from starmart.operators.tool_paths import frequent_tool_paths as paths
    return paths(_events(spark, source_dir))


def download_level_shifts(spark, source_dir):
    from starmart.operators.levels import download_level_shifts as shifts
    return shifts(_kpis(spark, source_dir))


def campaign_removal_effect(spark, source_dir):
    from starmart.operators.campaign_paths import campaign_removal_effect as effect
    return effect(_events(spark, source_dir))


def tool_recommendations(spark, source_dir):
    from starmart.operators.recommendations import tool_recommendations as recommendations
    return recommendations(_events(spark, source_dir))
