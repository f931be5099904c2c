"""A ten-event warehouse worked out by hand, and the edge cases of each rule.

All events, agents and feeds below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.functions.numbers import guarded_rate, pct, python_round, sql_round
from starmart.operators import dashboards, dimensions, facts, quality
from starmart.sources.tables import ANALYTICS_EVENTS, DAILY_TOOL_USAGE

RUN_TS = dt.datetime(2025, 7, 26, 12, 0, 0)
UA0 = "(Windows NT 10.0) Chrome/120 Safari/537"
UA3 = "(iPhone; like Mac OS X) Mobile Safari/604"


def _event(i, ts, session, user, tool, cat, etype, props):
    t = dt.datetime.fromisoformat(ts)
    return (i, f"e{i:02d}", etype, user, session, tool, cat, t, t.date(), t.hour, "/", props, t)


GOLDEN = [
    _event(1, "2025-07-25 09:00", "s1", "u1", "homepage", "navigation", "page_view", None),
    _event(2, "2025-07-25 09:05", "s1", "u1", "merge", "organize", "file_upload_started",
           f"{{'user_agent': '{UA0}', 'language': 'en', 'file_size': 1000}}"),
    _event(3, "2025-07-25 09:06", "s1", "u1", "merge", "organize", "processing_started",
           '{"processing_time_ms": 250}'),
    _event(4, "2025-07-25 10:00", "s1", "u1", "merge", "organize", "file_downloaded", "{}"),
    _event(5, "2025-07-25 10:10", "s2", "u2", "merge", "organize", "file_upload_started",
           f'{{"user_agent": "{UA3}", "file_size": 3000}}'),
    _event(6, "2025-07-25 10:11", "s2", "u2", "merge", "organize", "error_occurred", "{}"),
    _event(7, "2025-07-26 08:00", "s3", "u1", "pdf2word", "convert", "page_view", "{bad"),
    _event(8, "2025-07-26 08:01", "s3", "u1", "pdf2word", "convert", "file_downloaded", "{}"),
    _event(9, "2025-07-26 08:30", None, "u3", None, None, "button_click", None),
    _event(10, "2025-07-26 08:40", "s4", "u3", "merge", "organize", "session_end", None),
]


@pytest.fixture(scope="module")
def golden(spark):
    events = spark.createDataFrame(GOLDEN, ANALYTICS_EVENTS)
    derived = facts.derive_daily_tool_usage(events)
    daily = derived.select(F.monotonically_increasing_id().alias("id"), "*",
                           F.lit(RUN_TS).cast("timestamp_ntz").alias("updated_at"))
    daily = spark.createDataFrame(daily.select(*[f.name for f in DAILY_TOOL_USAGE.fields]).collect(),
                                  DAILY_TOOL_USAGE)
    kpis = facts.fact_daily_kpis(daily, RUN_TS)
    fact = facts.fact_analytics(events, RUN_TS)
    return {"events": events, "kpis": kpis, "fact": fact,
            "tools": dimensions.dim_tools(events, RUN_TS),
            "time": dimensions.dim_time(events, RUN_TS),
            "sessions": dimensions.dim_sessions(events, RUN_TS),
            "types": dimensions.dim_event_types(spark, RUN_TS)}


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_dimensions(golden):
    assert rows(golden["tools"], "tool_display_name", "sort_order", "tool_description") == [
        ("Homepage", 99, "Main website landing page"),
        ("Merge", 1, "Combine multiple PDF files into one"),
        ("Pdf2Word", 50, "pdf2word tool")]
    t = {r.time_key: r for r in golden["time"].collect()}
    assert set(t) == {"2025-07-25_09", "2025-07-25_10", "2025-07-26_08"}
    assert (t["2025-07-25_09"].day_name, t["2025-07-25_09"].day_of_week) == ("Friday", 4)
    assert t["2025-07-26_08"].is_weekend and t["2025-07-26_08"].day_of_week == 5
    assert t["2025-07-25_10"].week_start == dt.date(2025, 7, 21) and t["2025-07-25_10"].quarter == 3
    assert t["2025-07-25_10"].date_label == "Jul 25, 2025"
    assert rows(golden["sessions"], "session_id", "browser", "operating_system", "device_type") == [
        ("s1", "Chrome", "Windows", "Desktop"), ("s2", "Safari", "macOS", "Mobile"),
        ("s3", "Unknown", "Unknown", "Unknown"), ("s4", "Unknown", "Unknown", "Desktop")]
    s1 = golden["sessions"].where("session_id = 's1'").first()
    assert s1.session_start == dt.datetime(2025, 7, 25, 9, 0) and s1.language == "en"


def test_event_fact(golden):
    f = {r.event_id: r for r in golden["fact"].collect()}
    assert sorted(r.analytics_key for r in f.values()) == list(range(1, 11))
    assert f["e09"].tool_key is None and f["e09"].session_key is None
    assert f["e09"].event_type_key == "evt_page_view"
    assert f["e02"].file_size_bytes == 1000 and f["e03"].processing_time_ms == 250


def test_dashboards(golden):
    k, t, fact = golden["kpis"], golden["tools"], golden["fact"]
    assert tuple(dashboards.executive_kpis(k).first()) == (2, 1, 2, 100.0, 3, 2)
    assert rows(dashboards.tool_performance(k, t), "*") == [
        ("Merge", "organize", 1, 2, 25.0, 3, 1), ("Pdf2Word", "convert", 1, 0, 0.0, 1, 1)]
    assert rows(dashboards.category_performance(k, t), "*") == sorted([
        ("organize", 1, 1, 25.0, 3, 50.0), ("convert", 1, 1, 0.0, 1, 50.0),
        ("navigation", 1, 0, 0.0, 1, 0.0)])
    assert rows(dashboards.peak_usage(fact, golden["time"]), "*") == sorted([
        (9, "Friday", 3, 1, 0, 0.0), (10, "Friday", 3, 2, 1, 33.3), (8, "Saturday", 4, 2, 1, 25.0)])
    assert dashboards.session_journey(fact, golden["sessions"]).count() == 0
    assert rows(dashboards.session_journey(fact, golden["sessions"], min_sessions=1), "*") == [
        ("Desktop", "Chrome", 1, 0.25, 4, 4.0), ("Mobile", "Safari", 1, 0.0, 2, 2.0)]
    funnel = [tuple(r)[1:] for r in dashboards.conversion_funnel(fact, golden["types"]).collect()]
    assert funnel == [(3, 100.0, None, None), (2, 66.7, 1, 33.3), (1, 33.3, 1, 50.0),
                      (2, 66.7, -1, -100.0)]
    assert rows(dashboards.cohort_adoption(fact, t, golden["time"]), "*") == sorted([
        ("convert", dt.date(2025, 7, 26), 1, 1), ("navigation", dt.date(2025, 7, 25), 1, 1),
        ("organize", dt.date(2025, 7, 25), 2, 2), ("organize", dt.date(2025, 7, 26), 1, 3)])
    assert tuple(dashboards.platform_kpis(k).first()) == (9, 2, 1, 2, 5, 3, 12.5)
    assert [tuple(r) for r in dashboards.top_tools(k, t).collect()] == [
        ("Merge", "merge", 1, 2, 50.0, 2), ("Pdf2Word", "tool", 1, 0, 0.0, 1)]
    assert [tuple(r) for r in dashboards.daily_trends(k, golden["time"]).collect()] == [
        ("Jul 26, 2025", 1, 0, 0), ("Jul 25, 2025", 1, 2, 1)]
    assert [tuple(r) for r in dashboards.daily_trends(k, golden["time"], hour_fanout=True).collect()][1] \
        == ("Jul 25, 2025", 2, 4, 2)
    assert rows(dashboards.hourly_usage(fact, golden["time"]), "*") == [(8, 4, 2), (9, 3, 1), (10, 3, 2)]
    assert rows(dashboards.tool_error_rates(k), "*") == sorted([
        ("tool_merge", 6, 1, 16.67), ("tool_pdf2word", 2, 0, 0.0), ("tool_homepage", 1, 0, 0.0)])
    hc = {r.table_name: tuple(r)[1:] for r in dashboards.health_check(fact, k).collect()}
    assert hc["fact_analytics"] == (10, 4, RUN_TS, RUN_TS, 1)
    assert hc["fact_daily_kpis"] == (4, 3, dt.datetime(2025, 7, 25), dt.datetime(2025, 7, 26), 1)


def test_rounding_rules(spark):
    df = spark.createDataFrame([(1, 32), (1, 4000), (3, 4000), (0, 0)], "n long, d long")
    got = df.select(guarded_rate(F.col("n"), F.col("d")).alias("stored"),
                    pct(F.col("n"), F.col("d"), 2).alias("query")).collect()
    assert [round(r.stored, 4) for r in got] == [3.12, 0.03, 0.07, 0.0]
    assert [r.query for r in got] == [3.13, 0.03, 0.08, None]
    x = spark.createDataFrame([(2.675,), (0.125,), (-2.5,)], "x double")
    assert [r[0] for r in x.select(python_round(F.col("x"), 2)).collect()] == [2.67, 0.12, -2.5]
    assert [r[0] for r in x.select(sql_round(F.col("x"), 0)).collect()] == [3.0, 0.0, -3.0]


def test_download_anomaly_flags(spark):
    k = spark.createDataFrame([(dt.date(2025, 1, d), "tool_x", v) for d, v in
                               [(1, 4), (2, 0), (3, 9), (4, 3)]],
                              "date date, tool_key string, total_downloads bigint")
    got = [(r.total_downloads, r.rolling_avg_downloads, r.performance_flag)
           for r in dashboards.download_anomalies(k).orderBy("date").collect()]
    assert got == [(4, None, "Normal"), (9, 4.0, "High Performance"), (3, 6.5, "Low Performance")]


def test_properties_edge_cases(spark):
    cases = [None, "{}", "{'user_agent': 'Firefox', 'file_size': 5}", "{bad", "",
             '{"referrer": "it\'s", "file_size": 5}', "[1]", "null", "3",
             '{"user_agent": null, "language": "en"}', '{"language": null}',
             '{"file_size": 12.7}', '{"file_size": "7"}', '{"file_size": "big"}',
             '{"file_size": true}', '{"a": 1} trailing']
    ev = spark.createDataFrame([(i, c) for i, c in enumerate(cases)], "id long, properties string")
    got = {r.id: r for r in facts.event_properties(ev).collect()}
    status = [got[i].parse_status for i in range(len(cases))]
    assert status == ["null", "object", "object", "invalid", "invalid", "invalid", "non_object",
                      "non_object", "non_object", "object", "object", "object", "object", "object",
                      "object", "invalid"]
    assert got[2].user_agent == "Firefox" and got[2].file_size_bytes == 5
    assert got[9].user_agent is None and got[9].language == "en"
    assert got[10].language is None and got[10].user_agent == ""
    assert [got[i].file_size_bytes for i in (11, 12, 13, 14)] == [13, 7, None, None]


def test_session_context_from_first_non_null_properties(spark):
    rows_ = [_event(1, "2025-07-25 09:00", "s", "u", "t", "c", "page_view", None),
             _event(2, "2025-07-25 09:01", "s", "u", "t", "c", "page_view", '{"user_agent": 7}'),
             _event(3, "2025-07-25 09:02", "s", "u", "t", "c", "page_view", '{"user_agent": "Firefox"}'),
             _event(4, "2025-07-25 08:00", "q", "u", "t", "c", "page_view", '{"language": null}')]
    ev = spark.createDataFrame(rows_, ANALYTICS_EVENTS)
    got = {r.session_id: r for r in dimensions.dim_sessions(ev, RUN_TS).collect()}
    assert (got["s"].browser, got["s"].operating_system, got["s"].device_type) == ("Unknown",) * 3
    assert (got["q"].device_type, got["q"].language, got["q"].user_agent) == ("Desktop", None, "")


def test_tool_in_two_categories_and_null_hour(spark):
    rows_ = [_event(1, "2025-07-25 09:00", "s", "u", "merge", "b", "page_view", None),
             _event(2, "2025-07-25 09:00", "s", "u", "merge", "a", "page_view", None)]
    rows_.append(rows_[0][:9] + (None,) + rows_[0][10:])
    rows_[2] = (3,) + rows_[2][1:]
    ev = spark.createDataFrame(rows_, ANALYTICS_EVENTS)
    assert rows(dimensions.dim_tools(ev, RUN_TS), "tool_name", "tool_category") == [("merge", "a")]
    assert dimensions.dim_time(ev, RUN_TS).count() == 1
    keys = {r.analytics_key: r.time_key for r in facts.fact_analytics(ev, RUN_TS).collect()}
    assert sorted(keys.values(), key=lambda v: (v is None, v or "")) == [
        "2025-07-25_09", "2025-07-25_09", None]


def test_week_starts_and_display_names(spark):
    from starmart.functions import calendar, keys
    d = spark.createDataFrame([(dt.date(2024, 2, 29),), (dt.date(2023, 1, 1),)], "d date")
    assert [r[0] for r in d.select(calendar.week_start(F.col("d"))).collect()] == [
        dt.date(2024, 2, 26), dt.date(2022, 12, 26)]
    n = spark.createDataFrame([("pdf2word",), ("page_remover",), ("MERGE",), (" compressor",)], "n string")
    assert [r[0] for r in n.select(keys.display_name(F.col("n"))).collect()] == [
        "Pdf2Word", "Page Remover", "Merge", " Compressor"]


def test_reconcile_counts_example(spark):
    tables = {name: spark.range(n) for name, n in
              [("analytics_events", 470), ("daily_tool_usage", 36), ("session_analysis", 108)]}
    expected = spark.createDataFrame([("analytics_events", 470), ("daily_tool_usage", 45),
                                      ("session_analysis", 68)], "table_name string, expected long")
    got = {r.table_name: tuple(r)[2:] for r in quality.reconcile_counts(tables, expected).collect()}
    assert got == {"analytics_events": (470, 0, 0.0, "match"),
                   "daily_tool_usage": (36, -9, -20.0, "missing"),
                   "session_analysis": (108, 40, 58.8, "extra")}
