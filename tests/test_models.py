"""Forecast and conversion model: held-out accuracy on data built here.

All rows below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starmart.operators.conversion_model import session_conversion_scores
from starmart.operators.forecast import download_forecast
from starmart.sources.tables import ANALYTICS_EVENTS


def test_forecast_recovers_trend_and_weekday_pattern(spark):
    start = dt.date(2025, 1, 1)
    rows = []
    for t in range(70):
        d = start + dt.timedelta(days=t)
        weekend = 6.0 if d.weekday() >= 5 else 0.0
        rows.append(("tool_a", d, int(round(20 + 0.5 * t + weekend))))
        if t % 9 != 4:  # odd rows: tool_b has days without a KPI row
            rows.append(("tool_b", d, 3))
    kpis = spark.createDataFrame(rows, "tool_key string, date date, total_downloads bigint")
    as_of = start + dt.timedelta(days=62)
    fc = download_forecast(kpis, horizon=7, history_days=56, as_of=as_of).collect()
    truth = {(r[0], r[1]): r[2] for r in rows}
    errors_a = [abs(r.forecast_downloads - truth[("tool_a", r.forecast_date)])
                for r in fc if r.tool_key == "tool_a"]
    naive = [abs(truth[("tool_a", as_of)] - truth[("tool_a", as_of + dt.timedelta(days=h))])
             for h in range(1, 8)]
    assert len(errors_a) == 7
    assert sum(errors_a) / 7 < 2.0
    assert sum(errors_a) < sum(naive)
    b = [r for r in fc if r.tool_key == "tool_b"]
    assert all(r.lower_bound <= r.forecast_downloads <= r.upper_bound for r in b)
    assert all(abs(r.forecast_downloads - 3 * 49 / 56) < 1.5 for r in b)


def test_conversion_model_beats_chance_on_held_out_sessions(spark):
    base = dt.datetime(2025, 3, 1, 9, 0, 0)
    rows, rid = [], 0

    def add(session, minute, etype, tool="merge", ts=True):
        nonlocal rid
        rid += 1
        when = base + dt.timedelta(minutes=minute) if ts else None
        rows.append((rid, f"e{rid}", etype, f"u{session % 50}", session_name(session), tool, "organize",
                     when, when.date() if when else None, when.hour if when else None, "/tools/merge",
                     '{"user_agent": "Chrome Safari", "language": "en-US"}', when or base))

    def session_name(s):
        return None if s < 0 else f"s{s}"

    for s in range(600):
        engaged = s % 3 == 0
        add(s, s, "page_view", tool="homepage")
        if engaged:
            add(s, s + 0.5, "file_upload_started")
            add(s, s + 0.6, "processing_started")
            add(s, s + 0.9, "file_downloaded")
        else:
            add(s, s + 0.5, "page_view")
            if s % 10 == 1:
                add(s, s + 0.9, "file_downloaded")
    add(-1, 5, "page_view")              # odd: no session
    add(7, 0, "page_view", ts=False)     # odd: no timestamp
    events = spark.createDataFrame(rows, ANALYTICS_EVENTS)
    scores = session_conversion_scores(events, early_events=3, max_iter=30)
    held = scores.where(F.col("split") == "holdout").toPandas()
    pos = held[held.converted].conversion_probability.to_numpy()
    neg = held[~held.converted].conversion_probability.to_numpy()
    assert len(pos) > 10 and len(neg) > 10
    auc = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert auc > 0.8
    assert scores.count() == 600
