"""Approximate queries stay within their promised error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from starmart import jobs
from tests.conftest import data_dir


def _within(pairs):
    rel = [abs(est - exact) / exact if exact else float(est != 0) for est, exact in pairs]
    assert all(r <= 0.15 for r in rel)
    assert sum(r <= 0.05 for r in rel) >= 0.95 * len(rel)


def test_approx_daily_active_users(spark):
    src = data_dir("sf0.01")
    est = jobs.approx_daily_active_users(spark, src)
    exact = jobs.daily_active_users(spark, src)
    rows = est.join(exact, "date").collect()
    assert len(rows) == exact.count()
    assert all(r.events == r["events"] for r in rows)
    _within([(r.est_users, r.active_users) for r in rows])
    _within([(r.est_sessions, r.active_sessions) for r in rows])


def test_approx_distinct_sessions_by_tool(spark):
    src = data_dir("sf0.01")
    events = jobs._events(spark, src).where(F.col("tool_name").isNotNull())
    exact = events.groupBy("tool_name").agg(F.count(F.lit(1)).alias("n"),
                                            F.countDistinct("session_id").alias("s"),
                                            F.countDistinct("user_id").alias("u"))
    rows = jobs.approx_distinct_sessions_by_tool(spark, src).join(exact, "tool_name").collect()
    assert all(r.events == r.n for r in rows)
    _within([(r.est_sessions, r.s) for r in rows])
    _within([(r.est_users, r.u) for r in rows])


def test_approx_quantiles_rank_error(spark):
    src = data_dir("sf0.01")
    from starmart.operators.usage import _processing_times
    values = {}
    for r in _processing_times(jobs._events(spark, src)).collect():
        values.setdefault(r.tool_name, []).append(r.ms)
    for r in jobs.approx_processing_time_quantiles(spark, src).collect():
        vs = sorted(values[r.tool_name])
        n = len(vs)
        assert r.n == n
        for q, got in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks, "estimate is not one of the tool's values"
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
