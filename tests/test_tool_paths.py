"""Shared tool paths: hand-worked sessions, and every session's paths listed by SQL."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators.tool_paths import TOOL_PATHS_SQL, frequent_tool_paths, tool_paths, tool_sequences
from starmart.sources.tables import ANALYTICS_EVENTS
from tests.compare import diff, duck, rows_of_duck, rows_of_spark
from tests.conftest import data_dir


def test_paths_follow_first_use(spark):
    # Made up for the test: tools in order of use.  "aba" takes up a, then b.
    sessions = {"s1": "abac", "s2": "acb", "s3": "bc", "s4": "aaa"}
    rows = [(10 * n + k, session, tool, k) for n, (session, tools) in enumerate(sessions.items()) for k, tool in enumerate(tools)]
    rows += [(90, None, "a", 0), (91, "s5", None, 0), (92, "s4", "b", None)]
    events = spark.createDataFrame(rows, "id long, session_id string, tool_name string, second int").withColumn(
        "timestamp", F.timestamp_seconds("second").cast("timestamp_ntz"))
    found = {"".join(r.path): (r.steps, r.sessions, r.share_of_sessions, r.continued) for r in tool_paths(events, 0.5).collect()}
    assert found == {"ab": (2, 2, 0.5, 2 / 3), "ac": (2, 2, 0.5, 2 / 3), "bc": (2, 2, 0.5, 2 / 3)}


def test_no_events(spark):
    assert tool_paths(spark.createDataFrame([], ANALYTICS_EVENTS)).isEmpty()


@pytest.mark.parametrize("scale", [s for s in ("sf0.01", "odd") if os.path.isdir(data_dir(s))])
def test_matches_sql(spark, scale):
    source = data_dir(scale)
    got = rows_of_spark(jobs.tool_paths(spark, source))
    assert got and not diff(got, rows_of_duck(duck(source), TOOL_PATHS_SQL))


def _events(spark, sessions):
    """Made up for the test: one event every 25 minutes, so that sessions cross hours."""
    rows = [(100 * n + k, session, tool, 1500 * k) for n, (session, tools) in enumerate(sessions.items()) for k, tool in enumerate(tools)]
    return spark.createDataFrame(rows, "id long, session_id string, tool_name string, second int").withColumn(
        "timestamp", F.timestamp_seconds("second").cast("timestamp_ntz"))


def test_frequent_paths_equal_a_count_of_all(spark):
    chosen = random.Random(3)
    sessions = {f"s{n}": "".join(chosen.choices("abcd", [4, 3, 2, 1], k=chosen.randint(1, 11))) for n in range(50)}
    moves = {s: "".join(t for k, t in enumerate(tools) if k == 0 or tools[k - 1] != t) for s, tools in sessions.items()}
    assert {r.session_id: "".join(r.tools) for r in tool_sequences(_events(spark, sessions)).collect()} == moves
    followed = Counter(path for tools in moves.values()
                       for path in {"".join(c) for size in range(2, len(tools) + 1) for c in combinations(tools, size)})
    # 14% of 50 sessions are exactly 7, which a rounded product would miss.
    want = {path: (n, n / 50) for path, n in followed.items() if n >= 7}
    assert max(map(len, want)) > 3 and 7 in {n for n, _ in want.values()}
    got = {"".join(r.path): (r.sessions, r.share) for r in frequent_tool_paths(_events(spark, sessions), 0.14).collect()}
    assert got == want


def test_a_path_without_one_tool_is_listed_too(spark):
    paths = {tuple(r.path): r.sessions for r in jobs.frequent_tool_paths(spark, data_dir("sf0.01")).collect()}
    assert any(len(path) > 2 for path in paths)
    for path, sessions in paths.items():
        if len(path) > 2:
            assert all(paths[path[:k] + path[k + 1:]] >= sessions for k in range(len(path)))
    assert frequent_tool_paths(spark.createDataFrame([], ANALYTICS_EVENTS)).isEmpty()
