"""Suggested tools: a hand-worked case, and SQL on samples."""

from __future__ import annotations

import os
from itertools import chain, combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators.recommendations import TOOL_RECOMMENDATIONS_SQL, alike_tools, candidates, tool_recommendations
from starmart.sources.tables import ANALYTICS_EVENTS
from tests.compare import diff, duck, rows_of_duck, rows_of_spark
from tests.conftest import data_dir

UPLOAD = "file_upload_started"


def test_likeness_adds_up(spark):
    # Made up for the test: the tools that each user uploads to.
    tools = {"u1": "ab", "u2": "abc", "u3": "a", "u4": "d"}
    rows = [(user, tool, UPLOAD) for user, used in tools.items() for tool in used] * 2
    rows += [("u3", "b", "page_view"), ("u3", "homepage", UPLOAD), (None, "c", UPLOAD), ("u4", None, UPLOAD), ("u5", "a", None)]
    got = tool_recommendations(spark.createDataFrame(rows, "user_id string, tool_name string, event_type string")).collect()
    # "a" has three users, "b" two and "c" one.
    assert {(r.user_id, r.rank): (r.tool_name, r.score) for r in got} == {
        ("u1", 1): ("c", round(3 ** -0.5 + 2 ** -0.5, 6)), ("u3", 1): ("b", round(2 / 6 ** 0.5, 6)), ("u3", 2): ("c", round(3 ** -0.5, 6))}
    assert tool_recommendations(spark.createDataFrame([], ANALYTICS_EVENTS)).isEmpty()


def test_a_common_tool_does_not_bring_every_tool_to_every_user(spark):
    # Made up for the test: groups of five tools, a user for each pair in one, a tool that all use, and a user of everything.
    groups = [[f"{g}-{n}" for n in range(5)] for g in range(20)]
    rows = [("+".join(pair), tool) for group in groups for pair in combinations(group, 2) for tool in (*pair, "common")]
    rows += [("all", tool) for tool in ("common", *chain(*groups))]
    used = spark.createDataFrame(rows, "user_id string, tool_name string")
    size = F.count("*").over(Window.partitionBy("user_id")).alias("size")
    found = candidates(used.select(F.col("user_id").alias("set"), size, F.col("tool_name").alias("tool")), alike_tools(used))
    assert found.count() == 20 * 10 * 3  # the rest of the group, not 98 tools


@pytest.mark.parametrize("scale", [s for s in ("sf0.01", "odd") if os.path.isdir(data_dir(s))])
def test_matches_sql(spark, scale):
    source = data_dir(scale)
    got = rows_of_spark(jobs.tool_recommendations(spark, source))
    assert got and not diff(got, rows_of_duck(duck(source), TOOL_RECOMMENDATIONS_SQL))
