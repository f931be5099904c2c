"""Stored state that has no rows yet is read like any other."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from starmart.plans.merge import merge_daily_usage_updates
from starmart.sources import read_source
from starmart.streaming.counters import CounterTable
from tests.compare import diff, rows_of_spark
from tests.conftest import data_dir

RUN_TS = datetime(2025, 7, 1)


@pytest.mark.parametrize("cutoff", [datetime(2000, 1, 1), datetime(2100, 1, 1)])
def test_merge_with_all_rows_on_one_side(spark, scratch, cutoff):
    daily = read_source(spark, data_dir("sf0.001"), "daily_tool_usage")
    found = merge_daily_usage_updates(spark, daily, cutoff, RUN_TS, f"{scratch}/one")
    middle = merge_daily_usage_updates(spark, daily, datetime(2025, 4, 1), RUN_TS, f"{scratch}/two")
    assert found.count() > 0 and not diff(rows_of_spark(found), rows_of_spark(middle))


def test_first_batch_without_any_value_to_count(spark, scratch):
    table = CounterTable(f"{scratch}/state", ["tool"], F.col("day"), {"events": F.lit(1)}, {"users": F.col("user")})
    schema = "tool string, day date, user string"
    table.process(spark.createDataFrame([("merge", datetime(2025, 1, 1).date(), None)], schema), 0)
    table.process(spark.createDataFrame([("merge", datetime(2025, 1, 1).date(), "u")] * 2, schema), 1)
    assert [tuple(r) for r in table.read_result(spark).select("tool", "events", "users").collect()] == [("merge", 3, 1)]
