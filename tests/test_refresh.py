"""Full refresh publishes complete snapshots only; the daily usage merge is an
exact, repeatable upsert."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starmart.operators import facts
from starmart.plans import merge, refresh
from starmart.sources import read_source
from tests.compare import diff, rows_of_spark
from tests.conftest import data_dir

RUN_TS = dt.datetime(2025, 7, 1)


@pytest.fixture(scope="module")
def sources(spark):
    src = data_dir("sf0.001")
    return read_source(spark, src, "analytics_events"), read_source(spark, src, "daily_tool_usage")


@pytest.mark.parametrize("cutoff", [dt.datetime(2025, 2, 1), dt.datetime(2025, 5, 15)])
def test_merge_equals_full_fact_and_repeats_cleanly(spark, sources, scratch, cutoff):
    _, daily = sources
    work = os.path.join(scratch, "merge")
    got = merge.merge_daily_usage_updates(spark, daily, cutoff, RUN_TS, work)
    cols = got.columns
    want = facts.fact_daily_kpis(daily, RUN_TS).select(*cols)
    before = rows_of_spark(got)
    assert not diff(before, rows_of_spark(want))
    # Applying the same update again changes nothing.
    again = merge.merge_into(spark, f"{work}/fact_daily_kpis",
                             daily.where(F.col("updated_at") >= F.lit(cutoff)), RUN_TS,
                             f"{work}/_staging_2").select(*cols)
    assert rows_of_spark(again) == before
