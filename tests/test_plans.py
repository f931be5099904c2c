"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import re

import pytest

from starmart import jobs
from tests.conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan parquet" in line]


ALL_BUT_PAIRS = ["fact_analytics", "dim_sessions", "derive_daily_tool_usage", "peak_usage",
                 "session_journey", "conversion_funnel", "tool_transitions",
                 "sessionize_missing_sessions", "processing_time_stats", "ingest_event_pages",
                 "rolling_active_users", "quality_report"]


@pytest.mark.parametrize("name", ALL_BUT_PAIRS)
def test_no_python_in_plan(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas", plan)


def test_pair_counting_is_the_only_python_and_is_batched(spark):
    plan = plan_of(jobs.tool_affinity(spark, data_dir("sf0.001")))
    assert "MapInPandas" in plan and "BatchEvalPython" not in plan


def test_funnel_reads_the_events_once_without_numbering(spark):
    plan = plan_of(jobs.conversion_funnel(spark, data_dir("sf0.001")))
    (scan,) = scans(plan)
    # Only the two columns the funnel needs are read.
    assert scan.split("[", 1)[1].split("]", 1)[0].replace(" ", "").split(",")[0].startswith("event_type")
    assert "properties" in scan and "timestamp" not in scan.split("]", 1)[0]


def test_scans_read_only_needed_columns(spark):
    plan = plan_of(jobs.derive_daily_tool_usage(spark, data_dir("sf0.001")))
    (scan,) = scans(plan)
    assert "properties" not in scan and "url" not in scan
    assert "isnotnull(date" in scan and "isnotnull(tool_name" in scan


def test_event_level_windows_are_partitioned(spark):
    """A window without PARTITION BY may only run over aggregated rows."""
    for name in ("fact_analytics", "tool_transitions", "sessionize_missing_sessions"):
        plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
        windows = [line for line in plan.splitlines() if re.search(r"\bWindow \[", line)]
        assert windows
        for line in windows:
            if re.search(r"\], \[\], \[", line):
                # The only unpartitioned window: the prefix sum over per-hour counts.
                assert "_cn" in line, line


@pytest.mark.parametrize("name", ["classify_user_agents", "fact_analytics"])
def test_properties_are_parsed_once(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")).drop("sessions"))
    # In a list, and for texts with a bracket of their own in braces too.
    assert plan.count("parseJson") == 2
