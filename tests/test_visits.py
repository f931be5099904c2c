"""Finished visits: emitted once, after a pause, across restarts of the stream."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.sources.tables import ANALYTICS_EVENTS
from starmart.streaming.visits import FINISHED_VISITS_SQL, stream_finished_visits
from tests.compare import diff, duck, rows_of_duck, rows_of_spark
from tests.conftest import data_dir


def _land(spark, folder, rows):
    """One file of events made up for the test: (session, minute)."""
    events = spark.createDataFrame(rows, "session_id string, minute int").withColumn(
        "timestamp", F.timestamp_seconds(F.col("minute") * 60).cast("timestamp_ntz"))
    columns = [F.col(f.name) if f.name in events.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in ANALYTICS_EVENTS]
    events.select(*columns).coalesce(1).write.mode("append").parquet(folder)


def test_a_visit_is_emitted_once_when_it_is_over(spark, scratch):
    source = f"{scratch}/events"

    def run():
        found = stream_finished_visits(spark, source, f"{scratch}/visits", f"{scratch}/checkpoint", lateness="10 minutes")
        return sorted((r.session_id, r.visit_start.hour * 60 + r.visit_start.minute, r.visit_end.hour * 60 + r.visit_end.minute, r.events)
                      for r in found.collect())

    _land(spark, source, [("a", 0), ("a", 29), ("b", 20), (None, 5), ("c", None)])
    assert run() == []
    _land(spark, source, [("a", 50), ("b", 60), ("a", 95)])  # "b" pauses for 40 minutes, "a" for 45
    first = [("a", 0, 50, 3), ("b", 20, 20, 1)]
    assert run() == first
    assert run() == first  # nothing new
    _land(spark, source, [("a", 110), ("d", 300)])
    assert run() == sorted([*first, ("b", 60, 60, 1), ("a", 95, 110, 2)])


@pytest.mark.parametrize("scale", [s for s in ("sf0.01", "odd") if os.path.isdir(data_dir(s))])
def test_matches_sql(spark, scale):
    source = data_dir(scale)
    got = rows_of_spark(jobs.finished_visits(spark, source))
    assert got and not diff(got, rows_of_duck(duck(source), FINISHED_VISITS_SQL))
