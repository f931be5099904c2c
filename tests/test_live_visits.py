"""Live visits: reported once and final, the same however the stream is cut."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.sources.tables import ANALYTICS_EVENTS
from starmart.streaming.live_visits import GROUPS, LIVE_VISITS_SQL, LiveVisits
from tests.compare import diff, duck, rows_of_duck, rows_of_spark
from tests.conftest import data_dir


START = 1_750_000_020  # a full minute, in seconds


def _land(spark, folder, rows):
    """One file of events made up for the test: (session, minute it happened, minute it was received)."""
    def minute(name):
        return F.timestamp_seconds(START + F.col(name) * 60).cast("timestamp_ntz")
    events = spark.createDataFrame(rows, "session_id string, happened int, received int").select(
        "session_id", minute("happened").alias("timestamp"), minute("received").alias("received_at"))
    columns = [F.col(f.name) if f.name in events.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in ANALYTICS_EVENTS]
    events.select(*columns).coalesce(1).write.mode("append").parquet(folder)


def _minutes(visits):
    rows = visits.select("session_id", *[((F.unix_seconds(F.col(c).cast("timestamp")) - START) / 60).cast("int") for c in ("visit_start", "visit_end")], "events")
    return sorted(tuple(r) for r in rows.collect())


def test_a_visit_is_reported_once_nothing_can_join_it(spark, scratch):
    source, day = f"{scratch}/events", 24 * 60
    visits = LiveVisits(spark, f"{scratch}/visits")
    _land(spark, source, [("a", 0, 0), ("a", 30, 31), ("a", 61, 61), (None, 5, 61), ("b", None, 61)])
    visits.follow(source)
    assert _minutes(visits.reported()) == [] and _minutes(visits.open()) == [("a", 0, 30, 2), ("a", 61, 61, 1)]
    # Half a day late, an event joins the two visits.
    _land(spark, source, [("a", 45, 800), ("c", 790, 800)])
    visits.follow(source)
    assert _minutes(visits.reported()) == [] and _minutes(visits.open()) == [("a", 0, 61, 4), ("c", 790, 790, 1)]
    # Too late by a minute; the clock passes the first visit, but not the second.
    _land(spark, source, [("a", 91, 92 + day), ("d", 92 + day, 92 + day)])
    visits.follow(source)
    visits.follow(source)  # nothing new
    assert _minutes(visits.reported()) == [("a", 0, 61, 4)]
    assert _minutes(visits.open()) == [("c", 790, 790, 1), ("d", 92 + day, 92 + day, 1)]
    late = visits.late().withColumnsRenamed({"timestamp": "visit_start", "received_at": "visit_end", "id": "events"})
    assert _minutes(late) == [("a", 91, 92 + day, None)]


def test_many_sessions_share_a_state_row(spark, scratch):
    visits, many = LiveVisits(spark, f"{scratch}/visits"), 2 * GROUPS
    _land(spark, f"{scratch}/events", [(f"s{n}", minute, minute) for n in range(many) for minute in (0, 40)])
    visits.follow(f"{scratch}/events")
    assert visits.open().count() == 2 * many and visits.open().select("session_id").distinct().count() == many
    assert spark.read.format("statestore").load(f"{scratch}/visits/progress/visits").count() <= GROUPS


def test_any_cut_gives_the_same_visits(spark, scratch):
    source = data_dir("sf0.001")
    events = spark.read.schema(ANALYTICS_EVENTS).parquet(f"{source}/analytics_events.parquet")
    bounds = events.selectExpr("percentile_approx(unix_micros(cast(received_at as timestamp)), array(0.3, 0.6))").first()[0]
    at = F.unix_micros(F.col("received_at").cast("timestamp"))
    visits = LiveVisits(spark, f"{scratch}/visits")
    for low, high in zip([0, *bounds], [*bounds, 2**62]):
        events.where((at >= low) & (at < high)).coalesce(1).write.mode("append").parquet(f"{scratch}/events")
        visits.follow(f"{scratch}/events")
    assert not visits.reported().isEmpty()
    got = rows_of_spark(visits.reported().unionByName(visits.open()))
    assert not diff(got, rows_of_duck(duck(source), LIVE_VISITS_SQL))


@pytest.mark.parametrize("scale", [s for s in ("sf0.01", "odd") if os.path.isdir(data_dir(s))])
def test_matches_sql(spark, scale):
    source = data_dir(scale)
    got = rows_of_spark(jobs.live_visits(spark, source))
    assert got and not diff(got, rows_of_duck(duck(source), LIVE_VISITS_SQL))
