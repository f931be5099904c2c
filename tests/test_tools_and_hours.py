"""Tools and hours are found in one pass over the events."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from starmart.operators import dimensions
from starmart.plans import refresh
from starmart.sources.tables import ANALYTICS_EVENTS, DAILY_TOOL_USAGE

RUN_TS = datetime(2025, 7, 1)


def events_of(spark, rows):
    known = spark.createDataFrame(rows, "id long, tool_name string, tool_category string, date date, hour int")
    return known.select(*[(F.col(f.name) if f.name in known.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                          for f in ANALYTICS_EVENTS.fields])


def test_both_dimensions_are_those_of_the_events(spark):
    day = date(2025, 1, 1)
    rows = [(1, "a", "y", day, 1), (2, "a", "x", day, None), (2, "a", "x", day, None), (3, "a", None, None, 1),
            (4, None, "z", day, 2), (5, "b", None, day, 1), (6, None, None, None, None), (7, "", "", day, 23)]
    for given in (rows, []):
        events = events_of(spark, given)
        for dimension in (dimensions.dim_tools, dimensions.dim_time):
            of_events, of_pairs = dimension(events, RUN_TS), dimension(dimensions.tools_and_hours(events), RUN_TS)
            assert of_pairs.dtypes == of_events.dtypes
            assert sorted(of_pairs.collect(), key=str) == sorted(of_events.collect(), key=str)


def test_a_stored_warehouse_does_not_read_all_events_for_them(spark, scratch):
    events_of(spark, [(1, "a", "x", date(2025, 1, 1), 1)]).write.parquet(f"{scratch}/events")
    events = spark.read.parquet(f"{scratch}/events")
    built = refresh.build_for_storage(events, spark.createDataFrame([], DAILY_TOOL_USAGE), RUN_TS)
    for table in (built.dim_tools, built.dim_time):
        assert table.count() == 1
        assert not set(table.inputFiles()) & set(events.inputFiles())
