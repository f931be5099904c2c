"""Time to the first download: a worked life table, and SQL on samples."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators.first_download import TIME_TO_FIRST_DOWNLOAD_SQL, time_to_first_download
from starmart.sources.tables import ANALYTICS_EVENTS
from tests.compare import diff, duck, rows_of_duck, rows_of_spark
from tests.conftest import data_dir


def test_users_count_while_observed(spark):
    # Made up for the test: (user, day in January, type).
    rows = [("a", 1, "page_view"), ("a", 1, "file_downloaded"), ("b", 1, "page_view"), ("b", 4, "file_downloaded"),
            ("b", 5, "file_downloaded"), ("c", 9, "page_view"), ("d", 1, "page_view"), ("e", 11, "page_view"),
            (None, 1, "file_downloaded"), ("f", None, "file_downloaded")]
    events = spark.createDataFrame(rows, "user_id string, day int, event_type string").withColumn(
        "timestamp", F.make_timestamp_ntz(F.lit(2025), F.lit(1), F.col("day"), F.lit(0), F.lit(0), F.lit(0)))
    got = [tuple(r)[1:] for r in time_to_first_download(events).orderBy("day").collect()]
    # Of five users one downloads at once.  "e" and "c" are last seen on days 0 and 2, so two are left on day 3.
    assert [r[:3] for r in got] == [(0, 5, 1), (3, 2, 1)]
    assert [r[3] for r in got] == pytest.approx([0.8, 0.4])


def test_everybody_downloads(spark):
    events = spark.createDataFrame([("a", "file_downloaded")], "user_id string, event_type string").withColumn(
        "timestamp", F.lit("2025-01-01").cast("timestamp_ntz"))
    assert [tuple(r)[1:] for r in time_to_first_download(events).collect()] == [(0, 1, 1, 0.0)]
    assert time_to_first_download(spark.createDataFrame([], ANALYTICS_EVENTS)).isEmpty()


@pytest.mark.parametrize("scale", [s for s in ("sf0.01", "odd") if os.path.isdir(data_dir(s))])
def test_matches_sql(spark, scale):
    def rounded(rows):
        return [tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows]
    source = data_dir(scale)
    got = rounded(rows_of_spark(jobs.time_to_first_download(spark, source)))
    assert got and not diff(got, rounded(rows_of_duck(duck(source), TIME_TO_FIRST_DOWNLOAD_SQL)))
