"""Campaign attribution and experiment results: hand-worked rows, and SQL on samples."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators import marketing
from starmart.sources.tables import ANALYTICS_EVENTS
from tests.compare import diff, duck, rows_of_duck, rows_of_spark
from tests.conftest import data_dir

SCALES = [s for s in ("sf0.01", "odd") if os.path.isdir(data_dir(s))]


def _events(spark, *rows):
    """Events made up for the test: (id, user, minute or None, type, url, properties)."""
    df = spark.createDataFrame(rows, "id long, user_id string, minute int, event_type string, url string, properties string")
    time = F.when(F.col("minute").isNotNull(), F.make_timestamp_ntz(
        F.lit(2025), F.lit(1), F.lit(1), (F.col("minute") / 60).cast("int"), F.col("minute") % 60, F.lit(0)))
    return df.withColumn("timestamp", time)


def test_campaign_of(spark):
    cases = {"/?utm_campaign=a&utm_campaign=b": "a", "/?x=1&utm_campaign=B%20c#utm_campaign=d": "B%20c",
             "/?utm_campaign=&utm_campaign=b": None, "/?utm_campaign&utm_campaign=b": None, "/?my_utm_campaign=a": None,
             "/#?utm_campaign=a": None, "/utm_campaign=a": None, "/?q=?&utm_campaign=a?b": "a?b", "": None}
    rows = spark.createDataFrame([(u,) for u in cases], "url string")
    assert {r.url: r.c for r in rows.select("url", marketing.campaign_of(F.col("url")).alias("c")).collect()} == cases


def test_latest_campaign_gets_the_download(spark):
    events = _events(
        spark,
        (1, "u", 1, "page_view", "/?utm_campaign=a", None), (2, "u", 2, "file_downloaded", "/", None),
        (3, "u", 200, "file_downloaded", "/", None), (5, "u", 300, "page_view", "/?utm_campaign=b", None),
        (4, "u", 300, "file_downloaded", "/", None), (6, "u", 300, "file_downloaded", "/?utm_campaign=c", None),
        (7, None, 5, "file_downloaded", "/?utm_campaign=a", None), (8, "v", None, "file_downloaded", None, None),
        (9, "v", None, "page_view", "/?utm_campaign=b", None), (10, "v", 9, "file_downloaded", None, None))
    assert sorted(map(tuple, marketing.campaign_attribution(events).collect())) == [
        ("(none)", 0, 0, 3), ("a", 2, 1, 3), ("b", 2, 2, 0), ("c", 1, 1, 1)]


def test_first_arm_counts_and_control_has_no_lift(spark):
    def ab(arm):
        return "{'ab': {'exp': 'color', 'arm': '%s'}}" % arm
    events = _events(
        spark,
        (1, "u", 1, "page_view", None, ab("x")), (2, "u", 2, "page_view", None, ab("y")), (3, "u", 3, "file_downloaded", None, None),
        (4, "v", 1, "file_downloaded", None, ab("x")), (5, "w", 1, "file_downloaded", None, None),
        (6, "w", 2, "page_view", None, ab("y")), (7, "z", 1, "page_view", None, '{"ab": {"exp": "color", "arm": 3}}'),
        (8, None, 1, "page_view", None, ab("a")), (9, "z", None, "page_view", None, ab("a")))
    got = sorted(map(tuple, marketing.experiment_results(events).collect()))
    assert [r[:5] for r in got] == [("color", "x", 2, 1, 0.5), ("color", "y", 1, 0, 0.0)]
    assert got[0][5:] == (None, None) and got[1][5] == -1.0 and got[1][6] == pytest.approx(-0.5 / (1 / 3) ** 0.5)


def test_no_events(spark):
    none = spark.createDataFrame([], ANALYTICS_EVENTS)
    assert [tuple(r) for r in marketing.campaign_attribution(none).collect()] == [("(none)", 0, 0, 0)]
    assert marketing.experiment_results(none).isEmpty()


@pytest.mark.parametrize("scale", SCALES)
def test_matches_sql(spark, scale):
    source = data_dir(scale)
    got = rows_of_spark(jobs.campaign_attribution(spark, source))
    assert not diff(got, rows_of_duck(duck(source), marketing.CAMPAIGN_ATTRIBUTION_SQL))
    results = jobs.experiment_results(spark, source)
    rounded = results.select(*results.columns[:4], *[F.round(c, 9) for c in results.columns[4:]])
    assert not diff(rows_of_spark(rounded), rows_of_duck(duck(source), marketing.EXPERIMENT_RESULTS_SQL))
