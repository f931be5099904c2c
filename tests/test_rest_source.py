"""The REST export source lands every row once across partitions and pages,
and raises when the export fails."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from starmart.sources import read_source
from starmart.sources.rest import read_export
from starmart.sources.tables import ANALYTICS_EVENTS, SESSION_ANALYSIS
from tests.compare import diff, rows_of_spark
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def export(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("export"))
    events = read_source(spark, data_dir("sf0.01"), "analytics_events")
    pdf = events.toPandas()
    # Overlapping export pages repeat some records under the same id.
    pdf = pd.concat([pdf, pdf.iloc[::97]], ignore_index=True)
    pdf.to_json(os.path.join(folder, "analytics_events.jsonl"), orient="records", lines=True,
                date_format="iso", date_unit="us")
    return folder, events


def test_every_row_once_in_key_order(spark, export):
    folder, events = export
    got = read_export(spark, "analytics_events", ANALYTICS_EVENTS, export_dir=folder,
                      fetcher="tests.export_files:file_fetcher", partitions=5, page_size=700)
    assert got.rdd.getNumPartitions() == 5
    assert events.count() > 2000
    assert not diff(rows_of_spark(got), rows_of_spark(events))


def test_rows_arrive_from_short_pages_and_text_keys(spark, export, tmp_path):
    folder, events = export
    got = read_export(spark, "analytics_events", ANALYTICS_EVENTS, export_dir=folder, most_rows=90,
                      fetcher="tests.export_files:file_fetcher", partitions=3, page_size=700)
    assert got.count() == events.count()
    # Sessions repeat: snapshots and exact copies under one text key, over page ends too.
    feed = read_source(spark, data_dir("sf0.01"), "session_analysis")
    feed.toPandas().to_json(str(tmp_path / "session_analysis.jsonl"), orient="records", lines=True, date_format="iso", date_unit="us")
    got = read_export(spark, "session_analysis", SESSION_ANALYSIS, export_dir=str(tmp_path), key="session_id",
                      order="first_seen,events,last_seen", unique_key="false", most_rows=7, fetcher="tests.export_files:file_fetcher")
    assert not diff(rows_of_spark(got), rows_of_spark(feed))


def test_failed_page_raises(spark, export):
    folder, _ = export
    df = read_export(spark, "analytics_events", ANALYTICS_EVENTS, export_dir=folder,
                     fetcher="tests.export_files:file_fetcher", partitions=2, page_size=500,
                     fail_on_page=3)
    with pytest.raises(Exception, match="HTTP 503"):
        df.count()
