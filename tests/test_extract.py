"""Landed export pages: every row once, and a full account of the pages."""

from __future__ import annotations

import json
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators import ranges
from starmart.sources.extract import extract_report, landed_rows, never_fetched, with_landed
from starmart.sources.tables import EVENT_PAGES
from tests.compare import diff
from tests.conftest import data_dir

RUN_TS = datetime(2025, 7, 1)
PAGE = "page_id long, source_table string, fetched_at timestamp, row_offset long, http_status int, body string"


def pages_of(spark, rows):
    """Pages with records that are made up for the test."""
    made = [(page, table, RUN_TS, at, status, body if body is None or isinstance(body, str) else json.dumps(body))
            for page, table, at, status, body in rows]
    return spark.createDataFrame(made, PAGE).select(*[F.col(f.name).cast(f.dataType) for f in EVENT_PAGES.fields])


def usage(*ids):
    return [{"id": i, "date": "2025-01-01", "tool_name": f"t{i}", "downloads": "7", "errors": 1.5} for i in ids]


def test_report_of_gaps_overlaps_and_failures(spark):
    pages = pages_of(spark, [
        (1, "daily_tool_usage", 0, 200, usage(1, 2, 3)), (1, "daily_tool_usage", 0, 200, usage(1, 2, 3)),
        (2, "daily_tool_usage", 2, 200, usage(3, 4)), (3, "daily_tool_usage", 4, 503, None),
        (4, "daily_tool_usage", 6, 200, usage(7, None)), (5, "daily_tool_usage", 8, 200, '[{"id": 9'),
        (6, "daily_tool_usage", 8, 200, []), (7, "daily_tool_usage", 9, 200, usage(10)),
        (8, "session_analysis", 5, 500, "{}")])
    report = {r.source_table: r.asDict() for r in extract_report(pages).collect()}
    assert report["daily_tool_usage"] == {
        "source_table": "daily_tool_usage", "pages": 7, "failed_pages": 2, "records": 8, "rejected": 1, "repeated": 1,
        "rows_landed": 6, "refetched_rows": 1, "missing_rows": 3, "gaps": 2}
    assert (report["session_analysis"]["failed_pages"], report["session_analysis"]["rows_landed"]) == (1, 0)
    assert sorted(tuple(r) for r in never_fetched(pages).collect()) == [("daily_tool_usage", 4, 6), ("daily_tool_usage", 8, 9)]
    row = landed_rows(pages, "daily_tool_usage").where("id = 3").first()
    assert (str(row.date), row.tool_name, row.downloads, row.errors, row.page_views) == ("2025-01-01", "t3", 7, None, None)


def test_report_agrees_with_quarantine(spark):
    source = data_dir("sf0.01")
    quarantine = jobs.export_quarantine(spark, source).groupBy("source_table").agg(
        F.count_if(F.col("record_no") == 0).alias("pages"), F.count_if(F.col("record_no") > 0).alias("records"))
    held = {r.source_table: (r.pages, r.records) for r in quarantine.collect()}
    for r in jobs.rest_extract(spark, source).collect():
        assert (r.failed_pages, r.rejected) == held.get(r.source_table, (0, 0))


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_ranges_equal_single_rows(spark, block, monkeypatch):
    monkeypatch.setattr(ranges, "BLOCK", block)
    chance = random.Random(block)
    rows = [(chance.choice("ab"), at, at + chance.randrange(6)) for at in (chance.randrange(120) for _ in range(40))]
    merged = ranges.merge_ranges(spark.createDataFrame(rows, "t string, first_row long, end_row long"), "t")
    covered = {(t, k) for t, first, end in rows for k in range(first, end)}
    found = [tuple(r) for r in merged.collect()]
    assert sorted((t, k) for t, first, end in found for k in range(first, end)) == sorted(covered)
    assert not {(t, end) for t, _, end in found} & covered
    missing = {(r.t, k) for r in ranges.missing_ranges(merged, "t").collect() for k in range(r.first_row, r.end_row)}
    assert missing == {(t, k) for t in "ab" for k in range(max(k for u, k in covered if u == t))} - covered


def test_equal_session_rows_add_nothing(spark):
    record = {"session_id": "s1", "user_id": None, "first_seen": "2025-01-01T00:00:00", "events": 1, "downloads": 0}
    pages = pages_of(spark, [(1, "session_analysis", 0, 200, [record, record, {**record, "events": 2}, {**record, "session_id": 5}])])
    landed = landed_rows(pages, "session_analysis")
    assert landed.count() == 2
    once = with_landed(landed.where("events = 1"), landed)
    assert once.count() == 2 and with_landed(once, landed).count() == 2
