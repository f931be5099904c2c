"""The scheduled refresh looks landed rows up in the source tables once."""

from __future__ import annotations

from datetime import datetime

import pytest

from starmart.plans import scheduled
from starmart.sources.tables import DAILY_TOOL_USAGE, EVENT_PAGES


class Stored(Exception):
    """Ends the refresh once the landed rows are stored."""


def test_only_new_rows_are_stored(spark, scratch, monkeypatch):
    daily = spark.createDataFrame([(1, *[None] * 11)], DAILY_TOOL_USAGE)
    # Made up for the test: a page with a known and a new record.
    pages = spark.createDataFrame([(1, "daily_tool_usage", None, 0, 200, '[{"id": 1}, {"id": 2}]')], EVENT_PAGES)

    def stop(rows, purpose):
        raise Stored([r.id for r in rows.collect()])

    monkeypatch.setattr(scheduled, "materialize", stop)
    with pytest.raises(Stored) as stored:
        scheduled.scheduled_refresh(spark, {"daily_tool_usage": daily}, pages, scratch, datetime(2025, 7, 1), datetime(2025, 7, 1))
    assert stored.value.args == ([2],)
