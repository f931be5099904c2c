from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators import tool_history
from starmart.operators.period_users import UserSummaries, months_and_quarters, unique_users_by_period
from starmart.sources import read_source
from tests.compare import diff, duck, rows_of_duck, rows_of_spark
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(jobs.tool_category_history, tool_history.TOOL_CATEGORY_HISTORY_SQL),
                                      (jobs.event_categories, tool_history.EVENT_CATEGORIES_SQL)])
def test_matches_reference(spark, scale, job, sql):
    source = data_dir(scale)
    assert not diff(rows_of_spark(job(spark, source)), rows_of_duck(duck(source), sql))


def test_periods_follow_changes(spark):
    rows = [("a", "2025-01-01", None), ("a", "2025-01-02", "y"), ("a", "2025-01-02", "x"), ("a", "2025-01-05", None),
            ("a", "2025-01-06", "y"), ("a", "2025-01-06", "y"), ("a", "2025-01-06", "x"), ("a", "2025-01-07", "x"), (None, "2025-01-01", "x")]
    events = spark.createDataFrame(rows, "tool_name string, date string, tool_category string").select(
        "tool_name", F.to_date("date").alias("date"), "tool_category", F.lit("file_downloaded").alias("event_type"))
    found = tool_history.tool_category_history(events).orderBy("valid_from").collect()
    assert [(r.tool_category, r.valid_from.day, r.valid_to and r.valid_to.day, r.events, r.downloads) for r in found] == [
        (None, 1, 2, 1, 1), ("x", 2, 6, 3, 3), ("y", 6, 7, 3, 3), ("x", 7, None, 1, 1)]


EXACT_SQL = """WITH e AS (SELECT * FROM analytics_events WHERE date IS NOT NULL AND tool_name IS NOT NULL AND user_id IS NOT NULL),
p AS (SELECT DISTINCT date_trunc(u, date)::DATE AS a, (date_trunc(u, date) + CASE u WHEN 'month' THEN INTERVAL 1 MONTH ELSE INTERVAL 3 MONTH END
  - INTERVAL 1 DAY)::DATE AS b FROM e, (VALUES ('month'), ('quarter')) u(u))
SELECT tool_name, a, b, count(*), count(DISTINCT user_id) FROM e JOIN p ON date BETWEEN a AND b GROUP BY GROUPING SETS ((tool_name, a, b), (a, b))"""


def test_estimated_users_are_close(spark):
    source = data_dir("sf0.1")
    exact = {row[:3]: row[3:] for row in rows_of_duck(duck(source), EXACT_SQL)}
    found = {row[:3]: row[3:] for row in rows_of_spark(jobs.unique_users_by_period(spark, source))}
    assert exact.keys() == found.keys() and all(exact[k][0] == found[k][0] for k in exact)
    errors = [max(0, abs(found[k][1] - users) - 1) / users for k, (_, users) in exact.items()]
    assert max(errors) <= 0.15 and sum(e > 0.05 for e in errors) <= 0.05 * len(errors)


def test_refresh_rewrites_its_dates_only(spark, scratch):
    events = read_source(spark, data_dir("sf0.01"), "analytics_events").where("date < '2025-01-04'")
    summaries = UserSummaries(spark, scratch)
    summaries.refresh(events.where("id % 2 = 0"), 0)
    before = {r.date: r.events for r in summaries.read().where("all_tools").collect()}
    one_day = events.where("date = '2025-01-02'")
    summaries.refresh(one_day.unionByName(one_day), 1)
    after = {r.date: r.events for r in summaries.read().where("all_tools").collect()}
    assert {d for d in after if after[d] != before[d]} == {d for d in before if d.day == 2}
    # Repeated events don't change the number of users.
    total = unique_users_by_period(summaries.read(), months_and_quarters(summaries.read())).where("tool_name IS NULL").first()
    want = one_day.unionByName(events.where("id % 2 = 0 AND date <> '2025-01-02'")).where("tool_name IS NOT NULL")
    assert abs(total.est_users - want.select("user_id").distinct().dropna().count()) <= 2
