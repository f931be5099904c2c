"""Usage totals by date, tool, category and every combination of them.

Events are first reduced to one row per date, tool, category, user and session;
only these rows are repeated for the eight groupings.  Plain totals are added
up, and users and sessions are made distinct across the whole cluster before
they are counted, so even the grand total's users never meet in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import materialize

KEYS = {"by_date": "date", "by_tool": "tool_name", "by_category": "tool_category"}
TOTALS = {"uploads": "file_upload_started", "downloads": "file_downloaded", "errors": "error_occurred"}


def _groupings(rows: DataFrame) -> DataFrame:
    """Each row once for every subset of the keys, those outside it NULL."""
    subsets = F.array(*[F.struct(*[F.lit(bool(number >> k & 1)).alias(flag) for k, flag in enumerate(KEYS)]) for number in range(8)])
    others = [c for c in rows.columns if c not in KEYS.values()]
    return rows.select("*", F.inline(subsets)).select(
        *KEYS, *[F.when(F.col(flag), F.col(key)).alias(key) for flag, key in KEYS.items()], *others)


def kpi_cube(events: DataFrame) -> DataFrame:
    """One row per grouping and group: ``by_date, by_tool, by_category`` tell which keys
    take part; ``date, tool_name, tool_category`` are the group's values, where NULL
    is a group of its own; then events, uploads, downloads, errors, and exact
    numbers of distinct users and sessions.  An empty table has a grand total of
    zeros."""
    keys, out = list(KEYS.values()), [*KEYS, *KEYS.values()]
    base = materialize(events.groupBy(*keys, "user_id", "session_id").agg(
        F.count(F.lit(1)).alias("events"),
        *[F.count_if(F.col("event_type") == kind).alias(name) for name, kind in TOTALS.items()]), "usage-by-user")
    totals = ["events", *TOTALS]
    parts = [_groupings(base.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in totals])).groupBy(*out).agg(*[F.sum(c).alias(c) for c in totals])]
    for name, column in (("users", "user_id"), ("sessions", "session_id")):
        # Each group of all three keys names a user once; so does every larger group.
        distinct = _groupings(base.where(F.col(column).isNotNull()).select(*keys, column).distinct()).distinct()
        parts.append(distinct.groupBy(*out).agg(F.count(F.lit(1)).alias(name)))
    numbers = [*totals, "users", "sessions"]
    none = events.sparkSession.range(1).select(*[F.lit(False).alias(flag) for flag in KEYS], *[F.lit(0).alias(c) for c in totals])
    cube = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [*parts, none])

    def total(c: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).alias(c)

    return cube.groupBy(*out).agg(*map(total, numbers))


KPI_CUBE_SQL = """SELECT grouping(date) = 0 AS by_date, grouping(tool_name) = 0 AS by_tool, grouping(tool_category) = 0 AS by_category,
  date, tool_name, tool_category, count(*) AS events, count(*) FILTER (WHERE event_type = 'file_upload_started') AS uploads,
  count(*) FILTER (WHERE event_type = 'file_downloaded') AS downloads, count(*) FILTER (WHERE event_type = 'error_occurred') AS errors,
  count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions
FROM analytics_events GROUP BY CUBE (date, tool_name, tool_category)"""
