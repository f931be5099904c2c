"""Ordered paths through the tools that many sessions share.

A session's path is its tools in the order of their first use, so a session with
very many events has no more steps than there are tools.  A session follows a
path if it takes up the path's tools in that order, with or without others in
between.
"""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import ratio
from starmart.operators.sequences import hour_bucket, previous_in_order
from starmart.session import materialize

LEAST_SHARE = 0.002
MOST_STEPS = 6
ANY_LENGTH = 2**31 - 1


def session_tools(events: DataFrame) -> DataFrame:
    """``(session_id, tools array)``: each session's tools in order of first use.
    Events without a session, tool or time are left out."""
    first = (events.where("session_id IS NOT NULL AND tool_name IS NOT NULL AND timestamp IS NOT NULL")
             .groupBy("session_id", "tool_name").agg(F.min(F.struct("timestamp", "id")).alias("at")))
    steps = F.sort_array(F.collect_list(F.struct("at", "tool_name")))
    return first.groupBy("session_id").agg(steps["tool_name"].alias("tools"))


def tool_paths(events: DataFrame, least_share: float = LEAST_SHARE, most_steps: int = MOST_STEPS) -> DataFrame:
    """Paths of two to ``most_steps`` tools that at least ``least_share`` of all sessions follow.

    Returns ``(path array, steps, sessions, share_of_sessions, continued)``.
    ``continued`` is the share of the sessions following the path without its last
    tool that also took up the last one: how likely that tool is next.
    """
    sessions = materialize(session_tools(events).select("tools"), "session-tools")
    total = sessions.count()
    schema = "path array<string>, steps int, sessions long, share_of_sessions double, continued double"
    if not total:
        return events.sparkSession.createDataFrame([], schema)
    miner = PrefixSpan(minSupport=least_share, maxPatternLength=most_steps, sequenceCol="sequence")
    found = miner.findFrequentSequentialPatterns(sessions.select(F.transform("tools", lambda t: F.array(t)).alias("sequence")))
    # Whatever a frequent path starts with is frequent too, so each prefix is found.
    paths = materialize(found.select(F.flatten("sequence").alias("path"), F.col("freq").alias("sessions")), "tool-paths")
    shorter = paths.select(F.col("path").alias("prefix"), F.col("sessions").alias("before"))
    return (paths.where(F.size("path") > 1).withColumn("prefix", F.slice("path", 1, F.size("path") - 1)).join(shorter, "prefix")
            .select("path", F.size("path").alias("steps"), "sessions", ratio(F.col("sessions"), F.lit(total)).alias("share_of_sessions"),
                    ratio(F.col("sessions"), F.col("before")).alias("continued")))


def tool_sequences(events: DataFrame) -> DataFrame:
    """``(session_id, tools array)``: the tools each session moved through, returns
    included.  Successive events with one tool are one step, so only the moves of a
    session are gathered, not its events."""
    known = events.where("session_id IS NOT NULL AND tool_name IS NOT NULL AND timestamp IS NOT NULL")
    steps = previous_in_order(known.select("session_id", "timestamp", "id", "tool_name"), ["session_id"], ["timestamp", "id"],
                              hour_bucket(), ["tool_name"])
    moves = F.sort_array(F.collect_list(F.struct("timestamp", "id", "tool_name")))
    return (steps.where(~F.col("tool_name").eqNullSafe(F.col("prev_tool_name")))
            .groupBy("session_id").agg(moves["tool_name"].alias("tools")))


def frequent_tool_paths(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sequences of two or more tools that at least ``min_share`` of all sessions go
    through in that order, with or without others in between: ``(path array,
    sessions, share)``.

    Unlike in ``tool_paths``, returning to a tool is a step of its own, so a path may
    name a tool more than once, and it may have any length.
    """
    sequences = materialize(tool_sequences(events).select("tools"), "tool-sequences")
    total = sequences.count()
    if not total:
        return events.sparkSession.createDataFrame([], "path array<string>, sessions long, share double")
    # The miner rounds its threshold up, so it gets a slightly lower one; the exact one follows.
    miner = PrefixSpan(minSupport=min_share * (1 - 1e-9), maxPatternLength=ANY_LENGTH, sequenceCol="sequence")
    found = miner.findFrequentSequentialPatterns(sequences.select(F.transform("tools", lambda t: F.array(t)).alias("sequence")))
    share = F.col("freq") / F.lit(total)
    return (found.where((F.size("sequence") > 1) & (share >= min_share))
            .select(F.flatten("sequence").alias("path"), F.col("freq").alias("sessions"), share.alias("share")))


#: The paths of ``tool_paths`` as a DuckDB statement that lists every session's paths.
TOOL_PATHS_SQL = f"""WITH RECURSIVE s AS (
  SELECT session_id, tool_name, min({{'t': timestamp, 'i': id}}) AS used FROM analytics_events
  WHERE session_id IS NOT NULL AND tool_name IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL
), p AS (
  SELECT session_id, [tool_name] AS path, used FROM s
  UNION ALL
  SELECT s.session_id, list_append(p.path, s.tool_name), s.used FROM p JOIN s ON s.session_id = p.session_id AND s.used > p.used
  WHERE len(p.path) < {MOST_STEPS}
), c AS (SELECT path, count(*) AS sessions FROM p GROUP BY path),
n AS (SELECT count(DISTINCT session_id) AS total FROM s)
SELECT c.path, len(c.path) AS steps, c.sessions, c.sessions / total AS share_of_sessions, c.sessions / b.sessions AS continued
FROM c JOIN c b ON b.path = c.path[:-2] CROSS JOIN n WHERE len(c.path) > 1 AND c.sessions >= ceil({LEAST_SHARE} * total)"""
