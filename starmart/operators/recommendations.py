"""Tools to suggest to a user, from what users of the same tools use.

Users with the same tools get the same suggestions, so scores are worked out
once per set of tools that occurs, not once per user.  A tool used by many is a
little like almost every other one.  So a set is first scored by the most similar
tools alone.  Its third best score then tells how alike a tool must be to matter,
and only such tools get their full score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import keys
from starmart.operators.affinity import tool_affinity
from starmart.session import materialize

#: Recorded as a tool, but it only leads to the others.
HOMEPAGE = "homepage"
MOST_SUGGESTIONS = 3
#: Most similar tools, per tool, that a set is first scored by.  Any number gives the same suggestions.
NEAREST = 20
#: Scores closer than this may be equal once they are rounded.
ROUNDING = 2e-6


def alike_tools(used: DataFrame) -> DataFrame:
    """``(tool, other, likeness)`` of tools with users in common, each pair both ways."""
    pairs = tool_affinity(used.withColumnRenamed("user_id", "session_id"))
    likeness = F.col("together") / F.sqrt(F.col("sessions_a").cast("double") * F.col("sessions_b"))
    both_ways = F.array(F.struct(F.col("tool_a").alias("tool"), F.col("tool_b").alias("other")),
                        F.struct(F.col("tool_b").alias("tool"), F.col("tool_a").alias("other")))
    return pairs.select(likeness.alias("likeness"), F.inline(both_ways))


def candidates(members: DataFrame, alike: DataFrame) -> DataFrame:
    """``(set, other)``: every tool that can be among the best for a set, and few others.

    ``members`` has a row per set and tool in it, with the set's ``size``.  A score is a
    sum over ``size`` tools, so one of them has at least that share of it.
    """
    used = members.select("set", F.col("tool").alias("other"))
    nearest = (alike.withColumn("place", F.row_number().over(Window.partitionBy("tool").orderBy(F.desc("likeness"), "other")))
               .where(F.col("place") <= NEAREST).drop("place"))
    partial = (members.join(nearest, "tool").groupBy("set", "other").agg(F.sum("likeness").alias("score"))
               .join(used, ["set", "other"], "left_anti"))
    best = Window.partitionBy("set").orderBy(F.desc("score"))
    floor = (partial.withColumn("place", F.row_number().over(best)).where(F.col("place") == MOST_SUGGESTIONS)
             .select("set", F.col("score").alias("floor")))
    # Likeness by powers of two: an equality join then meets few pairs below the share.
    def level(likeness):
        return F.greatest(F.floor(-F.log2(likeness)).cast("int"), F.lit(0))
    lowest = alike.agg(F.min("likeness")).scalar()
    share = F.greatest((F.coalesce("floor", F.lit(0.0)) - ROUNDING) / F.col("size"), lowest)
    wanted = (members.join(floor, "set", "left").withColumn("share", share)
              .withColumn("level", F.explode(F.sequence(F.lit(0), level(F.col("share"))))))
    return (wanted.join(alike.withColumn("level", level(F.col("likeness"))), ["tool", "level"])
            .where(F.col("likeness") >= F.col("share")).select("set", "other").distinct()
            .join(used, ["set", "other"], "left_anti"))


def tool_recommendations(events: DataFrame) -> DataFrame:
    """Up to three tools for each user who has uploaded to one: ``(user_id, rank, tool_name, score)``.

    Two tools are alike by the cosine of their users.  A tool's score is the sum of
    its likeness to every tool that the user has uploaded to; those themselves and
    tools without any likeness are never suggested.
    """
    used = (events.where("user_id IS NOT NULL AND tool_name IS NOT NULL")
            .where(keys.is_type(F.col("event_type"), keys.UPLOAD) & (F.col("tool_name") != HOMEPAGE))
            .select("user_id", "tool_name").distinct())
    used = materialize(used, "used-tools")
    alike = materialize(alike_tools(used), "alike-tools")
    users = used.groupBy("user_id").agg(F.sort_array(F.collect_list("tool_name")).alias("tools"))
    sets = materialize(users.select("tools").distinct().withColumn("set", F.monotonically_increasing_id()), "tool-sets")
    members = sets.select("set", F.size("tools").alias("size"), F.explode("tools").alias("tool"))
    scores = (candidates(members, alike).join(members.select("set", "tool"), "set").join(alike, ["tool", "other"])
              .groupBy("set", "other").agg(F.round(F.sum("likeness"), 6).alias("score")).where("score > 0"))
    best = Window.partitionBy("set").orderBy(F.desc("score"), "other")
    ranked = scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= MOST_SUGGESTIONS)
    # Stored, so that adaptive execution can split the users of a very common set.
    suggested = materialize(ranked.join(sets, "set").select("tools", "rank", "other", "score"), "suggested-tools")
    return users.join(suggested, "tools").select("user_id", "rank", F.col("other").alias("tool_name"), "score")


#: The same suggestions as a DuckDB statement over ``analytics_events``.
TOOL_RECOMMENDATIONS_SQL = """WITH u AS (
  SELECT DISTINCT user_id, tool_name AS t FROM analytics_events
  WHERE user_id IS NOT NULL AND tool_name <> 'homepage' AND event_type = 'file_upload_started'
), n AS (SELECT t, count(*) AS n FROM u GROUP BY t
), l AS (
  SELECT a.t AS a, b.t AS b, count(*) / sqrt(any_value(x.n) * any_value(y.n)) AS likeness
  FROM u a JOIN u b ON a.user_id = b.user_id AND a.t <> b.t JOIN n x ON x.t = a.t JOIN n y ON y.t = b.t GROUP BY a.t, b.t
), s AS (
  SELECT u.user_id, l.b AS tool_name, round(sum(likeness), 6) AS score FROM u JOIN l ON l.a = u.t
  WHERE NOT EXISTS (SELECT 1 FROM u o WHERE o.user_id = u.user_id AND o.t = l.b) GROUP BY ALL
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, tool_name)::INT AS rank, tool_name, score
FROM s WHERE score > 0 QUALIFY rank <= 3"""
