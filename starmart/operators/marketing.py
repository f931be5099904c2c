"""Which campaigns and experiments lead to downloads.

Questions about what came first are answered with minima and maxima per user,
or with the bucketed scans of ``starmart.operators.sequences``, so one very
active user never fills a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import keys
from starmart.functions.numbers import ratio
from starmart.functions.properties import text_field, variant_of
from starmart.operators.sequences import hour_bucket, running_in_order

#: The campaign of downloads that no campaign brought.
NO_CAMPAIGN = "(none)"
#: The query starts at the first ``?`` and ends at a ``#``.  The lazy group skips
#: no more parameters than it must, so the first ``utm_campaign`` counts.
_CAMPAIGN = r"^[^?#]*\?(?:[^#]*?&)??utm_campaign(?:=([^&#]*)|(?=[&#]|\z))"


def campaign_of(url: Column) -> Column:
    """The first ``utm_campaign`` in a URL's query as written; NULL if there is none or it is empty."""
    return F.nullif(F.regexp_extract(url, _CAMPAIGN, 1), F.lit(""))


def campaign_attribution(events: DataFrame) -> DataFrame:
    """Per campaign: its visits, visitors and the downloads credited to it.

    A download is credited to the campaign of the user's latest visit with one,
    up to the download itself.  Downloads without such a visit, a user or a time
    go to ``(none)``, so the downloads add up to all downloads.
    """
    is_download = keys.is_type(F.col("event_type"), keys.DOWNLOAD)
    campaign = F.col("campaign")
    rows = (events.select("id", "user_id", "timestamp", campaign_of(F.col("url")).alias("campaign"),
                          is_download.alias("download"))
            .where(campaign.isNotNull() | F.col("download")))
    placed = F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()
    touch = F.when(campaign.isNotNull(), F.struct("timestamp", "id", "campaign"))
    credited = (running_in_order(rows.where(placed), ["user_id"], ["timestamp", "id"], hour_bucket(),
                                 maxes={"touch": touch})
                .where("download").select(F.coalesce("touch.campaign", F.lit(NO_CAMPAIGN)).alias("campaign")))
    others = rows.where(~placed & F.col("download")).select(F.lit(NO_CAMPAIGN).alias("campaign"))
    downloads = credited.unionByName(others).groupBy("campaign").agg(F.count(F.lit(1)).alias("downloads"))
    visits = rows.where(campaign.isNotNull()).groupBy("campaign").agg(
        F.count(F.lit(1)).alias("visits"), F.countDistinct("user_id").alias("visitors"))
    # The campaign-less row is there even without any event.
    always = events.sparkSession.createDataFrame([(NO_CAMPAIGN,)], "campaign string")
    counts = ["visits", "visitors", "downloads"]
    return (visits.unionByName(downloads, allowMissingColumns=True).unionByName(always, allowMissingColumns=True)
            .groupBy("campaign").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts]))


def _exposures(events: DataFrame) -> DataFrame:
    """Rows that say which arm of an experiment the user saw."""
    text = F.col("properties")
    # A text can only have the member "ab" if it has these letters or escaped ones.
    maybe = events.where(F.contains(text, F.lit("ab")) | F.contains(text, F.lit("\\")))
    ab = maybe.withColumn("_ab", F.variant_get(variant_of(text), "$.ab", "variant"))
    return (ab.select("user_id", "timestamp", "id", text_field(F.col("_ab"), "exp").alias("experiment"),
                      text_field(F.col("_ab"), "arm").alias("arm"))
            .where(F.col("experiment").isNotNull() & F.col("arm").isNotNull()))


def experiment_results(events: DataFrame) -> DataFrame:
    """Per experiment and arm: users, those who downloaded after they first saw the
    experiment, and how their share compares with the control arm's.

    A user counts for the first arm they saw.  The control is the experiment's
    smallest arm name; it has neither ``lift`` nor ``z_score``.  ``lift`` is NULL
    if nobody converted in the control arm, and ``z_score`` (of two proportions,
    pooled) if nobody or everybody converted in both.
    """
    known = events.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
    first = (_exposures(known).groupBy("experiment", "user_id")
             .agg(F.min(F.struct("timestamp", "id", "arm")).alias("seen")))
    last_download = (known.where(keys.is_type(F.col("event_type"), keys.DOWNLOAD)).groupBy("user_id")
                     .agg(F.max(F.struct("timestamp", "id")).alias("downloaded")))
    converted = F.col("downloaded") > F.struct("seen.timestamp", "seen.id")
    arms = (first.join(last_download, "user_id", "left").groupBy("experiment", F.col("seen.arm").alias("arm"))
            .agg(F.count(F.lit(1)).alias("users"), F.count_if(converted).alias("converted_users")))
    by_arm = Window.partitionBy("experiment").orderBy("arm")
    n, k = F.col("users"), F.col("converted_users")
    n0, k0 = F.col("control_users"), F.col("control_converted")
    rate, control_rate, pooled = ratio(k, n), ratio(k0, n0), ratio(k + k0, n + n0)
    spread = F.sqrt(pooled * (1 - pooled) * (1 / n + 1 / n0))
    other = F.col("arm") != F.col("control")
    return (arms.select("*", F.first("arm").over(by_arm).alias("control"), F.first("users").over(by_arm).alias("control_users"),
                        F.first("converted_users").over(by_arm).alias("control_converted"))
            .select("experiment", "arm", "users", "converted_users", rate.alias("conversion_rate"),
                    F.when(other, F.try_divide(rate, control_rate) - 1).alias("lift"),
                    F.when(other & (k + k0 > 0) & (k + k0 < n + n0), (rate - control_rate) / spread).alias("z_score")))


#: The same results as DuckDB statements over ``analytics_events``.
CAMPAIGN_ATTRIBUTION_SQL = """WITH q AS (
  SELECT *, list_filter(string_split(substr(part, strpos(part, '?') + 1), '&'),
      lambda p: strpos(part, '?') > 0 AND (p = 'utm_campaign' OR starts_with(p, 'utm_campaign=')))[1] AS param
  FROM (SELECT *, split_part(url, '#', 1) AS part FROM analytics_events)
), r AS (SELECT id, user_id, timestamp, event_type, nullif(substr(param, 14), '') AS campaign FROM q
), l AS (
  SELECT event_type, CASE WHEN user_id IS NOT NULL AND timestamp IS NOT NULL THEN last_value(campaign IGNORE NULLS) OVER (
      PARTITION BY user_id, timestamp IS NULL ORDER BY timestamp, id ROWS UNBOUNDED PRECEDING) END AS credited FROM r
), d AS (SELECT coalesce(credited, '(none)') AS campaign, count(*) AS n FROM l WHERE event_type = 'file_downloaded' GROUP BY 1
), v AS (SELECT campaign, count(*) AS visits, count(DISTINCT user_id) AS visitors FROM r WHERE campaign IS NOT NULL GROUP BY 1)
SELECT campaign, coalesce(visits, 0) AS visits, coalesce(visitors, 0) AS visitors, coalesce(n, 0) AS downloads
FROM (SELECT campaign FROM v UNION SELECT campaign FROM d UNION SELECT '(none)') c LEFT JOIN v USING (campaign) LEFT JOIN d USING (campaign)"""

EXPERIMENT_RESULTS_SQL = """WITH e AS (
  SELECT id, user_id, timestamp, event_type, replace(properties, '''', '"') AS j FROM analytics_events
  WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
), s AS (
  SELECT *, json_extract_string(j, '$.ab.exp') AS experiment, json_extract_string(j, '$.ab.arm') AS arm
  FROM (SELECT id, user_id, timestamp, CASE WHEN json_valid(j) THEN j END AS j FROM e)
  WHERE json_type(j, '$.ab.exp') = 'VARCHAR' AND json_type(j, '$.ab.arm') = 'VARCHAR'
  QUALIFY row_number() OVER (PARTITION BY user_id, experiment ORDER BY timestamp, id) = 1
), a AS (
  SELECT experiment, arm, count(*) AS users, count(*) FILTER (WHERE EXISTS (
      SELECT 1 FROM e WHERE e.user_id = s.user_id AND e.event_type = 'file_downloaded'
        AND (e.timestamp > s.timestamp OR (e.timestamp = s.timestamp AND e.id > s.id)))) AS converted
  FROM s GROUP BY experiment, arm
), c AS (SELECT experiment, arm AS a0, users AS n0, converted AS k0 FROM a
  QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY arm) = 1)
SELECT experiment, arm, users, converted, round(converted / users, 9),
  CASE WHEN arm <> a0 AND k0 > 0 THEN round((converted / users) / (k0 / n0) - 1, 9) END,
  CASE WHEN arm <> a0 AND converted + k0 > 0 AND converted + k0 < users + n0 THEN round((converted / users - k0 / n0)
    / sqrt((converted + k0) / (users + n0) * (1 - (converted + k0) / (users + n0)) * (1 / users + 1 / n0)), 9) END
FROM a JOIN c USING (experiment)"""
