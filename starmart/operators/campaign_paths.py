"""What each campaign contributes to downloads, wherever on a user's way it was seen.

Crediting the last campaign alone ignores those that prepared the ground.  Here
all journeys together form a Markov chain over campaigns, and a campaign is worth
what the chance of a download would lose if every journey ended on reaching it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import keys
from starmart.operators.marketing import campaign_of
from starmart.operators.sequences import hour_bucket, previous_in_order, running_in_order
from starmart.session import materialize

SMALLEST_CHANGE = 1e-15


def journey_rows(events: DataFrame) -> DataFrame:
    """Visits with a campaign, and downloads, each with what came before it:
    ``previous`` is the campaign on the way so far (NULL where a journey begins), and
    ``journey`` numbers the user's journeys."""
    rows = (events.where("user_id IS NOT NULL AND timestamp IS NOT NULL")
            .select("user_id", "timestamp", "id", campaign_of(F.col("url")).alias("campaign"),
                    F.coalesce(keys.is_type(F.col("event_type"), keys.DOWNLOAD), F.lit(False)).alias("download"))
            .where("campaign IS NOT NULL OR download"))
    order = ["timestamp", "id"]
    rows = materialize(rows, "campaign-rows")
    rows = running_in_order(rows, ["user_id"], order, hour_bucket(), sums={"ended": F.col("download").cast("long")})
    rows = previous_in_order(rows, ["user_id"], order, hour_bucket(), ["campaign", "download"])
    # A row without a campaign is a download, so after any other row a journey goes on.
    return rows.select("user_id", *order, "campaign", "download", (F.col("ended") - F.col("download").cast("long")).alias("journey"),
                       F.when(~F.col("prev_download"), F.col("prev_campaign")).alias("previous"))


def journey_steps(rows: DataFrame) -> DataFrame:
    """How often each step is taken: ``(source, target, downloaded, steps)``.  ``source``
    is NULL at the start; ``target`` is NULL at the end, with or without a download."""
    enters = F.struct(F.col("previous").alias("source"), F.col("campaign").alias("target"), F.lit(False).alias("downloaded"))
    ends = F.struct(F.coalesce("campaign", "previous").alias("source"), F.lit(None).cast("string").alias("target"),
                    F.lit(True).alias("downloaded"))
    taken = F.array_compact(F.array(F.when(F.col("campaign").isNotNull(), enters),
                                    F.when(F.col("download") & F.coalesce("campaign", "previous").isNotNull(), ends)))
    last = rows.groupBy("user_id").agg(F.max_by(F.struct("campaign", "download"), F.struct("timestamp", "id")).alias("last"))
    given_up = last.where("NOT last.download").select(F.col("last.campaign").alias("source"), F.lit(None).cast("string").alias("target"),
                                                      F.lit(False).alias("downloaded"))
    return (rows.select(F.inline(taken)).unionByName(given_up)
            .groupBy("source", "target", "downloaded").agg(F.count(F.lit(1)).alias("steps")))


class Chain:
    """Chances of a download, from the counted steps.  State 0 is the start."""

    def __init__(self, steps: pd.DataFrame):
        self.campaigns = sorted(steps["source"].dropna().unique())
        number = {name: k for k, name in enumerate(self.campaigns, 1)}
        source = steps["source"].map(number).fillna(0).to_numpy(np.int64)
        count = steps["steps"].to_numpy(float)
        self.states = len(number) + 1
        chance = count / np.bincount(source, count, self.states)[source]
        won, inner = steps["downloaded"].to_numpy(bool), steps["target"].notna().to_numpy()
        self.at_once = np.bincount(source[won], chance[won], self.states)
        self.source, self.chance = source[inner], chance[inner]
        self.target = steps["target"][inner].map(number).to_numpy(np.int64)

    def download_chance(self, removed: int | None = None) -> float:
        """From the start, where reaching the campaign ``removed`` ends in nothing."""
        reached = np.zeros(self.states)
        while True:
            after = self.at_once + np.bincount(self.source, self.chance * reached[self.target], self.states)
            if removed is not None:
                after[removed] = 0.0
            if np.abs(after - reached).max() <= SMALLEST_CHANGE:
                return float(after[0])
            reached = after


def campaign_removal_effect(events: DataFrame) -> DataFrame:
    """Per campaign: ``(campaign, journeys, removal_effect, credited_downloads)``.

    A journey begins with a campaign and ends with the user's next download, or
    without one.  ``removal_effect`` is the share of the chance of a download that is
    lost without the campaign.  All journeys that end in a download are credited, in
    proportion to it.

    Only the counts of steps between campaigns are gathered in one place: their
    number depends on the campaigns run, not on users or events.  The campaigns are
    then spread over tasks, as each needs a solution of its own.
    """
    spark = events.sparkSession
    rows = materialize(journey_rows(events), "journeys")
    steps = journey_steps(rows).toPandas()
    schema = "campaign string, removal_effect double"
    if steps.empty:
        return spark.createDataFrame([], "campaign string, journeys long, removal_effect double, credited_downloads double")
    chain = Chain(steps)
    chance = chain.download_chance()

    def effects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lost = [1 - chain.download_chance(k) / chance if chance else 0.0 for k in batch["id"] + 1]
            yield pd.DataFrame({"campaign": [chain.campaigns[k] for k in batch["id"]], "removal_effect": lost})

    effect = materialize(spark.range(len(chain.campaigns)).mapInPandas(effects, schema), "campaign-effects")
    total = effect.agg(F.sum("removal_effect")).scalar()
    downloads = int(steps.loc[steps["downloaded"], "steps"].sum())
    journeys = (rows.where("campaign IS NOT NULL").select("user_id", "journey", "campaign").distinct()
                .groupBy("campaign").agg(F.count(F.lit(1)).alias("journeys")))
    credit = F.coalesce(F.try_divide(downloads * F.col("removal_effect"), total), F.lit(0.0))
    return journeys.join(effect, "campaign").select("campaign", "journeys", "removal_effect", credit.alias("credited_downloads"))
