"""Campaigns' removal effects equal those of plainly walked journeys and a direct solution."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators.campaign_paths import campaign_removal_effect
from starmart.sources.tables import ANALYTICS_EVENTS
from tests.conftest import data_dir

SCHEMA = "id long, user_id string, minute int, url string, event_type string"


def _events(spark, rows):
    """Made up for the test: (user, minute, campaign, downloaded)."""
    rows = [(k, user, minute, f"https://tools.example/?utm_campaign={campaign}" if campaign else None,
             "file_downloaded" if downloaded else "page_view") for k, (user, minute, campaign, downloaded) in enumerate(rows)]
    return spark.createDataFrame(rows, SCHEMA).withColumn("timestamp", F.timestamp_seconds(F.col("minute") * 60).cast("timestamp_ntz"))


def _journeys(rows):
    by_user = {}
    for k, (user, minute, campaign, downloaded) in enumerate(rows):
        if user is not None and minute is not None:
            by_user.setdefault(user, []).append((minute, k, campaign, downloaded))
    for visits in by_user.values():
        seen = []
        for _, _, campaign, downloaded in sorted(visits, key=lambda v: v[:2]):
            seen += [campaign] if campaign else []
            if downloaded and seen:
                yield seen, True
                seen = []
        if seen:
            yield seen, False


def _expected(rows):
    journeys = list(_journeys(rows))
    steps = Counter(step for seen, won in journeys for step in zip(["<", *seen], [*seen, won]))
    names = ["<", *sorted({c for seen, _ in journeys for c in seen})]
    leaving = Counter()
    for (source, _), n in steps.items():
        leaving[source] += n

    def chance(removed=None):
        inner = np.array([[steps[a, b] / leaving[a] if b != removed else 0 for b in names] for a in names])
        return np.linalg.solve(np.eye(len(names)) - inner, [steps[a, True] / leaving[a] for a in names])[0]
    full, won = chance(), sum(won for _, won in journeys)
    effect = {c: 1 - chance(c) / full if full else 0 for c in names[1:]}
    total = sum(effect.values())
    return {c: (sum(c in seen for seen, _ in journeys), e, won * e / total if total else 0) for c, e in effect.items()}


@pytest.mark.parametrize("seed", range(3))
def test_equals_plain_walk(spark, seed):
    chosen = random.Random(seed)
    rows = [(chosen.choice(["a", "b", "c", "d", "e", None]), chosen.choice([None, *range(0, 600, 20)]),
             chosen.choice(["start", "none", "mail", "ad", None, None]), chosen.random() < 0.25) for _ in range(250)]
    got = {r.campaign: tuple(r)[1:] for r in campaign_removal_effect(_events(spark, rows)).collect()}
    want = _expected(rows)
    assert got.keys() == want.keys()
    for campaign, values in want.items():
        assert got[campaign] == pytest.approx(values, abs=1e-12)


def test_no_downloads_and_no_campaigns(spark):
    got = campaign_removal_effect(_events(spark, [("a", 1, "mail", False), ("a", 2, "mail", False)])).collect()
    assert [tuple(r) for r in got] == [("mail", 1, 0.0, 0.0)]
    assert campaign_removal_effect(_events(spark, [("a", 1, None, True)])).isEmpty()
    assert campaign_removal_effect(spark.createDataFrame([], ANALYTICS_EVENTS)).isEmpty()


def test_credits_every_journey_that_ends_in_a_download(spark):
    source = data_dir("sf0.01")
    credited = jobs.campaign_removal_effect(spark, source).agg(F.sum("credited_downloads")).first()[0]
    assert credited == pytest.approx(round(credited)) and credited > 0
