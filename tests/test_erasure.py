"""Erasing users leaves the warehouse of the other events, and no older copy."""

from __future__ import annotations

from datetime import datetime

from starmart.plans import erasure
from tests.compare import diff

RUN_TS = datetime(2025, 7, 1)


def test_which_events_go(spark):
    # Made up for the test: (id, user, session).
    events = spark.createDataFrame(
        [(1, "a", "s1"), (2, None, "s1"), (3, "b", "s1"), (4, None, "s2"), (5, None, None), (6, "a", None), (7, "A", "s3")],
        "id long, user_id string, session_id string")
    for listed in (["a"], ["nobody", "a", "a", None]):
        users = spark.createDataFrame([(u,) for u in listed], "user_id string")
        left = erasure.without_users(events, users)
        assert sorted(r.id for r in left.collect()) == [3, 4, 5, 7]
        assert sorted(r.id for r in erasure.without_users(left, users).collect()) == [3, 4, 5, 7]
