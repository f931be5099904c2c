"""Erasing users: republish the warehouse without any trace of them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import refresh, snapshots
from starmart.plans.warehouse import Warehouse
from starmart.session import configure, materialize, remove_own_dir, temporary_tables


class ErasureError(RuntimeError):
    """The new tables still name a user to erase; they were not published."""


def without_users(events: DataFrame, user_ids: DataFrame) -> DataFrame:
    """``events`` without those of the users in ``user_ids`` (column ``user_id``),
    and without anonymous events in a session where such a user is named.

    The order of the list, repeats and unknown or NULL ids make no difference.
    """
    listed = user_ids.select("user_id").distinct()
    sessions = events.join(listed, "user_id", "left_semi").select("session_id").distinct()
    named = events.where("user_id IS NOT NULL").join(listed, "user_id", "left_anti")
    anonymous = events.where("user_id IS NULL").join(sessions, "session_id", "left_anti")
    return named.unionByName(anonymous)


def erase_users(spark: SparkSession, events: DataFrame, daily: DataFrame, user_ids: DataFrame,
                warehouse_dir: str, run_ts: datetime) -> DataFrame:
    """Publish the warehouse of all events, then the one without ``user_ids``;
    return each table's ``rows_before`` and ``rows_after``.

    The new snapshot is published only if no listed user is left in it.  Then the
    first one, which still holds them, is removed.  Snapshots of earlier runs are
    not this job's to delete: remove those listed by ``snapshots_before``, and
    the users' raw events.
    """
    configure(spark)
    with temporary_tables(spark):
        # The list may take long to find, and is read several times.
        listed = materialize(user_ids.select("user_id").distinct(), "users-to-erase")

        def check(tables: Warehouse, _: str) -> None:
            if not tables.fact_analytics.join(listed, "user_id", "left_semi").isEmpty():
                raise ErasureError("events of users to erase are left; nothing was published")

        full = refresh.publish(spark, events, daily, warehouse_dir, run_ts)
        before = spark.createDataFrame(snapshots.read_manifest(spark, full).collect(),  # six rows
                                       "table_name string, rows_before bigint")
        remaining = materialize(without_users(events, listed), "remaining-events")
        erased = refresh.publish(spark, remaining, daily, warehouse_dir, run_ts, check)
    remove_own_dir(spark, full)
    after = snapshots.read_manifest(spark, erased).withColumnRenamed("row_count", "rows_after")
    return before.join(after, "table_name")


def snapshots_before(spark: SparkSession, warehouse_dir: str) -> list[str]:
    """Paths of the snapshots older than the latest complete one."""
    latest = snapshots.latest_complete_snapshot(spark, warehouse_dir)
    root = f"{warehouse_dir.rstrip('/')}/snapshots"
    return [f"{root}/{name}" for name in snapshots.list_dirs(spark, root) if latest and f"{root}/{name}" < latest]
