"""Full refresh: rebuild the whole warehouse and publish it as a new snapshot.

Steps, in order:

1. Read the sources with their declared schemas; stop if the events or the
   daily usage feed is empty (one cheap ``isEmpty`` probe each).
2. Build the six tables lazily.
3. Write every table into a new snapshot folder (facts partitioned by date)
   and the rejected rows beside them.
4. Check primary keys of all six stored tables.
5. Write the manifest last; only then is the snapshot visible to readers.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import dimensions, facts
from starmart.operators.quality import key_summary
from starmart.plans import snapshots
from starmart.plans.warehouse import TABLES, Warehouse
from starmart.session import configure, materialize, temporary_tables


class EmptySourceError(RuntimeError):
    """A required source table has no rows."""


class KeyViolationError(RuntimeError):
    """A warehouse table has NULL or repeated primary keys."""


def build_for_storage(events: DataFrame, daily: DataFrame, run_ts: datetime) -> Warehouse:
    """The warehouse with the event fact carrying its storage partition column."""
    dated = events.withColumn(snapshots.EVENT_DATE, F.to_date("timestamp"))
    fact, ev_rej = facts.fact_analytics_with_rejects(dated, run_ts,
                                                     extra_columns=(snapshots.EVENT_DATE,))
    fact = fact.withColumnRenamed(f"_{snapshots.EVENT_DATE}", snapshots.EVENT_DATE)
    kpis, daily_rej = facts.fact_daily_kpis_with_rejects(daily, run_ts)
    seen = materialize(dimensions.tools_and_hours(events), "tools-and-hours")  # few rows for two tables
    return Warehouse(
        dim_tools=dimensions.dim_tools(seen, run_ts),
        dim_time=dimensions.dim_time(seen, run_ts),
        dim_event_types=dimensions.dim_event_types(events.sparkSession, run_ts),
        dim_sessions=dimensions.dim_sessions(events, run_ts),
        fact_analytics=fact,
        fact_daily_kpis=kpis,
        rejected=ev_rej.unionByName(daily_rej),
    )


def stored_warehouse(spark: SparkSession, snapshot_path: str) -> Warehouse:
    tables = {t: snapshots.read_table(spark, snapshot_path, t) for t in TABLES}
    return Warehouse(**tables, rejected=spark.read.parquet(f"{snapshot_path}/{snapshots.REJECTED}"))


def store(spark: SparkSession, warehouse: Warehouse, warehouse_dir: str, run_ts: datetime) -> str:
    """Write the tables into a new snapshot folder, which readers don't see yet."""
    snap = f"{warehouse_dir.rstrip('/')}/snapshots/{snapshots.new_snapshot_id(run_ts)}"
    for table in TABLES:
        snapshots.write_table(getattr(warehouse, table), f"{snap}/{table}",
                              snapshots.PARTITION_COLUMNS.get(table),
                              in_order=table == "fact_analytics")  # numbered by time
    snapshots.write_table(warehouse.rejected, f"{snap}/{snapshots.REJECTED}")
    return snap


def publish(spark: SparkSession, events: DataFrame, daily: DataFrame, warehouse_dir: str, run_ts: datetime,
            check: Callable[[Warehouse, str], None] | None = None) -> str:
    """Build, write and key-check the tables, then mark them complete; returns the snapshot path.

    Keys are checked on the written files, so the tables are computed once.
    ``check`` gets the tables and the snapshot's path, and may raise for reasons of its own.  A failed check leaves the
    snapshot without a manifest, invisible to readers.
    """
    with temporary_tables(spark):
        snap = store(spark, build_for_storage(events, daily, run_ts), warehouse_dir, run_ts)
    if check:
        check(stored_warehouse(spark, snap), snap)
    # One pass per stored table gives both its key check and its row count;
    # the result has one row per table.
    summary = key_summary(stored_warehouse(spark, snap)).collect()
    if any(r.violating_keys for r in summary):
        raise KeyViolationError(f"primary-key violations in {snap}; it was not published")
    counts = spark.createDataFrame([(r.table_name, r.row_count) for r in summary],
                                   "table_name string, row_count bigint")
    snapshots.write_manifest(spark, snap, counts)
    return snap


def full_refresh(spark: SparkSession, events: DataFrame, daily: DataFrame, warehouse_dir: str,
                 run_ts: datetime) -> DataFrame:
    """Rebuild and publish; returns ``table_name, row_count`` of the new snapshot.

    Also registers the new snapshot's tables as temporary views.
    """
    configure(spark)
    if events.isEmpty():
        raise EmptySourceError("analytics_events is empty; nothing was published")
    if daily.isEmpty():
        raise EmptySourceError("daily_tool_usage is empty; nothing was published")
    snap = publish(spark, events, daily, warehouse_dir, run_ts)
    snapshots.open_latest_snapshot(spark, warehouse_dir)
    return snapshots.read_manifest(spark, snap)
