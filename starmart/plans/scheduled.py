"""The refresh that runs every two hours: from landed export pages to a published,
checked snapshot.

A run takes the source tables and all pages landed so far, so running it again
or in another order of the pages gives the same warehouse.  Beside the tables,
the snapshot holds ``_quarantine`` (pages and records that can't be ingested) and
``_quality`` (the quality report).  Both are written before the manifest: a run
that fails on the way leaves the previous snapshot the latest one.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import quality
from starmart.plans import refresh, snapshots
from starmart.plans.warehouse import Warehouse, build_warehouse
from starmart.session import configure, materialize, temporary_tables
from starmart.sources.event_pages import quarantine
from starmart.sources.extract import landed_rows, new_rows

QUARANTINE, QUALITY = "_quarantine", "_quality"


def _row_counts(tables: dict[str, DataFrame], out: str) -> DataFrame:
    found = None
    for name, df in tables.items():
        part = df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias(out))
        found = part if found is None else found.unionByName(part)
    return found


def scheduled_refresh(spark: SparkSession, sources: dict[str, DataFrame], pages: DataFrame, warehouse_dir: str,
                      run_ts: datetime, as_of: datetime) -> DataFrame:
    """Publish the warehouse of ``sources`` (by table name) and what ``pages`` add to
    them; return ``rows_before`` and ``rows_after`` of the three sources and six
    warehouse tables, before and after the pages."""
    configure(spark)
    with temporary_tables(spark):
        # The pages are parsed, and their rows looked up in the table, once.
        added = {name: materialize(new_rows(df, landed_rows(pages, name)), f"landed-{name}")
                 for name, df in sources.items()}
        enlarged = {name: df.unionByName(added[name]) for name, df in sources.items()}
        events, daily = enlarged["analytics_events"], enlarged["daily_tool_usage"]

        def check(tables: Warehouse, snapshot: str) -> None:
            report = quality.quality_report(spark, tables, daily, events, enlarged, None, as_of)
            snapshots.write_table(report, f"{snapshot}/{QUALITY}")
            snapshots.write_table(quarantine(pages), f"{snapshot}/{QUARANTINE}")

        snap = refresh.publish(spark, events, daily, warehouse_dir, run_ts, check)
        before = build_warehouse(sources["analytics_events"], sources["daily_tool_usage"], run_ts, keyed=False).tables()
        # A source table has its earlier rows and the added ones, so it isn't counted again.
        sizes = _row_counts(added, "added").unionByName(snapshots.read_manifest(spark, snap), allowMissingColumns=True)
        counts = _row_counts({**sources, **before}, "rows_before").join(sizes, "table_name").select(
            "table_name", "rows_before", F.coalesce("row_count", F.col("rows_before") + F.col("added"))).collect()  # nine rows
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_after bigint")
