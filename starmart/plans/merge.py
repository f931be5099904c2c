"""Upserting newly published daily usage rows into a stored daily KPI fact.

The stored fact keeps two storage-only version columns (``_updated_at`` and
``_source_id``) so a later update can be compared with what is stored.  A
merge touches only the date partitions that occur in the update:

1. The update rows are shaped like fact rows (latest version per date x tool
   within the update; NULL dates or tools are rejected).
2. Stored rows of the touched dates and the update rows are reduced to one
   row per ``kpi_key`` with ``max_by`` on (updated_at, id), which combines
   map-side.
3. The merged partitions are written to a staging folder (Spark cannot
   overwrite a path it is reading), then swapped in with a dynamic partition
   overwrite.  Re-running the same update therefore changes nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.facts import FACT_DAILY_KPIS_COLUMNS, kpi_columns, ranked_daily_usage

VERSION_COLUMNS = ("_updated_at", "_source_id")


def versioned_kpis(daily: DataFrame, run_ts: datetime) -> DataFrame:
    """Latest feed rows shaped as fact rows, with their version columns."""
    latest = (ranked_daily_usage(daily).where(F.col("_status") == "latest")
              .withColumnRenamed("updated_at", "_updated_at").withColumnRenamed("id", "_source_id"))
    return kpi_columns(latest, run_ts, keep=VERSION_COLUMNS)


def write_fact(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").partitionBy("date").parquet(path)


def merge_into(spark: SparkSession, stored_path: str, updates: DataFrame, run_ts: datetime,
               staging_path: str) -> DataFrame:
    """Merge raw feed ``updates`` into the fact stored at ``stored_path``.

    Returns the stored fact after the merge (read back from ``stored_path``).
    """
    incoming = versioned_kpis(updates, run_ts)
    # Without any row there is no file to take a schema from.
    stored = spark.read.schema(incoming.schema).parquet(stored_path)
    touched = incoming.select("date").distinct()
    current = stored.join(touched, "date", "left_semi")
    cols = list(stored.columns)
    both = current.select(*cols).unionByName(incoming.select(*cols))
    merged = (both.groupBy("kpi_key")
              .agg(F.max_by(F.struct(*cols), F.struct("_updated_at", "_source_id")).alias("_r"))
              .select("_r.*"))
    write_fact(merged.select(*cols), staging_path)
    (spark.read.schema(incoming.schema).parquet(staging_path).select(*cols).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(stored_path))
    return spark.read.schema(incoming.schema).parquet(stored_path)


def merge_daily_usage_updates(spark: SparkSession, daily: DataFrame, cutoff: datetime,
                              run_ts: datetime, work_dir: str) -> DataFrame:
    """Store the fact of rows published before ``cutoff``, merge the rest into it.

    The result equals the KPI fact built from all rows, for any cutoff.
    """
    from starmart.functions.keys import stamp
    c = stamp(cutoff)
    stored_path = f"{work_dir}/fact_daily_kpis"
    write_fact(versioned_kpis(daily.where(F.col("updated_at") < c), run_ts), stored_path)
    merged = merge_into(spark, stored_path, daily.where(F.col("updated_at") >= c), run_ts,
                        f"{work_dir}/_staging_1")
    return merged.select(*[c for c in FACT_DAILY_KPIS_COLUMNS
                           if not c.startswith("avg_") and c != "created_at"])
