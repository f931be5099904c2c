"""Event ordinals do not depend on how rows are partitioned, nor on their times."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.operators.ordinal import event_order, with_ordinal
from starmart.sources import read_source
from tests.conftest import data_dir


def test_ordinal_equals_global_row_number_under_any_split(spark):
    events = read_source(spark, data_dir("odd"), "analytics_events").select(
        "id", "event_id", "timestamp")
    # Reference: one global window (fine for a test-sized table).
    want = {r.id: r.k for r in events.select(
        "id", F.row_number().over(Window.orderBy(*event_order())).alias("k")).collect()}
    for parts in (1, 3, 7):
        shuffled = events.repartition(parts, "event_id")
        got = {r.id: r.k for r in with_ordinal(shuffled, "k").select("id", "k").collect()}
        assert got == want, parts


def test_rows_of_one_instant_spread_over_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spark.range(4000).select(
            "id", F.lit(None).cast("string").alias("event_id"),
            F.lit("2025-01-01 00:00:00").cast("timestamp_ntz").alias("timestamp"))
        got = with_ordinal(rows.repartition(3), "k")
        assert got.where(F.col("k") != F.col("id") + 1).isEmpty()
        stored = spark.read.parquet(*got.inputFiles())
        sizes = [r["count"] for r in stored.groupBy(F.input_file_name()).count().collect()]
        assert len(sizes) == 4 and max(sizes) < 2000
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_no_rows(spark):
    rows = spark.createDataFrame([], "id long, event_id string, timestamp timestamp_ntz")
    assert with_ordinal(rows, "k").columns == ["id", "event_id", "timestamp", "k"]
    assert with_ordinal(rows, "k").isEmpty()
