"""Bucketed per-key scans equal a plain window, for a hot key spanning many
buckets, tied timestamps and keys with a single row.  Rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.operators.sequences import hour_bucket, previous_in_order, running_in_order


def _rows():
    rng = random.Random(3)
    base = dt.datetime(2025, 3, 1)
    rows, rid = [], 0
    for key, n in (("hot", 3000), ("warm", 40), ("single", 1)):
        for _ in range(n):
            rid += 1
            # Minutes spread over ~3 days, with many exact ties.
            when = base + dt.timedelta(minutes=rng.randrange(0, 4300, 7))
            rows.append((rid, key, when, rng.choice(["a", "b", "c"]), rng.randint(0, 1)))
    return rows


def test_bucketed_scans_equal_plain_windows(spark):
    df = spark.createDataFrame(_rows(), "id long, k string, timestamp timestamp_ntz, v string, s int") \
        .repartition(5)
    order = ["timestamp", "id"]
    w = Window.partitionBy("k").orderBy(*order)
    want = {r.id: (r.pv, r.cs, r.mx) for r in df.select(
        "id", F.lag("v").over(w).alias("pv"),
        F.sum("s").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cs"),
        F.max(F.when(F.col("s") == 1, F.col("timestamp"))).over(
            w.rowsBetween(Window.unboundedPreceding, 0)).alias("mx")).collect()}
    prev = previous_in_order(df, ["k"], order, hour_bucket(), ["v"])
    run = running_in_order(df, ["k"], order, hour_bucket(), sums={"cs": F.col("s").cast("bigint")},
                           maxes={"mx": F.when(F.col("s") == 1, F.col("timestamp"))})
    got_prev = {r.id: r.prev_v for r in prev.select("id", "prev_v").collect()}
    got_run = {r.id: (r.cs, r.mx) for r in run.select("id", "cs", "mx").collect()}
    assert got_prev == {i: t[0] for i, t in want.items()}
    assert got_run == {i: (t[1], t[2]) for i, t in want.items()}
