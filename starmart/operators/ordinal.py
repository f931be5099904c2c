"""Dense 1-based row positions in a total event order, without a global window.

A window over the whole table runs in one task.  Instead the rows are
range-partitioned by the whole order key, sorted inside each partition and
stored once under the checkpoint folder with their place there.  A row's
position is its place plus the number of rows in earlier partitions, which is a
prefix sum over one small row per partition.  The key ends in a unique id, so
even rows of one instant spread over many partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import materialize

#: ``monotonically_increasing_id`` counts a partition's rows in its lower 33 bits.
PLACE_BITS = 33


def event_order(ts: str = "timestamp", tie: str = "event_id", row_id: str = "id") -> list[Column]:
    """Ascending (timestamp, event_id, id) with NULLs last."""
    return [F.col(ts).asc_nulls_last(), F.col(tie).asc_nulls_last(), F.col(row_id).asc_nulls_last()]


def rows_before(counts: DataFrame, key: str, n: str, out: str) -> DataFrame:
    """``counts`` plus ``out``: the sum of ``n`` over smaller keys.  For tables of
    one row per partition or day, which fit one task."""
    earlier = Window.orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn(out, F.coalesce(F.sum(n).over(earlier), F.lit(0)))


def with_ordinal(df: DataFrame, out: str, ts: str = "timestamp", tie: str = "event_id",
                 row_id: str = "id") -> DataFrame:
    """``df`` plus ``out``: the row's 1-based position in ``event_order``.

    ``row_id`` must be unique so that the order is total.  Runs at once: the
    ordered rows are written before this returns.
    """
    order = event_order(ts, tie, row_id)
    placed = materialize(df.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("_place", F.monotonically_increasing_id()), "event-order")
    part = F.shiftright("_place", PLACE_BITS).alias("_part")
    offsets = rows_before(placed.groupBy(part).agg(F.count(F.lit(1)).alias("_n")), "_part", "_n", "_before")
    place = F.col("_place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return (placed.select("*", part).join(F.broadcast(offsets.drop("_n")), "_part")
            .withColumn(out, F.col("_before") + place + 1)
            .drop("_part", "_place", "_before"))
