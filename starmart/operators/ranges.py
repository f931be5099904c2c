"""Merging ranges of row numbers, and finding what they leave out.

A range is ``[first_row, end_row)``.  Ranges are first cut at multiples of
``BLOCK`` and merged block by block, so no task sorts all of them; what is left,
about one row for each block and hole, is merged again across the blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1_000_000


def _merged(ranges: DataFrame, keys: list[str]) -> DataFrame:
    ordered = Window.partitionBy(*keys).orderBy("first_row", "end_row")
    before = F.max("end_row").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("first_row") > before, F.lit(True)).cast("int")
    return (ranges.withColumn("_apart", apart).withColumn("_group", F.sum("_apart").over(ordered))
            .groupBy(*keys, "_group").agg(F.min("first_row").alias("first_row"), F.max("end_row").alias("end_row"))
            .drop("_group"))


def merge_ranges(ranges: DataFrame, key: str) -> DataFrame:
    """``(key, first_row, end_row)``: the ranges of each ``key`` with overlapping and
    touching ones joined.  Empty ranges count as nothing."""
    block = F.explode(F.sequence(F.floor(F.col("first_row") / BLOCK), F.floor((F.col("end_row") - 1) / BLOCK))).alias("_block")
    cut = ranges.where("end_row > first_row").select(key, "first_row", "end_row", block).select(
        key, "_block", F.greatest("first_row", F.col("_block") * BLOCK).alias("first_row"),
        F.least("end_row", (F.col("_block") + 1) * BLOCK).alias("end_row"))
    return _merged(_merged(cut, [key, "_block"]).drop("_block"), [key])


def missing_ranges(merged: DataFrame, key: str) -> DataFrame:
    """``(key, first_row, end_row)``: what :func:`merge_ranges` leaves out between
    row 0 and each key's last row."""
    before = F.lag("end_row", 1, 0).over(Window.partitionBy(key).orderBy("first_row"))
    return merged.select(key, before.alias("first_row"), F.col("first_row").alias("end_row")).where("end_row > first_row")
