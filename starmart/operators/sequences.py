"""Order-dependent scans within a key (previous row, running totals) that stay
balanced when one key holds a large share of all rows.

A plain ``Window.partitionBy(key).orderBy(...)`` sorts every row of a key in
one task; a monitoring account or a long-lived session would then run alone.
Here rows are also split by a *bucket* that is monotone in the order (for
example the hour of the timestamp).  The scan runs per (key, bucket), and the
value carried in from earlier buckets comes from a per-bucket aggregate, which
has one row per (key, bucket) and is scanned per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def hour_bucket(ts: str = "timestamp") -> Column:
    return F.date_trunc("hour", F.col(ts))


def previous_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                      values: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + v`` for each value: the value on the previous row of the
    same key in ``order`` (NULL on the key's first row).

    ``order`` columns must be non-NULL and ``bucket`` must be non-decreasing in
    that order.
    """
    keys, order, values = list(keys), list(order), list(values)
    b = df.withColumn(BUCKET, bucket)
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    lagged = b.select("*", F.row_number().over(w).alias("_rn"),
                      *[F.lag(v).over(w).alias(f"_lag_{v}") for v in values])
    last = (b.groupBy(*keys, BUCKET)
            .agg(F.max_by(F.struct(*values), F.struct(*order)).alias("_last")))
    carry = last.select(*keys, BUCKET, F.lag("_last").over(
        Window.partitionBy(*keys).orderBy(BUCKET)).alias("_carry"))
    joined = lagged.join(carry, [*keys, BUCKET])
    out = joined.select("*", *[F.when(F.col("_rn") == 1, F.col("_carry")[v])
                               .otherwise(F.col(f"_lag_{v}")).alias(prefix + v) for v in values])
    return out.drop("_rn", "_carry", BUCKET, *[f"_lag_{v}" for v in values])


def running_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                     sums: dict[str, Column] | None = None,
                     maxes: dict[str, Column] | None = None) -> DataFrame:
    """Add inclusive running sums and running maxima per key in ``order``.

    ``sums`` and ``maxes`` map output names to per-row expressions.
    """
    keys, order = list(keys), list(order)
    sums, maxes = sums or {}, maxes or {}
    b = df.select("*", *[e.alias(f"_s_{n}") for n, e in sums.items()],
                  *[e.alias(f"_m_{n}") for n, e in maxes.items()]).withColumn(BUCKET, bucket)
    w = (Window.partitionBy(*keys, BUCKET).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inner = b.select("*", *[F.sum(f"_s_{n}").over(w).alias(f"_is_{n}") for n in sums],
                     *[F.max(f"_m_{n}").over(w).alias(f"_im_{n}") for n in maxes])
    per_bucket = b.groupBy(*keys, BUCKET).agg(
        *[F.sum(f"_s_{n}").alias(f"_bs_{n}") for n in sums],
        *[F.max(f"_m_{n}").alias(f"_bm_{n}") for n in maxes])
    before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, BUCKET,
                              *[F.sum(f"_bs_{n}").over(before).alias(f"_cs_{n}") for n in sums],
                              *[F.max(f"_bm_{n}").over(before).alias(f"_cm_{n}") for n in maxes])
    joined = inner.join(carry, [*keys, BUCKET])
    outs = [(F.coalesce(F.col(f"_cs_{n}"), F.lit(0)) + F.col(f"_is_{n}")).alias(n) for n in sums]
    outs += [F.greatest(F.col(f"_cm_{n}"), F.col(f"_im_{n}")).alias(n) for n in maxes]
    tmp = ([f"_s_{n}" for n in sums] + [f"_m_{n}" for n in maxes] + [f"_is_{n}" for n in sums]
           + [f"_im_{n}" for n in maxes] + [f"_cs_{n}" for n in sums] + [f"_cm_{n}" for n in maxes])
    return joined.select("*", *outs).drop(BUCKET, *tmp)
