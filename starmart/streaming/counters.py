"""Exact counters per key over an unbounded stream, including distinct counts.

Distinct counts do not add up across micro-batches, and rows may arrive days
late, so nothing is expired.  State is kept in three kinds of tables, all
partitioned by a calendar column (``partition``) and written per batch id:

* ``increments/batch_id=N``: additive counts of batch N per key;
* ``distinct_<name>/batch_id=N``: distinct (key, value) pairs seen in batch N;
* ``result``: the current counters, one row per key.

After writing batch N's increments and pairs, the result rows of the calendar
partitions touched by the batch are recomputed from the increments and pairs
of those partitions (partition-pruned reads) and swapped in with a dynamic
partition overwrite.  Every write is keyed by the batch id, so a batch that
is replayed after a failure rewrites the same files: no double counting.

Every ``compact_every`` batches the state up to that batch is folded into
``compacted/upto=N`` (summed increments, distinct pairs), marked done last;
later reads take the newest done compaction plus the batches after it, so a
day touched by thousands of micro-batches is still read as a few files.
Compaction is a pure function of the batches it covers, so it is replay-safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starmart.plans.snapshots import exists, list_dirs

PART = "_part"


class CounterTable:
    def __init__(self, state_dir: str, keys: Sequence[str], partition: Column,
                 additive: dict[str, Column], distinct: dict[str, Column],
                 where: Column | None = None, compact_every: int = 50):
        self.state_dir = state_dir.rstrip("/")
        self.keys = list(keys)
        self.partition = partition
        self.additive = additive
        self.distinct = distinct
        self.where = where
        self.compact_every = compact_every
        self.schemas: dict[str, StructType] = {}

    @property
    def result_path(self) -> str:
        return f"{self.state_dir}/result"

    def _write(self, df: DataFrame, path: str) -> None:
        # A batch without such rows leaves no file to take a schema from.
        self.schemas[path.rpartition(f"{self.state_dir}/")[2].split("/")[0]] = df.schema
        df.write.mode("overwrite").partitionBy(PART).parquet(path)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.where(self.where) if self.where is not None else batch
        rows = rows.select(*[F.col(k) for k in self.keys], self.partition.alias(PART),
                           *[e.alias(n) for n, e in self.additive.items()],
                           *[c.alias(n) for n, c in self.distinct.items()])
        rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            inc = rows.groupBy(*self.keys, PART).agg(
                *[F.sum(n).cast("bigint").alias(n) for n in self.additive])
            self._write(inc, f"{self.state_dir}/increments/batch_id={batch_id}")
            for name in self.distinct:
                pairs = (rows.where(F.col(name).isNotNull())
                         .select(*self.keys, PART, F.col(name).alias("value")).distinct())
                self._write(pairs, f"{self.state_dir}/distinct_{name}/batch_id={batch_id}")
            # The calendar partitions a batch touches are bounded by the calendar.
            touched = [r[0] for r in rows.select(PART).distinct().collect()]
        finally:
            rows.unpersist()
        if touched:
            self.recompute(spark, touched, batch_id)
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(spark, batch_id)

    def _compaction(self, spark: SparkSession, upto: int) -> int | None:
        """The newest finished compaction covering batches <= ``upto``."""
        done = [int(d.split("=", 1)[1]) for d in list_dirs(spark, f"{self.state_dir}/compacted")
                if d.startswith("upto=")]
        done = [m for m in done if m <= upto
                and exists(spark, f"{self.state_dir}/compacted/upto={m}/_DONE")]
        return max(done) if done else None

    def _read(self, spark: SparkSession, name: str, touched: list | None, upto: int) -> DataFrame:
        base = self._compaction(spark, upto)
        schema = self.schemas[name]
        batches = spark.read.schema(StructType([*schema, StructField("batch_id", LongType())])).parquet(f"{self.state_dir}/{name}")
        after = F.col("batch_id") <= upto
        if base is not None:
            after = after & (F.col("batch_id") > base)
        batches = batches.where(after).drop("batch_id")
        if base is not None:
            batches = batches.unionByName(
                spark.read.schema(schema).parquet(f"{self.state_dir}/compacted/upto={base}/{name}"))
        return batches.where(F.col(PART).isin(touched)) if touched is not None else batches

    def compact(self, spark: SparkSession, upto: int) -> None:
        root = f"{self.state_dir}/compacted/upto={upto}"
        if exists(spark, f"{root}/_DONE"):
            return  # a replayed batch: never read and overwrite one folder
        inc = (self._read(spark, "increments", None, upto).groupBy(*self.keys, PART)
               .agg(*[F.sum(n).cast("bigint").alias(n) for n in self.additive]))
        self._write(inc, f"{root}/increments")
        for name in self.distinct:
            self._write(self._read(spark, f"distinct_{name}", None, upto).distinct(),
                        f"{root}/distinct_{name}")
        spark.createDataFrame([(upto,)], "upto long").write.mode("overwrite").parquet(f"{root}/_DONE")

    def recompute(self, spark: SparkSession, touched: list, upto: int) -> None:
        out = (self._read(spark, "increments", touched, upto)
               .groupBy(*self.keys, PART)
               .agg(*[F.sum(n).cast("bigint").alias(n) for n in self.additive]))
        for name in self.distinct:
            counts = (self._read(spark, f"distinct_{name}", touched, upto)
                      .groupBy(*self.keys, PART)
                      .agg(F.countDistinct("value").alias(name)))
            c = counts.select(*[F.col(k).alias(f"_c_{k}") for k in self.keys],
                              F.col(PART).alias("_c_part"), F.col(name).alias("_c_n"))
            cond = F.col(PART).eqNullSafe(F.col("_c_part"))
            for k in self.keys:
                # NULL is a key value of its own (for example an unknown event type).
                cond = cond & F.col(k).eqNullSafe(F.col(f"_c_{k}"))
            out = (out.join(c, cond, "left")
                   .withColumn(name, F.coalesce(F.col("_c_n"), F.lit(0)).cast("bigint"))
                   .drop(*[f"_c_{k}" for k in self.keys], "_c_part", "_c_n"))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(PART).parquet(self.result_path))

    def read_result(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.result_path).drop(PART)
