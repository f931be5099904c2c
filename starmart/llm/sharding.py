"""Shards of nearly equal size, by fixed virtual slots.

Each row's hash puts it into one of ``SLOTS`` slots for good.  Slots, not rows,
are dealt to shards: the largest first, each to the shard with the fewest bytes
so far.  The slot map is stored under a version number.  To rebalance, for
instance after growth or for another number of shards, the latest map is edited:
only slots that must move do, and only their rows are rewritten.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.session import materialize

SLOTS = 4096
#: Bytes that a record takes besides its text.
OVERHEAD = 16


def _looked_up(values: Sequence[int], kind: str, slot: Column) -> Column:
    """A slot's value, by a constant array instead of a join."""
    return F.element_at(F.from_json(F.lit(json.dumps(values)), f"array<{kind}>"), slot + 1)


@dataclass(frozen=True)
class SlotMap:
    """``shard_of[slot]`` for every slot."""

    version: int
    shards: int
    shard_of: tuple[int, ...]

    def column(self, slot: Column) -> Column:
        """The shard of a slot."""
        return _looked_up(self.shard_of, "int", slot)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Store this version; a version is never overwritten."""
        rows = spark.range(len(self.shard_of)).select(F.col("id").cast("int").alias("slot"), F.lit(self.shards).alias("shards"))
        rows.select("slot", self.column(F.col("slot")).alias("shard"), "shards").coalesce(1).write.parquet(
            f"{folder}/version={self.version}")


def load(spark: SparkSession, folder: str) -> SlotMap:
    """The latest version stored in ``folder``."""
    rows = spark.read.parquet(folder)
    version = rows.agg(F.max("version")).first()[0]
    found = rows.filter(F.col("version") == version).orderBy("slot").collect()  # SLOTS rows
    return SlotMap(version, found[0]["shards"], tuple(r["shard"] for r in found))


def record_size(text: Column) -> Column:
    return (F.coalesce(F.octet_length(text), F.lit(0)) + OVERHEAD).cast("long")


def slot_of(doc_id: Column, text: Column, slots: int = SLOTS) -> Column:
    """Also hashes the text, so that rows sharing an id are spread."""
    return F.pmod(F.xxhash64(doc_id, text), F.lit(slots)).cast("int")


def assign(sizes: list[int], shards: int) -> SlotMap:
    """A first map for slots of these ``sizes``."""
    return _deal(sizes, shards, [-1] * len(sizes), 1)


def rebalance(old: SlotMap, sizes: list[int], shards: int, slack: float = 0.01) -> SlotMap:
    """``old`` edited for new ``sizes`` and number of ``shards``.

    Slots stay where they are unless their shard is gone or over its share by
    more than ``slack``; then its smallest slots move until it isn't.
    """
    most = sum(sizes) / shards * (1 + slack)
    filled, shard_of = [0] * shards, [-1] * len(sizes)
    for slot in sorted(range(len(sizes)), key=lambda s: -sizes[s]):
        shard = old.shard_of[slot]
        if shard < shards and filled[shard] + sizes[slot] <= most:
            shard_of[slot] = shard
            filled[shard] += sizes[slot]
    return _deal(sizes, shards, shard_of, old.version + 1)


def _deal(sizes: list[int], shards: int, shard_of: list[int], version: int) -> SlotMap:
    """Give each slot without a shard (-1), the largest first, to the emptiest one."""
    filled = [0] * shards
    for slot, shard in enumerate(shard_of):
        if shard >= 0:
            filled[shard] += sizes[slot]
    emptiest = [(n, shard) for shard, n in enumerate(filled)]
    heapq.heapify(emptiest)
    for slot in sorted((s for s, shard in enumerate(shard_of) if shard < 0), key=lambda s: (-sizes[s], s)):
        n, shard_of[slot] = emptiest[0]
        heapq.heapreplace(emptiest, (n + sizes[slot], shard_of[slot]))
    return SlotMap(version, shards, tuple(shard_of))


def shard_records(docs: DataFrame, shards: int, map_folder: str, latest: SlotMap | None = None,
                  slots: int = SLOTS) -> DataFrame:
    """``(doc_id, size long, text_crc32 long, virtual_slot int, shard int, place
    long)`` for each row of ``docs`` (doc_id, text).

    Edits the ``latest`` map, or makes the first one, and stores it in
    ``map_folder``.  ``place`` numbers each shard's rows without gaps from 0.  A
    NULL text has no bytes, and equal rows are placed one by one.
    """
    records = materialize(docs.select(
        "doc_id", record_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        slot_of(F.col("doc_id"), F.col("text"), slots).alias("virtual_slot")), "shard-records")
    sizes, rows = [0] * slots, [0] * slots
    for slot, size, count in records.groupBy("virtual_slot").agg(F.sum("size"), F.count("*")).collect():  # a row a slot
        sizes[slot], rows[slot] = size, count
    slot_map = rebalance(latest, sizes, shards) if latest else assign(sizes, shards)
    slot_map.save(docs.sparkSession, map_folder)
    # A slot's rows follow those of the shard's slots before it.
    before, filled = [], [0] * shards
    for slot, count in enumerate(rows):
        before.append(filled[slot_map.shard_of[slot]])
        filled[slot_map.shard_of[slot]] += count
    in_slot = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    slot = F.col("virtual_slot")
    return records.select("*", slot_map.column(slot).alias("shard"),
                          (_looked_up(before, "bigint", slot) + F.row_number().over(in_slot) - 1).alias("place"))
