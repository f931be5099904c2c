"""A Merkle manifest of a dataset: one root hash, and a proof for every record.

A record's leaf is a SHA-256 over its fields.  The records of one group, such as
a language, form a tree in the order of their key: every two neighbouring nodes
become the hash of their hexadecimal digests, the last one alone if need be.
The groups' roots form a tree of their own in the same way.

Aligned blocks of 1024 nodes are rows of their own.  A block keeps each of its
levels as one string of digests: fixed-width substrings are hashed into the next
level, and the substring beside a node is its sibling.  The blocks' tops are the
nodes of the next round, so a billion records take three rounds, and no row
grows with the data.  Each round is written to the shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.ordinal import PLACE_BITS
from starmart.session import materialize

DIGEST = 64
#: Levels within one block.
LEVELS = 10


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def leaf(*fields: Column) -> Column:
    """The hash of a record: each field as its length in bytes, a colon and its
    text, or ``-`` if it is NULL."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def proof(path: Column) -> Column:
    """A hash over all siblings of ``path``."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def fold(node: Column, path: Column) -> Column:
    """The root that follows from a leaf and its ``path``."""
    return F.aggregate(path, node, lambda below, s: F.sha2(F.concat(s["before"], below, s["after"]), 256))


def _place(leaves: DataFrame) -> DataFrame:
    """``(tree, pos, depth, hash, item)``: each node's place in its tree and the
    number of levels above it.  No task sees more than its share of a large tree."""
    order = ["tree", "order", "hash"]
    stored = materialize(leaves, "merkle-leaves")
    placed = materialize(stored.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("place", F.monotonically_increasing_id()), "merkle-order")
    placed = placed.withColumn("part", F.shiftright("place", PLACE_BITS))
    parts = placed.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("start"))
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("tree", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("start")).alias("shift"),
                         F.length(F.bin(F.sum("n").over(whole) - 1)).alias("bits"), F.sum("n").over(whole).alias("n"))
    return placed.join(parts, ["tree", "part"]).select(
        "tree", (F.col("place") + F.col("shift")).alias("pos"), F.when(F.col("n") > 1, F.col("bits")).otherwise(0).alias("depth"),
        "hash", "item")


def _parents(level: Column) -> Column:
    pairs = F.sequence(F.lit(0), F.floor((F.octet_length(level) - 1) / (2 * DIGEST)).cast("int"))
    return F.array_join(F.transform(pairs, lambda k: F.sha2(F.substring(level, k * 2 * DIGEST + 1, F.lit(2 * DIGEST)), 256)),
                        "").cast("binary")


def _blocks(nodes: DataFrame) -> DataFrame:
    """``(tree, block, depth, items, levels)``: the nodes of each block and its levels."""
    grouped = nodes.groupBy("tree", F.shiftright("pos", LEVELS).alias("block")).agg(
        F.first("depth").alias("depth"), F.array_sort(F.collect_list(F.struct("pos", "hash", "item"))).alias("nodes"))
    lowest = F.array_join("nodes.hash", "").cast("binary")
    levels = F.aggregate(F.array_repeat(F.lit(0), F.least("depth", F.lit(LEVELS))), F.array(lowest),
                         lambda done, _: F.concat(done, F.array(_let(F.element_at(done, -1), _parents))))
    return materialize(grouped.select("tree", "block", "depth", F.col("nodes.item").alias("items"), levels.alias("levels")),
                       "merkle-blocks")


def _siblings(levels: Column, at: Column) -> Column:
    """What lies before and after node ``at`` of a block, on each level below its top."""
    def beside(level: Column, height: Column) -> Column:
        def digests(k: Column) -> Column:
            def digest(k: Column) -> Column:
                return F.substring(level, k * DIGEST + 1, F.lit(DIGEST)).cast("string")
            odd = k % 2 == 1
            return F.struct(F.when(odd, digest(k - 1)).otherwise("").alias("before"),
                            F.when(odd, "").otherwise(digest(k + 1)).alias("after"))
        return _let(F.call_function("shiftright", at, height), digests)
    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), beside)


def _prove(leaves: DataFrame, single: bool = False) -> DataFrame:
    """``(tree, item, leaf, path, subroot, root)`` for ``leaves`` with ``tree``,
    ``order``, ``hash`` and ``item``; ``single`` if there is one tree only."""
    rounds = [_blocks(_place(leaves))]
    while True:
        top = rounds[-1].select("tree", F.col("block").alias("pos"), (F.col("depth") - LEVELS).alias("depth"),
                                F.element_at("levels", -1).cast("string").alias("hash"), F.col("block").alias("item"))
        if (top.agg(F.max("depth")).first()[0] or 0) <= 0:
            break
        rounds.append(_blocks(top.withColumn("depth", F.greatest("depth", F.lit(0)))))
    if single:
        no_path = F.array().cast("array<struct<before:string,after:string>>")
        above = top.select("tree", "item", no_path.alias("path"), F.col("hash").alias("subroot"), F.col("hash").alias("root"))
    else:
        roots = _prove(top.select(F.lit("").alias("tree"), F.col("tree").alias("order"), "hash", F.col("tree").alias("item")), True)
        above = roots.select(F.col("item").alias("tree"), F.lit(0).cast("long").alias("item"), "path", F.col("leaf").alias("subroot"), "root")
    for blocks in reversed(rounds):
        node = F.transform("items", lambda item, at: F.struct(
            item.alias("item"), F.substring(F.element_at("levels", 1), at * DIGEST + 1, F.lit(DIGEST)).cast("string").alias("leaf"),
            F.concat(_siblings(F.col("levels"), at), F.col("path")).alias("path")))
        above = (blocks.join(above.withColumnRenamed("item", "block"), ["tree", "block"])
                 .select("tree", "subroot", "root", F.inline(node))
                 .select("tree", "item", "leaf", "path", "subroot", "root"))
    return above


def manifest(records: DataFrame, fields: list[str], key: str, group: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(key, *keep, leaf, path, subroot, root)`` for each of ``records``.

    ``fields`` enter the leaf; the trees are those of ``group``, each in the order
    of ``key``.  ``path`` has the digests before and after a record's node on each
    level, from its leaf to the root: see :func:`fold` and :func:`proof`.

    NULL is a group of its own, before all others.  A NULL key comes first, and
    records with equal keys are ordered by their leaves.  An empty table has no
    manifest.
    """
    item = F.struct(key, *keep)
    leaves = records.select(F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
                            F.col(key).alias("order"), leaf(*map(F.col, fields)).alias("hash"), item.alias("item"))
    return _prove(leaves).select("item.*", "leaf", "path", "subroot", "root")
