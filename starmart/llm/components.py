"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import materialize


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node in ``links`` (a long, b long); ``root``
    is the smallest node of its component.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest neighbour, then its smaller ones.  Components
    turn into stars within a few rounds, however long their chains are.  A
    node's smallest neighbour is an aggregate, so a node with very many links
    is combined before the shuffle.  It is stored before the join, which can then be
    split like any skewed join.  Each round is written to shared storage.
    """
    links = materialize(
        links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "component-links")
    before = None
    while (now := _state(links)) != before and now[0]:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = materialize(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root")), "component-least")
        large = materialize(both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
                            .distinct(), "component-links")
        least = materialize(large.groupBy("a").agg(F.min("b").alias("root")), "component-least")
        joined = large.join(least, "a")
        small = (joined.select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .unionByName(least.select("a", F.col("root").alias("b"))).filter("a <> b").distinct())
        links = materialize(small, "component-links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
