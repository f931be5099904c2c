"""Rendering logged conversations once each, as chat-formatted training text.

A client that logs a conversation after every turn leaves many snapshots, each
a prefix of the next.  A rolling hash over the turns gives every prefix of every
conversation a short name.  A conversation goes if its name is also that of a
shorter prefix of another one; of identical conversations the one with the
smallest id stays.  Both sides of that anti join are reduced to distinct names
first, so a first turn or a whole conversation shared by very many logs is a
single row there.

Turns are ordered by number, role and text, and exact repeats of a turn count
once.  A missing role or text is rendered as an empty one.  Turns without a
conv_id count as one conversation, whose conv_id is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import materialize

#: Turns rendered into one row at most; a longer conversation has more parts.
PART_TURNS = 1000


def _prefix_names(turns: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text, place, h1, h2, last)``: each turn's place
    from 0 and the name of the prefix that it ends."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    content = F.struct("turn", "role", "text")
    once = (turns.select("conv_id", "turn", "role", "text")
            .withColumn("repeat", F.coalesce(content.eqNullSafe(F.lag(content).over(order)), F.lit(False)))
            .filter("NOT repeat").drop("repeat"))
    placed = once.withColumn("place", F.row_number().over(order) - 1)

    def rolling(seed: int) -> Column:
        # NULL is hashed as if absent, so its position is hashed with it.
        return F.bit_xor(F.xxhash64(F.lit(seed), "place", F.col("role").isNull(), "role", F.col("text").isNull(), "text")).over(so_far)

    return placed.withColumns({"h1": rolling(1), "h2": rolling(2),
                               "last": F.lead("place").over(order).isNull()})


def maximal_conversations(named: DataFrame) -> DataFrame:
    """The ``conv_id`` of each conversation that is no prefix of another one."""
    name = ["place", "h1", "h2"]
    whole = named.filter("last").groupBy(*name).agg(F.min("conv_id").alias("conv_id"))
    return whole.join(named.filter("NOT last").select(*name).distinct(), name, "left_anti").select("conv_id")


def render(role: Column, text: Column) -> Column:
    return F.concat(F.lit("<|im_start|>"), F.coalesce(role, F.lit("")), F.lit("\n"), F.coalesce(text, F.lit("")), F.lit("<|im_end|>\n"))


def format_conversations(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """``(conv_id, part int, n_turns long, text)`` for each maximal conversation
    in ``turns`` (conv_id, turn, role, text).

    A conversation is one row, part 0, unless it has over ``part_turns`` turns;
    joining its parts' texts in order gives the whole.
    """
    named = materialize(_prefix_names(turns), "chat-prefixes")
    maximal = maximal_conversations(named).withColumnRenamed("conv_id", "maximal_id")
    kept = named.join(maximal, F.col("conv_id").eqNullSafe(F.col("maximal_id")), "left_semi")
    parts = kept.groupBy("conv_id", F.expr("int(place div {})".format(int(part_turns))).alias("part")).agg(
        F.count("*").alias("n_turns"), F.sort_array(F.collect_list(F.struct("place", render(F.col("role"), F.col("text")).alias("text")))).alias("turns"))
    return parts.select("conv_id", "part", "n_turns", F.array_join("turns.text", "").alias("text"))
