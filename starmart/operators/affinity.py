"""Tool affinity: pairs of tools used in the same session, with support and lift.

Counting co-occurring pairs is a sparse matrix product (sessions x tools)^T
(sessions x tools).  No pair rows are emitted per session: sessions are
hash-partitioned, each task walks its sessions' distinct tools in Arrow
batches and counts each batch's pairs (NumPy), and only those counts are
combined by Spark, which spills if there are many.  A
session contributes at most (tools used)^2 / 2 increments, bounded by the
number of tools however many events it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR_SCHEMA = "tool_a string, tool_b string, together bigint"


def _pair_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(tool_a, tool_b, together) for the sessions of each batch.

    Rows arrive sorted by (session, tool), so a session split across two Arrow
    batches is carried over to the next batch.
    """
    carry = None

    def count(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
        if frame.empty:
            return
        sessions = frame["session_id"].to_numpy()
        codes, names = pd.factorize(frame["tool_name"], sort=True)
        codes = codes.astype(np.int64)
        n = len(names)
        starts = np.flatnonzero(np.r_[True, sessions[1:] != sessions[:-1]])
        sizes = np.diff(np.r_[starts, len(sessions)])
        chunks = []
        # Sessions of equal size share one upper-triangle pattern, so all of
        # them are expanded in one gather; sizes are bounded by the tool count.
        for k in np.unique(sizes[sizes >= 2]):
            rows = starts[sizes == k][:, None] + np.arange(k)
            block = codes[rows]  # tools of a session arrive sorted: code order is name order
            i, j = np.triu_indices(k, 1)
            chunks.append((block[:, i] * n + block[:, j]).ravel())
        if not chunks:
            return
        pair_codes, counts = np.unique(np.concatenate(chunks), return_counts=True)
        names = np.asarray(names, object)
        yield pd.DataFrame({"tool_a": names[pair_codes // n], "tool_b": names[pair_codes % n], "together": counts})

    for batch in batches:
        frame = batch if carry is None else pd.concat([carry, batch], ignore_index=True)
        if frame.empty:
            continue
        last = frame["session_id"].iloc[-1]
        tail = frame["session_id"] == last
        carry = frame[tail]
        yield from count(frame[~tail])
    if carry is not None:
        yield from count(carry)


def tool_affinity(events: DataFrame) -> DataFrame:
    """One row per unordered tool pair (tool_a < tool_b) used together in a session.

    ``lift`` = together * all_sessions / (sessions_a * sessions_b), where
    all_sessions counts sessions with any non-NULL tool.
    """
    used = (events.where(F.col("session_id").isNotNull() & F.col("tool_name").isNotNull())
            .select("session_id", "tool_name").distinct())
    per_tool = used.groupBy("tool_name").agg(F.count(F.lit(1)).alias("sessions"))
    all_sessions = used.agg(F.countDistinct("session_id")).scalar()
    pairs = (used.repartition("session_id").sortWithinPartitions("session_id", "tool_name")
             .mapInPandas(_pair_counts, PAIR_SCHEMA)
             .groupBy("tool_a", "tool_b").agg(F.sum("together").cast("bigint").alias("together")))
    a = per_tool.select(F.col("tool_name").alias("tool_a"), F.col("sessions").alias("sessions_a"))
    b = per_tool.select(F.col("tool_name").alias("tool_b"), F.col("sessions").alias("sessions_b"))
    return (pairs.join(a, "tool_a").join(b, "tool_b")
            .select("tool_a", "tool_b", "together", "sessions_a", "sessions_b",
                    (F.col("together").cast("double") * all_sessions.cast("double")
                     / (F.col("sessions_a").cast("double") * F.col("sessions_b").cast("double")))
                    .alias("lift")))
