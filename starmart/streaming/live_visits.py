"""Visits followed live: each is reported once, complete and final.

Events arrive in the order in which they were received, up to a day after they
happened.  So a visit is final when the clock of received events is a day and a
pause past its last event.  That clock is the stream's watermark.  Sessions are
short, so they are followed in groups: the state store holds a row per group with
its open visits, and a timer that waits for the first of them to become final.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from starmart.functions import keys
from starmart.plans.snapshots import exists
from starmart.sources.tables import ANALYTICS_EVENTS
from starmart.streaming.runner import file_stream

#: Events further apart than this, in microseconds, belong to different visits.
PAUSE = 30 * 60 * 1_000_000
#: Events received later than this after they happened belong to no visit.
LATENESS = "24 hours"
#: Groups that sessions are dealt to.  They bound the tasks that can share the work
#: and belong to a stream's state: another number needs a new ``root``.
GROUPS = 1024
#: A visit: its first and last time in microseconds, its events and downloads.
SPAN = ["first", "last", "events", "downloads"]
VISIT = ["session_id", *SPAN]
_CLOSED = "session_id string, " + ", ".join(f"{name} bigint" for name in SPAN)
_OPEN = "session_id array<string>, " + ", ".join(f"{name} array<bigint>" for name in SPAN)
_PLACED = "session_id IS NOT NULL AND timestamp IS NOT NULL"
_LATE = f"received_at > timestamp + INTERVAL {LATENESS}"


def joined(spans: pd.DataFrame) -> pd.DataFrame:
    """``spans`` (columns as in ``VISIT``) with those of a session no further apart than ``PAUSE`` made one."""
    if spans.empty:
        return spans
    session = pd.factorize(spans["session_id"])[0]
    order = np.lexsort((spans["first"], session))
    spans, session = spans.iloc[order], session[order]
    last = spans["last"].groupby(session).cummax().to_numpy()
    starts = (session[1:] != session[:-1]) | (spans["first"].to_numpy()[1:] - last[:-1] > PAUSE)
    at = np.flatnonzero(np.append(True, starts))
    return pd.DataFrame({
        "session_id": spans["session_id"].to_numpy()[at], "first": spans["first"].to_numpy()[at],
        "last": np.maximum.reduceat(spans["last"].to_numpy(), at),
        **{name: np.add.reduceat(spans[name].to_numpy(), at) for name in ("events", "downloads")}})


def _follow(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    spans = pd.DataFrame(dict(zip(VISIT, state.get if state.exists else [[]] * len(VISIT)))).astype(dict.fromkeys(SPAN, "int64"))
    if not state.hasTimedOut:
        for batch in batches:
            rows = batch[["session_id", "download"]].rename(columns={"download": "downloads"}).assign(
                first=batch["at"], last=batch["at"], events=1)
            spans = joined(pd.concat([spans, rows[VISIT]], ignore_index=True) if len(spans) else rows[VISIT])
    final = spans["last"] + PAUSE < state.getCurrentWatermarkMs() * 1000
    waiting = spans[~final]
    if len(waiting):
        state.update(tuple(waiting[name].tolist() for name in VISIT))
        state.setTimeoutTimestamp(int(waiting["last"].min() + PAUSE) // 1000 + 1)
    elif state.exists:
        state.remove()
    if final.any():
        yield spans[final]


def _visits(closed: DataFrame) -> DataFrame:
    def time(name: str):
        return F.timestamp_micros(name).cast("timestamp_ntz")
    return closed.select("session_id", time("first").alias("visit_start"), time("last").alias("visit_end"), "events", "downloads")


@dataclass(frozen=True)
class LiveVisits:
    """A stream's folders: reported visits, late events and progress all live under ``root``."""

    spark: SparkSession
    root: str

    def follow(self, source: str, max_files_per_trigger: int | None = None) -> None:
        """Process the event files at ``source`` that are new.  A call that was cut
        short is taken up by the next one, without losing or repeating a visit."""
        events = file_stream(self.spark, source, ANALYTICS_EVENTS, max_files_per_trigger).where(_PLACED)
        self._append(events.where(_LATE), "late")
        # The clock ticks with every event in time.
        rows = events.where(f"NOT ({_LATE})").select(
            "session_id", F.unix_micros(F.col("timestamp").cast("timestamp")).alias("at"),
            keys.is_type(F.col("event_type"), keys.DOWNLOAD).cast("bigint").alias("download"),
            F.col("received_at").cast("timestamp").alias("received"),
            F.pmod(F.xxhash64("session_id"), F.lit(GROUPS)).alias("group"))
        self._append(rows.withWatermark("received", LATENESS).groupBy("group").applyInPandasWithState(
            _follow, _CLOSED, _OPEN, "append", GroupStateTimeout.EventTimeTimeout), "visits")

    def _append(self, stream: DataFrame, name: str) -> None:
        (stream.writeStream.format("parquet").outputMode("append").option("path", f"{self.root}/{name}")
         .option("checkpointLocation", f"{self.root}/progress/{name}").trigger(availableNow=True).start().awaitTermination())

    def reported(self) -> DataFrame:
        """Visits that are final: ``(session_id, visit_start, visit_end, events, downloads)``."""
        return _visits(self.spark.read.schema(_CLOSED).parquet(f"{self.root}/visits"))

    def open(self) -> DataFrame:
        """Visits that later events may still join, as they stand."""
        progress = f"{self.root}/progress/visits"
        if not exists(self.spark, f"{progress}/state/0/_metadata"):
            return self.reported().limit(0)
        state = self.spark.read.format("statestore").load(progress)
        return _visits(state.select(F.inline(F.arrays_zip(*[F.col(f"value.groupState.{name}").alias(name) for name in VISIT]))))

    def late(self) -> DataFrame:
        """Events that came too late for any visit."""
        return self.spark.read.schema(ANALYTICS_EVENTS).parquet(f"{self.root}/late")


#: All visits of a stream that has ended, as a DuckDB statement over ``analytics_events``.
LIVE_VISITS_SQL = """WITH e AS (
  SELECT *, coalesce(timestamp - lag(timestamp) OVER w > INTERVAL 30 MINUTE, true) AS starts
  FROM analytics_events WHERE session_id IS NOT NULL AND timestamp IS NOT NULL AND received_at <= timestamp + INTERVAL 24 HOUR
  WINDOW w AS (PARTITION BY session_id ORDER BY timestamp)
), v AS (SELECT *, sum(starts::INT) OVER (PARTITION BY session_id ORDER BY timestamp) AS visit FROM e)
SELECT session_id, min(timestamp) AS visit_start, max(timestamp) AS visit_end, count(*) AS events,
  count(*) FILTER (WHERE event_type = 'file_downloaded') AS downloads
FROM v GROUP BY session_id, visit"""
