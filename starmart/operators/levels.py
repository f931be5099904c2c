"""Lasting changes in a tool's daily downloads.

A comparison with the days before flags single odd days.  Here a tool's history
is cut into spans with a steady level each, where every cut must pay for itself:
the cuts minimise the squared distance from the spans' means plus a penalty per
cut.  The best cuts are found exactly, by a dynamic program over the days that
drops starts which can't be part of an optimum any more (PELT).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.numbers import ratio
from starmart.operators.forecast import daily_history

#: Days that a level lasts at least.
LEAST_DAYS = 7
#: The price of a cut, in units of the noise's variance times the log of the days.
PENALTY = 3.0


def noise_variance(values: np.ndarray) -> float:
    """The variance of the day-to-day noise.  Differences between neighbours hardly
    see a lasting change; their median ignores odd days, if it isn't zero."""
    steps = np.abs(np.diff(values))
    if not len(steps):
        return 0.0
    return float((np.median(steps) / 0.6745) ** 2 or np.mean(steps ** 2)) / 2


def level_starts(values: np.ndarray, penalty: float, least: int = LEAST_DAYS) -> list[int]:
    """Where each span of the cheapest division starts.  Spans have ``least`` values or
    more; fewer values than that are one span."""
    days = len(values)
    if days < 2 * least:
        return [0]
    total = np.concatenate(([0.0], np.cumsum(values)))
    squares = np.concatenate(([0.0], np.cumsum(values ** 2)))
    best, previous = np.full(days + 1, np.inf), np.zeros(days + 1, int)
    best[0] = -penalty
    starts = np.array([0])
    dropped_from = np.full(days + 1, days + 1)
    for end in range(least, days + 1):
        length = end - starts
        cost = best[starts] + squares[end] - squares[starts] - (total[end] - total[starts]) ** 2 / length
        chosen = cost.argmin()
        best[end], previous[end] = cost[chosen] + penalty, starts[chosen]
        # A cut at ``end`` beats these starts as soon as a span fits behind it.
        beaten = starts[cost > best[end]]
        dropped_from[beaten] = np.minimum(dropped_from[beaten], end + least)
        starts = np.append(starts, end + 1 - least) if end + 1 >= 2 * least else starts
        starts = starts[dropped_from[starts] > end + 1]
    found, end = [], days
    while end:
        end = int(previous[end])
        found.append(end)
    return found[::-1]


def _levels(history: pd.DataFrame) -> pd.DataFrame:
    history = history.sort_values("date", ignore_index=True)
    values = history["y"]
    # Without its weekly rhythm, so that a span may begin on any weekday.
    steady = (values - values.groupby(history["wd"]).transform("mean") + values.mean()).to_numpy()
    starts = level_starts(steady, PENALTY * noise_variance(steady) * np.log(len(steady)))
    level = np.repeat(np.arange(len(starts)), np.diff([*starts, len(values)]))
    spans = history.groupby(level).agg(tool_key=("tool_key", "first"), start_date=("date", "min"), end_date=("date", "max"),
                                       days=("y", "size"), mean_downloads=("y", "mean"))
    return spans


def download_levels(kpis: DataFrame) -> DataFrame:
    """Spans of steady daily downloads per tool: ``(tool_key, start_date, end_date, days,
    mean_downloads, change)``.

    ``change`` is relative to the span before; it is NULL for the first one and
    after a span without downloads.  Days without a KPI row have no downloads.  A
    task holds the days of one tool at a time.
    """
    dates = kpis.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    history = daily_history(kpis, dates.select("first").scalar(), dates.select("last").scalar())
    spans = history.select("tool_key", "date", "y", "wd").groupBy("tool_key").applyInPandas(
        _levels, "tool_key string, start_date date, end_date date, days int, mean_downloads double")
    before = F.lag("mean_downloads").over(Window.partitionBy("tool_key").orderBy("start_date"))
    return spans.withColumn("change", ratio(F.col("mean_downloads"), before) - 1)


def shift_starts(values: np.ndarray, penalty: float, least: int = LEAST_DAYS) -> list[int]:
    """Like ``level_starts``, but where several divisions are cheapest, the one with the
    fewest cuts is taken, and of these the one that cuts earliest."""
    days = len(values)
    if days < 2 * least:
        return [0]
    values = values - np.round(np.mean(values))
    total = np.concatenate(([0.0], np.cumsum(values)))
    squares = np.concatenate(([0.0], np.cumsum(values ** 2)))
    rounding = 1e-12 * (1 + squares[-1])
    # From the last day back: the cheapest division of the days from ``start`` on.
    best, cuts, following = np.zeros(days + 1), np.zeros(days + 1, int), np.full(days + 1, days)
    for start in range(days - least, -1, -1):
        ends = np.append(np.arange(start + least, days - least + 1), days)
        distance = squares[ends] - squares[start] - (total[ends] - total[start]) ** 2 / (ends - start)
        cost, number = distance + best[ends] + penalty * (ends < days), cuts[ends] + (ends < days)
        cheapest = np.flatnonzero(cost <= cost.min() + rounding)
        chosen = cheapest[number[cheapest].argmin()]
        best[start], cuts[start], following[start] = cost[chosen], number[chosen], ends[chosen]
    starts = [0]
    while following[starts[-1]] < days:
        starts.append(int(following[starts[-1]]))
    return starts


def _shifts(history: pd.DataFrame) -> pd.DataFrame:
    history = history.sort_values("date", ignore_index=True)
    values = history["total_downloads"].to_numpy(float)
    noise = np.mean(np.diff(values) ** 2) / 2 if len(values) > 1 else 0.0
    starts = shift_starts(values, 2 * noise * np.log(len(values)))
    level = np.repeat(np.arange(len(starts)), np.diff([*starts, len(values)]))
    return history.assign(tool_key=history["tool_key"].iloc[0]).groupby(level).agg(
        tool_key=("tool_key", "first"), first_date=("date", "min"), last_date=("date", "max"),
        days=("date", "size"), mean_downloads=("total_downloads", "mean"))


def download_level_shifts(kpis: DataFrame) -> DataFrame:
    """Stretches of reported days between lasting changes of a tool's downloads:
    ``(tool_key, first_date, last_date, days, mean_downloads, change)``.

    Unlike in ``download_levels``, days without a KPI row are skipped, the weekly
    rhythm stays in and ``change`` is the difference to the stretch before (NULL for
    the first).  Tools with constant downloads have one stretch.  A task holds the
    days of one tool at a time.
    """
    stretches = kpis.select("tool_key", "date", "total_downloads").groupBy("tool_key").applyInPandas(
        _shifts, "tool_key string, first_date date, last_date date, days long, mean_downloads double")
    before = F.lag("mean_downloads").over(Window.partitionBy("tool_key").orderBy("first_date"))
    return stretches.withColumn("change", F.col("mean_downloads") - before)
