"""Levels of daily downloads: the pruned search equals a full one, and planted changes are found."""

from __future__ import annotations

from datetime import date, timedelta
from fractions import Fraction

import numpy as np
import pytest

from starmart import jobs
from starmart.operators.levels import download_level_shifts, download_levels, level_starts, shift_starts
from tests.conftest import data_dir


def _cost(values, starts, penalty):
    spans = np.split(values, starts[1:])
    return sum(((x - x.mean()) ** 2).sum() for x in spans) + penalty * (len(spans) - 1)


def _least_cost(values, penalty, least):
    """By trying every start of every last span."""
    best = {0: -penalty}
    for end in range(least, len(values) + 1):
        costs = [best[s] + ((values[s:end] - values[s:end].mean()) ** 2).sum() + penalty for s in best if end - s >= least]
        if costs:
            best[end] = min(costs)
    return best[len(values)]


@pytest.mark.parametrize("seed", range(40))
def test_search_is_exact(seed):
    random = np.random.default_rng(seed)
    values = np.repeat(random.integers(0, 9, 8), random.integers(1, 12, 8))
    values = values + random.normal(scale=random.choice([0.1, 1, 3]), size=len(values))
    least, penalty = int(random.integers(1, 8)), float(random.choice([0.5, 5, 40]))
    starts = level_starts(values, penalty, least)
    assert starts[0] == 0 and (len(starts) == 1 or np.diff([*starts, len(values)]).min() >= least)
    if len(values) >= 2 * least:
        assert _cost(values, starts, penalty) == pytest.approx(_least_cost(values, penalty, least))


def _kpis(spark, tools):
    first = date(2025, 1, 1)
    rows = [(tool, first + timedelta(k), int(v)) for tool, values in tools.items() for k, v in enumerate(values) if v is not None]
    return spark.createDataFrame(rows, "tool_key string, date date, total_downloads long")


def test_planted_changes(spark):
    random = np.random.default_rng(1)
    weekly = np.tile([0, 0, 0, 0, 0, -15, -15], 12)[:80]
    changed = np.repeat([60, 90], 40) + weekly + random.integers(-3, 4, 80)
    odd_day = 50 + random.integers(-3, 4, 80)
    odd_day[30] = 75
    tools = {"changed": changed, "odd day": odd_day, "gone": [5] * 40 + [None] * 40, "even": [4] * 80}
    rows = download_levels(_kpis(spark, tools)).orderBy("tool_key", "start_date").collect()
    found = {tool: [(r.start_date - date(2025, 1, 1)).days for r in rows if r.tool_key == tool] for tool in tools}
    assert found["changed"][0] == 0 and len(found["changed"]) == 2 and abs(found["changed"][1] - 40) <= 1
    assert found["gone"] == [0, 40] and found["even"] == [0] and found["odd day"] == [0]
    gone = [r for r in rows if r.tool_key == "gone"]
    assert [(r.days, r.mean_downloads, r.change) for r in gone] == [(40, 5.0, None), (40, 0.0, -1.0)]


def test_few_or_no_days(spark):
    assert [(r.days, r.mean_downloads) for r in download_levels(_kpis(spark, {"a": [3]})).collect()] == [(1, 3.0)]
    assert download_levels(_kpis(spark, {"a": [3]}).limit(0)).isEmpty()


def test_spans_cover_every_day(spark):
    source = data_dir("sf0.01")
    kpis = jobs.fact_daily_kpis(spark, source).toPandas()
    spans = jobs.download_levels(spark, source).toPandas()
    assert set(spans.tool_key) == set(kpis.tool_key.dropna())
    assert (spans.groupby("tool_key").days.sum() == (kpis.date.max() - kpis.date.min()).days + 1).all()
    assert (spans.days * spans.mean_downloads).sum() == pytest.approx(kpis.dropna(subset=["tool_key", "date"]).total_downloads.sum())


def _divisions(days, least, start=0):
    """Every list of starts whose stretches have ``least`` days or more."""
    yield [start]
    for cut in range(start + least, days - least + 1):
        for rest in _divisions(days, least, cut):
            yield [start, *rest]


@pytest.mark.parametrize("seed", range(40))
def test_shifts_are_the_first_of_the_cheapest(seed):
    random = np.random.default_rng(seed)
    # Few distinct values, so that many divisions cost the same.
    values = random.integers(0, 3, int(random.integers(1, 15))) * 5
    least, penalty = int(random.integers(2, 4)), int(random.choice([0, 5, 25]))

    def order(starts):
        spans = [[Fraction(int(v)) for v in values[a:b]] for a, b in zip(starts, [*starts[1:], len(values)])]
        return sum(sum((v - sum(x) / len(x)) ** 2 for v in x) for x in spans) + penalty * (len(starts) - 1), len(starts), starts
    assert shift_starts(values.astype(float), penalty, least) == min(_divisions(len(values), least), key=order)


def test_shifts_between_reported_days(spark):
    tools = {"up": [10, 11] * 5 + [None] * 3 + [30, 31] * 5, "even": [4] * 30, "short": [0, 90, 0]}
    rows = download_level_shifts(_kpis(spark, tools)).orderBy("tool_key", "first_date").collect()
    first = date(2025, 1, 1)
    assert [tuple(r) for r in rows] == [
        ("even", first, first + timedelta(29), 30, 4.0, None), ("short", first, first + timedelta(2), 3, 30.0, None),
        ("up", first, first + timedelta(9), 10, 10.5, None), ("up", first + timedelta(13), first + timedelta(22), 10, 30.5, 20.0)]
    assert download_level_shifts(_kpis(spark, tools).limit(0)).isEmpty()


def test_shifts_cover_every_row(spark):
    source = data_dir("sf0.01")
    days = jobs.download_level_shifts(spark, source).toPandas().days.sum()
    assert days == jobs.fact_daily_kpis(spark, source).count()
