from __future__ import annotations

import random

import pytest

from starmart.llm import periodic_runs
from tests.llm.rows import SCHEMA, documents, odd_texts, with_clashing_columns


def plain_runs(words, least):
    """Every period in turn; a stretch counts under its smallest one."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for k in range(period, len(words) + 1):
            if k < len(words) and words[k] == words[k - period]:
                start = k - period if start is None else start
            elif start is not None:
                if k - start >= max(least, 2 * period):
                    found.setdefault((start, k - start), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def plain(texts, least):
    out = []
    for doc_id, text in texts:
        words = (text or "").encode().split()
        runs = plain_runs(words, least)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        out.append((str(doc_id), runs, b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return sorted(out)


@pytest.mark.parametrize("letters", [1, 2, 3])
def test_all_runs_of_random_words(letters):
    chance = random.Random(letters)
    for size in [0, 1, 2, 3, 5, 20, 60, 200] * 20:
        words = [chance.randrange(letters) for _ in range(size)]
        if size > 50:  # a repeated part, with one change
            part = words[:chance.randrange(1, 20)]
            words = words[:20] + part * chance.randrange(1, 6) + words[20:40] + part * 3
        assert periodic_runs.runs_of(words, 2) == plain_runs(words, 2)


@pytest.mark.parametrize("least", [12, 4])
def test_equals_plain_version(spark, least):
    chance = random.Random(least)
    texts = [(i, t) for i, t in odd_texts() if len(t or "") < 20_000]
    for k in range(80):
        words = [f"w{chance.randrange(4 + k)}" for _ in range(chance.randrange(40))]
        texts.append((100 + k, "\n ".join(words[:9] + words * chance.randrange(5) + words[:5] + words[3:6] * 4)))
    found = periodic_runs.find_runs(with_clashing_columns(documents(spark, texts)), least).collect()
    assert sorted((str(r["doc_id"]), [tuple(run) for run in r["runs"]], r["text"]) for r in found) == plain(texts, least)


def test_long_repetition(spark):
    row = periodic_runs.find_runs(documents(spark, [(1, "again and " * 50_000 + "end")])).first()
    assert [tuple(run) for run in row["runs"]] == [(0, 100_000, 2)] and row["text"] == "again and end"


def test_empty_table(spark):
    assert periodic_runs.find_runs(spark.createDataFrame([], SCHEMA)).count() == 0
