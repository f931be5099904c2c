from __future__ import annotations

import random
from collections import Counter

import pytest

from starmart.llm import induced_sort, repeated_bytes
from tests.llm.rows import SCHEMA, documents, odd_texts, with_clashing_columns


def plain(texts, window):
    rows = [(str(i), (t or "").encode()) for i, t in texts]
    starts = Counter(text[k:k + window] for _, text in rows for k in range(len(text) - window + 1))
    out = []
    for doc_id, text in rows:
        covered, until = [], 0
        for k in range(len(text)):
            if starts[text[k:k + window]] > 1 and k + window <= len(text):
                until = k + window
            covered.append(k < until)
        spans = sum(now and not before for now, before in zip(covered, [False, *covered]))
        out.append((doc_id, len(text), sum(covered), spans, bytes(b for b, gone in zip(text, covered) if not gone)))
    return sorted(out)


def texts(seed):
    """Copied, cut and mixed passages, constant and periodic texts and zero bytes."""
    chance = random.Random(seed)
    passage = "".join(chance.choice("abc déf\0") for _ in range(600))
    found = odd_texts(seed) + [(200, "z" * 700), (201, "xy" * 300), (202, "é" * 90), (203, "\0" * 300), (204, passage * 2)]
    for k in range(60):
        a, b = sorted(chance.sample(range(600), 2))
        found.append((300 + k, passage[a:b] + str(chance.random()) + passage[chance.randrange(600):]))
    return found


@pytest.mark.parametrize("window, block", [(200, 1 << 16), (200, 50), (40, 300), (33, 1 << 16)])
def test_equals_plain_version(spark, window, block, monkeypatch):
    # Small blocks send the order through queues on disk.
    monkeypatch.setattr(induced_sort, "BLOCK", block)
    monkeypatch.setattr(induced_sort, "MEMORY", 10_000 if block < 1000 else 1 << 26)
    monkeypatch.setattr(repeated_bytes, "BUCKET_BYTES", 100_000)
    monkeypatch.setattr(repeated_bytes, "STRINGS_AT_ONCE", 1 << 17 if block > 1000 else 2000)
    monkeypatch.setattr(repeated_bytes, "WINDOWS_AT_ONCE", 1 << 18 if block > 1000 else 5000)
    rows = texts(window)
    found = repeated_bytes.remove_repeated_bytes(with_clashing_columns(documents(spark, rows)), window).collect()
    assert sorted((str(r["doc_id"]), r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found) == plain(rows, window)


def test_copies_travel_once_from_each_task(spark):
    text = "".join(random.Random(1).choices("abcdefgh ", k=3000))
    docs = documents(spark, [(k, text) for k in range(100)]).coalesce(1).selectExpr("doc_id AS _doc", "0L AS _text", "text")
    packets = repeated_bytes._packets(docs, 8, 200).collect()
    sent, settled = (sum(r["strings"] for r in packets if (r["bucket"] >= 0) == kind) for kind in (True, False))
    # A few strings are cut where a block of windows ends.
    assert 0 < sent < settled / 90


def test_empty_table(spark):
    assert repeated_bytes.remove_repeated_bytes(spark.createDataFrame([], SCHEMA)).count() == 0
