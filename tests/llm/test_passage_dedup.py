from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest

from starmart.llm import passage_dedup
from starmart.llm.arrow_text import text_bytes
from tests.llm.rows import SCHEMA, documents, odd_texts, with_clashing_columns


def plain(texts, window):
    rows = [(float("-inf") if i is None else i, i, (t or "").encode().split()) for i, t in texts]
    least = {}
    for order, _, words in rows:
        for k in range(len(words) - window + 1):
            key = tuple(words[k:k + window])
            least[key] = min(order, least.get(key, order))
    out = []
    for order, doc_id, words in rows:
        gone = set()
        for k in range(len(words) - window + 1):
            if least[tuple(words[k:k + window])] < order:
                gone.update(range(k, k + window))
        out.append((str(doc_id), len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return sorted(out)


@pytest.mark.parametrize("window", [13, 3, 1])
def test_equals_plain_version(spark, window, monkeypatch):
    chance = random.Random(window)
    passage = " ".join(f"word{k}" for k in range(40))
    texts = odd_texts() + [(300 + k, " ".join([*(chance.choices("abcd", k=chance.randrange(30))), passage[chance.randrange(200):], "x"]))
                           for k in range(60)]
    monkeypatch.setattr(passage_dedup, "SPOOL_BYTES", 1000)
    found = passage_dedup.remove_repeated_passages(with_clashing_columns(documents(spark, texts)), window).collect()
    assert sorted((str(r["doc_id"]), r["n_words"], r["n_removed"], r["text"]) for r in found) == plain(texts, window)


def test_copies_travel_once_from_each_task(spark):
    text = " ".join(f"word{k}" for k in range(200))
    docs = documents(spark, [(k, text) for k in range(500, 0, -1)]).coalesce(1).selectExpr("doc_id AS _doc", "0L AS _text", "text")
    packets = passage_dedup._packets(docs, 8, 13)
    sent = {r["sent"]: r["runs"] for r in packets.groupBy((packets["bucket"] >= 0).alias("sent")).sum("runs").toDF("sent", "runs").collect()}
    assert sent[False] == 499 * sent[True]


def test_empty_table(spark):
    assert passage_dedup.remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_frequent_word_does_not_fill_a_bucket():
    """Every third word of this made-up text is the same one."""
    chance = random.Random(5)
    text = " ".join("common" if k % 3 == 0 else f"word{chance.randrange(5000)}" for k in range(60_000))
    data, offsets = text_bytes(pa.array([text]))
    _, minimisers, _, lengths, _, _ = passage_dedup.super_kmers(data, offsets)
    windows = Counter()
    for minimiser, length in zip(minimisers.tolist(), lengths.tolist()):
        windows[minimiser] += length - passage_dedup.WINDOW + 1
    assert sum(windows.values()) == 60_000 - passage_dedup.WINDOW + 1
    assert max(windows.values()) < 0.002 * sum(windows.values())
