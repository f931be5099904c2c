from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from starmart.llm import decontaminate
from tests.llm.rows import SCHEMA, documents, odd_texts, with_clashing_columns

ITEMS = [(1, " ".join(f"Quiz{k}" for k in range(14))), (2, "river-stone"), (10, ""), (11, None), (12, "été ?!"),
         (None, "tail, " + " ".join(f"quiz{k}" for k in range(3, 11))), (13, "river stone")]


def plain(texts, items):
    def words(text):
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    out = []
    for doc_id, text in texts:
        doc = words(text)
        hit, found = set(), set()
        for item, item_text in items:
            item_words = words(item_text)
            length = min(10, len(item_words))
            windows = {tuple(item_words[k:k + length]) for k in range(len(item_words) - length + 1)} if length else set()
            for k in range(len(doc) - length + 1):
                if tuple(doc[k:k + length]) in windows:
                    hit.update(range(k, k + length))
                    found.add("" if item is None else str(item))
        out.append((str(doc_id), len(doc), len(hit), sorted(found)))
    return sorted(out)


@pytest.mark.parametrize("most_words", [1_000_000, 1])
def test_equals_plain_version(spark, most_words):
    quiz = " ".join(f"quiz{k}" for k in range(14))
    texts = odd_texts() + [(200, quiz), (201, f"a b {quiz[:60]}. {quiz}; Tail {quiz[18:]}"), (202, "RIVER\nStone ÉTÉ été")]
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = decontaminate.find_overlap(with_clashing_columns(documents(spark, texts)).drop("hits", "items"), benchmark, most_words)
    found = found.select("*", decontaminate.hit_words().alias("n_hit"))
    assert sorted((str(r["doc_id"]), r["n_words"], r["n_hit"], r["items"]) for r in found.collect()) == plain(texts, ITEMS)

    clean = decontaminate.remove_contaminated(documents(spark, texts), benchmark, most_words)
    assert sorted(str(r["doc_id"]) for r in clean.collect()) == [x[0] for x in plain(texts, ITEMS) if not x[2]]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_overlap(none, benchmark).count() == 0
    docs = documents(spark, odd_texts())
    assert decontaminate.find_overlap(docs, benchmark).filter(F.size("hits") > 0).count() == 0
