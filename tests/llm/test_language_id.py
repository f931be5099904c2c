from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from starmart.llm import jobs, language_id
from starmart.llm.suffix_automaton import Automata
from tests.conftest import data_dir
from tests.llm.rows import SCHEMA, documents, odd_texts, with_clashing_columns


def test_automaton_spells_exactly_the_substrings():
    chance = random.Random(2)
    sample = chance.choices(range(3), k=60)
    other = [3, 3, 1]
    automata = Automata([other, sample], 4)
    substrings = {tuple(sample[a:b]) for a in range(60) for b in range(a + 1, 61)}
    for _ in range(3000):
        walk, state = chance.choices(range(4), k=chance.randrange(1, 9)), int(automata.starts[1])
        assert (automata.from_start[1, walk[0]] >= 0) == (walk[0] in sample)
        for symbol in walk:
            state = int(automata.step(np.array([[state]]), np.array([symbol]))[0, 0]) if state >= 0 else -1
        assert (state >= 0) == (tuple(walk) in substrings)


def test_entropy_equals_plain_parse():
    samples = {"a": ["the river and the stone", "the tree"], "b": ["der fluss und der stein", "Ärger"]}
    model = language_id.Model(samples)
    texts = ["The stone, and a tree!", "", "123 ...", "Der   Ärger 日本", "x" * 3, "the river " * 60]
    bits, known = model.bits(texts)
    assert known.tolist() == [True, False, False, True, True, True]
    for k, language in enumerate(model.languages):
        joined = ["".join(map(chr, language_id._letters([s])[0])) for s in sorted(samples[language])]
        corpus = "".join(joined)
        for text, found in zip(texts, bits[:, k]):
            points = "".join(map(chr, language_id._letters([text])[0]))
            phrases = 0
            for start in range(0, len(points), language_id.BLOCK):
                block = points[start:start + language_id.BLOCK]
                phrases += 1
                now = ""
                for c in block:
                    if now + c in corpus:
                        now += c
                    else:
                        phrases += 1
                        now = c if c in corpus else ""
            assert abs(found - phrases * language_id.np.log2(len(corpus)) / max(1, len(points))) < 1e-9


def test_held_out_accuracy(spark):
    source = data_dir("sf0.01")
    found = jobs.languages(spark, source).filter("held_out")
    langs = spark.read.parquet(os.path.join(source, "documents.parquet")).select("doc_id", "lang").filter("lang IS NOT NULL")
    right = found.join(langs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.97


def test_learns_from_whole_texts(spark):
    """Made-up texts that all open with the same long notice."""
    notice = "this notice is in another language " * 40
    own = {"aa": "der fluss und der stein ", "bb": "la rivière et la pierre "}
    rows = [(k, notice + own[lang] * 200, lang, "s", None) for k, lang in enumerate(["aa", "bb"] * 5)]
    rows += [(0, "la rivière", "bb", "s", None)]  # an id that occurs twice, in two languages
    model = language_id.train(spark.createDataFrame(rows, SCHEMA), 2)
    for texts, lang in zip(model.samples, ["aa", "bb"]):
        assert len(texts) <= 3 and all(own[lang].strip()[:10] in text and text in {r[1] for r in rows} for text in texts)
    found = language_id.identify(documents(spark, [(1, own["aa"]), (2, own["bb"])]), model).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found} == {1: "aa", 2: "bb"}


def test_large_alphabet_stays_small():
    """Made-up text with 5000 different characters beside four other languages."""
    chance = random.Random(5)
    characters = [chr(0x4E00 + k) for k in range(5000)]
    samples = {"many": ["".join(chance.choices(characters, k=60_000))]}
    samples |= {lang: ["".join(chance.choices(letters + " ", k=60_000))] for lang, letters in
                zip("abcd", ("abcde", "fghij", "klmno", "pqrst"))}
    tracemalloc.start()
    bits, _ = (model := language_id.Model(samples)).bits(["".join(chance.choices(characters, k=300)), "fghhij gh"])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [model.languages[k] for k in bits.argmin(axis=1)] == ["many", "b"]
    assert peak < 500 << 20


def test_odd_rows(spark):
    docs = with_clashing_columns(documents(spark, odd_texts()))
    untrained = language_id.identify(docs, language_id.train(docs))  # no row has a language
    assert {(r["lang_pred"], r["score"]) for r in untrained.collect()} == {("und", 0.0)}
    trained = language_id.identify(docs, language_id.train(docs.withColumn("lang", F.lit("xx"))))
    for r in trained.join(docs.select("doc_id", "text"), "doc_id").collect():
        assert r["lang_pred"] == ("xx" if any(c.isalpha() for c in r["text"] or "") else "und") and 0 <= r["score"] <= 1
    assert language_id.identify(spark.createDataFrame([], SCHEMA), language_id.Model({})).count() == 0
