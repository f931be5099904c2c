from __future__ import annotations

import random

from pyspark.sql import functions as F

from starmart.llm import toxicity
from tests.llm.rows import SCHEMA, documents, odd_texts, with_clashing_columns


def made_up_corpus(n):
    """Invented words; every eighth text has some from a made-up insult stem."""
    chance = random.Random(1)
    plain = ["ba", "co", "di", "fu", "ge", "lo", "mi", "na", "po", "ru"]
    texts, labels = [], []
    for k in range(n):
        words = ["".join(chance.choices(plain, k=3)) for _ in range(chance.randrange(20, 80))]
        bad = k % 8 == 0
        if bad:
            words[5:5] = ["grumpf" + chance.choice(plain) for _ in range(6)]
        texts.append((k, " ".join(words)))
        labels.append((k, int(bad)))
    return texts, labels


def test_held_out_texts_are_told_apart(spark):
    texts, labels = made_up_corpus(1600)
    known = spark.createDataFrame([x for x in labels if x[0] < 1000] + [(1, None)], "doc_id long, toxic int")
    model = toxicity.train(documents(spark, texts), known)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(documents(spark, texts), model).collect()}
    held_out = [(scores[k], bad) for k, bad in labels if k >= 1000]
    assert all(0 <= s <= 1 for s, _ in held_out)
    assert sum((s >= 0.5) == bool(bad) for s, bad in held_out) >= 0.97 * len(held_out)
    kept = toxicity.remove_toxic(with_clashing_columns(documents(spark, texts)), model)
    assert kept.count() == sum(s < 0.5 for s in scores.values())


def test_insults_made_of_harmless_parts(spark):
    """Every 5-byte part of the made-up insult is also in harmless words."""
    chance = random.Random(2)
    plain = ["bacodi", "fugelo", "minapo", "rudifu", "éloba"]
    texts, labels = [], []
    for k in range(1200):
        words = chance.choices(plain, k=40)
        bad = k % 8 == 0
        words[5:5] = ["vréteskuml", "vréteskum", "eskuml"] if bad else ["vréteskum", "teskuml", "vréteskum", "eskuml"]
        texts.append((k, " ".join(words)))
        labels.append((k, int(bad)))
    known = spark.createDataFrame(labels[:800], "doc_id long, toxic int")
    docs = documents(spark, texts)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs, toxicity.train(docs, known)).collect()}
    assert sum((scores[k] >= 0.5) == bool(bad) for k, bad in labels[800:]) >= 0.97 * 400


def test_insults_of_a_rare_language(spark):
    """Twelve of 3000 texts have made-up insults of their own; half are examples."""
    texts, labels = made_up_corpus(3000)
    rare = range(1, 3000, 250)
    for k in rare:
        texts[k] = k, texts[k][1] + " zwackelo" * 6
        labels[k] = k, 1
    unknown = rare[6:]
    known = spark.createDataFrame(labels[:1500], "doc_id long, toxic int")
    docs = documents(spark, texts)
    model = toxicity.train(docs, known, toxicity.Sample(classifiers=1))
    assert toxicity.score(docs, model).filter(F.col("doc_id").isin(*unknown) & (F.col("score") >= 0.5)).count() == len(unknown)


def test_insults_late_in_long_texts(spark):
    """Long made-up texts whose insults all come after 20,000 characters."""
    texts, labels = made_up_corpus(480)
    opening = "bacodi fugelo minapo rudifu " * 750
    docs = documents(spark, [(k, opening + text) for k, text in texts])
    model = toxicity.train(docs, spark.createDataFrame(labels[:320], "doc_id long, toxic int"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs, model).collect()}
    assert sum((scores[k] >= 0.5) == bool(bad) for k, bad in labels[320:]) >= 0.97 * 160


def test_odd_rows_and_missing_labels(spark):
    docs = documents(spark, odd_texts())
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r["score"] for r in toxicity.score(docs, toxicity.train(docs, none)).collect()} == {0.0}
    some = spark.createDataFrame([(6, 1), (4, 0), (2, 0), (1, 1)], "doc_id long, toxic int")
    assert toxicity.score(docs, toxicity.train(docs, some)).filter("score BETWEEN 0 AND 1").count() == docs.count()
    empty = spark.createDataFrame([], SCHEMA)
    assert toxicity.score(empty, toxicity.train(empty, some)).count() == 0
