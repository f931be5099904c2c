from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from starmart.llm import merkle
from tests.llm.rows import SCHEMA, documents, odd_texts, with_clashing_columns

FIELDS = ["doc_id", "lang", "n_chars", "text"]


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return h(*("-" if row[f] is None else f"{len(str(row[f]).encode())}:{row[f]}" for f in FIELDS))


def plain_tree(nodes):
    """The root and each node's siblings, in order."""
    places, siblings = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for k, at in enumerate(places):
            if at ^ 1 < len(nodes):
                siblings[k].append(nodes[at ^ 1])
        places = [at // 2 for at in places]
        nodes = [h(*nodes[k:k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0], siblings


def plain_manifest(rows):
    trees = {}
    for row in rows:
        trees.setdefault(row["lang"], []).append(row)
    langs = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    for lang in langs:
        trees[lang].sort(key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, plain_leaf(r)))
    built = [plain_tree([plain_leaf(r) for r in trees[lang]]) for lang in langs]
    root, above = plain_tree([subroot for subroot, _ in built])
    return sorted((str(row["doc_id"]), plain_leaf(row), subroot, root, h(*below, *above[k]))
                  for k, (lang, (subroot, siblings)) in enumerate(zip(langs, built))
                  for row, below in zip(trees[lang], siblings))


@pytest.mark.parametrize("levels", [1, 2, 10])
def test_equals_plain_version(spark, levels, monkeypatch):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    docs = documents(spark, odd_texts() + [(k, f"text {k}") for k in range(100, 137)])
    # Trees of one, two and many documents, with and without a language.
    docs = docs.withColumn("lang", F.expr("CASE WHEN doc_id = 1 THEN 'ß' WHEN doc_id IN (2, 3) THEN '' WHEN doc_id % 3 = 0 THEN 'en' END"))
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    found = merkle.manifest(with_clashing_columns(docs), FIELDS, "doc_id", "lang", keep=("n_chars",))
    found = found.select("*", merkle.proof(F.col("path")).alias("proof"), merkle.fold(F.col("leaf"), F.col("path")).alias("folded"),
                         merkle.fold(F.sha2("leaf", 256), F.col("path")).alias("changed")).collect()
    assert sorted((str(r["doc_id"]), r["leaf"], r["subroot"], r["root"], r["proof"]) for r in found) == plain_manifest(docs.collect())
    assert all(r["folded"] == r["root"] != r["changed"] for r in found)


def test_one_and_no_document(spark):
    one = merkle.manifest(documents(spark, [(7, None)]), FIELDS, "doc_id", "lang").first()
    assert one["leaf"] == one["subroot"] == one["root"] == h("1:7", "-", "-", "-") and one["path"] == []
    assert merkle.manifest(spark.createDataFrame([], SCHEMA), FIELDS, "doc_id", "lang").count() == 0
