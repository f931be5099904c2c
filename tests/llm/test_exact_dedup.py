from __future__ import annotations

import hashlib

import pytest

from starmart.llm import exact_dedup
from tests.llm.rows import SCHEMA, documents, odd_texts, with_clashing_columns


@pytest.mark.parametrize("frequent", [1000, 4])
def test_equals_plain_version(spark, frequent):
    texts = odd_texts() + [(1000 + k, "Copied in a third of all rows") for k in range(40)]
    found = exact_dedup.find_copies(with_clashing_columns(documents(spark, texts)), frequent).collect()
    groups = {}
    for doc_id, text in texts:
        folded = "".join(c.lower() if c.isascii() else c for c in text or "").encode()
        groups.setdefault(hashlib.sha256(folded).digest(), []).append(doc_id)
    expected = sorted((str(i), str(max((x for x in ids if x is not None), default=None)), len(ids), digest)
                      for digest, ids in groups.items() for i in ids)
    assert sorted((str(r["doc_id"]), str(r["keep_id"]), r["group_size"], bytes(r["digest"])) for r in found) == expected
    kept = [r for r in found if r["kept"]]
    assert len(kept) == len(groups) and all(r["doc_id"] == r["keep_id"] for r in kept)


def test_frequent_digests_are_few_and_complete(spark):
    rows = spark.range(3000).selectExpr("CAST(CAST(CASE WHEN id % 3 = 0 THEN 0 WHEN id % 5 = 0 THEN 1 ELSE id END AS STRING) AS BINARY) AS digest")
    found = {bytes(r["digest"]) for r in exact_dedup.frequent_digests(rows.repartition(7), 20).collect()}
    assert found == {b"0", b"1"}


def test_empty_table(spark):
    assert exact_dedup.find_copies(spark.createDataFrame([], SCHEMA)).count() == 0
