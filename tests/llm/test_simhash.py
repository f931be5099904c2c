from __future__ import annotations

import random

import pytest
import xxhash

from starmart.llm import simhash
from starmart.llm.components import connected_components
from tests.llm.rows import SCHEMA, documents, odd_texts, with_clashing_columns


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if hashes and 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, max_bits):
    """The smallest id in reach of each row, by comparing all pairs."""
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i][1] ^ prints[j][1]).bit_count() <= max_bits:
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(prints):
        if doc_id is not None:
            least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return sorted((str(doc_id), fp, least.get(find(i))) for i, (doc_id, fp) in enumerate(prints))


def test_equals_all_pairs_on_odd_rows(spark):
    texts = odd_texts()
    docs = with_clashing_columns(documents(spark, texts))
    found = [(str(r["doc_id"]), r["fingerprint"] & (2**64 - 1), r["component_id"])
             for r in simhash.near_duplicates(docs).collect()]
    assert sorted(found) == plain_components([(i, plain_fingerprint(t)) for i, t in texts], 4)


@pytest.mark.parametrize("bucket_rows", [20_000, 12])
@pytest.mark.parametrize("max_bits", [0, 3, 4, 5])
def test_links_connect_what_all_pairs_connect(spark, max_bits, bucket_rows):
    chance = random.Random(max_bits)
    prints = {0, 2**64 - 1}
    for _ in range(12):  # dense groups and chains of fingerprints around random centres
        one = chance.getrandbits(64)
        for _ in range(chance.choice([2, 5, 60])):
            prints.add(one)
            for _ in range(chance.randrange(1, 6)):
                one ^= 1 << chance.randrange(64)
            prints.add(one)
    signed = {fp: fp - (1 << 64) if fp >> 63 else fp for fp in prints}
    rows = spark.createDataFrame([(x,) for x in signed.values()], "fingerprint long")
    links = simhash.near_links(rows, max_bits, bucket_rows)
    assert all(((r["a"] ^ r["b"]) & (2**64 - 1)).bit_count() <= max_bits for r in links.collect())
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    groups = {}
    for _, fp, least in plain_components([(k, fp) for k, fp in enumerate(sorted(prints))], max_bits):
        groups.setdefault(least, set()).add(signed[fp])
    assert {frozenset(g) for g in groups.values()} == {
        frozenset(x for x in signed.values() if roots.get(x, x) == r) for r in {roots.get(x, x) for x in signed.values()}}


def test_long_chains_are_one_component(spark):
    links = spark.range(1, 300).selectExpr("id AS a", "id - 1 AS b")
    assert {(r["node"], r["root"]) for r in connected_components(links).collect()} == {(k, 0) for k in range(300)}


def test_keeps_one_of_each_group_and_all_columns(spark):
    texts = [(3, "one two three four five six"), (1, "One  two three four five six"), (2, "something else altogether here")]
    kept = simhash.keep_one_of_each(with_clashing_columns(documents(spark, texts)))
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2]
    assert kept.columns == with_clashing_columns(documents(spark, [])).columns


def test_keeps_one_row_of_repeated_and_unnamed_ones(spark):
    one, two, three = "a b c d e f g", "some other words of no relation", "yet another text with its own words"
    texts = [(4, one), (4, one), (4, "entirely unrelated content here today"), (None, one), (None, two), (None, two), (7, three)]
    kept = simhash.keep_one_of_each(documents(spark, texts)).collect()
    assert sorted((str(r["doc_id"]), r["text"]) for r in kept) == sorted(
        (str(i), t) for i, t in {texts[0], texts[2], texts[4], texts[6]})


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
