from __future__ import annotations

import random
import zlib

from starmart.llm import sharding
from tests.llm.rows import SCHEMA, documents, odd_texts, with_clashing_columns


def test_shards_are_even_and_places_have_no_gaps(spark, scratch):
    texts = odd_texts() + [(1000 + k, "é" * random.Random(k).randrange(400)) for k in range(3000)]
    found = sharding.shard_records(with_clashing_columns(documents(spark, [x for x in texts if len(x[1] or "") < 5000])), 8, f"{scratch}/maps").collect()
    by_doc = {i: t for i, t in texts}
    places, filled = {}, [0] * 8
    for r in found:
        places.setdefault(r["shard"], []).append(r["place"])
        filled[r["shard"]] += r["size"]
        if r["doc_id"] not in (13, None):
            data = (by_doc[r["doc_id"]] or "").encode()
            assert (r["size"], r["text_crc32"]) == (len(data) + 16, zlib.crc32(data))
    assert all(sorted(p) == list(range(len(p))) for p in places.values()) and len(places) == 8
    assert max(filled) < 1.01 * sum(filled) / 8


def test_map_is_stored_and_edited(spark, scratch):
    chance = random.Random(0)
    sizes = [chance.randrange(1000) for _ in range(sharding.SLOTS)]
    first = sharding.assign(sizes, 10)
    first.save(spark, f"{scratch}/maps")
    assert sharding.load(spark, f"{scratch}/maps") == first

    grown = sharding.rebalance(first, sizes, 11)
    grown.save(spark, f"{scratch}/maps")
    assert sharding.load(spark, f"{scratch}/maps") == grown and grown.version == 2
    moved = [s for s in range(len(sizes)) if first.shard_of[s] != grown.shard_of[s]]
    assert sum(sizes[s] for s in moved) < 1.2 * sum(sizes) / 11
    for slot_map in (first, grown, sharding.rebalance(grown, sizes, 7)):
        filled = [0] * slot_map.shards
        for slot, shard in enumerate(slot_map.shard_of):
            filled[shard] += sizes[slot]
        assert max(filled) < 1.02 * sum(sizes) / slot_map.shards


def test_empty_table(spark, scratch):
    assert sharding.shard_records(spark.createDataFrame([], SCHEMA), 40, f"{scratch}/maps").count() == 0
