from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from starmart.llm import packing
from starmart.llm.grouping_genetic import evolve
from tests.llm.rows import SCHEMA, documents, odd_texts, with_clashing_columns

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_those_of_the_vocabulary_s_own_library():
    ours, theirs = packing.ByteTokenizer(PATH), Tokenizer.from_file(PATH)
    texts = [t or "" for _, t in odd_texts()] + ["It's  1999,\n\n we'll   see\t <|endoftext|> x", "\r\n  é", "a<|endoftext|>"]
    for text in texts:
        assert list(ours.encode(text)) == theirs.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("part", [" ", "\n", "x", "\t ", "\u3000"])
def test_two_million_equal_characters(part):
    ours, theirs = packing.ByteTokenizer(PATH), Tokenizer.from_file(PATH)
    text = "start" + part * (2_000_000 // len(part)) + "end"
    assert list(ours.encode(text)) == theirs.encode(text, add_special_tokens=False).ids


def test_long_white_space_is_packed(spark):
    pieces = packing.pack(documents(spark, [(1, "a" + "\n" * 1_500_000 + "b"), (2, "c")]), PATH)
    assert {r["doc_id"] for r in pieces.select("doc_id").distinct().collect()} == {1, 2}


def test_pieces_fill_sequences_without_gaps(spark):
    texts = odd_texts() + [(1000 + k, "river stone " * random.Random(k).randrange(1, 900)) for k in range(150)]
    pieces = packing.pack(with_clashing_columns(documents(spark, texts)), PATH).collect()
    tokenizer = Tokenizer.from_file(PATH)
    expected = []
    for doc_id, text in texts:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        first = len(ids) % 1024 or 1024
        starts = [0, *range(first, len(ids), 1024)]
        for k, start in enumerate(starts):
            part = ids[start:(starts + [len(ids)])[k + 1]]
            expected.append((str(doc_id), k, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes())))
    assert sorted((str(p["doc_id"]), p["piece"], p["start"], p["length"], p["ids_crc32"]) for p in pieces) == sorted(expected)
    sequences = {}
    for p in pieces:
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024
    fewest = -(-sum(p["length"] for p in pieces) // 1024)
    assert len(sequences) <= 1.02 * fewest + 1


def test_evolution_never_gets_worse():
    chance = random.Random(3)
    sizes = [chance.randrange(1, 700) for _ in range(600)]
    first = evolve(sizes, 1024, [], 1)
    second = evolve(sizes, 1024, [first], 2)
    assert len(set(second)) <= len(set(first))
    for number in set(second):
        assert sum(s for s, b in zip(sizes, second) if b == number) <= 1024


def test_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], SCHEMA), PATH).count() == 0
