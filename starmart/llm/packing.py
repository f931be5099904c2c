"""Packing tokenised documents into sequences of a fixed length.

Each document's token ids end with ``END_ID``.  Longer ones are cut into pieces
of ``LENGTH`` tokens, of which only the first may be shorter.  A full piece is a
sequence of its own; the other pieces are packed by a grouping genetic
algorithm (see ``grouping_genetic``).

Documents are dealt into regions of about ``REGION`` pieces, which bounds what
a task holds.  Each region has ``ISLANDS`` islands, rows of one DataFrame, that
evolve packings apart from each other.  After an epoch every island's best
packing also migrates to the next island of its region, and the last epoch's
best one is taken.  Texts and ids stay where they are: islands see sizes only.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrow_text import slices
from starmart.llm.grouping_genetic import evolve
from starmart.session import materialize

LENGTH = 1024
END_ID = 2
REGION = 4096
ISLANDS = 2
EPOCHS = 2
#: Islands are small rows but take long; each task gets about so many.
ISLANDS_A_TASK = 16

#: How byte-level vocabularies split a text before merging bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: White space in a row that ``tiktoken`` may fail on; it is known to at a million.
LONG_BLANK = 100_000


class ByteTokenizer:
    """A byte-level BPE vocabulary in the ``tokenizers`` JSON format, whose ids
    are in merge order, read once and encoded by the faster ``tiktoken``.  Texts
    with very long white space are left to ``tokenizers`` itself.

    The file's added tokens are recognised in texts, as ``tokenizers`` does.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self.vocabulary = file.read()
        found = json.loads(self.vocabulary)
        self.added = {x["content"]: x["id"] for x in found["added_tokens"]}
        # Printable bytes stand for themselves, the others for characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
        self.ranks = {bytes(byte_of[c] for c in token): number
                      for token, number in found["model"]["vocab"].items() if token not in self.added}

    def __getstate__(self) -> dict:
        return {"added": self.added, "ranks": self.ranks, "vocabulary": self.vocabulary}

    @cached_property
    def slow(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.vocabulary)

    @cached_property
    def encoding(self):
        import tiktoken

        return tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=self.ranks, special_tokens=self.added)

    def encode(self, text: str) -> list[int]:
        if len(text) >= LONG_BLANK and re.search(rf"\s{{{LONG_BLANK}}}", text):
            return self.slow.encode(text, add_special_tokens=False).ids
        if any(token in text for token in self.added):
            return self.encoding.encode(text, allowed_special="all")
        return self.encoding.encode_ordinary(text)


def piece_lengths(tokens: int, length: int = LENGTH) -> list[int]:
    """The lengths of a document's pieces: a shorter first one, if any, then full ones."""
    short = tokens % length
    return [short] * (short > 0) + [length] * (tokens // length)


def _tokenize(docs: DataFrame, tokenizer: ByteTokenizer, length: int) -> DataFrame:
    """A row for each row of ``docs``: its number, its tokens, each piece's
    CRC-32 and the sequence of its first full piece."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = full = TaskContext.get().partitionId() << 40
        for batch in slices(batches, "text"):
            tokens, checks, sequences = [], [], []
            for text in batch.column("text").to_pylist():
                ids = np.array(shared.value.encode(text or "") + [END_ID], "<u4")
                ends = np.cumsum(piece_lengths(len(ids), length))
                tokens.append(len(ids))
                checks.append([zlib.crc32(x.tobytes()) for x in np.split(ids, ends[:-1])])
                sequences.append(full)
                full += len(ids) // length
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(range(row, row + len(batch)), pa.int64()), pa.array(tokens, pa.int64()),
                 pa.array(checks, pa.list_(pa.int64())), pa.array(sequences, pa.int64())],
                ["doc_id", "row", "tokens", "checks", "full_from"])
            row += len(batch)

    return docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, row long, tokens long, checks array<long>, full_from long")


def _epoch(islands: DataFrame, length: int, number: int, tasks: int) -> DataFrame:
    """Every island with its best packing after some generations."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["elites"] = [[evolve([int(x) for x in sizes], length, [list(e) for e in elites],
                                       seed=hash((int(region), int(island), number)))]
                               for region, island, sizes, elites in
                               zip(frame["region"], frame["island"], frame["sizes"], frame["elites"])]
            yield frame

    return islands.repartition(tasks, "region", "island").mapInPandas(run, islands.schema)


def _pack(short: DataFrame, regions: int, length: int) -> DataFrame:
    """``(row, sequence, offset)`` for pieces ``short`` (row, size) below ``length``."""
    gathered = (short.groupBy(F.pmod(F.xxhash64("row"), F.lit(regions)).alias("region"))
                .agg(F.sort_array(F.collect_list(F.struct("row", "size"))).alias("items")))
    gathered = materialize(gathered, "packing-regions")
    islands = gathered.select(
        "region", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"), F.col("items.size").alias("sizes"),
        F.array().cast("array<array<int>>").alias("elites"))
    for number in range(EPOCHS):
        if number:
            here = islands.select("region", "island", "sizes", F.col("elites")[0].alias("elite"))
            migrants = here.withColumn("island", (F.col("island") + 1) % ISLANDS)
            islands = here.unionByName(migrants).groupBy("region", "island").agg(
                F.first("sizes").alias("sizes"), F.collect_list("elite").alias("elites"))
        islands = materialize(_epoch(islands, length, number, -(-regions * ISLANDS // ISLANDS_A_TASK)), "packing-islands")
    best = islands.groupBy("region").agg(F.min_by(F.col("elites")[0], F.struct(F.array_max(F.col("elites")[0]), "island")).alias("bins"))
    items = gathered.join(best, "region").select("region", F.explode(F.arrays_zip("items", "bins")).alias("x")).select(
        "region", F.col("x.items.row").alias("row"), F.col("x.items.size").alias("size"), F.col("x.bins").alias("bin"))
    bins = items.groupBy("region", "bin").agg(F.sort_array(F.collect_list(F.struct("row", "size"))).alias("items"))
    placed = bins.select("region", "bin", "items", F.posexplode("items").alias("place", "item"))
    offset = F.expr("aggregate(slice(items, 1, place), 0L, (total, x) -> total + x.size)")
    return placed.select(F.col("item.row").alias("row"), (F.shiftleft("region", 32) + F.col("bin")).alias("sequence"),
                         offset.alias("offset"))


def pack(docs: DataFrame, tokenizer_path: str, length: int = LENGTH) -> DataFrame:
    """A row for each piece of each document (doc_id long, text): ``doc_id,
    piece int, start long, length long, ids_crc32 long, sequence_id long,
    offset long``.

    ``ids_crc32`` is taken over the piece's ids as little-endian 32-bit numbers.
    A NULL or empty text is just ``END_ID``; equal rows are packed one by one.
    """
    tokens = materialize(_tokenize(docs, ByteTokenizer(tokenizer_path), length), "packing-tokens")
    short = tokens.filter(F.col("tokens") % length > 0).select("row", (F.col("tokens") % length).cast("int").alias("size"))
    regions = max(1, round(short.count() / REGION))
    placed = _pack(short, regions, length)
    first = F.col("tokens") % length
    has_short = F.col("sequence").isNotNull()
    pieces = tokens.join(placed, "row", "left").select(
        "doc_id", "tokens", "full_from", "sequence", "offset", F.posexplode("checks").alias("piece", "ids_crc32"))
    is_short = has_short & (F.col("piece") == 0)
    full_before = F.col("piece") - has_short.cast("int")
    return pieces.select(
        "doc_id", "piece",
        F.when(F.col("piece") == 0, 0).otherwise(first + full_before * length).cast("long").alias("start"),
        F.when(is_short, first).otherwise(length).cast("long").alias("length"), "ids_crc32",
        # Sequences of full pieces are numbered below zero.
        F.when(is_short, F.col("sequence")).otherwise(-1 - (F.col("full_from") + full_before)).alias("sequence_id"),
        F.when(is_short, F.col("offset")).otherwise(0).cast("long").alias("offset"))
