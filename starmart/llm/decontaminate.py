"""Benchmark decontamination: training text that repeats benchmark items.

Words are runs of ASCII letters and digits and all non-ASCII characters, with
A-Z lower-cased.  A window is ``WINDOW`` consecutive words of a benchmark item;
an item with fewer words is one window.  A document word is hit if it lies in
any occurrence of a window.

The benchmark's words, window hashes and windows are broadcast and documents
are scanned where they lie, without a shuffle.  A benchmark with more than
``most_words`` words is broadcast in parts of that size.  Each part has a scan
of its own, which adds its hits to those before; between scans the rows are
written to shared storage, so that no executor holds two parts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrow_text import slices, texts_of
from starmart.session import materialize

WINDOW = 10
MOST_WORDS = 5_000_000
_FACTOR = 0x9E3779B97F4A7C15
#: Bytes with A-Z lower-cased and those outside words as blanks.
_WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORDS).split()


class WindowIndex:
    """The windows of some benchmark items, by length."""

    def __init__(self, items: list[tuple[str, list[bytes]]]):
        """``items``: each item's id and words."""
        self.word_ids: dict[bytes, int] = {}
        #: By window length: the window's word ids as bytes, and the items with it.
        self.windows: dict[int, dict[bytes, set[str]]] = {}
        for item, words in items:
            ids = np.array([self.word_ids.setdefault(w, len(self.word_ids)) for w in words], np.int64)
            length = min(WINDOW, len(ids))
            for k in range(len(ids) - length + 1 if length else 0):
                self.windows.setdefault(length, {}).setdefault(ids[k:k + length].tobytes(), set()).add(item)
        self.hashes = {length: np.unique([self._hash(np.frombuffer(w, np.int64), np.zeros(1, np.int64), length)[0]
                                          for w in windows]) for length, windows in self.windows.items()}

    @staticmethod
    def _hash(ids: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
        found = np.zeros(len(starts), np.uint64)
        for k in range(length):
            found = found * np.uint64(_FACTOR) + ids[starts + k].astype(np.uint64) + np.uint64(1)
        return found

    def scan(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words are hit, and the items whose windows occur."""
        hit, items = np.zeros(len(words), bool), set()
        ids = np.fromiter(map(self.word_ids.get, words, repeat(-1)), np.int64, len(words))
        known = np.concatenate(([0], np.cumsum(ids >= 0)))
        for length, hashes in self.hashes.items():
            starts = np.flatnonzero(known[length:] - known[:-length] == length)
            if len(starts):
                starts = starts[np.isin(self._hash(ids, starts, length), hashes)]
            for k in starts:
                found = self.windows[length].get(ids[k:k + length].tobytes())
                if found:
                    hit[k:k + length] = True
                    items |= found
        return hit, items


def _indexes(benchmark: DataFrame, most_words: int) -> list[Broadcast]:
    """The benchmark's items (item_id, text) as broadcast indexes of about
    ``most_words`` words each; at least one."""
    context = benchmark.sparkSession.sparkContext
    found, part, size = [], [], 0
    for item, text in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")),
                                       F.coalesce("text", F.lit(""))).toLocalIterator():
        part.append((item, words_of(text.encode())))
        size += len(part[-1][1])
        if size >= most_words:
            found.append(context.broadcast(WindowIndex(part)))
            part, size = [], 0
    if part or not found:
        found.append(context.broadcast(WindowIndex(part)))
    return found


def find_overlap(docs: DataFrame, benchmark: DataFrame, most_words: int = MOST_WORDS) -> DataFrame:
    """``(doc_id, n_words int, hits array<int>, items array<string>)`` for each
    row of ``docs`` (doc_id, text).

    ``hits`` has the spans of hit words as flat pairs (first, past the last);
    ``items`` the sorted ids of benchmark rows (item_id, text) with occurring
    windows.  A NULL or empty text has no words; an item without words has no
    window; one without an id counts under the empty id.
    """
    found = docs.select("doc_id", "text", F.lit(0).alias("n_words"), F.array().cast("array<int>").alias("hits"),
                        F.array().cast("array<string>").alias("items"))
    indexes = _indexes(benchmark, most_words)
    for number, index in enumerate(indexes, 1):
        names = [x for x in found.columns if x != "text" or number < len(indexes)]

        def scan(batches: Iterator[pa.RecordBatch], index=index, names=names) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                counts, spans, items = [], [], []
                for text, before, named in zip(texts_of(batch.column("text")), batch.column("hits").to_pylist(),
                                               batch.column("items").to_pylist()):
                    words = words_of(text)
                    hit, new = index.value.scan(words)
                    for first, end in zip(before[::2], before[1::2]):
                        hit[first:end] = True
                    edges = np.diff(hit.view(np.int8), prepend=0, append=0) if hit.any() else hit[:0]
                    counts.append(len(words))
                    spans.append(np.flatnonzero(edges).tolist())
                    items.append(sorted(new.union(named)))
                made = {"n_words": pa.array(counts, pa.int32()), "hits": pa.array(spans, pa.list_(pa.int32())),
                        "items": pa.array(items, pa.list_(pa.string()))}
                yield pa.RecordBatch.from_arrays([made[x] if x in made else batch.column(x)
                                                  for x in names], names)

        found = found.mapInArrow(scan, found.select(*names).schema)
        if number < len(indexes):
            found = materialize(found, "benchmark-overlap")
    return found


def hit_words(hits: str = "hits") -> Column:
    """The number of words within the spans of a ``hits`` column."""
    signed = F.transform(hits, lambda x, i: F.when(i % 2 == 0, -x).otherwise(x))
    return F.aggregate(signed, F.lit(0).cast("long"), lambda total, x: total + x)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, most_words: int = MOST_WORDS) -> DataFrame:
    """The rows of ``docs`` without any benchmark window, with all their columns."""
    indexes = _indexes(benchmark, most_words)
    for number, index in enumerate(indexes, 1):

        def keep(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                clean = [not index.value.scan(words_of(text))[0].any() for text in texts_of(batch.column("text"))]
                yield batch.filter(pa.array(clean, pa.bool_()))

        docs = docs.mapInArrow(keep, docs.schema)
        if number < len(indexes):
            docs = materialize(docs, "benchmark-clean")
    return docs
