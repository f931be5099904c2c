"""Passages that an earlier document has too are removed from later ones.

Words are split at ASCII white space.  A window is ``WINDOW`` consecutive words
of one document.  Each word covered by a window whose words also start in a
document with a smaller doc_id goes.  Windows are judged on the input.

Equal windows have equal minimisers: the ``MINIMISER`` consecutive words of a
window with the smallest hash.  Single words would not do, since a frequent one
attracts a good part of all windows.  Consecutive windows with one minimiser
travel as one packed string (a super-k-mer) to the minimiser's bucket.  There each distinct window gets the smallest doc_id that has it, and
then every window is compared with that.  Between these two passes windows are
spooled, on disk if there are many, so what a task holds in memory grows with
the distinct windows of one bucket, not with a passage's copies.

A passage shared by very many documents would still send all its copies to one
bucket.  So a task sends a super-k-mer only if it hasn't yet sent the same one
from a smaller doc_id; otherwise the copy is known to repeat, and just its place
travels, to any task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from tempfile import SpooledTemporaryFile

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrow_text import WHITE_SPACE, slices, table_of, text_bytes, texts_of, word_bounds, word_hashes

WINDOW = 13
MINIMISER = 3
#: Buckets for each shuffle partition.
BUCKETS = 4
SPOOL_BYTES = 64 << 20
_NO_ID = -(1 << 63)
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
#: One window: two hashes that name its words, its document and its first word.
_WINDOW_ROW = np.dtype([("h1", "<u8"), ("h2", "<u8"), ("doc", "<i8"), ("text", "<u4"), ("first", "<u4")])


_IN_WORD = table_of(WHITE_SPACE)


def super_kmers(data: np.ndarray, offsets: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, ...]:
    """Runs of windows that share their minimiser, in the texts given by
    :func:`text_bytes`: each run's text, minimiser hash, first word within the
    text, number of words, and bytes from and to."""
    starts, ends, first_word = word_bounds(data, offsets, _IN_WORD)
    if len(starts) < window:
        return (np.zeros(0, np.int64),) * 6
    hashes = word_hashes(data, starts, ends)
    size = min(MINIMISER, window)
    parts = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        parts = (parts ^ parts >> np.uint64(29)) * _FACTORS[0] + hashes[k:k + len(parts)]
    parts = (parts ^ parts >> np.uint64(32)) * _FACTORS[1]
    parts ^= parts >> np.uint64(29)
    least = np.lib.stride_tricks.sliding_window_view(parts, window - size + 1).argmin(axis=1) + np.arange(len(starts) - window + 1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first_word))
    whole = np.flatnonzero(text[:len(least)] == text[window - 1:])  # windows within one text
    least, text = least[whole], text[whole]
    run = np.flatnonzero(np.concatenate(([True], (least[1:] != least[:-1]) | (text[1:] != text[:-1])))[:len(least)])
    first, last = whole[run], whole[np.append(run[1:], len(least)) - 1] + window - 1 if len(run) else whole[run]
    return text[run], parts[least[run]], first - first_word[text[run]], last - first + 1, starts[first], ends[last]


def _known_repeats(runs: list[bytes], docs: list[int], known: dict[bytes, int], repeated: dict[bytes, int]) -> np.ndarray:
    """Which ``runs``, in order of their document, a smaller doc_id has too.

    ``known`` has runs that were sent before, with their smallest doc_id; those
    met again or found twice here are added to ``repeated`` in the same form.
    """
    least: dict[bytes, int] = {}
    found = np.zeros(len(runs), bool)
    for k, (run, doc) in enumerate(zip(runs, docs)):
        before = least.get(run)
        if before is None:
            before = known.get(run)
        if before is None:
            least[run] = doc
        else:
            found[k] = before < doc
            least[run] = repeated[run] = min(before, doc)
    return found


def _packets(docs: DataFrame, buckets: int, window: int) -> DataFrame:
    """Super-k-mers of many documents for one bucket, packed and compressed.
    Buckets below zero hold places of known repeats, without their words."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        codec = pa.Codec("zstd", compression_level=6)
        for number, batch in enumerate(slices(batches, "text"), TaskContext.get().partitionId()):
            data, offsets = text_bytes(batch.column("text"))
            text, minimiser, first, length, start, end = super_kmers(data, offsets, window)
            doc, key = (batch.column(x).to_numpy()[text] for x in ("_doc", "_text"))
            bucket = (minimiser % np.uint64(buckets)).astype(np.int32)
            order, whole = np.lexsort((doc, bucket)), data.tobytes()
            edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=buckets))
            rows, settled, repeated = [], [order[:0]], {}

            def add(bucket: int, here: np.ndarray, words: list[bytes]) -> None:
                if len(here):
                    raw = b"".join((doc[here].astype("<i8").tobytes(), np.stack((key[here], first[here], length[here])).astype("<u4").tobytes(),
                                    b" ".join(words)))
                    rows.append((bucket, len(here), len(raw), codec.compress(raw, asbytes=True)))

            for here in (order[a:b] for a, b in zip(edges, edges[1:])):
                words = [whole[a:b] for a, b in zip(start[here].tolist(), end[here].tolist())]
                repeats = _known_repeats(words, doc[here].tolist(), known, repeated)
                settled.append(here[repeats])
                add(int(bucket[here[0]]), here[~repeats], [words[k] for k in np.flatnonzero(~repeats)])
            add(-1 - number % buckets, np.sort(np.concatenate(settled)), [])
            known = repeated
            if rows:
                kinds = (pa.int32(), pa.int32(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)],
                                                 ["bucket", "runs", "raw_bytes", "packed"])

    return docs.mapInArrow(pack, "bucket int, runs int, raw_bytes long, packed binary")


def _unpack(runs: int, raw_bytes: int, packed: bytes) -> tuple[np.ndarray, ...]:
    """A packet's runs: document, text, first word and number of words of each,
    and the bytes of all words."""
    raw = pa.decompress(packed, raw_bytes, "zstd", asbytes=True)
    return (np.frombuffer(raw, "<i8", runs), *np.frombuffer(raw, "<u4", 3 * runs, 8 * runs).reshape(3, runs).astype(np.int64),
            np.frombuffer(raw, np.uint8, offset=20 * runs) if len(raw) > 20 * runs else np.zeros(0, np.uint8))


def _windows(runs: int, raw_bytes: int, packed: bytes, window: int) -> np.ndarray:
    """A packet's windows, in order."""
    docs, keys, firsts, lengths, words = _unpack(runs, raw_bytes, packed)
    starts, ends, _ = word_bounds(words, np.array([0, len(words)]), _IN_WORD)
    hashes = word_hashes(words, starts, ends)
    each = lengths - window + 1
    run = np.repeat(np.arange(runs), each)
    inside = np.arange(len(run)) - np.repeat(np.cumsum(each) - each, each)
    at = (np.cumsum(lengths) - lengths)[run] + inside
    found = np.zeros(len(run), _WINDOW_ROW)
    for name, factor in zip(("h1", "h2"), _FACTORS):
        total = np.zeros(len(hashes) - window + 1, np.uint64)
        for k in range(window):
            total *= factor
            total += hashes[k:k + len(total)]
        total = total[at]
        found[name] = total ^ total >> np.uint64(29)
    found["doc"], found["text"], found["first"] = docs[run], keys[run], firsts[run] + inside
    return found


class _Owners:
    """The smallest doc_id of each distinct window."""

    def __init__(self) -> None:
        self.parts, self.rows = [], 0
        self.known = [np.zeros(0, "<u8"), np.zeros(0, "<u8"), np.zeros(0, "<i8"), np.zeros(0, "<i8")]

    def add(self, windows: np.ndarray) -> None:
        self.parts.append(windows)
        self.rows += len(windows)
        if self.rows > max(1 << 20, len(self.known[0])):
            self.settle()

    def settle(self) -> None:
        h1, h2, low, high = (np.concatenate([known, *(x[name] for x in self.parts)])
                             for known, name in zip(self.known, ("h1", "h2", "doc", "doc")))
        order = np.argsort(h1)
        same = h1[order][1:] == h1[order][:-1]
        if (same & (h2[order][1:] != h2[order][:-1])).any():  # equal in the first hash only
            order = np.lexsort((h2, h1))
            same = (h1[order][1:] == h1[order][:-1]) & (h2[order][1:] == h2[order][:-1])
        first = np.flatnonzero(np.concatenate(([True], ~same))[:len(order)])
        if len(first):
            self.known = [h1[order[first]], h2[order[first]], np.minimum.reduceat(low[order], first), np.maximum.reduceat(high[order], first)]
        self.parts, self.rows = [], 0

    def only_shared(self) -> None:
        """Forget windows of a single document."""
        self.settle()
        shared = self.known[2] < self.known[3]
        self.known = [x[shared] for x in self.known]

    def has_smaller(self, windows: np.ndarray) -> np.ndarray:
        """Whether each window is in a document with a smaller doc_id."""
        h1, h2, low, _ = self.known
        if not len(h1):
            return np.zeros(len(windows), bool)
        at = np.minimum(np.searchsorted(h1, windows["h1"]), len(h1) - 1)
        while (other := (h1[at] == windows["h1"]) & (h2[at] != windows["h2"]) & (at < len(h1) - 1)).any():
            at = at + other
        return (h1[at] == windows["h1"]) & (h2[at] == windows["h2"]) & (low[at] < windows["doc"])


def _repeats(rows: Iterator[tuple[int, int, bytes]], window: int) -> Iterator[np.ndarray]:
    """The windows of one bucket that a smaller doc_id has too."""
    owners = _Owners()
    with SpooledTemporaryFile(SPOOL_BYTES) as spool:
        sizes = []
        for packet in rows:
            windows = _windows(*packet, window)
            owners.add(windows)
            spool.write(windows.tobytes())
            sizes.append(windows.nbytes)
        owners.only_shared()
        spool.seek(0)
        for size in sizes:
            windows = np.frombuffer(spool.read(size), _WINDOW_ROW)
            yield windows[owners.has_smaller(windows)]


def _spans(packets: DataFrame, window: int) -> DataFrame:
    """``(_doc, _text, first, end)``: runs of words to remove."""

    def spans(doc: np.ndarray, text: np.ndarray, first: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
        kinds = {"_doc": pa.int64(), "_text": pa.int64(), "first": pa.int32(), "end": pa.int32()}
        return pa.RecordBatch.from_arrays([pa.array(x.astype(kind.to_pandas_dtype())) for x, kind in
                                           zip((doc, text, first, end), kinds.values())], list(kinds))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(x).to_pylist() for x in ("bucket", "runs", "raw_bytes", "packed"))))
        for number, bucket in groupby(rows, lambda row: row[0]):
            if number < 0:
                for row in bucket:
                    doc, text, first, length, _ = _unpack(*row[1:])
                    yield spans(doc, text, first, first + length)
                continue
            for found in _repeats((row[1:] for row in bucket), window):
                if not len(found):
                    continue
                follows = (found["doc"][1:] == found["doc"][:-1]) & (found["text"][1:] == found["text"][:-1]) & (
                    found["first"][1:].astype(np.int64) - found["first"][:-1] == 1)
                starts = np.flatnonzero(np.concatenate(([True], ~follows)))
                ends = np.append(starts[1:], len(found)) - 1
                yield spans(found["doc"][starts], found["text"][starts], found["first"][starts],
                            found["first"][ends].astype(np.int64) + window)

    return (packets.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(find, "_doc long, _text long, first int, end int"))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(doc_id, n_words long, n_removed long, text)`` for each row of ``docs``
    (doc_id long, text); the words that stay are joined by blanks.

    A NULL, empty or blank text has no words.  A missing doc_id is the
    smallest.  Rows that share a doc_id don't take passages from each other.
    """
    # Rows that share a doc_id but not their text have spans of their own.
    keyed = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(_NO_ID)).alias("_doc"),
                        F.xxhash64(F.coalesce("text", F.lit(""))).bitwiseAND(F.lit(0xFFFFFFFF)).alias("_text"))
    buckets = BUCKETS * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spans = (_spans(_packets(keyed.select("_doc", "_text", "text"), buckets, window), window)
             .groupBy("_doc", "_text").agg(F.collect_list(F.struct("first", "end")).alias("spans")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            counts, removed, kept = [], [], []
            for text, spans in zip(texts_of(batch.column("text")), batch.column("spans").to_pylist()):
                words = text.split()
                counts.append(len(words))
                if spans:
                    stays = np.ones(len(words), bool)
                    for span in spans:
                        stays[span["first"]:span["end"]] = False
                    words = [words[k] for k in np.flatnonzero(stays)]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    return (keyed.join(spans, ["_doc", "_text"], "left").select("doc_id", "text", "spans")
            .mapInArrow(remove, "doc_id long, n_words long, n_removed long, text string"))
