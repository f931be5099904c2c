"""Byte strings that occur twice anywhere in a corpus are removed everywhere.

Each byte covered by ``WINDOW`` bytes that also start at another place, of the
same or any other document, goes.  Matches never cross documents and are judged
on the input.

Equal windows have equal anchors: the place in a window whose next ``GRAM`` bytes
have the smallest hash.  Consecutive windows with one anchor travel as one string
to the anchor's shard, so equal windows meet there.  Each shard finds them with a
suffix order, see :mod:`starmart.llm.induced_sort`.

Of equal strings in a slice of a task's input only one is sent, as all of them
are known to be repeated.  So a text with very many copies doesn't fill a shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.arrow_text import slices, text_bytes, texts_of
from starmart.llm.induced_sort import blocks_of, by_suffix, repeated_windows, with_common

WINDOW = 200
GRAM = 32
#: Text for each task, at most.
SHARD_BYTES = 1 << 30
#: Text for each bucket, unless that makes more than ``MOST_BUCKETS``: more would
#: leave few strings for each packet.  Buckets beyond memory are sorted on disk.
BUCKET_BYTES = 8 << 20
MOST_BUCKETS = 1024
#: Windows and strings handled together.
WINDOWS_AT_ONCE = 1 << 18
STRINGS_AT_ONCE = 1 << 17
_NO_ID = -(1 << 63)
_FACTORS = [np.uint64(f) for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                                       0x27D4EB2F165667C5)]
_PLACE = [("doc", "<i8"), ("text", "<u4"), ("anchor", "<u4"), ("near", "<i2"), ("far", "<i2")]


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each place on."""
    found, width = data.astype(np.uint64) + np.uint64(1), 1
    for factor in _FACTORS:
        found = found[:-width] * factor + found[width:]
        width *= 2
    found ^= found >> np.uint64(32)
    found *= _FACTORS[0]
    return found


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def strings(data: np.ndarray, offsets: np.ndarray, window: int = WINDOW) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows with one anchor: each run's text, anchor hash, and the
    places of its anchor, first and last window in ``data``."""
    low = np.uint64(0xFFFFFFFF)
    for begin in range(0, len(data) - window + 1, WINDOWS_AT_ONCE):
        part = data[begin:begin + WINDOWS_AT_ONCE + window - 1]
        hashes = _gram_hashes(part)
        anchor = (_least(hashes & ~low | np.arange(len(hashes), dtype=np.uint64), window - GRAM + 1) & low).astype(np.int64)
        # Windows that reach into the next text don't count.
        cuts = offsets[np.searchsorted(offsets, begin, "right"):np.searchsorted(offsets, begin + len(part), "left")] - begin
        change = np.zeros(len(anchor) + 1, np.int64)
        np.add.at(change, np.clip(cuts - window + 1, 0, len(anchor)), 1)
        np.add.at(change, np.clip(cuts, 0, len(anchor)), -1)
        anchor[np.cumsum(change[:-1]) > 0] = -1
        first = np.flatnonzero(np.diff(anchor, prepend=-2))
        last = np.append(first[1:], len(anchor)) - 1
        inside = anchor[first] >= 0
        first, last = first[inside], last[inside]
        at = anchor[first]
        yield np.searchsorted(offsets, first + begin, "right") - 1, hashes[at], at + begin, first + begin, last + begin


def _settle(found: list[bytes], known: set[bytes]) -> tuple[np.ndarray, np.ndarray, set[bytes]]:
    """Which strings occur twice here or are ``known`` to, which need to be sent,
    and the repeated ones."""
    first: dict[bytes, int] = {}
    repeated, sent, again = np.zeros(len(found), bool), np.ones(len(found), bool), set()
    for k, string in enumerate(found):
        before = first.setdefault(string, k)
        if before != k or string in known:
            repeated[before] = repeated[k] = True
            sent[k] = False
            again.add(string)
    return repeated, sent, again


def _gathered(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """The places, anchor hashes and bytes of many strings at a time."""
    places, hashes, found = [], [], []
    for batch in slices(batches, "text"):
        data, offsets = text_bytes(batch.column("text"))
        docs, keys = (batch.column(x).to_numpy() for x in ("_doc", "_text"))
        # No text in UTF-8 has a byte 255; a byte 0 marks the end of a string.
        data = np.where(data == 0, np.uint8(255), data)
        raw = data.tobytes()
        for text, anchor_hash, anchor, first, last in strings(data, offsets, window):
            place = np.zeros(len(text), _PLACE)
            place["doc"], place["text"], place["anchor"] = docs[text], keys[text], anchor - offsets[text]
            place["near"], place["far"] = anchor - last, anchor - first
            places.append(place)
            hashes.append(anchor_hash)
            found += [raw[a:b] for a, b in zip(first.tolist(), (last + window).tolist())]
            if len(found) >= STRINGS_AT_ONCE:
                yield np.concatenate(places), np.concatenate(hashes), found
                places, hashes, found = [], [], []
    if found:
        yield np.concatenate(places), np.concatenate(hashes), found


def _packets(docs: DataFrame, buckets: int, window: int) -> DataFrame:
    """Strings for one bucket, packed and compressed.  Buckets below zero hold
    bytes that are known to be repeated, as places only."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[bytes] = set()
        codec = pa.Codec("zstd", compression_level=3)
        for place, hashes, found in _gathered(batches, window):
            repeated, sent, known = _settle(found, known)
            bucket = (hashes % np.uint64(buckets)).astype(np.int64)
            rows = [(-1 - int(bucket[0]), int(repeated.sum()), place[repeated].tobytes())] if repeated.any() else []
            bucket[~sent] = buckets
            order = np.argsort(bucket, kind="stable")
            edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
            for number in np.flatnonzero(np.diff(edges)).tolist():
                here = order[edges[number]:edges[number + 1]]
                rows.append((number, len(here), place[here].tobytes() + b"".join([found[k] for k in here.tolist()])))
            number, count, packed = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(number, pa.int32()), pa.array(count, pa.int32()), pa.array(list(map(len, packed)), pa.int64()),
                 pa.array([codec.compress(p, asbytes=True) for p in packed], pa.binary())],
                ["bucket", "strings", "raw_bytes", "packed"])

    return docs.mapInArrow(pack, "bucket int, strings int, raw_bytes long, packed binary")


def _tuples(place: np.ndarray, data: np.ndarray, window: int) -> np.ndarray:
    """A packet's strings as tuples for the suffix order."""
    reach = window - GRAM
    found = np.zeros(len(place), [*_PLACE, ("open", "<i2"), ("left", "u1", (reach,)), ("right", "u1", (window,))])
    for name in place.dtype.names:
        found[name] = place[name]
    far, length = place["far"].astype(np.int64), place["far"].astype(np.int64) - place["near"] + window
    string = np.repeat(np.arange(len(place)), length)
    column = np.arange(len(data)) - np.repeat(np.cumsum(length) - length, length) - np.repeat(far, length)
    before = column < 0
    found["left"][string[before], column[before] + reach] = data[before]
    found["right"][string[~before], column[~before]] = data[~before]
    return found


def _spans(packets: DataFrame, shards: int, window: int) -> DataFrame:
    """``(_doc, _text, first, end)``: runs of bytes to remove."""
    kinds = {"_doc": pa.int64(), "_text": pa.int64(), "first": pa.int64(), "end": pa.int64()}
    sorted_kind = np.dtype([*_PLACE, ("open", "<i2"), ("common", "<u2"), ("left", "u1", (window - GRAM,))])

    def spans(runs: np.ndarray) -> pa.RecordBatch:
        anchor = runs["anchor"].astype(np.int64)
        first, end = anchor - runs["far"], anchor - runs["near"] + window
        # Runs that follow each other in a text become one.
        starts = np.flatnonzero(np.concatenate(([True], (np.diff(runs["doc"]) != 0) | (np.diff(runs["text"].astype(np.int64)) != 0)
                                                | (first[1:] > end[:-1]) | (first[1:] < first[:-1])))[:len(runs)])
        columns = runs["doc"][starts], runs["text"][starts], first[starts], np.maximum.reduceat(end, starts)
        return pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in columns], list(kinds))

    def tuples(rows: Iterator[tuple[int, int, int, bytes]]) -> Iterator[np.ndarray]:
        for _, count, size, packed in rows:
            raw = pa.decompress(packed, size, "zstd", asbytes=True)
            place = np.frombuffer(raw, _PLACE, count)
            yield _tuples(place, np.frombuffer(raw, np.uint8, offset=place.nbytes), window)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(x).to_pylist() for x in ("bucket", "strings", "raw_bytes", "packed"))))
        for number, bucket in groupby(rows, lambda row: row[0]):
            if number < 0:
                for _, count, size, packed in bucket:
                    yield spans(np.frombuffer(pa.decompress(packed, size, "zstd", asbytes=True), _PLACE, count))
                continue
            for runs in repeated_windows(with_common(by_suffix(blocks_of(tuples(bucket))), sorted_kind), window):
                yield spans(runs)

    return (packets.repartition(shards, "bucket").sortWithinPartitions("bucket")
            .mapInArrow(find, "_doc long, _text long, first long, end long"))


def _shards(spark: SparkSession, size: int) -> tuple[int, int]:
    """The number of tasks and of buckets for ``size`` bytes of text."""
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // SHARD_BYTES)
    return shards, max(2 * shards, min(size // BUCKET_BYTES, MOST_BUCKETS))


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(doc_id, n_bytes long, n_removed long, n_spans long, kept binary)`` for each
    row of ``docs`` (doc_id long, text).  ``kept`` has the bytes that stay; as a cut
    may fall within a character, they need not be valid UTF-8.

    A NULL text is empty, and texts shorter than ``window`` stay whole.  Rows
    that share a doc_id are texts of their own, equal ones included.
    """
    # Rows that share a doc_id but not their text have spans of their own.
    keyed = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(_NO_ID)).alias("_doc"),
                        F.xxhash64(F.coalesce("text", F.lit(""))).bitwiseAND(F.lit(0xFFFFFFFF)).alias("_text"))
    size = keyed.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards, buckets = _shards(docs.sparkSession, size)
    spans = (_spans(_packets(keyed.select("_doc", "_text", "text"), buckets, window), shards, window)
             .groupBy("_doc", "_text").agg(F.collect_list(F.struct("first", "end")).alias("spans")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sizes, removed, counts, kept = [], [], [], []
            for text, spans in zip(texts_of(batch.column("text")), batch.column("spans").to_pylist()):
                at, parts, count = 0, [], 0
                for first, end in sorted((span["first"], span["end"]) for span in spans or ()):
                    if first > at or not count:
                        parts.append(text[at:first])
                        count += 1
                    at = max(at, end)
                parts.append(text[at:])
                kept.append(b"".join(parts))
                sizes.append(len(text))
                removed.append(len(text) - len(kept[-1]))
                counts.append(count)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (sizes, removed, counts)), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (keyed.join(spans, ["_doc", "_text"], "left").select("doc_id", "text", "spans")
            .mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
