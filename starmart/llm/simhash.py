"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A text's words are split at ASCII white space with A-Z lower-cased.  Every run
of ``SHINGLE`` words, joined by blanks, is hashed (XXH64, seed 42); a bit of
the fingerprint is 1 if it is set in over half of the hashes.  A text with
fewer words is one shingle; a NULL, empty or blank text has fingerprint 0.

Fingerprints within ``MAX_BITS`` bits are found by multi-index hashing.  Two
such fingerprints differ in at most half as many bits in one of their two
32-bit segments.  Each side enumerates its segment with no or one bit flipped,
so two segments up to two bits apart meet in a bucket; the whole distance is
then verified.  Buckets hold distinct fingerprints only, so exact copies cost
nothing there, and a bucket yields links that connect its fingerprints instead
of all its pairs.  A bucket with more than ``BUCKET_ROWS`` fingerprints isn't
compared as a whole: its rows are dealt into finer buckets in the same way, by
two parts of the other segment.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrow_text import texts_of
from starmart.llm.components import connected_components
from starmart.session import materialize

SHINGLE = 4
MAX_BITS = 4
BUCKET_ROWS = 20_000
#: Buckets up to this size are compared by shifted copies of the whole batch.
SMALL_BUCKET = 8


def fingerprint(text: bytes) -> int:
    """The signed 64-bit fingerprint of one text in UTF-8."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = (map(b" ".join, zip(*(words[k:] for k in range(SHINGLE)))) if len(words) >= SHINGLE
                else [b" ".join(words)])
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        block = hashes[k:k + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_hash long, fingerprint long)`` for each row of ``docs``."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([fingerprint(x) for x in texts_of(batch.column("text"))], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), found],
                                             ["doc_id", "text_hash", "fingerprint"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        each, "doc_id long, text_hash long, fingerprint long")


def _balls(segment: Column, bits: int) -> Column:
    """The segment's value itself and with each of its ``bits`` bits flipped."""
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << k).cast("long") for k in range(bits)))
    return F.transform(flips, lambda flip: segment.bitwiseXOR(flip))


def _bits(value: Column, first: int, count: int) -> Column:
    return F.shiftrightunsigned(value, first).bitwiseAND(F.lit((1 << count) - 1).cast("long"))


def _in_buckets(rows: DataFrame, first: int, bits: int, within: list[str]) -> DataFrame:
    """``rows`` once for each value in the ball of the segment at bit ``first``."""
    ball = rows.select(*within, "fingerprint", F.explode(_balls(_bits(F.col("fingerprint"), first, bits), bits)).alias("value"))
    key = F.col("value") + F.lit(first << 32) if not within else F.xxhash64(*within, F.lit(first), "value")
    return ball.select(key.alias("bucket"), "fingerprint")


def _connect(members: np.ndarray, max_bits: int) -> Iterable[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected among ``members``: each one reached
    is compared with those not yet reached only."""
    left, reached = members, []
    while len(left):
        if not reached:
            reached.append(left[0])
            left = left[1:]
        one = reached.pop()
        near = np.bitwise_count(left ^ one) <= max_bits
        if near.any():
            found = left[near]
            yield np.full(len(found), one), found
            reached.extend(found)
            left = left[~near]


def _links_of(bucket: np.ndarray, members: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links within whole buckets; rows are sorted by bucket."""
    first = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
    size = np.diff(np.append(first, len(bucket)))
    links = []
    for k in np.flatnonzero(size > SMALL_BUCKET):
        links += _connect(members[first[k]:first[k] + size[k]], max_bits)
    small = np.repeat((size > 1) & (size <= SMALL_BUCKET), size)
    bucket, members = bucket[small], members[small]
    for shift in range(1, min(SMALL_BUCKET, len(bucket))):
        a, b = members[:-shift], members[shift:]
        near = (bucket[:-shift] == bucket[shift:]) & (np.bitwise_count(a ^ b) <= max_bits)
        links.append((a[near], b[near]))
    return links


def _link_buckets(rows: DataFrame, max_bits: int, bucket_rows: int | None) -> DataFrame:
    """``(a, b, bucket)``: links between fingerprints a and b that share a
    bucket.  Members of a bucket over ``bucket_rows`` come back unlinked, as a,
    with the bucket set."""

    def emit(a: np.ndarray, b: np.ndarray | None, bucket: np.ndarray | None) -> pa.RecordBatch:
        none = pa.nulls(len(a), pa.int64())
        return pa.RecordBatch.from_arrays(
            [pa.array(a.view(np.int64)), none if b is None else pa.array(b.view(np.int64)),
             none if bucket is None else pa.array(bucket)], ["a", "b", "bucket"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, members, too_large = np.zeros(0, np.int64), np.zeros(0, np.uint64), None
        for batch in _with_end(batches):
            if batch is not None:
                bucket = np.concatenate((bucket, batch.column("bucket").to_numpy(zero_copy_only=False)))
                members = np.concatenate((members, batch.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)))
            if not len(bucket):
                continue
            if too_large is not None:
                rest = int(np.searchsorted(bucket, too_large, "right"))
                yield emit(members[:rest], None, bucket[:rest])
                bucket, members = bucket[rest:], members[rest:]
                if not len(bucket):
                    continue
            # The last bucket may go on in the next batch.
            whole = len(bucket) if batch is None else int(np.searchsorted(bucket, bucket[-1]))
            if whole:
                sizes = np.unique(bucket[:whole], return_counts=True)
                large = sizes[0][sizes[1] > bucket_rows] if bucket_rows else sizes[0][:0]
                refine = np.isin(bucket[:whole], large)
                if refine.any():
                    yield emit(members[:whole][refine], None, bucket[:whole][refine])
                found = _links_of(bucket[:whole][~refine], members[:whole][~refine], max_bits)
                if found:
                    pairs = np.unique(np.stack([np.concatenate(x) for x in zip(*found)], axis=1), axis=0)
                    yield emit(pairs[:, 0].copy(), pairs[:, 1].copy(), None)
                bucket, members = bucket[whole:], members[whole:]
            too_large = None
            if bucket_rows and len(bucket) > bucket_rows:
                yield emit(members, None, bucket)
                too_large, bucket, members = bucket[-1], bucket[:0], members[:0]

    return (rows.repartition("bucket").sortWithinPartitions("bucket", "fingerprint")
            .mapInArrow(link, "a long, b long, bucket long"))


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints reachable from each other
    in steps of at most ``max_bits`` (0 to 5) bits.

    ``distinct`` has each fingerprint once.
    """
    if not 0 <= max_bits <= 5:
        raise ValueError("two segments with one flipped bit on each side cover at most 5 bits")
    halves = _in_buckets(distinct, 0, 32, []).unionByName(_in_buckets(distinct, 32, 32, []))
    found = materialize(_link_buckets(halves, max_bits, bucket_rows), "simhash-links")
    links = found.filter("b IS NOT NULL").select("a", "b")
    large = found.filter("b IS NULL").select("bucket", F.col("a").alias("fingerprint"))
    if large.isEmpty():
        return links
    # Keys of the low segment lie below 2**32; these buckets are refined by the high one.
    by_low = F.col("bucket") < F.lit(1 << 32)
    finer = None
    for rows, other in ((large.filter(by_low), 32), (large.filter(~by_low), 0)):
        for first in (other, other + 16):
            part = _in_buckets(rows, first, 16, ["bucket"])
            finer = part if finer is None else finer.unionByName(part)
    return links.unionByName(_link_buckets(finer, max_bits, None).select("a", "b"))


def near_duplicates(docs: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, text_hash, fingerprint, root, component_id)`` for each row of
    ``docs`` (doc_id long, text).

    ``component_id`` is the smallest doc_id reachable over near fingerprints,
    and ``root`` the smallest fingerprint.  A row without doc_id is linked like
    any other but never names a component.
    """
    prints = materialize(fingerprints(docs), "simhash-fingerprints")
    # The smallest id of each distinct fingerprint, and then of each component.
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    roots = connected_components(near_links(classes.select("fingerprint"), max_bits))
    joined = classes.join(roots, classes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    named = joined.groupBy("root").agg(F.min("least").alias("component_id"))
    # Stored, so that the join with a very common fingerprint's rows can be split.
    classes = materialize(joined.join(named, "root").select("fingerprint", "root", "component_id"), "simhash-classes")
    return prints.join(classes, "fingerprint").select("doc_id", "text_hash", "fingerprint", "root", "component_id")


def keep_one_of_each(docs: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``docs`` of each group of near duplicates, with all its columns.

    That with the smallest doc_id stays; one without doc_id only if its whole
    group has none.  A row that is repeated stays once.
    """
    row = [F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"), F.col("text_hash")]
    rows = near_duplicates(docs, max_bits).groupBy("root", *row).agg(F.count("*").alias("copies"))
    kept = materialize(rows.groupBy("root").agg(F.min(F.struct("unnamed", "doc_id", "text_hash", "copies")).alias("kept"))
                       .select("kept.*"), "simhash-kept")

    def stay(chosen: DataFrame) -> DataFrame:
        return docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["doc_id"]) & (F.xxhash64(docs["text"]) == chosen["text_hash"]),
                         "left_semi")

    repeated = kept.filter("copies > 1")
    if repeated.isEmpty():
        return stay(kept)
    return stay(kept.filter("copies = 1")).unionByName(stay(repeated).dropDuplicates(["doc_id", "text"]))
