"""Exact copies of documents, of which one stays.

Texts are equal when they are identical after lower-casing A-Z; NULL counts as
empty.  Only SHA-256 digests are compared and shuffled.

A text copied very often would send all its rows to one task.  Misra-Gries
summaries, one for each task and then merged, find every digest that makes up
more than ``1.5 / FREQUENT`` of the rows.  At most ``FREQUENT`` digests can
pass, so their winners, counted exactly in a second pass, are broadcast and
their copies are settled where they lie.  All other digests are shuffled.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.arrow_text import texts_of
from starmart.session import materialize

FREQUENT = 1000


def digests(docs: DataFrame) -> DataFrame:
    """``(doc_id, row, digest)``; ``row`` tells equal rows apart."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            found = [hashlib.sha256(text.lower()).digest() for text in texts_of(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(range(row, row + len(batch)), pa.int64()),
                                              pa.array(found, pa.binary())], ["doc_id", "row", "digest"])
            row += len(batch)

    return docs.select("doc_id", "text").mapInArrow(each, "doc_id long, row long, digest binary")


def frequent_digests(rows: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """At most ``frequent`` digests, with all that more than ``1.5 / frequent``
    of the rows have."""
    counters = 2 * frequent

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            counts.update(batch.column("digest").to_pylist())
            if len(counts) > counters:
                # What Misra-Gries takes off every counter when none is free.
                less = counts.most_common(counters + 1)[-1][1]
                counts = Counter({digest: n - less for digest, n in counts.items() if n > less})
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                                         ["digest", "at_least"])

    return (rows.select("digest").mapInArrow(summarize, "digest binary, at_least long")
            .groupBy("digest").agg(F.sum("at_least").alias("at_least"))
            .filter(F.col("at_least") > rows.count() / frequent).select("digest"))


def find_copies(docs: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """``(doc_id, keep_id, group_size long, kept boolean, digest binary)`` for
    each row of ``docs`` (doc_id, text).

    Of equal texts the row with the largest doc_id stays, which is ``keep_id``;
    a missing doc_id is the smallest, and of rows that are equal in doc_id too
    one stays.
    """
    rows = materialize(digests(docs), "text-digests")
    last, size = F.max(F.struct("doc_id", "row")), F.count("*")
    # Past this bound on its rows, the list of winners can't grow with the data.
    often = frequent_digests(rows, frequent)
    winners = materialize(rows.join(F.broadcast(often), "digest").groupBy("digest").agg(
        last.alias("last"), size.alias("group_size")), "frequent-digests")
    settled = rows.join(F.broadcast(winners), "digest", "left")
    same = Window.partitionBy("digest")
    others = (settled.filter("last IS NULL").select("digest", "doc_id", "row")
              .select("digest", "doc_id", "row", last.over(same).alias("last"), size.over(same).alias("group_size")))
    return settled.filter("last IS NOT NULL").unionByName(others).select(
        "doc_id", F.col("last.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("last.row")).alias("kept"), "digest")
