"""Lines that many documents repeat, kept in one document only.

A text is split at ``\\n``.  A line's key is the line without ASCII white space
at both ends and with A-Z lower-cased.  Keys of at least ``LEAST_CHARACTERS``
code points found in at least ``LEAST_DOCUMENTS`` documents lose their lines in
all documents but the one with the largest doc_id.

Only hashes of lines are shuffled.  They are range-partitioned by key and
sorted by document and position, so that the first row of a key is the
occurrence to keep and the others stream past it.  A key's rows are cut into
``SLICES`` slices by document, and the slices' first rows are merged afterwards,
so a line found in a large share of all documents is spread over many tasks.
What comes back to a document is a bitmap of its dropped lines: 64 lines a
word, words without a dropped line left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.sql_text import BLANKS, ascii_lower
from starmart.session import materialize

LEAST_CHARACTERS = 40
LEAST_DOCUMENTS = 5
SLICES = 64
_NO_ID = -(1 << 63)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _row_key(doc_id: Column, text: Column) -> list[Column]:
    """Rows that share a doc_id but not their text have bitmaps of their own; a
    missing doc_id is the smallest."""
    return [F.coalesce(doc_id, F.lit(_NO_ID)).alias("_doc"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("_text")]


def dropped_lines(docs: DataFrame, least_characters: int = LEAST_CHARACTERS,
                  least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``(_doc, _text, dropped map<int, long>)`` for each document (doc_id long,
    text) that loses lines: line ``64 * k + i`` goes if bit ``i`` of word ``k``
    is set."""
    key = ascii_lower(F.col("line"))
    hashes = materialize(
        docs.select(*_row_key(F.col("doc_id"), F.col("text")),
                    F.posexplode(_lines(F.col("text"))).alias("position", "line"))
        .withColumn("line", F.btrim("line", F.lit(BLANKS)))
        .filter(F.char_length("line") >= least_characters)
        .select("_doc", "_text", "position", F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2"),
                F.pmod(F.xxhash64("_doc"), F.lit(SLICES)).cast("int").alias("slice")), "line-hashes")
    in_slice = Window.partitionBy("h1", "h2", "slice").orderBy(F.desc("_doc"), "position")
    first = (hashes.select("h1", "h2", "slice", "_doc", "position").repartitionByRange("h1", "h2", "slice")
             .withColumn("before", F.lag("_doc").over(in_slice))
             .filter("before IS NULL OR before <> _doc"))
    # A join with a stored table, unlike one with an aggregate, can be split where a line is very common.
    repeated = materialize(
        first.groupBy("h1", "h2").agg(F.max("_doc").alias("holder"), F.count("*").alias("documents"))
        .filter(F.col("documents") >= least_documents).drop("documents"), "repeated-lines")
    words = (hashes.join(repeated, ["h1", "h2"]).filter("_doc <> holder")
             .groupBy("_doc", "_text", F.expr("position div 64").cast("int").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, position % 64)")).alias("bits")))
    return words.groupBy("_doc", "_text").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def drop_repeated_lines(docs: DataFrame, least_characters: int = LEAST_CHARACTERS,
                        least_documents: int = LEAST_DOCUMENTS, counts: bool = False) -> DataFrame:
    """``docs`` with each text's remaining lines joined by ``\\n``, and with
    ``counts`` also ``n_lines`` (before) and ``n_dropped``.

    A NULL or empty text is one empty line and comes back as an empty text.
    """
    lost = dropped_lines(docs, least_characters, least_documents)
    lines = docs.select(F.struct("*").alias("row"), *_row_key(F.col("doc_id"), F.col("text"))).join(
        lost, ["_doc", "_text"], "left").select("row", "dropped", _lines(F.col("row.text")).alias("lines"))
    kept = lines.withColumn("kept", F.expr(
        "CASE WHEN dropped IS NULL THEN lines ELSE "
        "filter(lines, (line, i) -> getbit(coalesce(dropped[int(i div 64)], 0L), i % 64) = 0) END"))
    row = kept.select(F.col("row").withField("text", F.array_join("kept", "\n")).alias("row"),
                      F.size("lines").cast("long").alias("n_lines"),
                      (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"))
    return row.select("row.*", "n_lines", "n_dropped") if counts else row.select("row.*")
