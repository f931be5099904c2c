from __future__ import annotations

from starmart.llm import line_dedup
from tests.llm.rows import SCHEMA, documents, odd_texts, with_clashing_columns


def plain(texts, least_characters, least_documents):
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\v\f\r"))

    holders = {}
    for doc_id, text in texts:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(float("-inf") if doc_id is None else doc_id)
    out = []
    for doc_id, text in texts:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < least_characters or len(holders[key(x)]) < least_documents
                or (float("-inf") if doc_id is None else doc_id) == max(holders[key(x)])]
        out.append((str(doc_id), "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out)


def test_equals_plain_version(spark):
    texts = odd_texts() + [(100 + k, "\n".join(["short", *["é" * 40 + "ABC"] * k, "\f x" * 30, "end"])) for k in range(200)]
    for limits in ((40, 5), (1, 2)):
        found = line_dedup.drop_repeated_lines(documents(spark, texts), *limits, counts=True)
        assert sorted((str(r["doc_id"]), r["text"], r["n_lines"], r["n_dropped"]) for r in found.collect()) == plain(texts, *limits)


def test_keeps_columns_with_clashing_names(spark):
    docs = with_clashing_columns(documents(spark, odd_texts()))
    found = line_dedup.drop_repeated_lines(docs)
    assert found.columns == docs.columns and found.count() == docs.count()


def test_empty_table(spark):
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_join_of_a_very_common_line_is_split(spark):
    common = "a line that is found in nearly every document of the table"
    docs = spark.range(20_000).repartition(8).selectExpr(
        "id AS doc_id", f"concat('{common}\n', repeat(string(id % 4000), 30)) AS text")
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128KB",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2", "spark.sql.shuffle.partitions": "16"}
    before = {name: spark.conf.get(name) for name in small}
    try:
        for name, value in small.items():
            spark.conf.set(name, value)
        dropped = line_dedup.dropped_lines(docs)
        assert len(dropped.collect()) == 19_999
        assert "SortMergeJoin(skew=true)" in dropped._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
