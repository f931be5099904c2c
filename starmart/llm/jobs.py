"""The corpus operators applied to the tables of a folder.

Every job takes a session and the folder that holds ``documents.parquet``,
``labels.parquet``, ``benchmark.parquet`` and ``conversations.parquet``, works
on whole tables and texts, and returns a row per document (or as stated).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    chat,
    decontaminate,
    exact_dedup,
    language_id,
    line_dedup,
    packing,
    passage_dedup,
    repeated_bytes,
    sharding,
    simhash,
    toxicity,
)
from starmart.session import new_work_dir

SHARDS = 40


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def _fold(doc_id: Column, folds: int) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest doc_id of its group
    of near duplicates."""
    found = simhash.near_duplicates(read(spark, source_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's toxicity score; a fifth of the labels, by doc_id, is held
    out from training, so that the scores there can be evaluated."""
    docs = read(spark, source_dir, "documents")
    labels = read(spark, source_dir, "labels").filter(_fold(F.col("doc_id"), 5) != 0)
    scores = toxicity.score(docs, toxicity.train(docs, labels))
    return scores.select("doc_id", (_fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many lines each document has and loses as repeats, and a digest of
    what it keeps."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    kept = line_dedup.drop_repeated_lines(docs, counts=True)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's words within benchmark passages and the items they are from."""
    found = decontaminate.find_overlap(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))
    hit = decontaminate.hit_words()
    return found.select("doc_id", F.col("n_words").cast("long"), hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in sequences of 1024 tokens."""
    return packing.pack(read(spark, source_dir, "documents"), tokenizer_file())


def languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's language; a quarter of the documents, by doc_id, is held
    out from training, so that the predictions there can be evaluated."""
    docs = read(spark, source_dir, "documents")
    held_out = _fold(F.col("doc_id"), 4) == 2
    found = language_id.identify(docs, language_id.train(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which of the documents with equal texts stays, for each document."""
    found = exact_dedup.find_copies(read(spark, source_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's shard of 40 with nearly equal bytes, and its place there."""
    found = sharding.shard_records(read(spark, source_dir, "documents"), SHARDS, new_work_dir(spark, "slot-maps"))
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
                        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def chat_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each logged conversation that is no prefix of another one, as chat text."""
    return chat.format_conversations(read(spark, source_dir, "conversations"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words each document has and loses as passages of earlier
    documents, and a digest of what it keeps."""
    found = passage_dedup.remove_repeated_passages(read(spark, source_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many bytes each document has and loses as strings of 200 bytes that
    occur elsewhere too, and a digest of what it keeps."""
    found = repeated_bytes.remove_repeated_bytes(read(spark, source_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
