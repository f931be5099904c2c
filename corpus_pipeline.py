"""Clean a corpus and pack it for training.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, source_dir)``
and returns the documents it keeps, with all their columns; the last returns
the packed pieces.  ``run`` applies them to the ``documents`` table of a
folder, writing what each step returns to the shared checkpoint folder, from
which the next one reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import decontaminate, jobs, line_dedup, packing, simhash, toxicity
from starmart.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that a classifier trained on the folder's labels finds toxic go."""
    return toxicity.remove_toxic(docs, toxicity.train(docs, jobs.read(spark, source_dir, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Long lines found in many documents stay in one of them only."""
    kept = line_dedup.drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return simhash.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that repeat a passage of the folder's benchmark go."""
    return decontaminate.remove_contaminated(docs, jobs.read(spark, source_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The remaining documents' tokens in sequences of 1024."""
    return packing.pack(docs, jobs.tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    docs = jobs.read(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, source_dir), f"corpus-{name}")
    return docs
