"""Each stage of the corpus pipeline does to what it is given what a plain version does."""

from __future__ import annotations

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from starmart.llm import jobs
from starmart.session import materialize
from tests.llm import test_decontaminate, test_line_dedup, test_simhash
from tests.llm.rows import documents
from tests.llm.test_toxicity import made_up_corpus

COMMON = "This invented line is found below several of the texts"
PASSAGE = " ".join(f"riddle{k}" for k in range(12))


def _corpus():
    """Made-up texts: some toxic, and planted copies, common lines and benchmark passages."""
    texts, labels = made_up_corpus(400)
    texts = dict(texts)
    for k in (3, 11, 19, 27, 35, 43):
        texts[k] += f"\n  {COMMON.upper()}\nend {k}"
    texts[51] += f" {PASSAGE}"
    texts[59] = f"{PASSAGE.title()}, {texts[59]}"
    texts |= {1000: texts[5], 1001: texts[5], 1002: texts[6] * 20, 1003: texts[6] * 20 + " changed", 1004: None, 1005: ""}
    return sorted(texts.items()), labels


def _rows(docs):
    return sorted((r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect())


def test_stages_equal_plain_versions(spark, scratch):
    texts, labels = _corpus()
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    items = [(1, PASSAGE), (2, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    stages, docs, found = dict(corpus_pipeline.STAGES), jobs.read(spark, scratch, "documents"), {}
    for name, stage in stages.items():
        docs = materialize(stage(spark, docs, scratch), f"test-{name}")
        if name != "packing":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
            found[name] = _rows(docs)

    toxic = {doc_id for doc_id, bad in labels if bad}
    kept = {doc_id for doc_id, _ in found["toxicity"]}
    assert len(toxic & kept) <= 0.03 * len(toxic) and len(kept) >= 0.99 * (len(texts) - len(toxic))

    lines = test_line_dedup.plain(found["toxicity"], 40, 5)
    assert sorted((str(doc_id), text) for doc_id, text in found["line_dedup"]) == [row[:2] for row in lines]
    assert sum(COMMON.upper() in text for _, text in found["line_dedup"]) == 1

    prints = [(doc_id, test_simhash.plain_fingerprint(text)) for doc_id, text in found["line_dedup"]]
    smallest = {least for _, _, least in test_simhash.plain_components(prints, 4)}
    assert found["near_dedup"] == [row for row in found["line_dedup"] if row[0] in smallest]
    assert not {1000, 1001, 1003, 1005} & smallest

    overlap = {int(row[0]) for row in test_decontaminate.plain(found["near_dedup"], items) if row[2]}
    assert overlap == {51, 59}
    assert found["decontamination"] == [row for row in found["near_dedup"] if row[0] not in overlap]

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = {(p["doc_id"], p["piece"]): (p["length"], p["ids_crc32"]) for p in docs.collect()}
    expected = {}
    for doc_id, text in found["decontamination"]:
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        first = len(ids) % 1024 or 1024
        for piece, part in enumerate([ids[:first], *(ids[k:k + 1024] for k in range(first, len(ids), 1024))]):
            expected[doc_id, piece] = len(part), zlib.crc32(np.array(part, "<u4").tobytes())
    assert pieces == expected
