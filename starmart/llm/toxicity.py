"""Toxicity scores from confirmed toxic texts and unlabelled text.

Only toxic documents are confirmed one by one; everything else is unlabelled
and holds toxic texts too.  Non-negative positive-unlabelled learning corrects
for them with the class prior ``p``, the share of toxic texts: with ``f`` the
score and ``l`` the logistic loss, the risk is

    p * mean over toxic l(f, toxic)
      + max(0, mean over unlabelled l(f, clean) - p * mean over toxic l(f, clean)).

The second part estimates the loss on clean texts.  It can't be below zero in
truth, so a step that finds it there leaves that part out.

A text's features are its 5-byte character n-grams and its whole words,
lower-cased and with other ASCII characters as blanks, hashed into
``2**HASH_BITS`` weights.  N-grams find insults in any ending; words find those
that differ from harmless words by their ending only.  Each feature counts by
the square of its log ratio between toxic and unlabelled texts, so that a few
examples are enough to learn a telling word.  Several linear classifiers are
trained in parallel tasks, each on unlabelled texts of its own, and averaged.

Training reads a bounded sample of documents (``Sample``), scoring every one, and
both read whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrow_text import ASCII_LOWER, slices, text_bytes, word_bounds, word_hashes

#: The upper half of the weights is for words, the lower one for n-grams.
HASH_BITS = 21
GRAM = 5
#: Text whose n-grams are counted at once; each byte takes about 60 bytes meanwhile.
SLICE_BYTES = 1 << 20
#: Features that a training step takes at once.
BLOCK = 1 << 20
STEPS = 60
LEARNING_RATE = 0.5
#: Keeps weights small.
DECAY = 1e-5
#: N-grams and words found in fewer toxic examples and in fewer unlabelled texts
#: have no weight: they would let the classifier learn single texts by heart.
LEAST_TEXTS = 5

#: Lower-cased bytes, with ASCII characters that are no letters or digits as blanks.
_FOLDED = np.array([b if b >= 128 or chr(b).isalnum() else 32 for b in ASCII_LOWER], np.uint8)
_IN_WORD = _FOLDED != 32


@dataclass(frozen=True)
class Sample:
    """Bounds of the training data, as expected numbers of documents."""

    toxic: int = 2000
    unlabelled: int = 18_000
    classifiers: int = 3


@dataclass(frozen=True)
class Model:
    """Linear weights by hashed n-gram.  ``weights`` is None when there was no
    toxic example to learn from; every text then scores 0."""

    weights: np.ndarray | None
    bias: float = 0.0

    def score(self, column: pa.Array) -> np.ndarray:
        """The probability of being toxic, 0 to 1, for each text."""
        if self.weights is None:
            return np.zeros(len(column))
        row, gram, value = features(column)
        margin = self.bias + np.bincount(row, value * self.weights[gram], minlength=len(column))
        return _sigmoid(margin)


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, gram, value)`` triples in row order: the log of one plus the
    count of each n-gram and word, scaled so that a row's n-grams and its words
    have the same length, together 1."""
    empty, blank = pa.scalar(b"", pa.large_binary()), pa.scalar(b" ", pa.large_binary())
    column = pc.binary_join_element_wise(empty, column.cast(pa.large_binary()).fill_null(b""), blank)
    data, offsets = text_bytes(column)
    windows = len(data) - GRAM + 1
    if windows <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    folded = _FOLDED[data]
    packed = np.zeros(windows, np.uint64)
    for k in range(GRAM):
        packed = (packed << np.uint64(8)) | folded[k:k + windows].astype(np.uint64)
    gram = (packed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(65 - HASH_BITS)
    row = np.repeat(np.arange(len(column)), np.diff(offsets))[:windows]
    inside = np.arange(windows) + GRAM <= offsets[row + 1]
    starts, ends, words = word_bounds(folded, offsets, _IN_WORD)
    word = (word_hashes(folded, starts, ends) >> np.uint64(65 - HASH_BITS)).astype(np.int64) | 1 << (HASH_BITS - 1)
    key = np.sort(np.concatenate(((row[inside] << HASH_BITS) | gram[inside].astype(np.int64),
                                  (np.repeat(np.arange(len(column)), np.diff(words)) << HASH_BITS) | word)))
    if not len(key):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
    value = np.log1p(np.diff(np.append(first, len(key))))
    row, gram = key[first] >> HASH_BITS, key[first] & ((1 << HASH_BITS) - 1)
    kind = 2 * row + (gram >> (HASH_BITS - 1))
    length = np.sqrt(2 * np.bincount(kind, value * value))
    return row, gram, value / length[kind]


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -40, 40)))


def _blocks(grams: list[np.ndarray]) -> Iterator[slice]:
    """Runs of texts with about ``BLOCK`` features together."""
    block = np.cumsum([len(x) for x in grams]) // BLOCK
    edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(grams)]
    return map(slice, edges[:-1], edges[1:])


def fit(toxic: np.ndarray, grams: list[np.ndarray], values: list[np.ndarray], prior: float) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the risk above, by Adam with a step size
    falling to zero.  ``grams`` and ``values`` are each text's features."""
    n_toxic, n_other = max(1, toxic.sum()), max(1, (~toxic).sum())
    in_toxic, in_other = np.zeros((2, 1 << HASH_BITS), int)
    for rows in _blocks(grams):
        gram, of_toxic = np.concatenate(grams[rows]), np.repeat(toxic[rows], [len(x) for x in grams[rows]])
        in_toxic += np.bincount(gram[of_toxic], minlength=1 << HASH_BITS)
        in_other += np.bincount(gram[~of_toxic], minlength=1 << HASH_BITS)
    used = np.flatnonzero((in_toxic >= LEAST_TEXTS) | (in_other >= LEAST_TEXTS))
    ratio = np.log((in_toxic[used] + 1) / (n_toxic + 2)) - np.log((in_other[used] + 1) / (n_other + 2))
    telling = (ratio * ratio).astype(np.float32)
    column = np.full(1 << HASH_BITS, -1, np.int32)
    column[used] = np.arange(len(used))
    blocks = []
    for rows in _blocks(grams):
        gram = column[np.concatenate(grams[rows])]
        row = np.repeat(np.arange(rows.stop - rows.start, dtype=np.int32), [len(x) for x in grams[rows]])
        has_weight = gram >= 0
        gram = gram[has_weight]
        blocks.append((rows, row[has_weight], gram, np.concatenate(values[rows])[has_weight] * telling[gram]))
    solution, mean, square = np.zeros((3, len(used) + 1))  # the last weight is the bias
    for step in range(1, STEPS + 1):
        margin = np.full(len(toxic), solution[-1])
        for rows, row, gram, value in blocks:
            margin[rows] += np.bincount(row, value * solution[gram], minlength=rows.stop - rows.start)
        loss_if_clean = np.logaddexp(0, margin)
        clean_risk = loss_if_clean[~toxic].sum() / n_other - prior * loss_if_clean[toxic].sum() / n_toxic
        probability = _sigmoid(margin)
        slope = np.where(toxic, prior / n_toxic, 0) * (probability - 1)
        if clean_risk >= 0:
            slope += np.where(toxic, -prior / n_toxic, 1 / n_other) * probability
        gradient = DECAY * solution
        gradient[-1] = slope.sum()
        for rows, row, gram, value in blocks:
            gradient[:-1] += np.bincount(gram, value * slope[rows][row], minlength=len(used))
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        rate = LEARNING_RATE * (1 - (step - 1) / STEPS)
        solution -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(1 << HASH_BITS, np.float32)
    weights[used] = solution[:-1] * telling
    return weights, float(solution[-1])


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces each text by its features, as bytes."""
    for batch in slices(batches, "text", SLICE_BYTES):
        row, gram, value = features(batch.column("text"))
        ends = pa.py_buffer((4 * np.searchsorted(row, np.arange(len(batch) + 1))).astype(np.int32))
        columns = [pa.Array.from_buffers(pa.binary(), len(batch), [None, ends, pa.py_buffer(x)])
                   for x in (gram.astype("<i4"), value.astype("<f4"))]
        yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in ("digest", "positive", "bag")), *columns],
                                         ["digest", "positive", "bag", "grams", "amounts"])


def _part_of(docs: DataFrame, rows: int, total: int) -> DataFrame:
    """About ``rows`` of ``total`` rows, the same ones in every run."""
    most = 1 << 30
    return docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(most)) < int(most * min(1.0, rows / max(1, total))))


def train(docs: DataFrame, labels: DataFrame, sample: Sample = Sample()) -> Model:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    Rows of ``labels`` with a NULL are ignored.  The class prior is the share
    of toxic rows in ``labels``; labels of clean rows have no other use.
    """
    labels = labels.select("doc_id", "toxic").dropna()
    known, toxic = labels.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not toxic:
        return Model(None)
    docs = docs.select("doc_id", "text")
    total = docs.count()
    positives = _part_of(labels.filter("toxic = 1"), sample.toxic, toxic).select("doc_id").distinct()
    bag = F.pmod(F.xxhash64(F.lit("bag"), "doc_id"), F.lit(sample.classifiers)).cast("int")
    examples = docs.join(F.broadcast(positives), "doc_id").withColumn("positive", F.lit(True))
    others = _part_of(docs, sample.unlabelled, total).withColumn("positive", F.lit(False))
    # Each text is read once, where it is stored; only its features travel.
    rows = (examples.unionByName(others).select(F.xxhash64("text").alias("digest"), "positive", bag.alias("bag"), "text")
            .mapInArrow(_featured, "digest long, positive boolean, bag int, grams binary, amounts binary")
            .withColumn("bag", F.explode(F.when(F.col("positive"), F.sequence(F.lit(0), F.lit(sample.classifiers - 1)))
                                         .otherwise(F.array("bag")))))
    prior = toxic / known

    def fit_bag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, positive, grams, values = [], [], [], []
        for batch in batches:
            digest += batch.column("digest").to_pylist()
            positive += batch.column("positive").to_pylist()
            grams += [np.frombuffer(x.as_buffer(), "<i4") for x in batch.column("grams")]
            values += [np.frombuffer(x.as_buffer(), "<f4") for x in batch.column("amounts")]
        # Sums of floats depend on the order, and rows arrive in any.
        order = np.lexsort((digest, positive))
        weights, bias = fit(np.array(positive, bool)[order], [grams[k] for k in order], [values[k] for k in order], prior)
        yield pa.RecordBatch.from_arrays([pa.array([weights.astype("<f4").tobytes()]), pa.array([bias])], ["weights", "bias"])

    fitted = rows.groupBy("bag").applyInArrow(fit_bag, "weights binary, bias double").collect()
    if not fitted:
        return Model(None)
    return Model(np.mean([np.frombuffer(r["weights"], "<f4") for r in fitted], axis=0),
                 float(np.mean([r["bias"] for r in fitted])))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score (0 to 1, higher: likelier toxic) for each row of
    ``docs``.  A NULL or empty text is scored like a text without any n-gram."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            scores = pa.array(model.score(batch.column("text")), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(score_batches, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def remove_toxic(docs: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` scoring below ``threshold``, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            yield batch.filter(pa.array(model.score(batch.column("text")) < threshold))

    return docs.mapInArrow(keep, docs.schema)
