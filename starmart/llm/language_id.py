"""Language identification by cross-parsing entropy.

For each language a suffix automaton holds every substring of a sample of ``SAMPLE``
labelled texts.  A text is parsed from left to right into the longest phrases
that occur in the sample.  Text in the sample's language needs few phrases.
With ``n`` characters, ``c`` phrases and a sample of ``m`` characters, the
cross-entropy estimate is ``c * log2(m) / n`` bits a character; the language
with the lowest one wins.

Texts are lower-cased, and all that lies between letters counts as one blank.
Whole texts are parsed, in blocks of ``BLOCK`` characters that all advance
together; a block's end also ends a phrase, for every language alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.arrow_text import slices
from starmart.llm.suffix_automaton import Automata

BLOCK = 256
UNKNOWN = "und"
_CODE_POINTS = 0x110000


#: Labelled texts that each language is learned from; they are read whole.
SAMPLE = 60


def _letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the lower-cased texts with 0 for a run of other
    characters, and each text's offset."""
    lowered = [text.lower() for text in texts]
    points = np.frombuffer("".join(lowered).encode("utf-32-le", "replace"), np.uint32)
    text = np.repeat(np.arange(len(texts)), [len(x) for x in lowered])
    letter = _is_letter()[points]
    kept = letter | np.concatenate(([True], letter[:-1] | (text[1:] != text[:-1])))[:len(points)]
    points, text = np.where(letter, points, 0)[kept], text[kept]
    return points, np.searchsorted(text, np.arange(len(texts) + 1))


_LETTERS: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    """A table over all code points, made once in each process."""
    if not _LETTERS:
        _LETTERS.append(np.fromiter((chr(k).isalpha() for k in range(_CODE_POINTS)), bool, _CODE_POINTS))
    return _LETTERS[0]


class Model:
    """The samples by language; automata are built where they are used."""

    def __init__(self, samples: dict[str, list[str]]):
        self.languages = sorted(samples)
        self.samples = [sorted(samples[x]) for x in self.languages]

    def __getstate__(self) -> dict:
        return {"languages": self.languages, "samples": self.samples}

    @cached_property
    def _automata(self) -> tuple[np.ndarray, Automata, np.ndarray]:
        """Symbols by code point, all automata, and each language's bits a phrase."""
        points = [_letters(texts)[0] for texts in self.samples]
        known = np.unique(np.concatenate([np.zeros(1, np.uint32), *points]))
        # The last symbol stands for letters that no sample has.
        symbol = np.full(_CODE_POINTS, len(known), np.int32)
        symbol[known] = np.arange(len(known))
        automata = Automata([symbol[sample].tolist() for sample in points], len(known) + 1)
        return symbol, automata, np.log2([max(2, len(x)) for x in points])

    def bits(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits a character by text and language, and which texts have letters."""
        points, offsets = _letters(texts)
        has_letters = np.zeros(len(texts), bool)
        has_letters[np.repeat(np.arange(len(texts)), np.diff(offsets))[points > 0]] = True
        phrases = np.zeros((len(texts), len(self.languages)))
        if not self.languages or not len(points):
            return phrases, has_letters
        symbol, automata, phrase_bits = self._automata
        starts = automata.starts
        blocks = -(-np.diff(offsets) // BLOCK)
        text = np.repeat(np.arange(len(texts)), blocks)
        number = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        first = offsets[text] + number * BLOCK
        length = np.minimum(offsets[text + 1] - first, BLOCK)
        order = np.argsort(-length, kind="stable")
        text, first, length = text[order], first[order], length[order]
        symbols = symbol[points]
        state = np.repeat(starts[:, None], len(text), axis=1)
        count = np.ones((len(starts), len(text)), np.int64)
        for k in range(int(length[0])):
            going = int(np.searchsorted(-length, -k))  # the blocks with over k characters
            now = symbols[first[:going] + k]
            found = automata.step(state[:, :going], now)
            ended = found < 0
            count[:, :going] += ended
            # A phrase that ends here is followed by one that starts here.
            again = automata.from_start[:, now]
            state[:, :going] = np.where(ended, np.where(again < 0, starts[:, None], again), found)
        for k in range(len(starts)):
            phrases[:, k] = np.bincount(text, count[k], minlength=len(texts))
        return phrases * phrase_bits / np.maximum(1, np.diff(offsets))[:, None], has_letters


def train(docs: DataFrame, documents: int = SAMPLE) -> Model:
    """Learn from ``docs`` (doc_id, text, lang); rows without a text or lang are
    ignored.  Reads ``documents`` whole texts of each language, chosen by a hash of
    doc_id."""
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = (docs.filter("lang IS NOT NULL AND length(text) > 0").select("doc_id", "lang").withColumn("place", place)
              .filter(F.col("place") <= documents).select("doc_id", "lang").distinct())
    samples: dict[str, list[str]] = {}
    # At most ``documents`` ids for each language.
    for lang, text in docs.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"]).select("lang", "text").collect():
        if text:
            samples.setdefault(lang, []).append(text)
    return Model(samples)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, lang_pred string, score double)`` for each row of ``docs``
    (doc_id, text).

    ``score`` is how much lower the winner's entropy is than the next best
    one's, from 0 (a tie, which the first name wins) to 1.  A text that is NULL
    or has no letter is ``und`` with score 0, like any text when no language
    was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            names = np.array([*shared.value.languages, UNKNOWN], object)
            bits, known = shared.value.bits([x or "" for x in batch.column("text").to_pylist()])
            known &= len(names) > 1
            best = np.where(known, bits.argmin(axis=1) if len(names) > 1 else 0, len(names) - 1)
            ranked = np.sort(np.concatenate((bits, np.full((len(bits), 2), np.inf)), axis=1), axis=1)
            score = np.where(known, 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1e-9), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(each, "doc_id long, lang_pred string, score double")
