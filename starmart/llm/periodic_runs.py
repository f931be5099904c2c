"""Stretches of a text that repeat themselves: periodic runs of words.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q``
apart are equal) that is at least ``LEAST`` words and two periods long, and that
no neighbouring word extends.  All runs of a text are found exactly, whatever
their period.

A suffix automaton of the words links each state to that of its longest suffix
which occurs elsewhere too.  Along the links from a state to the root, each part
of the path has the place where its suffixes last ended.  With each appended word
the path from its state is exposed, as in a link-cut tree, and recoloured with
the new place.  A part whose last place lies no further back than its suffixes
are long gives a square, which is extended to its run.

Words of a run occur twice within groups of ``LEAST // 2`` words.  Stretches
without such groups can't hold a run, so only the others enter an automaton.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.arrow_text import WHITE_SPACE, slices, table_of, text_bytes, texts_of, word_bounds, word_hashes

LEAST = 12
_IN_WORD = table_of(WHITE_SPACE)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """``(links, lengths, ends)``: each state's suffix link and longest string, and
    the state of each prefix.  State 0 is the root."""
    links, lengths, steps, ends, last = [0], [0], [{}], [], 0
    for word in words:
        state = len(links)
        links.append(0)
        lengths.append(lengths[last] + 1)
        steps.append({})
        at, last = last, state
        while word not in steps[at]:
            steps[at][word] = state
            if not at:
                break
            at = links[at]
        else:
            target = steps[at][word]
            if lengths[target] == lengths[at] + 1:
                links[state] = target
            else:
                copy = len(links)
                links.append(links[target])
                lengths.append(lengths[at] + 1)
                steps.append(steps[target].copy())
                links[target] = links[state] = copy
                while steps[at].get(word) == target:
                    steps[at][word] = copy
                    if not at:
                        break
                    at = links[at]
        ends.append(state)
    return links, lengths, ends


class LastPlaces:
    """The tree of suffix links, cut into paths that share a last place.

    Each path is a splay tree in order of depth; ``up`` leads from its root to the
    state above the path.  State 0 stands for no state.
    """

    def __init__(self, links: list[int]):
        self.up = links.copy()
        self.upper, self.lower = [0] * len(links), [0] * len(links)
        self.place = [-1] * len(links)  # valid at the root of each splay tree

    def _splay(self, state: int) -> None:
        """Make ``state`` the root of its path's splay tree."""
        up, upper, lower = self.up, self.upper, self.lower
        top = state
        while (parent := up[state]) and (upper[parent] == state or lower[parent] == state):
            above = up[parent]
            inner = above and (upper[above] == parent or lower[above] == parent)
            top = above if inner else parent
            turns = ((parent, above), (state, parent)) if inner and (upper[above] == parent) == (upper[parent] == state) else (
                (state, parent), (state, above)) if inner else ((state, parent),)
            for low, high in turns:
                over = up[high]
                if upper[high] == low:
                    moved = upper[high] = lower[low]
                    lower[low] = high
                else:
                    moved = lower[high] = upper[low]
                    upper[low] = high
                if moved:
                    up[moved] = high
                up[high], up[low] = low, over
                if over:
                    if upper[over] == high:
                        upper[over] = low
                    elif lower[over] == high:
                        lower[over] = low
        self.place[state] = self.place[top]

    def expose(self, state: int, place: int) -> Iterator[tuple[int, int]]:
        """Recolour the path from ``state`` to the root with ``place``.  Yields the
        lowest state and the former place of each part, from below."""
        below, at = 0, state
        while at:
            self._splay(at)
            if self.place[at] >= 0:
                yield at, self.place[at]
            if self.lower[at]:
                self.place[self.lower[at]] = self.place[at]
            self.lower[at] = below
            below, at = at, self.up[at]
        self._splay(state)
        self.place[state] = place


def runs_of(words: list[int], least: int = LEAST) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs, in order."""
    links, lengths, ends = suffix_automaton(words)
    tree, found, known = LastPlaces(links), [], {}
    for here, state in enumerate(ends):
        parts = [(lengths[low], here - place) for low, place in tree.expose(state, here)]
        for k, (common, period) in enumerate(parts):
            # Shorter suffixes of the next part ended later: their squares have a shorter period.
            shorter = parts[k + 1][0] if k + 1 < len(parts) else 0
            if shorter < period <= common and here >= known.get(period, 0):
                end = here + 1
                while end < len(words) and words[end] == words[end - period]:
                    end += 1
                known[period] = end
                start = here - period - common + 1
                if end - start >= least:
                    found.append((start, end - start, period))
    return sorted((start, length, period) for start, length, period in found)


def _stretches(data: np.ndarray, offsets: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """``(text, first word, end)`` of all stretches that may hold runs."""
    group = least // 2
    starts, ends, first_word = word_bounds(data, offsets, _IN_WORD)
    if len(starts) < least:
        return
    hashes = word_hashes(data, starts, ends)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first_word))
    total = text[:len(text) - group + 1].astype(np.uint64)
    for k in range(group):
        total = total * _FACTOR + hashes[k:k + len(total)]
    whole = np.flatnonzero(text[:len(total)] == text[group - 1:])
    order = whole[np.argsort(total[whole])]
    same = np.flatnonzero(total[order[1:]] == total[order[:-1]])
    change = np.zeros(len(starts) + 1, np.int64)
    groups = np.unique(np.concatenate((order[same], order[same + 1])))
    change[groups] += 1
    change[groups + group] -= 1
    covered = np.cumsum(change[:-1]) > 0
    begins = np.flatnonzero(covered & (np.diff(text, prepend=-1).astype(bool) | ~np.concatenate(([False], covered[:-1]))))
    stops = np.flatnonzero(covered & (np.diff(text, append=-1).astype(bool) | ~np.append(covered[1:], False))) + 1
    long = stops - begins >= least
    begins, stops = begins[long], stops[long]
    yield from zip(text[begins].tolist(), (begins - first_word[text[begins]]).tolist(), (stops - first_word[text[begins]]).tolist())


def find_runs(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """``(doc_id, runs, text)`` for each row of ``docs`` (doc_id long, text): its
    runs as ``(start, length, period)`` in words from 0, by start and period, and
    its words without those that any run repeats after its first period, joined by
    blanks.

    Words are split at ASCII white space.  A NULL, empty or blank text has no
    words and no runs.  A text is handled in one task.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            column = batch.column("text")
            words = [text.split() for text in texts_of(column)]
            found: list[list[tuple[int, int, int]]] = [[] for _ in words]
            for text, first, end in _stretches(*text_bytes(column), least):
                names: dict[bytes, int] = {}
                stretch = [names.setdefault(word, len(names)) for word in words[text][first:end]]
                found[text] += [(first + start, length, period) for start, length, period in runs_of(stretch, least)]
            for k, runs in enumerate(found):
                if runs:
                    stays = np.ones(len(words[k]), bool)
                    for start, length, period in runs:
                        stays[start + period:start + length] = False
                    words[k] = [words[k][at] for at in np.flatnonzero(stays)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([[dict(zip(("start", "length", "period"), r)) for r in runs] for runs in found], pa.list_(run)),
                 pa.array(map(b" ".join, words), pa.binary()).cast(pa.string())], ["doc_id", "runs", "text"])

    return docs.select("doc_id", "text").mapInArrow(
        find, "doc_id long, runs array<struct<start:long,length:long,period:long>>, text string")
