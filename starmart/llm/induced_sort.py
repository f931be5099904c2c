"""Sorting suffixes by induction, with queues that go to disk.

The strings of a shard each have an anchor: a place that equal windows agree on.
First the suffixes that start at the anchors are sorted.  Then the order of the
suffixes that start one byte earlier follows from it: taken in the known order
and queued by the byte before them, they come out sorted.  So it goes on, byte by
byte, to the left.  A tuple carries its string's bytes before the anchor and how
many bytes its suffix has in common with the one before it in the order; that
number is induced as well.  Where it reaches the length of a window, the window
is repeated.

Everything moves in blocks of tuples, through queues that keep what exceeds
``MEMORY`` on disk, so a shard may be far larger than a task's memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from tempfile import SpooledTemporaryFile

import numpy as np

#: Bytes that a queue holds in memory.
MEMORY = 64 << 20
#: Tuples handled together, and sorted in memory.
BLOCK = 1 << 17


class ByteQueue:
    """A priority queue of tuples by one byte each; equal ones keep their order."""

    def __init__(self, kind: np.dtype):
        self.kind, self.places = kind, [[] for _ in range(256)]
        self.file = SpooledTemporaryFile(MEMORY)

    def push(self, keys: np.ndarray, tuples: np.ndarray) -> None:
        order = np.argsort(keys, kind="stable")
        at = self.file.tell()
        self.file.write(tuples[order].tobytes())
        edges = np.concatenate(([0], np.cumsum(np.bincount(keys, minlength=256))))
        for byte in np.flatnonzero(np.diff(edges)).tolist():
            self.places[byte].append((at + int(edges[byte]) * self.kind.itemsize, int(edges[byte + 1] - edges[byte])))

    def _read(self, places: list[tuple[int, int]]) -> Iterator[np.ndarray]:
        for at, count in places:
            for first in range(0, count, BLOCK):
                self.file.seek(at + first * self.kind.itemsize)
                yield np.frombuffer(self.file.read(min(BLOCK, count - first) * self.kind.itemsize), self.kind)

    def by_byte(self) -> Iterator[Iterator[np.ndarray]]:
        """The tuples of each byte in turn, in blocks."""
        return (blocks_of(self._read(places)) for places in self.places if places)

    def __iter__(self) -> Iterator[np.ndarray]:
        return blocks_of(self._read([place for places in self.places for place in places]))


def blocks_of(parts: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """``parts`` joined into blocks of at least ``BLOCK`` tuples, but for the last."""
    waiting, count = [], 0
    for part in parts:
        waiting.append(part)
        count += len(part)
        if count >= BLOCK:
            yield np.concatenate(waiting)
            waiting, count = [], 0
    if count:
        yield np.concatenate(waiting)


def by_suffix(blocks: Iterator[np.ndarray], depth: int = 0) -> Iterator[np.ndarray]:
    """Tuples in order of their bytes from the anchor on (field ``right``), of
    which the first ``depth`` are known to be equal.  What doesn't fit one block is
    dealt to a queue by its next byte, and each part is sorted in the same way."""
    first = next(blocks, None)
    if first is None:
        return
    second = next(blocks, None)
    width = first.dtype["right"].shape[0]
    if second is None or depth == width:
        right = np.ascontiguousarray(first["right"]).view(f"S{width}")[:, 0]
        yield first[np.argsort(right, kind="stable")]
        if second is not None:  # all equal
            yield second
            yield from blocks
        return
    queue = ByteQueue(first.dtype)
    for block in (first, second):
        queue.push(block["right"][:, depth], block)
    for block in blocks:
        queue.push(block["right"][:, depth], block)
    for part in queue.by_byte():
        yield from by_suffix(part, depth + 1)


def with_common(blocks: Iterator[np.ndarray], kind: np.dtype) -> Iterator[np.ndarray]:
    """Sorted tuples as ``kind``, which has no ``right`` but ``common``: the number
    of bytes from the anchor on that a tuple shares with the one before it."""
    last = None
    for block in blocks:
        right = block["right"]
        before = np.concatenate((right[:1] if last is None else last, right[:-1]))
        differs = right != before
        common = np.where(differs.any(axis=1), differs.argmax(axis=1), right.shape[1])
        if last is None:
            common[0] = 0
        last = right[-1:].copy()
        out = np.zeros(len(block), kind)
        for name in kind.names:
            if name != "common":
                out[name] = block[name]
        out["common"] = common
        yield out


def with_next(blocks: Iterator[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each block with the ``common`` of the tuples that follow its own ones."""
    last = None
    for block in blocks:
        if last is not None:
            yield last, np.append(last["common"][1:], block["common"][0])
        last = block
    if last is not None:
        yield last, np.append(last["common"][1:], np.uint16(0))


class _Common:
    """What suffixes that start one byte earlier have in common with the one
    before them: one more than the least number between the two in the old order."""

    def __init__(self) -> None:
        self.since = np.full(256, -1, np.int64)  # the least since the last tuple of each byte

    def induce(self, common: np.ndarray, kept: np.ndarray, keys: np.ndarray) -> np.ndarray:
        found = np.zeros(len(kept), np.int64)
        order = np.argsort(keys, kind="stable")
        edges = np.concatenate(([0], np.cumsum(np.bincount(keys, minlength=256))))
        least = np.minimum(self.since, common.min())
        for byte in np.flatnonzero(np.diff(edges)).tolist():
            here = order[edges[byte]:edges[byte + 1]]
            at = kept[here]
            between = np.minimum.reduceat(common[:at[-1] + 1], np.concatenate(([0], at[:-1] + 1))).astype(np.int64)
            between[0] = min(between[0], self.since[byte])
            found[here] = between + 1
            least[byte] = common[at[-1] + 1:].min(initial=np.iinfo(np.uint16).max)
        self.since = least
        return found


def repeated_windows(blocks: Iterator[np.ndarray], window: int) -> Iterator[np.ndarray]:
    """Runs of repeated windows, from tuples sorted by :func:`by_suffix`.

    A tuple has its string's bytes before the anchor (``left``, ending there) and
    the distances from the anchor at which its windows start: ``near`` to ``far``.
    Yields tuples with the distances of a run's windows in ``near`` and ``far``.
    """
    step = 0
    while True:
        queue, induced, more = None, _Common(), False
        for block, following in with_next(blocks):
            best = np.maximum(block["common"], following).astype(np.int64)
            repeated = (best >= window) & (block["near"] <= step)
            ends = ~repeated & (block["open"] > 0)
            goes_on = (block["far"] > step) & (best + block["far"] - step >= window)
            block["open"][repeated & (block["open"] == 0)] = step + 1
            for closed, far in ((ends, step - 1), (repeated & ~goes_on, step)):
                if closed.any():
                    run = block[closed]
                    run["near"], run["far"] = run["open"] - 1, far
                    yield run
            block["open"][ends] = 0
            kept = np.flatnonzero(goes_on)
            if len(kept):
                width = block["left"].shape[1]
                rows, keys = block[kept], block["left"][kept, width - 1 - step]
                rows["common"] = induced.induce(block["common"], kept, keys)
                queue = queue or ByteQueue(block.dtype)
                queue.push(keys, rows)
                more = True
            else:
                induced.since = np.minimum(induced.since, block["common"].min())
        if not more:
            return
        blocks, step = iter(queue), step + 1
