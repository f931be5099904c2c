"""Vectorised access to the text column of an Arrow record batch.

A batch's texts are seen as one byte array with one offset per text, so that
words and character n-grams of thousands of documents are found in a few NumPy
calls.  ``NULL`` counts as an empty text.  ``slices`` cuts a batch so that the
temporary arrays stay small however long single texts are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: The ASCII white space that separates words: tab to carriage return, and space.
WHITE_SPACE = b"\t\n\x0b\x0c\r "

#: Byte values with A-Z mapped to a-z; bytes of other letters stay as they are.
ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(data, offsets)``: text ``i`` is ``data[offsets[i]:offsets[i + 1]]`` in UTF-8."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, ends, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def texts_of(column: pa.Array) -> list[bytes]:
    """The texts in UTF-8."""
    return column.cast(pa.large_binary()).fill_null(b"").to_pylist()


def slices(batches: Iterator[pa.RecordBatch], column: str,
           most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows holding about ``most_bytes`` of text; one
    longer text makes a run of its own."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        first = 0
        while first < len(batch):
            last = int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1
            last = min(max(last, first + 1), len(batch))
            yield batch.slice(first, last - first)
            first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray,
                in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, first)`` of all words: runs of bytes for which the table
    ``in_word`` holds.  The words of text ``i`` are ``first[i]`` to ``first[i + 1]``."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = in_word[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    begins[edges] = inside[edges]
    edges = edges[edges > 0]
    stops[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets)


def table_of(separators: bytes) -> np.ndarray:
    """A table for :func:`word_bounds`: true for every byte but ``separators``."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
_BASE = 0x9E3779B97F4A7C15
#: Words hashed together, which bounds the temporary arrays.
_WORDS_AT_ONCE = 1 << 17


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word ``data[starts[i]:ends[i]]``: a polynomial over
    its bytes, from differences of running sums, then mixed."""
    found = np.zeros(len(starts), np.uint64)
    for k in range(0, len(starts), _WORDS_AT_ONCE):
        start, end = starts[k:k + _WORDS_AT_ONCE], ends[k:k + _WORDS_AT_ONCE]
        part = data[start[0]:end[-1]]
        if len(_POWERS[0]) < len(part):
            for side, factor in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
                _POWERS[side] = np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(2 * len(part), factor, np.uint64))))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * _POWERS[0][:len(part)], out=sums[1:])
        word = (sums[end - start[0]] - sums[start - start[0]]) * _POWERS[1][start - start[0]]
        word = (word ^ word >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        found[k:k + _WORDS_AT_ONCE] = word ^ word >> np.uint64(32)
    return found
