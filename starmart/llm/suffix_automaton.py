"""Suffix automata of sample texts, as one hash table of transitions.

Memory grows with the samples, not with the number of different characters.
"""

from __future__ import annotations

import numpy as np


def _transitions(symbols: list[int]) -> list[dict[int, int]]:
    """The next state by state and symbol.  State 0 is the start; every walk from
    it spells a substring of ``symbols``."""
    following: list[dict[int, int]] = [{}]
    length, link = [0], [-1]
    last = 0
    for symbol in symbols:
        new = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and symbol not in following[state]:
            following[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = following[state][symbol]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                # The target also ends longer substrings: split off those of this length.
                copy = len(following)
                following.append(dict(following[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while state >= 0 and following[state].get(symbol) == target:
                    following[state][symbol] = copy
                    state = link[state]
        last = new
    return following


_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Automata:
    """Suffix automata of several samples side by side, for walks in many texts at
    once.  Symbols lie below ``alphabet``."""

    def __init__(self, samples: list[list[int]], alphabet: int):
        self.alphabet = alphabet
        self.starts = np.zeros(len(samples), np.int64)
        self.from_start = np.full((len(samples), alphabet), -1, np.int64)
        keys, targets, total = [], [], 0
        for number, sample in enumerate(samples):
            following = _transitions(sample)
            self.starts[number] = total
            moves = following[0]
            self.from_start[number, list(moves)] = np.array(list(moves.values()), np.int64) + total
            state = np.repeat(np.arange(len(following)), list(map(len, following)))
            symbols = np.fromiter((symbol for moves in following for symbol in moves), np.int64, len(state))
            keys.append((state + total) * alphabet + symbols)
            targets.append(np.fromiter((state for moves in following for state in moves.values()), np.int64, len(state)) + total)
            total += len(following)
        self._fill(np.concatenate(keys), np.concatenate(targets))

    def _fill(self, keys: np.ndarray, targets: np.ndarray) -> None:
        """Each key goes to the first free slot from its hash on."""
        bits = max(4, int(2 * len(keys)).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys, self.targets = np.full(1 << bits, -1, np.int64), np.zeros(1 << bits, np.int64)
        slot = self._slot(keys)
        while len(keys):
            free = self.keys[slot] < 0
            self.keys[slot[free]] = keys[free]
            placed = self.keys[slot] == keys
            self.targets[slot[placed]] = targets[placed]
            keys, targets, slot = keys[~placed], targets[~placed], (slot[~placed] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * _FACTOR >> self.shift).view(np.int64)

    def step(self, state: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """The next state from each ``state``, or -1; ``symbol`` has its last dimension."""
        keys = (state * self.alphabet + symbol).ravel()
        slot = self._slot(keys)
        there = self.keys[slot]
        found = np.where(there == keys, self.targets[slot], -1)
        rest = np.flatnonzero((there != keys) & (there >= 0))
        slot = slot[rest]
        while len(rest):
            slot = (slot + 1) & self.mask
            there = self.keys[slot]
            same = there == keys[rest]
            found[rest[same]] = self.targets[slot[same]]
            more = ~same & (there >= 0)
            rest, slot = rest[more], slot[more]
        return found.reshape(state.shape)
