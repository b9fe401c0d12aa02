"""A compressed full-text index over words: an FM-index on a wavelet matrix, in numpy."""

from __future__ import annotations

import numpy as np
import pandas as pd


class BitRanks:
    """A packed bit vector that counts the ones before any position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, dtype=np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        ones = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.concatenate([[0], np.cumsum(ones)[:-1]]).astype(np.int32)

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask).astype(np.int64)


class WaveletMatrix:
    """A sequence of integers that counts a symbol's occurrences before any position."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels = []
        rest = symbols
        for shift in reversed(range(max(1, int(n_symbols - 1).bit_length()))):
            bits = (rest >> shift) & 1
            self.levels.append((shift, BitRanks(bits), int(len(bits) - bits.sum())))
            rest = np.concatenate([rest[bits == 0], rest[bits == 1]])
        self.origin = self._descend(np.arange(n_symbols), np.zeros(n_symbols, dtype=np.int64))

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, ranks, zeros in self.levels:
            ones = ranks.ones(at)
            at = np.where((symbols >> shift) & 1, zeros + ones, at - ones)
        return at

    def count_before(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self._descend(symbols, at) - self.origin[symbols]


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` ordered by the ``depth`` symbols (or more) that follow."""
    n, known = len(text), 1
    rank = text.astype(np.int64) + 1
    order = np.argsort(rank, kind="stable")
    while known < depth:
        key = rank * (int(rank.max()) + 1)
        key[: n - known] += rank[known:]
        order, ordered = _sorted(key)
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.concatenate([[1], 1 + np.cumsum(ordered[1:] != ordered[:-1])])
        known *= 2
    return order


def _sorted(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``key`` and its sorted values."""
    bits = len(key).bit_length()
    if int(key.max()).bit_length() + bits < 64:  # sorting values with their places is faster than argsort
        both = np.sort((key << bits) | np.arange(len(key)))
        return both & ((1 << bits) - 1), both >> bits
    order = np.argsort(key, kind="stable")
    return order, key[order]


class FMIndex:
    """Finds word sequences of up to ``depth`` words in ``text`` (small integers) by backward search.

    The last symbol of ``text`` must be a separator that no searched sequence contains.
    """

    def __init__(self, text: np.ndarray, depth: int):
        self.text, self.depth = text, depth
        n_symbols = int(text.max()) + 1
        self.order = suffix_order(text, depth)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n_symbols))])
        self.last_column = WaveletMatrix(text[self.order - 1], n_symbols)

    def matches(self, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Matching statistics of the text against itself, for the positions ``ends``.

        Returns the length (``depth`` at most) of the longest sequence ending there that stands
        elsewhere in the text too, and, for those of full length, the interval of the suffix
        order that holds all its places (elsewhere the interval is of no use).
        """
        length, n_symbols = np.zeros(len(ends), dtype=np.int64), len(self.first) - 1
        low, high = self.first[self.text[ends]], self.first[self.text[ends] + 1]
        alive = np.flatnonzero(high - low > 1)
        length[alive] = 1
        for step in range(1, self.depth):
            # Equal sequences have one interval, so each different one is looked up once.
            sequence, looked_up = pd.factorize(low[alive] * n_symbols + self.text[ends[alive] - step])
            upper = np.empty(len(looked_up), dtype=np.int64)
            upper[sequence] = high[alive]
            lower, symbols = np.divmod(looked_up, n_symbols)
            low[alive] = (self.first[symbols] + self.last_column.count_before(symbols, lower))[sequence]
            high[alive] = (self.first[symbols] + self.last_column.count_before(symbols, upper))[sequence]
            alive = alive[high[alive] - low[alive] > 1]
            length[alive] = step + 1
        return length, low, high
