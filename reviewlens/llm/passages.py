"""Cuts texts into overlapping passages, so that equal windows of words meet in one place.

Every window of words has an anchor: of its short word sequences, the one with the smallest
hash. Equal windows have equal anchors, wherever they stand. Neighbouring windows mostly share
their anchor and form one passage.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

ANCHOR_WORDS = 16
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)


def words_of(text: str | None) -> list[bytes]:
    """The runs of anything but ASCII white space, as UTF-8."""
    return text.encode().split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


class SequenceHashes:
    """Hashes of any word sequences of one text, from one running sum."""

    def __init__(self, words: list[bytes]):
        self._add_up(word_hashes(words))

    @classmethod
    def of_hashes(cls, hashes: np.ndarray) -> SequenceHashes:
        """The same for words that are hashed already."""
        made = cls.__new__(cls)
        made._add_up(hashes)
        return made

    def _add_up(self, hashes: np.ndarray) -> None:
        sums = np.cumsum(hashes * _powers(BASE, len(hashes)), dtype=np.uint64)
        self.sums = np.concatenate([np.zeros(1, dtype=np.uint64), sums])
        self.shift = _powers(INVERSE, len(hashes))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        x = (self.sums[end] - self.sums[start]) * self.shift[start]
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def passages(words: list[bytes], window: int, anchor_words: int = ANCHOR_WORDS) -> tuple[np.ndarray, ...]:
    """``(start, windows, anchor, digest)`` of each passage of a text.

    A passage starts at word ``start`` and holds ``windows`` windows, each one word after the
    last; ``digest`` is a hash of all its words. Texts shorter than a window have none. Anchors
    as long as a window make each different window a passage of its own.
    """
    n = len(words) - window + 1
    if n < 1:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none, none
    hashes, short = SequenceHashes(words), min(anchor_words, window)
    begin = np.arange(len(words) - short + 1)
    anchors = window_minimum(hashes.of(begin, begin + short), window - short + 1)
    start = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    end = np.append(start[1:], n)
    digest = hashes.of(start, end + window - 1)
    return start, end - start, anchors[start].view(np.int64), digest.view(np.int64)
