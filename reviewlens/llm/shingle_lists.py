"""Shingle sets of texts, and the index lists that two similar sets are bound to share.

These helpers run inside Arrow batches. The values that a hash can take are cut into blocks. Two
sets that differ in at most ``d`` members agree, with ``d + 3`` blocks, on three blocks at least. So
each set is filed once for every block, under the block's position and all that the set has
there, and similar sets meet in two lists or more without a look at any other list.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from reviewlens.llm.passages import word_hashes

SMALLEST_CLASS = 8  # largest size of the first size class; each next one reaches 1.5 times as far
LARGEST = 1 << 40


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class ShingleSets(NamedTuple):
    """The distinct shingle hashes of several texts, in order within each text."""

    hashes: np.ndarray
    sizes: np.ndarray

    @staticmethod
    def of(texts: list[str | None], shingle_words: int) -> ShingleSets:
        """A text with fewer words has their whole sequence as its one shingle."""
        split = [text.encode().lower().split() if text else [] for text in texts]
        n_words = np.fromiter(map(len, split), np.int64, len(split))
        words = np.append(word_hashes([w for own in split for w in own]), np.zeros(shingle_words - 1, np.uint64))
        begin = np.cumsum(n_words) - n_words
        total = int(n_words.sum())
        text = np.repeat(np.arange(len(split)), n_words)
        left = (begin + n_words)[text] - np.arange(total)  # words from here to the end of the text
        hashes = np.zeros(total, np.uint64)
        for place in range(shingle_words):
            inside = left > place
            hashes = np.where(inside, _mix(hashes + words[place : place + total] + np.uint64(place + 1)), hashes)
        whole = (left >= shingle_words) | ((n_words < shingle_words)[text] & (left == n_words[text]))
        hashes, text = hashes[whole], text[whole]
        ends = np.cumsum(np.bincount(text, minlength=len(split)))
        for a, b in zip([0, *ends.tolist()], ends.tolist()):
            hashes[a:b].sort()
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        return ShingleSets(hashes[new], np.bincount(text[new], minlength=len(split)))

    def keys(self) -> np.ndarray:
        """A hash of each whole set."""
        sums = np.append(np.uint64(0), np.cumsum(_mix(self.hashes), dtype=np.uint64))
        ends = np.cumsum(self.sizes)
        return _mix(sums[ends] - sums[ends - self.sizes] + self.sizes.astype(np.uint64)).view(np.int64)

    def split(self, values: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
        return np.split(values, np.cumsum(sizes)[:-1]) if len(sizes) else []


def size_classes(percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest size of each size class, and into how many blocks its sets are cut: three more than
    the members in which two linked sets of these sizes can differ."""
    tops = [SMALLEST_CLASS]
    while tops[-1] < LARGEST:
        tops.append(tops[-1] * 3 // 2)
    tops = np.array(tops)
    return tops, 2 * tops * (100 - percent) // (100 + percent) + 3


def index_lists(sets: ShingleSets, percent: int) -> list[np.ndarray]:
    """For each set the lists that it is filed in. Sets near the top of their size class are filed
    with the next one too, as they can be linked with its sets."""
    tops, blocks = size_classes(percent)
    own = np.searchsorted(tops, sets.sizes)
    text = np.repeat(np.arange(len(sets.sizes)), sets.sizes)
    found = []
    for step in (0, 1):
        filed = (sets.sizes > 0) & ((step == 0) | (100 * sets.sizes >= percent * (tops[own] + 1)))
        size_class = own + step
        chosen = filed[text]
        hashes, of = sets.hashes[chosen], text[chosen]
        n_blocks = blocks[size_class]
        block = ((hashes >> np.uint64(32)) * n_blocks[of].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.append(True, (of[1:] != of[:-1]) | (block[1:] != block[:-1]))) if len(of) else of
        content = np.add.reduceat(_mix(hashes), first) if len(of) else hashes
        of, block = of[first], block[first]
        # With one empty block at most, two sets agree on two that aren't. Others file empty ones too.
        empty = np.flatnonzero(filed & (n_blocks - np.bincount(of, minlength=len(filed)) > 1))
        for number in empty.tolist():
            missing = np.setdiff1d(np.arange(n_blocks[number]), block[of == number])
            of = np.append(of, np.full(len(missing), number))
            block, content = np.append(block, missing), np.append(content, np.zeros(len(missing), np.uint64))
        place = block.astype(np.uint64) << np.uint64(8) | size_class[of].astype(np.uint64)
        found.append((of, _mix(content + _mix(place)).view(np.int64)))
    of, lists = map(np.concatenate, zip(*found))
    order = np.argsort(of, kind="stable")
    return sets.split(lists[order], np.bincount(of, minlength=len(sets.sizes)))
