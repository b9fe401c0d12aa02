"""Probabilities of words as sums over all their segmentations into vocabulary pieces.

These helpers run inside Arrow batches. The words of a batch are laid out in a row and take each
step of the recursion together.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np

START = "▁"  # begins the first piece of a word
CHARS_AT_ONCE = 500_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _code_points(texts: list[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)


class Lattice:
    """The paths through a word: each arc is a piece, weighted with its log probability.

    A character that no piece has is written with pieces for its UTF-8 bytes, such as
    ``<0xE4>``, which leaves every word at least one path.
    """

    def __init__(self, pieces: dict[str, float]):
        self.pieces = list(pieces)
        self.weights = np.array([*pieces.values(), -np.inf])  # the last stands for "no piece"
        self.bytes = np.array([self.pieces.index(f"<0x{b:02X}>") if f"<0x{b:02X}>" in pieces else len(pieces) for b in range(256)])
        by_length: dict[int, list[int]] = {}
        for number, piece in enumerate(self.pieces):
            by_length.setdefault(len(piece), []).append(number)
        self.tables = {}
        for length, numbers in by_length.items():
            points = _code_points([self.pieces[n] for n in numbers]).reshape(-1, length)
            hashes = np.zeros(len(numbers), np.uint64)
            for k in range(length):
                hashes = (hashes + points[:, k] + np.uint64(1)) * _FACTOR
            order = np.argsort(hashes)
            self.tables[length] = (hashes[order], np.array(numbers)[order])
        self.longest = max(by_length, default=1)

    def _batches(self, words: list[str]) -> Iterator[np.ndarray]:
        """The numbers of the words, long ones first, in parts of bounded size."""
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        order = np.argsort(-sizes, kind="stable")
        part = np.cumsum(sizes[order]) // CHARS_AT_ONCE
        yield from np.split(order, np.flatnonzero(np.diff(part)) + 1) if len(words) else ()

    def _arcs(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]:
        """Begin and size of each word in the row; for each length the piece that begins at each
        character; the characters without a piece, and their weights."""
        marked = [START + word for word in words]
        points = _code_points(marked)
        sizes = np.fromiter(map(len, marked), np.int64, len(marked))
        begin = np.cumsum(sizes) - sizes
        left = np.repeat(begin + sizes, sizes) - np.arange(len(points))
        none, hashes, found = len(self.pieces), np.zeros(len(points), np.uint64), []
        at = np.arange(len(points))
        for length in range(1, min(self.longest, int(sizes.max())) + 1):
            at = at[left[at] >= length]
            hashes[at] = (hashes[at] + points[at + length - 1] + np.uint64(1)) * _FACTOR
            own = np.full(len(points), none)
            if length in self.tables:
                known, numbers = self.tables[length]
                place = np.minimum(np.searchsorted(known, hashes[at]), len(known) - 1)
                own[at] = np.where(known[place] == hashes[at], numbers[place], none)
            found.append(own)
        spelled = np.flatnonzero(found[0] == none)
        weights = [self.weights[self.bytes[list(chr(c).encode("utf-8", "replace"))]].sum() for c in points[spelled].tolist()]
        return begin, sizes, found, spelled, np.array(weights, float)

    def _reached(self, begin, sizes, weights: list[np.ndarray], back: bool) -> np.ndarray:
        """The log of the summed weight of all paths to each place from the word's begin, or on to
        its end. A word has one place more than characters."""
        slot = begin + np.arange(len(begin)) + (sizes if back else 0)
        reached = np.full(int(sizes.sum()) + len(sizes), -np.inf)
        reached[slot] = 0.0
        for step in range(1, int(sizes[0]) + 1):
            n = int(np.searchsorted(-sizes, -step, "right"))  # the words that are so long
            to = slot[:n] + (-step if back else step)
            total = np.full(n, -np.inf)
            for length in range(1, min(step, len(weights)) + 1):
                character = begin[:n] + (sizes[:n] - step if back else step - length)
                way = reached[to + (length if back else -length)] + weights[length - 1][character]
                some = np.flatnonzero(way > -np.inf)
                total[some] = np.logaddexp(total[some], way[some])
            reached[to] = total
        return reached

    def log_probabilities(self, words: list[str]) -> np.ndarray:
        """For each word the natural logarithm of the summed probability of all paths."""
        result = np.zeros(len(words))
        for batch in self._batches(words):
            begin, sizes, found, spelled, extra = self._arcs([words[i] for i in batch.tolist()])
            weights = [self.weights[own] for own in found]
            weights[0][spelled] = extra
            result[batch] = self._reached(begin, sizes, weights, False)[begin + np.arange(len(begin)) + sizes]
        return result

    def expected_counts(self, words: list[str], times: np.ndarray) -> dict[str, float]:
        """How often each piece is used in words that occur so many times, over all paths by
        probability."""
        uses = np.zeros(len(self.pieces) + 1)
        for batch in self._batches(words):
            begin, sizes, found, spelled, extra = self._arcs([words[i] for i in batch.tolist()])
            weights = [self.weights[own] for own in found]
            weights[0][spelled] = extra
            ahead, behind = (self._reached(begin, sizes, weights, back) for back in (False, True))
            word = np.repeat(np.arange(len(sizes)), sizes)
            whole = ahead[begin + np.arange(len(begin)) + sizes]
            for length, own in enumerate(weights, 1):
                at = np.flatnonzero(own > -np.inf)
                of = word[at]
                share = times[batch[of]] * np.exp(np.minimum(ahead[at + of] + own[at] + behind[at + of + length] - whole[of], 0.0))
                uses += np.bincount(found[length - 1][at], share, len(uses))
                if length == 1 and len(spelled):
                    by_place = dict(zip(at.tolist(), share.tolist()))
                    marked = "".join(START + words[i] for i in batch.tolist())
                    for place in spelled.tolist():
                        np.add.at(uses, self.bytes[list(marked[place].encode("utf-8", "replace"))], by_place.get(place, 0.0))
        return {piece: n for piece, n in zip(self.pieces, uses.tolist()) if n}


def normalised(weights: dict[str, float]) -> dict[str, float]:
    """Log probabilities in proportion to positive weights."""
    total = log(sum(weights.values()))
    return {piece: log(weight) - total for piece, weight in weights.items()}
