"""Byte-level BPE by replaying the merge list over many words at once.

These helpers run inside Arrow batches. A vocabulary maps byte strings to ranks; the rank of
a token is its id, and a pair of neighbours merges if their joined bytes are a token.
"""

from __future__ import annotations

import base64
from heapq import heapify, heappop, heappush

import numpy as np
import regex

# White space as Unicode has it. It is spelled out, because pattern engines differ on the
# control characters 1C to 1F.
_SPACE = r"\x09-\x0D\x20\x85\xA0  -     　"
# The split pattern of the public byte-level vocabularies: each match is encoded on its own.
PIECES = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """A rank file: on each line a token in base64 and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


class MergeReplay:
    """Encodes a set of words together.

    All words are laid out one after the other as single bytes. An index lists, for each token
    that a merge can make, the positions where two neighbours would make it. The tokens are
    taken in rank order. A merge happens at all its positions at once and touches only the
    pairs on both sides, which are filed anew. Where a merge can create a pair of lower rank,
    it is made at one position of each word at a time, and the lower rank comes next. So each
    word gets the tokens that it would get alone.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = sorted(
            (ranks[token[:i]] << 32 | ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        )
        self.pairs = np.array([key for key, _ in pairs] + [1 << 62], np.int64)
        self.made = np.array([rank for _, rank in pairs] + [-1], np.int64)
        left, right, made = self.pairs[:-1] >> 32, self.pairs[:-1] & 0xFFFFFFFF, self.made[:-1]
        self.stepwise = set(left[made < left].tolist()) | set(right[made < right].tolist())

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The tokens that pairs of tokens would make, -1 for none."""
        keys = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[at] == keys, self.made[at], -1)

    def encode(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word as little-endian unsigned 32-bit integers."""
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        size = int(ends[-1]) if words else 0
        # One more position, without a token, stands for "none" on either side of a word.
        token = np.append(self.bytes[np.frombuffer(b"".join(words), np.uint8)], np.int32(-1))
        word = np.append(np.repeat(np.arange(len(words), dtype=np.int32), np.diff(ends, prepend=0)), np.int32(-1))
        after = np.full(size + 1, size, np.int32)
        after[:-1] = np.where(word[:-1] == word[1:], np.arange(1, size + 1), size)
        before = np.full(size + 1, size, np.int32)
        before[after[:-1]] = np.arange(size)
        before[size] = size
        makes = np.full(size + 1, -1, np.int32)
        pairs = np.flatnonzero(after[:-1] < size)
        makes[pairs] = self._merged(token[pairs], token[after[pairs]])

        filed = np.flatnonzero(makes >= 0)
        filed = filed[np.argsort(makes[filed], kind="stable")]
        ranks, first = np.unique(makes[filed], return_index=True)
        index = {rank: part.tolist() for rank, part in zip(ranks.tolist(), np.split(filed, first[1:]))}
        due = list(index)
        heapify(due)
        waiting: dict[int, list[np.ndarray]] = {}  # by rank, the first turn last
        while due:
            rank = due[0]
            turns = waiting.get(rank, [])
            if rank in index:
                # New places lie before those that wait, as merges go from left to right.
                places = np.unique(np.array(index.pop(rank), np.int64))
                places = places[makes[places] == rank]
                if rank in self.stepwise and len(places) > 1:
                    turns = waiting.setdefault(rank, [])
                    turns.extend(_turns(word[places], places))
                    places = turns.pop()
                elif len(places) > 1:
                    places = _apart(places, after)
            elif turns:
                places = turns.pop()
                places = places[makes[places] == rank]
            else:
                heappop(due)
                continue
            if not len(places):
                continue
            gone = after[places]
            following = after[gone]
            token[places], token[gone], makes[gone] = rank, -1, -1
            after[places], before[following] = following, places
            previous = before[places]
            touched = np.concatenate((places[following < size], previous[previous < size]))
            makes[places[following == size]] = -1
            made = self._merged(token[touched], token[after[touched]])
            makes[touched] = made
            possible = made >= 0
            for new, at in zip(made[possible].tolist(), touched[possible].tolist()):
                if new in index:
                    index[new].append(at)
                else:
                    index[new] = [at]
                    if new != rank:
                        heappush(due, new)
        left = np.flatnonzero(token >= 0)
        ids = token[left].astype("<u4").tobytes()
        stops = (4 * np.searchsorted(left, ends)).tolist()
        return [ids[a:b] for a, b in zip([0, *stops], stops)]

    def decode(self, ids: bytes) -> bytes:
        """The bytes of a sequence of ids; fails on an id that is not in the vocabulary."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _turns(word: np.ndarray, places: np.ndarray) -> list[np.ndarray]:
    """One place of each word at a time: the last ones, ..., the second ones, the first ones."""
    order = np.arange(len(places))
    turn = order - np.maximum.accumulate(np.where(np.append(True, word[1:] != word[:-1]), order, 0))
    by_turn = np.argsort(turn, kind="stable")
    return np.split(places[by_turn], np.flatnonzero(np.diff(turn[by_turn])) + 1)[::-1]


def _apart(places: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of pairs that overlap in a row, the first, third and so on."""
    chained = np.append(False, after[places[:-1]] == places[1:])
    if not chained.any():
        return places
    order = np.arange(len(places))
    begins = np.maximum.accumulate(np.where(chained, 0, order))
    return places[(order - begins) % 2 == 0]
