"""Counts and hashed n-grams of one text: helpers that run inside Arrow batches."""

from __future__ import annotations

import zlib

import numpy as np

BUCKETS = 1 << 13  # of each kind of n-gram: characters, words, word pairs
KINDS = 3
CHARACTERS = 4  # bytes of a character n-gram
SYMBOLS = b"#*$%&|<>"
_CHUNK = 1 << 20  # n-grams that are looked up at once, so long texts stay small


def repeated_words(ids: np.ndarray) -> int:
    """Words that stand in a window of three words that occurs twice or more."""
    if len(ids) < 4:
        return 0
    size = int(ids.max()) + 1
    pairs = np.unique(ids[:-1] * size + ids[1:], return_inverse=True)[1]
    _, window, times = np.unique(pairs[:-1] * size + ids[2:], return_inverse=True, return_counts=True)
    again = np.zeros(len(ids), bool)
    starts = np.flatnonzero(times[window] > 1)
    for shift in range(3):
        again[starts + shift] = True
    return int(again.sum())


def word_ids(words: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """A number for each word, equal for equal words, and the distinct words in that order."""
    known: dict[bytes, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    return ids, list(known)


def text_counts(text: bytes, ids: np.ndarray) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines and repeated words."""
    data = np.frombuffer(text, np.uint8)
    spaces = sum(text.count(bytes([c])) for c in b" \t\n\r\x0b\x0c")
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(ids),
        int(np.count_nonzero((data & 0xC0) != 0x80)) - spaces,
        sum(text.count(bytes([c])) for c in SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(ids),
    )


def ngram_buckets(text: bytes, ids: np.ndarray, distinct: list[bytes]) -> list[np.ndarray]:
    """The bucket of every character n-gram, word and word pair; a list of one array for each."""
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    codes = np.zeros(max(len(data) - CHARACTERS + 1, 0), np.uint32)
    for i in range(CHARACTERS):
        codes = codes * np.uint32(257) + data[i : i + len(codes)]
    hashes = np.fromiter(map(zlib.crc32, distinct), np.uint32, len(distinct))[ids]
    pairs = hashes[:-1] * np.uint32(31) + hashes[1:]
    mixed = [(part * np.uint32(0x9E3779B1)) >> np.uint32(19) for part in (codes, hashes, pairs)]
    return [part.astype(np.int64) + kind * BUCKETS for kind, part in enumerate(mixed)]


def mean_weights(buckets: list[np.ndarray], weights: np.ndarray) -> float:
    """The sum over kinds of the mean weight of a text's n-grams."""
    total = 0.0
    for part in buckets:
        if len(part):
            total += sum(float(weights[part[at : at + _CHUNK]].sum()) for at in range(0, len(part), _CHUNK)) / len(part)
    return total


def shares(buckets: list[np.ndarray]) -> dict[int, float]:
    """The share of each bucket among the n-grams of its kind, as a sparse vector."""
    found: dict[int, float] = {}
    for part in buckets:
        values, times = np.unique(part, return_counts=True)
        found.update(zip(values.tolist(), (times / max(len(part), 1)).tolist()))
    return found
