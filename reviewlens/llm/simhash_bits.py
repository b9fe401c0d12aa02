"""SimHash fingerprints of texts: per-document helpers that run inside Arrow batches."""

from __future__ import annotations

import numpy as np
import xxhash

SEED = 42
_CHUNK = 1 << 16  # shingle hashes whose bits are counted at once, so long texts stay small


def shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """XXH64 of every word shingle of a text, repeats included.

    A-Z are lower-cased, words are runs of anything but ASCII white space, and a shingle is
    its words joined by one space. A text shorter than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    width = min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    return np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], np.uint64)


def fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """The 64-bit SimHash of a text as a signed integer: a bit is 1 if it is set in over half
    of the shingle hashes. A null text and a text without words give 0."""
    hashes = shingle_hashes(text or b"", shingle_words)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _CHUNK):
        part = hashes[at : at + _CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])
