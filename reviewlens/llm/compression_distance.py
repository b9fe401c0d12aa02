"""How much better a text compresses with a dictionary of toxic than of ordinary text.

These helpers run inside Arrow batches.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from hashlib import blake2b

import numpy as np
import zstandard

WINDOW_WORDS = 10
SHORTEST, LONGEST = 4, 8  # characters of a word's beginning
# Quotes, brackets and other signs before a word, as a pattern that Java and Python read alike.
LEADING_SIGNS = r"^[!-/:-@\[-`{-~¡«¿‘-„‹]+"
# Bytes that begin every window and end both dictionaries. They always compress, so zstandard
# never falls back to storing a window as it is, and small savings show in its length.
_CARRIER = bytes((7 * i * i + 31 * i) % 256 for i in range(32))
_END = bytes(8)  # follows every window, as zstandard looks for no match in the last 8 bytes
_WORDS_KEPT = 500_000  # coded words that a worker remembers, about 80 MB


_SIGNS = re.compile(LEADING_SIGNS)


def coded(string: str) -> bytes:
    """A string as 8 bytes that no other string shares, so a dictionary matches it as a whole or
    not at all. Otherwise ordinary words with nearly the same beginning would save bytes too."""
    return blake2b(string.encode(), digest_size=8).digest()


class CompressionDistance:
    """Compares windows under two dictionaries, each of words or beginnings of words. A whole
    word ends with a space. The toxic dictionary has the ordinary strings as well, so that common
    words around a toxic one do not outweigh it."""

    def __init__(self, toxic: Sequence[str], ordinary: Sequence[str], window_words: int = WINDOW_WORDS):
        self.window_words = window_words
        self._known: dict[str, bytes] = {}
        self._strings = {*toxic, *ordinary}
        self._toxic, self._ordinary = self._compressor([*ordinary, *toxic]), self._compressor(ordinary)

    @staticmethod
    def _compressor(strings: Sequence[str]):
        content = b"".join(map(coded, strings)) + _CARRIER
        log = max(13, len(content).bit_length() + 1)  # all of the dictionary stays in reach
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        settings = zstandard.ZstdCompressionParameters(
            window_log=log, chain_log=log, hash_log=log, search_log=3, min_match=4, target_length=32,
            strategy=zstandard.STRATEGY_GREEDY, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            write_content_size=0, write_checksum=0, write_dict_id=0,
        )
        dictionary.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings).compress

    def _code(self, word: str) -> bytes:
        """The code of the string in the dictionaries that a word begins with, else its own."""
        word = _SIGNS.sub("", word) + " "
        beginnings = (word[:n] for n in range(SHORTEST, min(LONGEST + 1, len(word))))
        return coded(next((b for b in beginnings if b in self._strings), word))

    def savings(self, text: str) -> np.ndarray:
        """For each window of a text, the bytes that the toxic dictionary saves over the other."""
        known, size = self._known, self.window_words
        if len(known) > _WORDS_KEPT:
            known.clear()
        words = text.split()
        for word in set(words):
            if word not in known:
                known[word] = self._code(word)
        found = []
        for at in range(0, len(words), size):
            window = _CARRIER + b"".join([known[w] for w in words[at : at + size]]) + _END
            found.append(len(self._ordinary(window)) - len(self._toxic(window)))
        return np.array(found, np.int64)

    def summary(self, text: str | None) -> list[float]:
        """The largest saving, the logarithm of all clear savings and that of the length."""
        saved = self.savings((text or "").lower())
        if not len(saved):
            return [0.0, 0.0, 0.0]
        return [float(max(saved.max(), 0)), float(np.log1p(saved[saved >= 3].sum())), float(np.log1p(len(saved)))]
