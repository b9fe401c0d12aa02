"""Preset A in plain Python, trained anew for every call, and made-up reviews to try it on."""

from __future__ import annotations

import random
from collections import Counter
from math import log

WORDS = "good great bad awful food soup staff room menu price it's cold".split()


def made_up_reviews(n: int, seed: int) -> list[tuple[int, list[str]]]:
    """``(label, words)``: words lean towards the label, and some reviews have none."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        label = rng.choice((0, 4))
        lean = [1 + 3 * (i < 2 and label == 4 or 2 <= i < 4 and label == 0) for i in range(len(WORDS))]
        rows.append((label, rng.choices(WORDS, lean, k=rng.choice((0, 1, 3, 6, 9)))))
    return rows


class PlainModel:
    def __init__(self, train, alpha=1.0, floor=1e-10):
        train = [(label, words) for label, words in train if words]
        self.docs = Counter(label for label, _ in train)
        self.counts = {c: Counter(w for label, words in train if label == c for w in words) for c in (0, 4)}
        self.v, self.alpha, self.floor = len(self.counts[0] | self.counts[4]), alpha, floor

    def p(self, word, c):
        n = self.counts[c][word]
        return (n + self.alpha) / (self.counts[c].total() + self.alpha * self.v) if n else self.floor

    def judge(self, words):
        """The predicted class and both scores, or None if there is nothing to go by."""
        if not words or len(self.docs) < 2:
            return None
        score = {c: log(self.docs[c] / self.docs.total()) + sum(log(self.p(w, c)) for w in set(words)) for c in (0, 4)}
        return (0 if score[0] > score[4] + 1e-10 else 4), score
