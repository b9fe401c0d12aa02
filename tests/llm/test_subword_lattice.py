"""The lattice against listing all segmentations of a word."""

from __future__ import annotations

import random
from collections import Counter
from math import exp, log

import numpy as np
import pytest

from reviewlens.llm.subword_lattice import START, Lattice, normalised


@pytest.fixture(scope="module")
def pieces():
    rng = random.Random(3)
    own = {START, "a", "b", "c", "é", START + "a", START + "ab"} | {"".join(rng.choices("abcé", k=rng.randint(2, 5))) for _ in range(60)}
    return normalised({p: rng.random() + 0.01 for p in [*sorted(own), *[f"<0x{b:02X}>" for b in range(256)]]})


def segmentations(text, pieces):
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if text[:end] in pieces:
            first = (text[:end],)
        elif end == 1:
            first = tuple(f"<0x{b:02X}>" for b in text[0].encode())
        else:
            continue
        for rest in segmentations(text[end:], pieces):
            yield first + rest


def test_all_segmentations(pieces):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcabcé中z", k=rng.randint(1, 9))) for _ in range(120)] + ["", "🙂"]
    times = np.array([float(rng.randint(1, 5)) for _ in words])
    expected, uses = [], Counter()
    for word, n in zip(words, times):
        found = {s: exp(sum(pieces[p] for p in s)) for s in segmentations(START + word, pieces)}
        expected.append(log(sum(found.values())))
        for s, weight in found.items():
            for piece in s:
                uses[piece] += n * weight / sum(found.values())
    lattice = Lattice(pieces)
    assert lattice.log_probabilities(words).tolist() == pytest.approx(expected)
    assert lattice.expected_counts(words, times) == pytest.approx(dict(uses))


def test_long_and_no_words(pieces):
    lattice = Lattice(pieces)
    one, two = lattice.log_probabilities(["z" * 5000, "z" * 10_000])
    assert -np.inf < two < one and two / one == pytest.approx(2, rel=1e-3)
    assert lattice.log_probabilities([]).tolist() == [] and lattice.expected_counts([], np.zeros(0)) == {}
