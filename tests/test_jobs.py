"""Whole jobs against plain Python over the same tables."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter
from math import log

import pyarrow.parquet as pq
import pytest

from reviewlens.plans import classifier

WORD = re.compile(r"[a-z]+(?:'[a-z]+)*")


@pytest.fixture()
def tables(sf001):
    def read(name):
        return pq.read_table(os.path.join(sf001, f"{name}.parquet")).to_pylist()

    return read


def predictions(train, test, stop, once, high_wins):
    """Naive Bayes for ``(label, text)`` rows; ``once``: words count once per text and texts
    without words are left out. Returns None for those."""

    def words(text):
        return [w for w in WORD.findall((text or "").lower()) if w not in stop]

    docs, counts = Counter(), {0: Counter(), 4: Counter()}
    for label, text in train:
        found = words(text)
        docs[label] += bool(found) or not once
        counts[label].update(found)
    v = len(counts[0] | counts[4])
    for _, text in test:
        found = words(text)
        if once and not found:
            yield None
            continue
        score = {
            c: log(docs[c] / docs.total())
            + sum(log((counts[c][w] + 1) / (counts[c].total() + v)) if counts[c][w] else log(1e-10) for w in (set(found) if once else found))
            for c in (0, 4)
        }
        tied = abs(score[0] - score[4]) < 1e-9
        yield (4 if high_wins else 0) if tied else max(score, key=score.get)


def stopwords(tables, preset):
    return {r["word"] for r in tables("stopword_sets") if r["preset"] == preset}


def test_preset_disagreement(spark, sf001, tables):
    train, test = ([r for r in tables(f"review_{side}") if r["label"] in (0, 4)] for side in ("train", "test"))
    pairs = [[(r["label"], r["text"]) for r in rows] for rows in (train, test)]
    a = predictions(*pairs, stopwords(tables, "A"), once=True, high_wins=True)
    b = predictions(*pairs, stopwords(tables, "B"), once=False, high_wins=False)
    want = Counter((r["review_id"], r["label"], x, y) for r, x, y in zip(test, a, b) if x is not None and x != y)
    assert Counter(map(tuple, classifier.nb_preset_disagreement_job(spark, sf001).collect())) == want
