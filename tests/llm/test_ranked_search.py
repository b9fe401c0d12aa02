"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import floor, log

import pytest

from reviewlens.llm.ranked_search import best_documents


def terms(text: str | None) -> list[str]:
    """Runs of ASCII letters and digits and of anything beyond ASCII; A-Z in lower case."""
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in found]


def ranked(docs, items, top):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    for item, text in set(items):
        scored = []
        for doc_id, c in counts:
            m = 75 + 25 * c.total() * n_docs // total
            score = sum(
                floor(1000 * log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t in terms(text)
            )
            if doc_id is not None and score > 0:
                scored.append((-score, doc_id))
        for rank, (score, doc_id) in enumerate(sorted(scored)[:top], 1):
            yield item, rank, doc_id, -score


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(4)
    vocabulary = [a + b for a in ("Ka", "lo", "é", "12", "ß") for b in ("mi", "RU", "x", "中", "")]
    rows = [(i, rng.choice([" ", ", ", "\x00", "_"]).join(rng.choices(vocabulary, k=rng.randint(1, 40)))) for i in range(300)]
    rows += [(1000 - i, rows[7][1]) for i in range(60)] + [(2000 + i, rows[7][1].upper()) for i in range(5)]
    return [*rows, rows[0], rows[0], (None, rows[1][1]), (500, None), (501, ""), (502, "?!"), (503, "lomi " * 30_000)]


@pytest.mark.parametrize("top, chars_at_once", [(20, 2_000_000), (3, 60)])
def test_best_documents(spark, docs, top, chars_at_once):
    rng = random.Random(6)
    items = [(i, " ".join(terms(docs[rng.randrange(300)][1])[:12])) for i in range(12)]
    items += [items[0], (20, docs[7][1]), (21, "unheard of"), (22, ""), (23, None), (None, "lomi"), (24, "lomi lomi 12x")]
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, rank int, bag string").repartition(5)
    wanted = spark.createDataFrame(items, "item_id long, text string")
    found = best_documents(df, wanted, top=top, chars_at_once=chars_at_once)
    assert Counter(map(tuple, found.collect())) == Counter(ranked(docs, items, top))


def test_empty_tables(spark, docs):
    df = spark.createDataFrame(docs[:5], "doc_id long, text string")
    items = spark.createDataFrame([(1, "kami")], "item_id long, text string")
    assert best_documents(df.limit(0), items).count() == 0
    assert best_documents(df, items.limit(0)).count() == 0
