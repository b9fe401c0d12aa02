"""Similar documents against comparing all pairs."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from reviewlens.llm import jaccard_join
from reviewlens.llm.jaccard_join import similar_documents


def shingles(text: str | None) -> frozenset[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))) if words else frozenset()


def components(docs, percent):
    """``(doc_id, set size, smallest id reachable)`` by comparing every two texts."""
    sets = [shingles(t) for _, t in docs]
    group = list(range(len(docs)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                group[root(i)] = root(j)
    first = {}
    for i, (doc_id, _) in enumerate(docs):
        if doc_id is not None:
            first[root(i)] = min(first.get(root(i), doc_id), doc_id)
    return Counter((d, len(s), first.get(root(i)) if s else d) for i, ((d, _), s) in enumerate(zip(docs, sets)))


@pytest.fixture(scope="module")
def docs():
    """Invented texts and copies of them with some words replaced, added or cut off."""
    rng = random.Random(8)
    words = [f"w{i}" for i in range(3000)]
    common = rng.choices(words, k=60)
    rows = []
    for size in [1, 2, 3, 4, 7, 9, 11, 12, 13, 20, 30, 45, 60, 100, 180, 400, 1500]:
        base = rng.choices(words, k=size)
        for copy in range(14):
            own = list(base)
            for _ in range(rng.randint(0, 1 + size // 60)):
                own[rng.randrange(len(own))] = rng.choice(words)
            own += rng.choices(words, k=rng.choice([0, 0, 1, size // 12]))
            if copy % 5 == 4:
                own = own[: rng.randint(size * 8 // 10, size)] + common
            rows.append(" ".join(own))
    base = rng.choices(words, k=150)
    for _ in range(150):  # copies that are closer to their source than to each other
        own = list(base)
        for _ in range(rng.randint(1, 5)):
            own[rng.randrange(len(own))] = rng.choice(words)
        rows.append(" ".join(own))
    rng.shuffle(rows)
    rows = [(i * 7 % 1001, t) for i, t in enumerate(rows)]
    extra = [(2000, rows[0][1].upper()), (5000, None), (5001, ""), (5002, " \n"), (None, rows[9][1]), (None, None), (5003, "É x y"), (5004, "é x y")]
    return [*rows, *extra, rows[3], rows[3]]


@pytest.mark.parametrize("percent", [90, 70])
def test_components(spark, docs, percent):
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, size int, node string")
    found = Counter(map(tuple, similar_documents(df, percent=percent).collect()))
    assert found == components(docs, percent)


def test_links_without_leaders(spark, docs, monkeypatch):
    """Comparing sets with a leader only saves work: all links are found without it."""
    monkeypatch.setattr(jaccard_join, "_led_pairs", lambda rare, percent: spark.createDataFrame([], "a long, b long"))
    df = spark.createDataFrame(docs, "doc_id long, text string")
    assert Counter(map(tuple, similar_documents(df).collect())) == components(docs, 90)


def test_crowd_of_unlike_copies(spark, monkeypatch):
    """Copies of an invented text that all differ too much are hardly compared with each other."""
    rng = random.Random(3)
    base = [f"w{i}" for i in range(400)]
    docs = [(i, " ".join(f"{w}x{i}" if rng.random() < 0.07 else w for w in base)) for i in range(200)]
    compared, direct_links = [], jaccard_join._direct_links

    def counted(pairs, *args):
        compared.append(pairs.count())
        return direct_links(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_direct_links", counted)
    found = Counter(map(tuple, similar_documents(spark.createDataFrame(docs, "doc_id long, text string")).collect()))
    assert found == components(docs, 90)
    assert sum(compared) < 20


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
