"""Periodic runs against a brute-force search on small invented texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from reviewlens.llm.periodic_runs import periodic_runs, run_digests


def runs_of(words: list[str]) -> list[tuple[int, int, int]]:
    """``(start, length, period)``, by trying each period at each word."""
    n, found = len(words), {}
    for period in range(1, n // 4 + 1):
        i = 0
        while i + period < n:
            start = i
            while i + period < n and words[i] == words[i + period]:
                i += 1
            if i > start and i - start + period >= max(6, 4 * period):
                found.setdefault((start, i - start + period), period)
            i += i == start
    return sorted((start, length, period) for (start, length), period in found.items())


def collapse(words: list[str], runs) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def invented(rng: random.Random) -> str:
    words = rng.choices("abcd"[: rng.randint(1, 4)], k=rng.randint(0, 50))
    for _ in range(rng.randint(0, 3)):
        loop = rng.choices(["é", "b", "c", "d", "e", "f"], k=rng.randint(1, 12))
        words += (loop * 9)[: rng.randint(1, 100)] + rng.choices("abcdefgh", k=rng.randint(0, 9))
    return rng.choice([" ", "\n", " \t "]).join(words)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    rows = [(i, invented(rng)) for i in range(400)]
    long = " ".join((["x", *[f"w{i}" for i in range(7000)]] * 5)[1:-3])
    return [*rows, rows[3], (None, rows[5][1]), (401, None), (402, ""), (403, " \n\t"), (404, long), (405, "a a " * 9)]


def test_runs_and_what_stays(spark, texts):
    df = spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id long, text string, runs int")
    got, expected = Counter(), Counter()
    for row in periodic_runs(df).collect():
        got[(row["doc_id"], tuple(map(tuple, row["runs"])), row["collapsed"])] += 1
    for doc_id, text in texts:
        words = [w.decode() for w in (text or "").encode().split()]
        # The long text has one run by its making; trying all periods would take too long.
        runs = [(0, len(words), 7001)] if doc_id == 404 else runs_of(words)
        expected[(doc_id, tuple(runs), collapse(words, runs))] += 1
    assert got == expected


def test_digests(spark):
    df = spark.createDataFrame([(1, "a a a a a a b c b c b c b c b c b c b c b c"), (2, "no run"), (3, None)], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in run_digests(periodic_runs(df)).collect()}
    assert tuple(rows[1])[1:6] == (2, 6, 16, 2, 8000)
    assert rows[1]["runs_sha256"] == hashlib.sha256(b"0,6,1\n6,16,2\n").hexdigest()
    assert rows[1]["collapsed_sha256"] == hashlib.sha256(b"a b c").hexdigest()
    assert tuple(rows[3])[1:6] == (0, None, None, None, None) and rows[3]["runs_sha256"] == hashlib.sha256(b"").hexdigest()
    assert run_digests(periodic_runs(df.limit(0))).count() == 0
