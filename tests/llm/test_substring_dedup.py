"""Passage removal and its index against brute force, on invented texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from reviewlens.llm import substring_dedup
from reviewlens.llm.fm_index import FMIndex
from reviewlens.llm.packed_texts import pack
from reviewlens.llm.passages import ANCHOR_WORDS
from reviewlens.llm.substring_dedup import remove_repeated_passages

WORDS = ["ka", "lo", "Lo", "mi", "ru,", "té", "so\x85", "x\x1cy", "ne　vi", "🙂"]


def expected(rows, window):
    first: dict[tuple, int] = {}
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    for i, words in split:
        for k in range(len(words) - window + 1) if i is not None else ():
            key = tuple(words[k : k + window])
            first[key] = min(i, first.get(key, i))
    for i, words in split:
        gone = set()
        for k in range(len(words) - window + 1) if i is not None else ():
            if first[tuple(words[k : k + window])] < i:
                gone.update(range(k, k + window))
        yield i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)


def corpus() -> list[tuple[int | None, str | None]]:
    rng = random.Random(3)
    make = lambda n: rng.choices(WORDS, k=n)
    shared, long = make(70), make(3000)
    texts = [make(rng.randint(0, 150)) for _ in range(20)]
    texts += [make(rng.randint(0, 60)) + shared[rng.randint(0, 15) :] + make(30) for _ in range(40)]
    texts += [long, long[500:900] + ["new"] + long[901:1500], ["ha"] * 400, ["ha"] * 55, shared[:50], shared[:49], long]
    ids = rng.sample(range(-50, 500), len(texts))
    rows = [(i, rng.choice([" ", "\n", " \t"]).join(t)) for i, t in zip(ids, texts)]
    return [*rows, rows[25], rows[25], (rows[25][0], rows[26][1]), (None, rows[25][1]), (7000, None), (None, None), (7001, "")]


@pytest.mark.parametrize("window, crowd, shard_bytes", [(50, 500, 4_000_000), (50, 3, 2_000), (5, 4, 20_000)])
def test_repeated_passages_go(spark, window, crowd, shard_bytes):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, anchor string, text_key int")
    found = remove_repeated_passages(docs, window=window, crowd=crowd, shard_bytes=shard_bytes)
    assert Counter(map(tuple, found.collect())) == Counter(expected(rows, window))


def test_common_phrase_in_other_surroundings(spark):
    """A phrase that many documents share stays in few passages, not one for each of its windows."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(2000)]
    phrase = rng.choices(words, k=120)
    rows = [(i, " ".join(rng.choices(words, k=60) + phrase + rng.choices(words, k=60))) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = substring_dedup._keyed(docs, "doc_id", "text")
    places = substring_dedup._places(texts, 50, ANCHOR_WORDS)
    shared = substring_dedup._shared_places(places, texts.select("doc_id", "text_key", pack("text").alias("packed")), 50, 20)
    assert sum(row["windows"] for row in shared.collect()) >= 80 * 71
    assert shared.count() < 80 * 71 / 3
    found = remove_repeated_passages(docs, crowd=20)
    assert Counter(map(tuple, found.collect())) == Counter(expected(rows, 50))


def test_no_documents(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_index_finds_all_places():
    for seed in range(5):
        rng = np.random.default_rng(seed)
        text, depth = rng.integers(0, 4 + 5 * seed, 200), 8
        text[120:150] = text[20:50]
        text[199] = text.max() + 1  # the separator
        index, ends = FMIndex(text, depth), np.arange(depth, 199)
        for end, length, low, high in zip(ends, *index.matches(ends)):
            places = {k: [i for i in range(201 - k) if (text[i : i + k] == text[end - k + 1 : end + 1]).all()] for k in range(1, depth + 1)}
            assert length == max((k for k in places if len(places[k]) > 1), default=0)
            if length == depth:
                assert sorted(index.order[low:high]) == places[depth]
