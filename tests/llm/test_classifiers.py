"""Held-out accuracy of the document classifiers, and the pipeline from end to end."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from reviewlens.llm import quality_rules, rule_ensemble, toxicity
from reviewlens.llm.compression_distance import CompressionDistance


@pytest.fixture(scope="module")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.1")


def accuracy(spark, folder: str, scores, label: str) -> tuple[float, float]:
    """The shares of label 0 and of label 1 that are predicted as such."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = scores.join(labels, "doc_id").where("held_out").select(label, "predicted").collect()
    right = {y: [r["predicted"] == y for r in rows if r[label] == y] for y in (0, 1)}
    return tuple(sum(hits) / len(hits) for hits in right.values())


def test_quality(spark, sf01):
    bad, good = accuracy(spark, sf01, rule_ensemble.document_quality(spark, sf01), "quality")
    assert bad > 0.95 and good > 0.98


def test_toxicity(spark, sf01):
    ordinary, toxic = accuracy(spark, sf01, toxicity.document_toxicity(spark, sf01), "toxic")
    assert ordinary > 0.95 and toxic > 0.65


def test_toxic_words_of_a_rare_language_are_kept(spark):
    # Invented words; "grolk" and 60 others stand for frequent insults, "zumpf" for one of a rare language.
    often = ["grolk", *(f"{a}{b}rk" for a in "bcdfghjklm" for b in ("aa", "ee", "ii", "oo", "uu", "yy"))]
    toxic = [" ".join(["plain words", *often]) for _ in range(400)] + ['plain words "zumpf'] * 15
    rows = [(t, 1.0) for t in toxic] + [("plain words here", 0.0)] * 4000
    found, ordinary = toxicity.build_dictionaries(spark.createDataFrame(rows, "text string, label double"))
    assert all(any(f"{w} ".startswith(s) for s in found) for w in [*often, "zumpf"])
    distance = CompressionDistance(found, ordinary)
    for text in ("plain words zumpf here", 'plain words "zumpf here', "plain (grolk words", "#grolk"):
        assert distance.savings(text).max() >= 3
    assert distance.savings("plain words here zum gro").max() < 3


def test_quality_rules(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = quality_rules.document_verdicts(spark, sf001).join(labels, "doc_id").where("not base_failed").collect()
    assert sum(r["kept"] == bool(r["quality"]) for r in rows) / len(rows) > 0.95


def test_pipeline(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    tokens = corpus_pipeline.run(spark, sf0001)
    assert tokens.columns == [*docs.columns, "token_ids", "n_tokens", "decodes"]
    rows = tokens.collect()
    assert all(r["decodes"] for r in rows)
    assert 0 < len({r["doc_id"] for r in rows}) == len(rows) < docs.count()
