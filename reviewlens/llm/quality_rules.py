"""Quality rules: fixed limits on counts, then a calibrated n-gram classifier.

A logistic regression over hashed character and word n-grams is fitted on labelled documents.
Its margins on documents that it has not seen are turned into probabilities by a second
regression. Documents pass if they break no limit and are likely enough to be good.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.labelled import fit_logistic, training_rows
from reviewlens.llm.ngram_features import BUCKETS, KINDS, mean_weights, ngram_buckets, shares, text_counts, word_ids
from reviewlens.session import materialize
from reviewlens.sources.tables import load_table

TRAINING_ROWS = 8_000
FITTED_SHARE = 0.7  # of the training rows; the others calibrate the probabilities
LEAST_WORDS = 50
MOST_REPEATED = 50  # per cent of the words that may stand in repeated windows
KEEP_FROM = 0.5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class NgramModel(NamedTuple):
    """Weights of the n-gram buckets, and slope and intercept that calibrate their margin."""

    weights: np.ndarray
    slope: float
    intercept: float


def _features(text: str | None):
    content = (text or "").encode()
    ids, distinct = word_ids(content.split())
    return content, ids, ngram_buckets(content, ids, distinct)


def fit_ngrams(rows: DataFrame, fitted_share: float = FITTED_SHARE, penalty: float = 0.01) -> NgramModel:
    """Fit on ``rows(text, label, draw)``. Without rows of both classes the n-grams have no
    weight, and every text gets the smoothed share of good ones."""
    size = BUCKETS * KINDS

    @F.udf(VectorUDT())
    def vector(text: str) -> SparseVector:
        return SparseVector(size, shares(_features(text)[2]))

    known = materialize(rows.select(vector("text").alias("features"), "label", "text", "draw"), "ngram-features")
    weights, _ = fit_logistic(known.where(F.col("draw") < fitted_share).select("features", "label"), penalty)
    weights = weights if len(weights) == size else np.zeros(size)

    @F.pandas_udf("double")
    def margin(texts: pd.Series) -> pd.Series:
        return pd.Series([mean_weights(_features(t)[2], weights) for t in texts], dtype="float64")

    others = known.where(F.col("draw") >= fitted_share)
    margins = materialize(others.select(array_to_vector(F.array(margin("text"))).alias("features"), "label"), "ngram-margins")
    slope, intercept = fit_logistic(margins, 0.0001)
    return NgramModel(weights, float(slope[0]) if len(slope) else 0.0, intercept)


def quality_verdicts(
    docs: DataFrame, model: NgramModel, doc_id: str = "doc_id", text: str = "text", keep_from: float = KEEP_FROM
) -> DataFrame:
    """Per row the counts that the rules use, ``base_failed``, ``kept`` and ``probability``.

    ``n_words`` and ``word_chars`` count words and their characters, ``n_symbols`` characters
    such as ``#`` and ``|``, ``n_dup_lines`` lines equal to an earlier one and
    ``n_repeat_words`` words in three-word windows that occur more than once. A document fails
    with too few words or too many repeated ones. Null and empty texts have no words and fail.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.weights)

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS) + ", margin double")
    def measure(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            content, ids, buckets = _features(text)
            rows.append((*text_counts(content, ids), mean_weights(buckets, shared.value)))
        return pd.DataFrame(rows, columns=[*COUNTS, "margin"])

    found = docs.select(docs[doc_id].alias("doc_id"), measure(docs[text]).alias("found")).select("doc_id", "found.*")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    probability = 1 / (1 + F.exp(-(F.col("margin") * model.slope + model.intercept)))
    judged = found.withColumn("base_failed", failed).withColumn("probability", probability)
    kept = ~F.col("base_failed") & (F.col("probability") >= keep_from)
    return judged.select("doc_id", *COUNTS, "base_failed", kept.alias("kept"), "probability")


def fit_quality_ngrams(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> NgramModel:
    """The n-gram classifier for ``labels.quality``, fitted on at most ``limit`` documents."""
    return fit_ngrams(materialize(training_rows(docs, labels, "quality", limit=limit), "ngram-training"))


def document_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on each of all ``documents``, learned from ``labels``."""
    docs = load_table(spark, data_dir, "documents")
    return quality_verdicts(docs, fit_quality_ngrams(docs, load_table(spark, data_dir, "labels")))
