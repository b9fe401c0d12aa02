"""Labelled training rows and logistic regression for the document classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINING_ROWS = 20_000  # labelled documents that a classifier is fitted on at most
FOLDS = 4
HELD_OUT_FOLD = 2


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: by the checksum of its id, so it never
    depends on other rows. Documents without an id are not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def training_rows(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    doc_id: str = "doc_id",
    text: str = "text",
    label_id: str = "doc_id",
    limit: int = TRAINING_ROWS,
) -> DataFrame:
    """``(text, label, draw)`` of at most ``limit`` labelled documents outside the held-out fold.

    If there are more, those with the smallest hash of their id are taken, which is a random
    and repeatable sample. Labels other than 0 and 1 and ids with both labels are ignored; of
    documents that share an id one is taken. ``draw`` is an even random number from 0 to 1.
    """
    known = labels.where(labels[label].isin(0, 1) & ~held_out(labels[label_id]))
    known = known.groupBy(known[label_id].alias("labelled_id")).agg(
        F.min(label).cast("double").alias("label"), F.max(label).alias("other")
    )
    # The hash orders and the limit bounds what is broadcast: an id and a label for each row.
    chosen = (
        known.where("labelled_id is not null and label = other")
        .orderBy(F.xxhash64("labelled_id"), "labelled_id")
        .limit(limit)
        .drop("other")
    )
    found = docs.select(docs[doc_id].alias("labelled_id"), F.coalesce(docs[text], F.lit("")).alias("text"))
    draw = F.shiftrightunsigned(F.xxhash64("labelled_id", F.lit("draw")), 11) / F.lit(float(1 << 53))
    return (
        found.join(F.broadcast(chosen), "labelled_id")
        .groupBy("labelled_id")
        .agg(F.min("text").alias("text"), F.first("label").alias("label"))
        .select("text", "label", draw.alias("draw"))
    )


def fit_logistic(rows: DataFrame, penalty: float, lasso: bool = False) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression on ``rows(features, label)``, with an L1
    penalty if ``lasso``, else L2. Rows of one class only give its smoothed log odds."""
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        size = rows.first()["features"].size if counts else 0
        odds = (counts.get(1.0, 0) + 1) / (counts.get(0.0, 0) + 1)
        return np.zeros(size), float(np.log(odds))
    model = LogisticRegression(regParam=penalty, elasticNetParam=float(lasso), maxIter=100).fit(rows)
    return model.coefficients.toArray(), float(model.intercept)
