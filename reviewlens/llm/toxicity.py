"""Toxicity of documents by compression distance.

Two zstandard dictionaries are built of selected words and beginnings of words: one of common
ones, and one that also has those which toxic texts have and ordinary ones have not. Short windows of a document are compressed with both. What the toxic
dictionary saves is turned into a probability by a calibrated threshold.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import ASCII_SPACE
from reviewlens.llm.compression_distance import LEADING_SIGNS, LONGEST, SHORTEST, CompressionDistance
from reviewlens.llm.labelled import fit_logistic, held_out, training_rows
from reviewlens.session import materialize
from reviewlens.sources.tables import load_table

TOXIC_FROM = 0.3
TRAINING_ROWS = 12_000
DICTIONARY_SHARE = 0.7  # of the training rows; the others calibrate the threshold
ORDINARY_STRINGS = 10
LEAST_DOCUMENTS = 5  # documents of one class that a string must occur in
LEAST_EVIDENCE = 30.0  # their number times the logarithm of the ratio; chance gives less
LEAST_RATIO = 10.0  # how much more often it must occur in toxic documents


class ToxicityModel(NamedTuple):
    toxic: tuple[str, ...]
    ordinary: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float


def _shortest(strings: list[str]) -> list[str]:
    """The strings that begin with no other one. They meet all words that any of them meets."""
    known = set(strings)
    return [s for s in strings if not any(s[:n] in known for n in range(SHORTEST, len(s)))]


def build_dictionaries(rows: DataFrame) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """The strings of the toxic and the ordinary dictionary, from ``rows(text, label)``.

    Strings are whole words and their first 4 to 8 characters, without signs before them. They
    are counted once for each document. Every string with enough evidence is taken, however
    strong others are, so that frequent insults do not push out those of rarer languages.
    """
    totals = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    toxic, ordinary = totals.get(1.0, 0), totals.get(0.0, 0)
    words = rows.select("label", F.monotonically_increasing_id().alias("doc"), F.split(F.lower("text"), ASCII_SPACE).alias("w"))
    plain = F.transform("w", lambda w: F.regexp_replace(w, LEADING_SIGNS, ""))
    words = words.select("doc", "label", F.explode(F.array_distinct(plain)).alias("w")).where("w <> ''")
    strings = [F.concat("w", F.lit(" "))] + [F.when(F.length("w") > n, F.substring("w", 1, n)) for n in range(SHORTEST, LONGEST + 1)]
    counts = (
        words.select("doc", "label", F.explode(F.array(*strings)).alias("s")).where("s is not null")
        .groupBy("doc", "label", "s").count()
        .groupBy("s").agg(F.sum("label").alias("in_toxic"), F.sum(1 - F.col("label")).alias("in_ordinary"))
    )
    ratio = ((F.col("in_toxic") + 0.5) / (toxic + 1)) / ((F.col("in_ordinary") + 0.5) / (ordinary + 1))
    counts = materialize(counts.withColumn("ratio", ratio).where(F.greatest("in_toxic", "in_ordinary") >= LEAST_DOCUMENTS), "toxic-strings")
    evidence = F.col("in_toxic") * F.log("ratio")
    telling = counts.where((F.col("ratio") >= LEAST_RATIO) & (evidence >= LEAST_EVIDENCE))
    common = counts.where("ratio < 2").orderBy(F.desc(F.col("in_ordinary") * F.length("s")), "s").limit(10 * ORDINARY_STRINGS)
    found = telling.orderBy("s").select("s").collect()  # few: each is in several of the training rows
    return tuple(_shortest([r["s"] for r in found])), tuple(_shortest([r["s"] for r in common.collect()])[:ORDINARY_STRINGS])


def _summaries(toxic: tuple[str, ...], ordinary: tuple[str, ...]):
    known: list[CompressionDistance] = []  # built once in each worker, as compressors cannot be sent

    @F.pandas_udf("array<double>")
    def summary(texts: pd.Series) -> pd.Series:
        if not known:
            known.append(CompressionDistance(toxic, ordinary))
        return pd.Series([known[0].summary(t) for t in texts], dtype=object)

    return summary


def fit_toxicity(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> ToxicityModel:
    """Dictionaries and threshold for ``labels.toxic``, fitted on at most ``limit`` documents.
    Without toxic examples every text gets the same low score."""
    rows = materialize(training_rows(docs, labels, "toxic", limit=limit), "toxic-training")
    toxic, ordinary = build_dictionaries(rows.where(F.col("draw") < DICTIONARY_SHARE))
    others = rows.where(F.col("draw") >= DICTIONARY_SHARE)
    features = others.select(array_to_vector(_summaries(toxic, ordinary)("text")).alias("features"), "label")
    weights, intercept = fit_logistic(materialize(features, "toxic-features"), 0.001)
    return ToxicityModel(toxic, ordinary, tuple(map(float, weights if len(weights) else np.zeros(3))), intercept)


def toxicity_scores(
    docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text", toxic_from: float = TOXIC_FROM
) -> DataFrame:
    """Per row ``doc_id``, ``held_out``, ``score`` (0 to 1, higher is more toxic) and ``predicted``
    (1 from ``toxic_from`` on). Null and empty texts are scored as texts without savings."""
    found = docs.select(docs[doc_id].alias("doc_id"), _summaries(model.toxic, model.ordinary)(docs[text]).alias("saved"))
    odds = F.lit(model.intercept)
    for i, weight in enumerate(model.weights):
        odds = odds + F.get("saved", F.lit(i)) * weight
    scored = found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), (1 / (1 + F.exp(-odds))).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxic_from).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of all ``documents``, learned from ``labels``."""
    docs = load_table(spark, data_dir, "documents")
    return toxicity_scores(docs, fit_toxicity(docs, load_table(spark, data_dir, "labels")))
