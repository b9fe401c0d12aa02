"""Classifiers over the shared document corpus: predict a document's ``quality`` or
``toxic`` label from its text.

Documents are joined to their labels by ``doc_id``; a document is held out for testing when
``doc_id % 5 = 0`` and trains otherwise, so the split is stable across runs and scales.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.text import tokenize
from reviewlens.operators import naive_bayes as nb
from reviewlens.operators.evaluation import accuracy
from reviewlens.plans.reviews import stopwords
from reviewlens.sources.tables import load_table

DOC_CLASSES = (0, 1)


def labelled_documents(documents: DataFrame, labels: DataFrame, label: str, classes: Sequence[int] = DOC_CLASSES,
                       test_every: int = 5) -> DataFrame:
    """``(doc_id, lang, label, text, data_mode)`` for documents whose ``label`` column is one of
    ``classes``; ``data_mode`` is ``test`` when ``doc_id % test_every = 0``."""
    kept = labels.where(F.col(label).isin(list(classes))).select("doc_id", F.col(label).cast("int").alias("label"))
    joined = documents.select("doc_id", "lang", "text").join(kept, "doc_id")
    mode = F.when(F.col("doc_id") % test_every == 0, F.lit("test")).otherwise(F.lit("train"))
    return joined.withColumn("data_mode", mode)


def predict_documents(spark: SparkSession, data_dir: str, label: str, preset: str, by: Sequence[str] = ()) -> DataFrame:
    """Train a preset on the training documents and predict the held-out ones."""
    docs = labelled_documents(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels"), label)
    words = docs.withColumn("words", tokenize(F.col("text"), stopwords(spark, data_dir, preset)))
    return nb.fit_predict(words, nb.PRESETS[preset], DOC_CLASSES, by=by, key=["doc_id"])


def doc_quality_nb_a_evaluate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return accuracy(predict_documents(spark, data_dir, "quality", "A"))


def doc_quality_nb_b_evaluate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return accuracy(predict_documents(spark, data_dir, "quality", "B"))


def doc_toxic_nb_b_evaluate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return accuracy(predict_documents(spark, data_dir, "toxic", "B"))


def doc_quality_nb_b_by_lang_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preset B trained and tested separately within each language (NULL is a language of
    its own); a language without training documents gives no row."""
    preds = predict_documents(spark, data_dir, "quality", "B", by=["lang"])
    return accuracy(preds, by=["lang"])
