"""Clean a text corpus and turn it into tokens.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that it keeps, with the
columns of the input; the last one adds the tokens. Stages may run on their own, each on the
written result of the one before, or all together by :func:`run`. All of them accept empty
tables, null and repeated rows, and further columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.llm import bpe, decontamination, rule_ensemble, secrets, simhash
from reviewlens.session import materialize, release
from reviewlens.sources.tables import load_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a rule ensemble, fitted on the labelled ones, scores as bad."""
    model = rule_ensemble.fit_quality(docs, load_table(spark, data_dir, "labels"))
    return rule_ensemble.keep_good(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group with close SimHash fingerprints."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontamination.drop_contaminated(docs, load_table(spark, data_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts."""
    return secrets.redact_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``decodes``: whether the ids give the text back."""
    return bpe.encode_documents(docs, bpe.default_ranks(spark))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written before the next stage reads it."""
    docs = load_table(spark, data_dir, "documents")
    before = None
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), f"pipeline-{name}")
        release(before)  # the copy that this stage has read
        before = docs
    return STAGES[-1][1](spark, docs, data_dir)
