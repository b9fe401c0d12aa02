"""Secret scans over whole documents, and their redaction."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.secret_lexer import find_secrets, redact
from reviewlens.sources.tables import load_table

PATTERN_KINDS = ("assign", "access", "hex")
SPANS = "array<struct<kind:string,start:int,end:int,secret_start:int>>"


def secret_spans(text: Column) -> Column:
    """The secrets of a text as an array of ``(kind, start, end, secret_start)`` in code points.

    ``assign`` is a value given to a name such as ``password``, ``access`` a cloud access key
    id, ``hex`` a long hexadecimal string. ``literal`` adds what the lexer of assignments
    finds: values that reach a variable with a sensitive name, over quotes, joined strings,
    type annotations and other variables. Null and empty texts have none.
    """

    @F.pandas_udf(SPANS)
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[s._asdict() for s in find_secrets(t)] for t in texts], dtype=object)

    return scan(text)


def redact_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced by ``[REDACTED]``. Rows, other columns and
    texts without secrets stay as they are; a null text stays null."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([redact(t) for t in texts], dtype=object)

    return docs.withColumn(text, clean(docs[text]))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the number of secrets of each pattern, a SHA-256 digest of their spans and
    all spans, each written ``kind:start:end``. Every row gives one, repeated ones too."""
    found = docs.select(docs[doc_id].alias("doc_id"), secret_spans(docs[text]).alias("found"))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, lambda k: k == F.lit(kind))).cast("long").alias(f"n_{kind}") for kind in PATTERN_KINDS]
    patterns = F.filter("found", lambda s: s["kind"].isin(*PATTERN_KINDS))
    return found.select(
        "doc_id", *counts, F.sha2(_written(patterns).cast("binary"), 256).alias("base_sha256"), _written(F.col("found")).alias("spans")
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in all ``documents``."""
    return secret_report(load_table(spark, data_dir, "documents"))
