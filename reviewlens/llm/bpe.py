"""Byte-level BPE encoding and decoding of whole texts with a given vocabulary."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.bpe_merges import PIECES, MergeReplay, parse_ranks
from reviewlens.llm.common import free_names
from reviewlens.sources.tables import load_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
CHARS_AT_ONCE = 2_000_000  # text that is cut into words at once
WORDS_KEPT = 100_000  # encoded words that a worker remembers, about 25 MB


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """The content of a rank file, below 10 MB: from a store that Spark reads if ``path`` has a
    scheme, else from the local disk."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def _vocabulary(rank_lines: bytes) -> tuple[MergeReplay, dict[str, bytes]]:
    """The replay of a vocabulary and the words that this worker has encoded with it."""
    return MergeReplay(parse_ranks(rank_lines)), {}


def _encode_batch(texts: list[str], rank_lines: bytes) -> Iterator[bytes]:
    replay, known = _vocabulary(rank_lines)
    at = 0
    while at < len(texts):
        pieces, chars = [], 0
        while at < len(texts) and (not pieces or chars + len(texts[at] or "") <= CHARS_AT_ONCE):
            chars += len(texts[at] or "")
            pieces.append(PIECES.findall(texts[at] or ""))
            at += 1
        if len(known) > WORDS_KEPT:
            known.clear()
        new = list({word for own in pieces for word in own if word not in known})
        known.update(zip(new, replay.encode([word.encode() for word in new])))
        yield from (b"".join(map(known.__getitem__, own)) for own in pieces)


def encode(text: Column, rank_lines: bytes) -> Column:
    """The token ids of ``text`` as little-endian unsigned 32-bit integers in one binary value.

    Each match of the split pattern is encoded on its own, special tokens are ordinary text,
    and a null or empty text has no ids. The words of a batch are encoded together: an index
    from token pairs to their positions replays the merges in rank order.
    """
    shared = SparkSession.active().sparkContext.broadcast(rank_lines)

    @F.pandas_udf("binary")
    def bpe_encode(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_encode_batch(texts.tolist(), shared.value)), dtype=object)

    return bpe_encode(text)


def decode(ids: Column, rank_lines: bytes) -> Column:
    """The bytes that ids from :func:`encode` stand for; null ids give no bytes."""
    shared = SparkSession.active().sparkContext.broadcast(rank_lines)

    @F.pandas_udf("binary")
    def bpe_decode(values: pd.Series) -> pd.Series:
        replay, _ = _vocabulary(shared.value)
        return pd.Series([replay.decode(v) for v in values], dtype=object)

    return bpe_decode(F.coalesce(ids, F.lit(b"")))


def encode_documents(docs: DataFrame, rank_lines: bytes, text: str = "text") -> DataFrame:
    """``docs`` with three more columns: ``token_ids`` (see :func:`encode`), ``n_tokens`` and
    ``decodes``, whether the ids give the text back. Every row stays, repeated ones too. A column
    of the input keeps its name; a new one that would clash is named with an underscore before it.

    A text is encoded and decoded in one go, so each core needs one Python worker."""
    shared = docs.sparkSession.sparkContext.broadcast(rank_lines)

    @F.pandas_udf("ids binary, decodes boolean")
    def tokens(texts: pd.Series) -> pd.DataFrame:
        ids = list(_encode_batch(texts.tolist(), shared.value))
        replay, _ = _vocabulary(shared.value)
        return pd.DataFrame({"ids": ids, "decodes": [replay.decode(i) == (t or "").encode() for i, t in zip(ids, texts)]})

    found, ids, n_tokens, decodes = free_names(docs, "found", "token_ids", "n_tokens", "decodes")
    encoded = docs.withColumn(found, tokens(docs[text]))
    return encoded.withColumns(
        {ids: F.col(f"{found}.ids"), n_tokens: (F.octet_length(f"{found}.ids") / 4).cast("long"), decodes: F.col(f"{found}.decodes")}
    ).drop(found)


def token_digests(
    docs: DataFrame, rank_lines: bytes, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per document its token count and SHA-256 digests of its ids and of their decoded bytes,
    to compare encodings without moving texts. Null and empty texts have no tokens; repeated rows
    stay and other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(rank_lines)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        replay, _ = _vocabulary(shared.value)
        rows = []
        for ids in _encode_batch(texts.tolist(), shared.value):
            rows.append((len(ids) // 4, sha256(ids).hexdigest(), sha256(replay.decode(ids)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(docs[doc_id].alias("doc_id"), digests(docs[text]).alias("d")).select("doc_id", "d.*")


def default_ranks(spark: SparkSession) -> bytes:
    """The multilingual rank file in the folder that ``TOKENIZER_DIR`` names."""
    return read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all ``documents`` under the multilingual vocabulary."""
    return token_digests(load_table(spark, data_dir, "documents"), default_ranks(spark))
