"""Document probabilities from a subword lattice and corpus counts.

The pieces of an existing vocabulary, in the order of its scores, weight all segmentations of
a word. Their probabilities are re-estimated on the corpus. A word seen in training has one
more arc across the whole of it, weighted by its discounted count; the discounted mass goes
to the segmentations, so unseen words have a probability too and all add up to one.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from math import log10

import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.subword_lattice import START, Lattice, normalised
from reviewlens.session import materialize
from reviewlens.sources.tables import load_table

PIECE_FILE = "piece_bpe_32k.model"
FOLDS = 7
HELD_OUT_FOLD = 2
DISCOUNT = 0.5  # taken off each word's count and given to the segmentations
PRIOR = 1000.0  # words' worth of trust in the order of the vocabulary's scores
FREQUENT_WORDS = 50_000  # words whose scores are broadcast, below 10 MB; all others are joined


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of the counts, by the checksum of its id. Documents
    without an id are not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def read_pieces(path: str) -> dict[str, float]:
    """The pieces of a local vocabulary file and their weights: higher scores weigh more, by one
    over their place, as word frequencies do."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i))]
    ordered = sorted(ids, key=lambda i: (model.is_byte(i), -model.get_score(i), i))
    weights = {model.id_to_piece(i): 1.0 / (place + 10) for place, i in enumerate(ordered)}
    return weights if START in weights else weights | {START: 1.0 / (len(weights) + 10)}


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, times, c)`` over ``docs(text, held_out)``: all occurrences, and those outside the
    held-out fold. A-Z are lower-cased. Each batch is counted before anything is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, training = Counter(), Counter()
            for text, apart in zip(batch["text"], batch["held_out"]):
                words = (text.as_py() or b"").lower().split()
                total.update(words)
                if not apart.as_py():
                    training.update(words)
            columns = [list(total), list(total.values()), [training[w] for w in total]]
            types = (pa.binary(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["word", "times", "c"])

    batches = docs.select(F.col("text").cast("binary").alias("text"), "held_out")
    counted = batches.mapInArrow(count, "word binary, times long, c long")
    return counted.groupBy(F.col("word").cast("string").alias("word")).agg(F.sum("times").alias("times"), F.sum("c").alias("c"))


def fit_pieces(words: DataFrame, weights: dict[str, float], prior: float = PRIOR) -> dict[str, float]:
    """Log probabilities of the pieces, re-estimated on ``words(word, c)``: each use of a piece
    in any segmentation counts as much as that segmentation is likely."""
    before = normalised(weights)
    shared = words.sparkSession.sparkContext.broadcast(before)

    def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice = Lattice(shared.value)
        for batch in batches:
            found = lattice.expected_counts(batch["word"].tolist(), batch["c"].to_numpy(float))
            yield pd.DataFrame({"piece": list(found), "uses": list(found.values())})

    used = words.where("c > 0").select("word", "c").mapInPandas(expect, "piece string, uses double")
    uses = {r["piece"]: r["uses"] for r in used.groupBy("piece").agg(F.sum("uses").alias("uses")).collect()}
    total = sum(weights.values())
    return normalised({piece: uses.get(piece, 0.0) + prior * weight / total for piece, weight in weights.items()})


def score_documents(
    docs: DataFrame, pieces: dict[str, float], doc_id: str = "doc_id", text: str = "text", frequent: int = FREQUENT_WORDS
) -> DataFrame:
    """Per row its log10 probability, learned from all documents outside the held-out fold.

    Tokens are the words of a text and one end. Returns ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (by word counts plus
    one) and ``score`` (by the lattice). Null and empty texts are an end alone. Without
    training documents the segmentations alone decide. ``pieces`` are the weights of an
    existing vocabulary (see :func:`read_pieces`).
    """
    spark = docs.sparkSession
    texts = docs.select(docs[doc_id].alias("doc_id"), held_out(docs[doc_id]).alias("held_out"), docs[text].alias("text"))
    counted = materialize(count_words(texts), "word-counts")
    ends = texts.where(~F.col("held_out")).count()
    seen = counted.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n"), F.count_if(F.col("c") > 0).alias("v")).first()
    tokens, distinct = seen["n"] + ends, seen["v"] + (ends > 0)

    shared = spark.sparkContext.broadcast(fit_pieces(counted, pieces))

    @F.pandas_udf("double")
    def segmentations(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lattice = Lattice(shared.value)
        for words in batches:
            yield pd.Series(lattice.log_probabilities(words.tolist()))

    base = F.log10((F.col("c") + 1) / F.lit(float(tokens + distinct + 1)))
    spare = DISCOUNT * distinct / tokens if tokens else 1.0  # the mass that the counts leave
    whole = F.greatest(F.col("c") - DISCOUNT, F.lit(0.0)) / F.lit(float(max(tokens, 1)))
    # Very long words have segmentations too unlikely for a double; they have no arc of weight either.
    rare = F.col("paths") / F.lit(2.302585092994046) + log10(spare)
    full = F.when(whole > 0, F.log10(whole + F.pow(F.lit(10.0), rare))).otherwise(rare)
    known = counted.withColumn("paths", segmentations("word"))
    known = known.select("word", "times", (F.col("c") > 0).cast("long").alias("known"), base.alias("base"), full.alias("full"))
    known = materialize(known, "word-scores")

    top = known.orderBy(F.desc("times"), "word").limit(frequent).collect()
    common = spark.sparkContext.broadcast({r["word"].encode(): (r["known"], r["base"], r["full"]) for r in top})

    @F.pandas_udf("words long, known long, base double, full double, others array<string>")
    def common_words(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for content in texts:
            words = Counter((content or b"").lower().split())
            n_known, base_sum, full_sum, others = 0, 0.0, 0.0, []
            for word, times in words.items():
                if scores := common.value.get(word):
                    n_known += times * scores[0]
                    base_sum += times * scores[1]
                    full_sum += times * scores[2]
                else:
                    others += [word.decode()] * times
            rows.append((words.total(), n_known, base_sum, full_sum, others))
        return pd.DataFrame(rows, columns=["words", "known", "base", "full", "others"])

    partly = texts.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", common_words(F.col("text").cast("binary")).alias("s")
    )
    partly = materialize(partly.select("row", "doc_id", "held_out", "s.*"), "document-scores")
    others = partly.select("row", F.explode("others").alias("word")).join(known, "word")
    others = others.groupBy("row").agg(*[F.sum(c).alias(f"other_{c}") for c in ("known", "base", "full")])
    end_base = log10((ends + 1) / (tokens + distinct + 1))
    end_full = log10(max(ends - DISCOUNT, 0) / max(tokens, 1) + spare / (distinct + 1))

    def total(column: str) -> Column:
        return F.col(column) + F.coalesce(F.col(f"other_{column}"), F.lit(0))

    return partly.join(others, "row", "left").select(
        "doc_id",
        "held_out",
        (F.col("words") + 1).alias("n_tokens"),
        (total("known") + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (total("base") + end_base).alias("base_score"),
        (total("full") + end_full).alias("score"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probabilities of all ``documents`` with the vocabulary in the folder that
    ``TOKENIZER_DIR`` names."""
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE))
    return score_documents(load_table(spark, data_dir, "documents"), pieces)
