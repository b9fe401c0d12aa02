"""Ranked lexical search: the best documents for each item of a table of queries.

Scores follow BM25 in whole numbers, so they are the same on every run and ties are true ties.
Only terms of the items matter to a score. So each document is reduced to its *bag*: how often it
holds each of those terms. Documents with equal bags and equal lengths (as far as the score sees
them) form a class, which is scored once; the members of the best classes are listed at the end.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import floor, log
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators.rows import top_k_per_group
from reviewlens.session import materialize
from reviewlens.sources.tables import load_table

TOP = 20
CHARS_AT_ONCE = 2_000_000  # text of the items that is held in memory and broadcast together
CELLS_AT_ONCE = 4_000_000  # scores of classes and items that a task computes together

# Bytes of a term stay, with A-Z in lower case; all other ASCII characters separate terms.
_TERM_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text, as UTF-8: runs of letters, digits and anything beyond ASCII."""
    return text.encode().translate(_TERM_BYTES).split() if text else []


class Queries(NamedTuple):
    """Items and an index from each of their terms to the items that hold it.

    ``holders[starts[t]:starts[t + 1]]`` are the items with term ``t``, and ``times`` how often.
    """

    ids: list
    vocabulary: dict[bytes, int]
    starts: np.ndarray
    holders: np.ndarray
    times: np.ndarray

    @staticmethod
    def of(items: list[tuple[object, str | None]]) -> Queries:
        vocabulary: dict[bytes, int] = {}
        cells = []
        for number, (_, text) in enumerate(items):
            for term, times in Counter(terms_of(text)).items():
                cells.append((vocabulary.setdefault(term, len(vocabulary)), number, times))
        table = np.array(sorted(cells), np.int64).reshape(-1, 3)
        starts = np.searchsorted(table[:, 0], np.arange(len(vocabulary) + 1))
        return Queries([item for item, _ in items], vocabulary, starts, table[:, 1], table[:, 2])


def _bags(docs: DataFrame, queries) -> DataFrame:
    """``(doc_id, n, bag)``: the number of terms, and pairs of a term's number and its count as
    little-endian unsigned 32-bit integers, by term."""

    @F.pandas_udf("n long, bag binary")
    def bag(texts: pd.Series) -> pd.DataFrame:
        known = queries.value.vocabulary
        rows = []
        for text in texts:
            terms = terms_of(text)
            found = Counter(map(known.get, terms))
            found.pop(None, None)
            rows.append((len(terms), np.array(sorted(found.items()), "<u4").tobytes()))
        return pd.DataFrame(rows, columns=["n", "bag"])

    return docs.select("doc_id", bag("text").alias("b")).select("doc_id", "b.n", "b.bag")


def _holding(bags: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents hold each term. Each task adds up its own before anything is sent."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(n_terms, np.int64)
        for frame in frames:
            total += np.bincount(np.frombuffer(b"".join(frame["bag"]), "<u4")[::2], minlength=n_terms)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"term": held, "documents": total[held]})

    counted = bags.select("bag").mapInPandas(count, "term long, documents long").groupBy("term").agg(F.sum("documents"))
    result = np.zeros(n_terms, np.int64)
    for term, documents in counted.collect():  # at most one row for each term of the items
        result[term] = documents
    return result


def _scores(m: np.ndarray, bags: list[bytes], queries: Queries, weights: np.ndarray) -> np.ndarray:
    """The score of each class for each item."""
    pairs = np.frombuffer(b"".join(bags), "<u4").astype(np.int64).reshape(-1, 2)
    row = np.repeat(np.arange(len(bags)), np.fromiter(map(len, bags), np.int64, len(bags)) // 8)
    term, tf = pairs[:, 0], pairs[:, 1]
    worth = weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * m[row]))
    holders = queries.starts[term + 1] - queries.starts[term]
    cell = np.repeat(np.arange(len(term)), holders)
    at = np.arange(len(cell)) - np.repeat(np.cumsum(holders) - holders, holders) + queries.starts[term[cell]]
    scores = np.zeros(len(bags) * len(queries.ids), np.int64)
    np.add.at(scores, row[cell] * len(queries.ids) + queries.holders[at], worth[cell] * queries.times[at])
    return scores.reshape(len(bags), -1)


def _best(found: pd.DataFrame, top: int) -> pd.DataFrame:
    """The best classes of each item: highest score, then smallest document."""
    ordered = found.sort_values(["item", "score", "first_id"], ascending=[True, False, True])
    return ordered[ordered.groupby("item").cumcount() < top]


def _best_classes(classes: DataFrame, queries, weights: np.ndarray, top: int) -> DataFrame:
    """``(item, class_key, m, bag, first_id, score)`` of the best classes for each item.

    At least one document of each better class comes before all documents of a worse one, so
    the best ``top`` classes hold the best ``top`` documents.
    """

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        known = queries.value
        step = max(1, CELLS_AT_ONCE // len(known.ids))
        for frame in frames:
            for begin in range(0, len(frame), step):
                part = frame.iloc[begin : begin + step]
                scores = _scores(part["m"].to_numpy(), part["bag"].tolist(), known, weights)
                least = np.partition(scores, max(len(part) - top, 0), axis=0)[max(len(part) - top, 0)]
                row, item = np.nonzero((scores >= least) & (scores > 0))
                found = part.iloc[row].assign(item=item, score=scores[row, item])
                held = _best(found if held is None else pd.concat([held, found]), top)
        if held is not None:
            yield held[["item", "class_key", "m", "bag", "first_id", "score"]]

    found = classes.mapInPandas(score, "item long, class_key long, m long, bag binary, first_id long, score long")
    order = [F.desc("score"), F.asc("first_id")]
    return top_k_per_group(found, ["item"], order, top, spread_col="class_key").drop("rank")


def _search(docs: DataFrame, queries: Queries, top: int) -> DataFrame:
    """``(item, rank, doc_id, score)`` for ``docs(doc_id, text)``."""
    shared = docs.sparkSession.sparkContext.broadcast(queries)
    bags = materialize(_bags(docs, shared), "search-bags")
    size = bags.agg(F.count_if(F.col("n") > 0).alias("documents"), F.sum("n").alias("terms")).first()
    n_docs, n_terms = size["documents"], size["terms"] or 1
    held = _holding(bags, len(queries.vocabulary))
    weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)

    m = F.expr(f"75 + (25 * n * {n_docs}L) div {n_terms}L")
    known = bags.where("octet_length(bag) > 0 and doc_id is not null").select("doc_id", m.alias("m"), "bag")
    known = known.withColumn("class_key", F.xxhash64("m", "bag"))
    # The hash finds equal bags; grouping by the bags themselves verifies them.
    classes = known.groupBy("class_key", "m", "bag").agg(F.min("doc_id").alias("first_id"))
    best = materialize(_best_classes(classes, shared, weights, top), "search-classes")

    wanted = best.select("class_key", "m", "bag").distinct()  # at most ``top`` for each item
    members = known.join(F.broadcast(wanted), ["class_key", "m", "bag"])
    members = top_k_per_group(members, ["class_key", "m", "bag"], [F.asc("doc_id")], top, spread_col="doc_id").drop("rank")
    listed = best.join(members, ["class_key", "m", "bag"]).select("item", "doc_id", "score")
    return top_k_per_group(listed, ["item"], [F.desc("score"), F.asc("doc_id")], top, spread_col="doc_id")


def best_documents(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    top: int = TOP,
    chars_at_once: int = CHARS_AT_ONCE,
) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for each item: ``item_id``, ``rank``
    (from 1), ``doc_id`` and ``score``; equal scores by ascending id, which is an integer.

    Null and empty texts have no terms: such documents count for nothing and such items find
    nothing. Repeated document rows are each listed; documents without an id count for the
    statistics only. Repeated items are answered once. Other columns are ignored. Items are
    broadcast in blocks of about ``chars_at_once`` characters, one pass over the documents each.
    """
    spark = docs.sparkSession
    texts = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    wanted = items.select(items[item_id].alias("item_id"), items[item_text].alias("text")).distinct()
    chars = wanted.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // chars_at_once) or 1
    kind = wanted.schema["item_id"].dataType.simpleString()
    found = []
    for block in range(blocks):
        part = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        queries = Queries.of([tuple(r) for r in part.collect()])
        if queries.vocabulary:
            names = spark.createDataFrame(list(enumerate(queries.ids)), f"item long, item_id {kind}")
            ranked = _search(texts, queries, top).join(F.broadcast(names), "item")
            found.append(ranked.select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score"))
    result = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for one in found:
        result = result.union(one)
    return result


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best of all ``documents`` for each item of ``benchmark``."""
    return best_documents(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))
