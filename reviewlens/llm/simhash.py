"""Near-duplicate documents by SimHash: fingerprints within a few bits of each other link.

Close fingerprints are found by the pigeonhole principle. The 64 bits are cut into
``max_bits + 3`` blocks; two fingerprints that differ in at most ``max_bits`` bits agree on
at least three whole blocks. Every fingerprint is filed under each choice of three blocks,
fingerprints filed alike are joined, and the Hamming distance decides.
"""

from __future__ import annotations

from itertools import combinations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import free_names
from reviewlens.llm.components import connected_components
from reviewlens.llm.simhash_bits import fingerprint
from reviewlens.session import materialize
from reviewlens.sources.tables import load_table

SHINGLE_WORDS = 4
MAX_BITS = 4
AGREEING = 3  # blocks that two close fingerprints share at least
CROWD = 1000  # fingerprints under one key from which on they are linked without pairing them


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def block_masks(max_bits: int) -> list[int]:
    """One bit mask for each choice of ``AGREEING`` blocks out of ``max_bits + AGREEING``."""
    n = max_bits + AGREEING
    edges = [64 * i // n for i in range(n + 1)]
    blocks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    return [_signed(sum(chosen)) for chosen in combinations(blocks, AGREEING)]


def flips(radius: int) -> list[int]:
    """All 64-bit values with at most ``radius`` bits set."""
    return [_signed(sum(1 << i for i in bits)) for r in range(radius + 1) for bits in combinations(range(64), r)]


def fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS):
    """The SimHash column of ``docs`` (64 bits as a signed integer)."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return simhash(docs[text].cast("binary"))


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS, crowd: int = CROWD) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints, the rows of ``prints(fp)``.

    All pairs within ``max_bits`` bits are connected, directly or through others. Keys with
    more than ``crowd`` fingerprints are not paired up, as pairs grow with the square of the
    crowd. Their fingerprints meet at midpoints instead: two values differ in at most
    ``max_bits`` bits exactly if some value lies within half of that of both. So each is
    filed under all values around it, and a value has a fixed number of neighbours, however
    many documents there are.
    """
    filed = materialize(
        prints.select("fp", F.posexplode(F.lit(block_masks(max_bits))).alias("choice", "mask")).select(
            "fp", F.col("choice").cast("short").alias("choice"), F.col("fp").bitwiseAND(F.col("mask")).alias("bits")
        ),
        "simhash-blocks",
    )
    sizes = filed.groupBy("choice", "bits").agg(F.count("*").alias("n"))
    shared = materialize(sizes.where("n > 1"), "simhash-shared")
    small = filed.join(shared.where(F.col("n") <= crowd).drop("n"), ["choice", "bits"], "left_semi")
    other = small.select("choice", "bits", F.col("fp").alias("b"))
    close = F.bit_count(F.col("fp").bitwiseXOR(F.col("b"))) <= max_bits
    paired = (
        small.join(other, ["choice", "bits"])
        .where((F.col("fp") < F.col("b")) & close)
        .select(F.col("fp").alias("a"), "b")
    )
    crowded = shared.where(F.col("n") > crowd).drop("n")
    if crowded.isEmpty():
        return paired.distinct()
    around = filed.join(crowded, ["choice", "bits"], "left_semi").select("fp").distinct()
    points = around.select("fp", F.explode(F.lit(flips((max_bits + 1) // 2))).alias("flip")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("point")
    )
    first = points.groupBy("point").agg(F.min("fp").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    met = points.join(first, "point").where(
        (F.col("fp") > F.col("b")) & (F.bit_count(F.col("fp").bitwiseXOR(F.col("b"))) <= max_bits)
    )
    if max_bits % 2:  # values that meet at a rounded-up half may be one bit too far from the first
        other = points.select("point", F.col("fp").alias("b"))
        met = points.join(other, "point").where((F.col("fp") > F.col("b")) & close)
    return paired.union(met.select(F.col("fp").alias("a"), "b")).distinct()


def fingerprint_classes(prints: DataFrame, max_bits: int = MAX_BITS, crowd: int = CROWD) -> DataFrame:
    """``(fp, root, component_id)`` for the distinct fingerprints of ``prints(doc_id, fp)``:
    the smallest fingerprint and the smallest id reachable over links (null if none has one)."""
    distinct = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    roots = connected_components(close_pairs(distinct.select("fp"), max_bits, crowd))
    rooted = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
    linked = rooted.where("root is not null")
    named = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    alone = rooted.where("root is null").select("fp", F.col("fp").alias("root"), F.col("first_id").alias("component_id"))
    return linked.join(named, "root").select("fp", "root", "component_id").union(alone)


def _row_key(docs: DataFrame, doc_id: str, text: str):
    return F.concat_ws(":", F.xxhash64(docs[text]), docs[doc_id])


def _classified(docs: DataFrame, doc_id: str, text: str, shingle_words: int, max_bits: int, crowd: int) -> DataFrame:
    prints = materialize(
        docs.select(
            docs[doc_id].alias("doc_id"),
            _row_key(docs, doc_id, text).alias("row_key"),
            fingerprints(docs, text, shingle_words).alias("fp"),
        ),
        "simhash",
    )
    return prints.join(fingerprint_classes(prints, max_bits, crowd), "fp")


def near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    crowd: int = CROWD,
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest id that it reaches over links of at most ``max_bits`` differing bits.

    Null texts and texts without words have fingerprint zero and link like any other. Repeated
    rows stay. A null id gets the component of its fingerprint. Other columns are ignored; an
    empty table gives an empty result.
    """
    found = _classified(docs, doc_id, text, shingle_words, max_bits, crowd)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    crowd: int = CROWD,
) -> DataFrame:
    """The documents with one left of each group of near-duplicates: the one with the smallest
    id, and of repeated rows one. All columns are kept; a group without any id keeps one row.
    """
    (key,) = free_names(docs, "row_key")
    found = _classified(docs, doc_id, text, shingle_words, max_bits, crowd)
    first = F.min(F.struct(F.isnull("doc_id"), "doc_id", "row_key"))
    kept = found.groupBy("root").agg(first.alias("kept")).select(F.col("kept.row_key").alias(key))
    marked = docs.withColumn(key, _row_key(docs, doc_id, text))
    return marked.join(kept, key, "left_semi").dropDuplicates([key]).drop(key)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every row of ``documents``."""
    return near_duplicates(load_table(spark, data_dir, "documents"))
