"""Benchmark decontamination by spaced seeds, with DataFrame operations only.

A seed is a short stretch of words of which a fixed mask ignores some, so a replaced word
under a gap does not hide a match. Seeds of the benchmark and of the documents are joined on
their hashes. Each hit fixes how an item would lie in the document; the words there are
compared (by their hashes) one by one, and the densest window of equal words decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import free_names
from reviewlens.sources.tables import load_table

# 1: the word counts, 0: it may differ. Together they meet every passage with 12 of 15 equal words.
MASKS = ("11011011", "110101011", "101110011", "11111")
SHORT_MASKS = ("111", "11011")  # the same for items shorter than the window, from 5 words on
WHOLE_ITEM = 4  # items of up to so many words have to stand in a text word for word
WINDOW = 15  # words that are compared around a hit
MATCHING = 0.8  # share of the window that must be equal
SEEDS_AT_ONCE = 200_000  # seeds of benchmark items that are broadcast together, about 80 MB


def _with_words(df: DataFrame, text: Column, name: str) -> DataFrame:
    """``df`` with the hashes of the words of ``text``: lower-case runs of letters and digits."""
    (parts,) = free_names(df, "parts")
    split = df.withColumn(parts, F.split(F.lower(text), r"[^\p{L}\p{N}]+"))
    parts = F.col(parts)  # only the first and the last part can be empty
    before, after = (F.when(part == "", 1).otherwise(0) for part in (F.get(parts, F.lit(0)), F.get(parts, F.size(parts) - 1)))
    inner = F.slice(parts, before + 1, F.greatest(F.size(parts) - before - after, F.lit(0)))
    return split.withColumn(name, F.transform(inner, lambda w: F.xxhash64(w)))


def _seeds(texts: DataFrame, masks: Sequence[str]) -> DataFrame:
    """``texts(words, ...)`` with one row for each mask and place where it fits: ``place`` (from
    0) and ``seed``, a hash of the mask's number and the words under it."""
    last = F.size("words") - min(map(len, masks))
    places = texts.select(*texts.columns, F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))).alias("place"))
    hashes = []
    for number, mask in enumerate(masks):
        under = [F.get("words", F.col("place") + i) for i, bit in enumerate(mask) if bit == "1"]
        hashes.append(F.when(F.col("place") + len(mask) <= F.size("words"), F.xxhash64(F.lit(number), *under)))
    seeded = places.select(*texts.columns, "place", F.explode(F.array(*hashes)).alias("seed"))
    return seeded.where("seed is not null")


def _best_window(same: Column, window: int) -> Column:
    """The most ones in any ``window`` consecutive characters of a string of zeros and ones."""

    def best(text: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - F.lit(window - 1), F.lit(1)))
        return F.array_max(F.transform(starts, lambda i: F.length(F.replace(F.substring(text, i, F.lit(window)), F.lit("0"), F.lit("")))))

    # As the variable of a function the string is made once; otherwise it is made again for each start.
    return F.get(F.transform(F.array(same), best), F.lit(0))


def _overlaps(texts: DataFrame, items: DataFrame, masks: Sequence[str], window: int, matching: float) -> DataFrame:
    """Overlaps of ``texts(row_key, doc_id, words)`` with ``items(item, item_id, words)``.

    Around each hit only the words are compared that can share a window with it, however long the
    item is. So a hit always costs the same.
    """
    reach = window - 1 + max(map(len, masks))  # words from the begin of the hit on
    # Of the words only those around the seed go on, beginning ``skip`` words before it.
    skip = F.least("place", F.lit(window - 1))
    around = F.slice("words", F.col("place") - skip + 1, skip + reach)
    known = _seeds(items.select("item", "item_id", "words"), masks).select(
        "seed", "item", "item_id", F.col("place").alias("item_place"), F.size("words").alias("item_length"),
        around.alias("item_words"), skip.alias("item_skip"),
    )
    # A document's words are cut out after the join, as few of its seeds hit anything.
    hits = _seeds(texts, masks).join(F.broadcast(known), "seed").withColumns({"own_words": around, "skip": skip})
    before = F.least("skip", "item_skip")  # words that both have before the hit
    same = F.zip_with(
        F.slice("own_words", F.col("skip") - before + 1, before + reach),
        F.slice("item_words", F.col("item_skip") - before + 1, before + reach),
        lambda a, b: F.when(a == b, "1").otherwise("0"),
    )
    best = _best_window(F.array_join(same, ""), window)
    lying = hits.select(
        "row_key", "doc_id", "item", "item_id", "item_length", best.alias("matching_words"),
        (F.col("place") - F.col("item_place")).alias("start"),
    )
    enough = F.ceil(F.least(F.col("item_length"), F.lit(window)) * F.lit(matching))
    # Grouped before the filter: inside the join it would be worked out for every seed, not every hit.
    placed = lying.groupBy("row_key", "doc_id", "item", "item_id", "item_length", "start").agg(F.max("matching_words").alias("matching_words"))
    return (
        placed.where(F.col("matching_words") >= enough)
        .groupBy("row_key", "doc_id", "item", "item_id")
        .agg(F.max("matching_words").alias("matching_words"), F.min("start").alias("start_word"))
    )


def _row_key(docs: DataFrame, doc_id: str, text: str) -> Column:
    return F.concat_ws(":", F.xxhash64(docs[text]), docs[doc_id])


def _contaminated(
    docs: DataFrame, benchmark: DataFrame, doc_id: str, text: str, item_id: str, item_text: str,
    masks: Sequence[str], window: int, matching: float, seeds_at_once: int,
) -> DataFrame:
    texts = docs.select(_row_key(docs, doc_id, text).alias("row_key"), docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    texts = _with_words(texts, F.col("text"), "words").select("row_key", "doc_id", "words")
    items = benchmark.select(
        F.xxhash64(benchmark[item_id], benchmark[item_text]).alias("item"),
        benchmark[item_id].alias("item_id"),
        benchmark[item_text].alias("text"),
    ).distinct()
    items = _with_words(items, F.col("text"), "words").select("item", "item_id", "words")
    size = F.size("words")
    kinds = [(size >= window, masks), ((size > WHOLE_ITEM) & (size < window), SHORT_MASKS)]
    kinds += [(size == n, ("1" * n,)) for n in range(1, WHOLE_ITEM + 1)]
    counts = items.agg(*[F.coalesce(F.sum(F.when(kind, size)), F.lit(0)) for kind, _ in kinds]).first()
    groups = [(items.where(kind), n, own) for (kind, own), n in zip(kinds, counts) if n]
    if not groups:  # an overlap with no item
        groups = [(items.limit(0), 0, masks)]
    found = None
    for group, seeds, own_masks in groups:
        blocks = -(-seeds * len(own_masks) // seeds_at_once) or 1
        for block in range(blocks):
            part = group.where(F.pmod("item", F.lit(blocks)) == block) if blocks > 1 else group
            one = _overlaps(texts, part, own_masks, window, matching)
            found = one if found is None else found.union(one)
    return found


def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    masks: Sequence[str] = MASKS,
    window: int = WINDOW,
    matching: float = MATCHING,
    seeds_at_once: int = SEEDS_AT_ONCE,
) -> DataFrame:
    """One row for each document and benchmark item that it holds a passage of.

    A passage counts if in some ``window`` consecutive words of the item (all of a shorter
    one) at least the share ``matching`` stands in the document in the same places. Case,
    punctuation and white space do not matter. Returns ``doc_id``, ``item_id``,
    ``matching_words`` (in the best window) and ``start_word`` (where the item would begin in
    the document, from 0; negative if its beginning is cut off).

    Null and empty texts overlap with nothing. Items of up to 4 words count only word for word;
    ordinary texts may hold them by chance. Repeated rows give one result. Other columns are ignored. The
    benchmark is broadcast in blocks of at most ``seeds_at_once`` seeds, one pass over the
    documents for each; items shorter than ``window`` have blocks of their own.
    """
    found = _contaminated(docs, benchmark, doc_id, text, item_id, item_text, masks, window, matching, seeds_at_once)
    return found.select("doc_id", "item_id", "matching_words", "start_word")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", **options
) -> DataFrame:
    """``docs`` without the documents that overlap with the benchmark; takes the options of
    :func:`benchmark_overlaps`. All columns and all other rows stay as they are."""
    settings = dict(
        item_id="item_id", item_text="text", masks=MASKS, window=WINDOW, matching=MATCHING, seeds_at_once=SEEDS_AT_ONCE
    )
    found = _contaminated(docs, benchmark, doc_id, text, **(settings | options))
    (key,) = free_names(docs, "row_key")
    found = found.select(F.col("row_key").alias(key)).distinct()
    return docs.withColumn(key, _row_key(docs, doc_id, text)).join(found, key, "left_anti").drop(key)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overlaps of all ``documents`` with the ``benchmark`` table."""
    return benchmark_overlaps(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))
