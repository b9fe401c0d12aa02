"""Similar documents by the Jaccard similarity of their word shingles.

Index lists by the position and content of blocks (see :mod:`reviewlens.llm.shingle_lists`) tell
which sets can have a link at all. These are filed under their rarest shingles: two linked sets have
one of them in common, while copies that differ too much mostly have rare shingles of their own.

Two relations between sets save work there. Under each shingle sets stand in blocks by size, so that
whole blocks of unlike sets are skipped. And the answers for one set serve the sets like it: all are
compared with one leader first, and those that it connects are not compared with each other.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.components import connected_components
from reviewlens.llm.packed_texts import pack, unpacked
from reviewlens.llm.shingle_lists import ShingleSets, index_lists
from reviewlens.session import materialize, release
from reviewlens.sources.tables import load_table

SHINGLE_WORDS = 3
PERCENT = 90
TEXTS_AT_ONCE = 1000
CLASSES = 50  # size classes for each factor of e, so that sizes in one differ by 2 percent


def _in_parts(texts: pd.Series):
    return (texts.iloc[i : i + TEXTS_AT_ONCE].tolist() for i in range(0, len(texts), TEXTS_AT_ONCE))


def _filed(texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``texts(doc_id, text)`` with ``text_key``, ``size`` and ``node`` (a hash) of their set and its
    ``lists``; without words ``node`` is null."""

    @F.pandas_udf("size long, node long, lists array<long>")
    def file(texts: pd.Series) -> pd.DataFrame:
        frames = []
        for part in _in_parts(texts):
            sets = ShingleSets.of(part, shingle_words)
            frames.append(pd.DataFrame({"size": sets.sizes, "node": sets.keys(), "lists": index_lists(sets, percent)}))
        return pd.concat(frames) if frames else pd.DataFrame({"size": [], "node": [], "lists": []})

    filed = texts.select("doc_id", F.xxhash64("text").alias("text_key"), file("text").alias("s"))
    return filed.select("doc_id", "text_key", "s.size", F.when(F.col("s.size") > 0, F.col("s.node")).alias("node"), "s.lists")


def _contents(texts: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """``(node, shingles)`` for ``wanted(text_key, node)``."""

    @F.pandas_udf("array<long>")
    def shingles(packed: pd.Series) -> pd.Series:
        rows = []
        for part in _in_parts(pd.Series(unpacked(packed), dtype=object)):
            sets = ShingleSets.of(part, shingle_words)
            rows.extend(sets.split(sets.hashes.view("int64"), sets.sizes))
        return pd.Series(rows, dtype=object)

    keyed = texts.select(F.xxhash64("text").alias("text_key"), pack("text").alias("packed")).join(wanted, "text_key")
    return keyed.dropDuplicates(["node"]).select("node", shingles("packed").alias("shingles"))


def _close(difference: Column, sizes: Column, percent: int) -> Column:
    """Whether sets that differ in so many members, and have so many together, are linked."""
    return difference * (100 + percent) <= sizes * (100 - percent)


def _direct_links(pairs: DataFrame, contents: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs(a, b)`` that are linked."""
    left = contents.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = contents.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    sizes = (F.size("left") + F.size("right")).cast("long")
    difference = sizes - 2 * F.size(F.array_intersect("left", "right"))
    return pairs.join(right, "b").join(left, "a").where(_close(difference, sizes, percent)).select("a", "b")


def _rare_shingles(contents: DataFrame, percent: int) -> DataFrame:
    """``(node, size, own, place, shingle)``: the rarest shingles of each set, as many as two linked sets
    need to have one in common. ``place`` counts from the rarest one. The first ``own`` are in no
    other set and left out.

    Shingles are numbered by how many sets have them, then by 40 bits of their hash. Should two get
    the same number, some sets are compared in vain.
    """
    each = contents.select("node", F.explode("shingles").alias("hash"))
    common = each.groupBy("hash").agg(F.count("*").alias("times")).where("times > 1")
    number = F.shiftleft(F.least("times", F.lit((1 << 23) - 1)), 40).bitwiseOR(F.col("hash").bitwiseAND(F.lit((1 << 40) - 1)))
    ordered = each.join(common, "hash").groupBy("node").agg(F.array_sort(F.collect_list(number)).alias("ordered"))
    sized = ordered.join(contents.select("node", F.size("shingles").cast("long").alias("size")), "node")
    sized = sized.withColumn("own", F.col("size") - F.size("ordered"))
    wanted = F.floor(F.col("size") * (100 - percent) / 100).cast("int") + 1 - F.col("own")
    rare = sized.where(wanted > 0).select("node", "size", "own", F.posexplode(F.slice("ordered", F.lit(1), wanted)).alias("place", "shingle"))
    return rare.withColumn("place", F.col("place") + F.col("own"))


def _can_link(size: Column, place: Column, other_size: Column, other_place: Column, percent: int) -> Column:
    """Whether two sets can be linked if the first shingle that they share has these places."""
    return F.least(size - place, other_size - other_place) * (100 + percent) >= (size + other_size) * percent


def _leader(*columns: str) -> Column:
    """The set with the smallest share of shingles of its own. Changed copies of a text have more of
    them than the text, so these mostly have it as their leader."""
    return F.min(F.struct((F.col("own") / F.col("size")).alias("share"), "node", *columns))


def _led_pairs(rare: DataFrame, percent: int) -> DataFrame:
    """``(a, b)``: each set with the leaders of its shingles, as far as they can be linked."""
    leaders = rare.groupBy("shingle").agg(_leader("size", "place").alias("leader"))
    size, place = F.col("leader.size"), F.col("leader.place")
    fitting = (F.col("node") != F.col("leader.node")) & _can_link(F.col("size"), F.col("place"), size, place, percent)
    return rare.join(leaders, "shingle").where(fitting).select(F.col("leader.node").alias("a"), F.col("node").alias("b")).distinct()


def _size_class(size: Column) -> Column:
    return F.floor(F.log(size) * CLASSES)


def _open_pairs(rare: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """``(a, b)``: all sets that can be linked and are not connected yet.

    The smaller set of a pair waits under its size class, and the larger one looks into the classes
    that it can have links in. Most sets under a shingle are connected with its leader; these are not
    paired with each other.
    """
    rooted = rare.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    several = rooted.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high"), _leader("root").alias("leader"))
    several = several.where("low < high").select("shingle", F.col("leader.root").alias("main"))
    filed = rooted.join(several, "shingle").select("shingle", "node", "size", "place", "root", (F.col("root") != F.col("main")).alias("stray"))
    filed = materialize(filed, "jaccard-open")

    size, place = F.col("size"), F.col("place")
    waiting = filed.where(_can_link(size, place, size, place, percent))
    waiting = waiting.select("shingle", _size_class(size).alias("class"), *[F.col(c).alias(f"{c}_a") for c in ("node", "size", "place", "root", "stray")])
    least, most = F.ceil(size * percent / 100), F.least(size, F.floor((size - place) * (100 + percent) / percent) - size)
    looking = filed.where(least <= most).withColumn("class", F.explode(F.sequence(_size_class(least), _size_class(most))))
    smaller = (F.col("size_a") < size) | ((F.col("size_a") == size) & (F.col("node_a") < F.col("node")))
    fitting = smaller & (F.col("root_a") != F.col("root")) & _can_link(size, place, F.col("size_a"), F.col("place_a"), percent)
    pairs = [
        few.join(many, ["shingle", "class"]).where(fitting).select(F.col("node_a").alias("a"), F.col("node").alias("b"))
        for few, many in ((waiting.where("stray_a"), looking), (looking.where("stray"), waiting.where("not stray_a")))
    ]
    return pairs[0].union(pairs[1]).distinct()


def linked_sets(contents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``(node, root)`` for all sets of ``contents(node, shingles)`` that have a link: the smallest node
    that each can reach."""
    rare = materialize(_rare_shingles(contents, percent), "jaccard-rare")
    led = materialize(_led_pairs(rare, percent), "jaccard-pairs")
    links = materialize(_direct_links(led, contents, percent), "jaccard-links")
    roots = connected_components(links)
    rest = materialize(_open_pairs(rare, roots, percent), "jaccard-pairs")
    more = materialize(_direct_links(rest, contents, percent), "jaccard-links")
    return roots if more.isEmpty() else connected_components(links.union(more))


def similar_documents(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    percent: int = PERCENT,
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` (distinct ones) and ``component_id``, the
    smallest id that it reaches over links.

    Two documents are linked if their sets share at least ``percent`` percent of all members of
    both. A-Z count as lower case, words are runs of anything but ASCII white space, and a text of
    fewer than ``shingle_words`` words has all of them as its one shingle. Sets, shingles and blocks
    are compared by 64-bit hashes.

    Null texts and texts without words have no shingles and no links. Repeated rows stay. A null
    id gets the component of its text, null if no linked document has an id. Other columns are
    ignored; an empty table gives an empty result.
    """
    texts = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    sets = materialize(_filed(texts, shingle_words, percent), "jaccard-sets")
    lists = sets.where("node is not null").select("node", F.explode("lists").alias("list"))
    shared = lists.groupBy("list").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    # Linked sets share two lists at least, so a set with others in one list only has no links.
    met = lists.join(shared.select("list"), "list").groupBy("node").agg(F.min("list").alias("low"), F.max("list").alias("high"))
    met = materialize(met.where("low < high").select("node"), "jaccard-met")
    wide, sets = sets, materialize(sets.drop("lists"), "jaccard-documents")
    release(wide)
    nodes = sets.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_id"), F.min("text_key").alias("text_key"))
    nodes = materialize(nodes, "jaccard-nodes")
    wanted = nodes.join(met, "node").select("text_key", "node")
    contents = materialize(_contents(texts, wanted, shingle_words), "jaccard-contents")

    roots = linked_sets(contents, percent)
    release(contents)
    rooted = nodes.join(roots, "node", "left").select("node", "first_id", F.coalesce("root", "node").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = rooted.join(named, "root").select("node", "component_id")
    result = sets.join(classes, "node", "left")
    own = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return result.select("doc_id", F.col("size").alias("n_shingles"), own.alias("component_id"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of similar documents of every row of ``documents``."""
    return similar_documents(load_table(spark, data_dir, "documents"))
