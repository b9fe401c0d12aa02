"""Removes passages that an earlier document has already, by full-text indexes over shards.

Comparing every document with an index of every other one would grow with the square of the
corpus. Of texts that occur several times only the first is looked at; its copies go whole. The
others are cut into passages whose anchors bring equal word windows together (see
:mod:`reviewlens.llm.passages`), and only passages whose anchor occurs in several documents are
indexed, each different one once. A shard is a run of anchors. Its FM-index finds, by backward
search, how long a sequence ending at each word is repeated; where that reaches the window, the
index gives all places, and the smallest document among them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.fm_index import FMIndex
from reviewlens.llm.packed_texts import pack, packed_series, unpacked
from reviewlens.llm.passages import ANCHOR_WORDS, passages, words_of
from reviewlens.session import materialize, release
from reviewlens.sources.tables import load_table

WINDOW = 50
SHARD_BYTES = 4_000_000  # text under one index, more only if a single anchor has more
CROWD = 500  # different passages of one anchor from which on they are split up
KEY = ["doc_id", "text_key"]
PLACES = "doc_id long, text_key long, start int, windows int, anchor long, digest long"
RUNS = "anchor long, digest long, first int, last int, owner long"


def _words(frame: pd.DataFrame) -> Iterator[list[bytes]]:
    """The words of each row's ``text``, or of its ``packed`` text."""
    if "packed" not in frame:
        return map(words_of, frame["text"])
    return (words_of(text) for text in unpacked(frame["packed"]))


def _places(texts: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """The passages of ``texts(doc_id, text_key, text or packed)``; with a column ``parts`` only of those
    parts, given as first window and number of windows."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found, rows = [], []
            for number, words in enumerate(_words(frame)):
                parts = [(p["start"], p["windows"]) for p in frame["parts"].iloc[number]] if "parts" in frame else [(0, len(words))]
                for begin, windows in parts:
                    start, *rest = passages(words[begin : begin + windows + window - 1], window, anchor_words)
                    found.append((start + begin, *rest))
                    rows.append(np.full(len(start), number))
            if rows:
                made = frame[KEY].iloc[np.concatenate(rows)]
                yield made.assign(**dict(zip(("start", "windows", "anchor", "digest"), map(np.concatenate, zip(*found)))))

    return texts.mapInPandas(cut, PLACES)


def _shared(places: DataFrame) -> DataFrame:
    """The passages whose anchor several documents have."""
    anchors = places.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    return places.join(anchors, "anchor", "left_semi")


def _copies(places: DataFrame) -> DataFrame:
    """``(doc_id, text_key)`` of the documents whose whole text an earlier one has."""
    first = places.groupBy("text_key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    return places.groupBy(*KEY).agg(F.lit(1)).join(first, "text_key").where("doc_id > low").select(*KEY)


def _only(window: int):
    """Packed texts in which words outside the given parts are blanked: much shorter, with all places kept."""

    def blank(packed: pd.Series, parts: pd.Series) -> pd.Series:
        texts = []
        for words, own in zip(_words(pd.DataFrame({"packed": packed})), parts):
            kept = [b"-"] * len(words)
            for p in own:
                part = slice(p["start"], p["start"] + p["windows"] + window - 1)
                kept[part] = words[part]
            texts.append(b" ".join(kept).decode())
        return packed_series(pd.Series(texts, dtype=object))

    return F.pandas_udf(blank, "binary")


def _shared_places(places: DataFrame, packed: DataFrame, window: int, crowd: int) -> DataFrame:
    """Those of ``places`` that may repeat. Under an anchor with a crowd of different passages (a common
    phrase in ever other surroundings) they are cut again by longer anchors, which part what is common
    from the surroundings. Where a crowd remains, each window becomes a passage in the end."""
    shared, settled, texts = materialize(_shared(places), "shared-passages"), [], None
    anchor_words = min(ANCHOR_WORDS, window)
    while anchor_words < window:
        different = shared.groupBy("anchor", "digest").agg(F.lit(1)).groupBy("anchor").agg(F.count("*").alias("n"))
        crowded = materialize(different.where(F.col("n") > crowd).select("anchor"), "crowded-anchors")
        if crowded.isEmpty():
            break
        settled.append(shared.join(crowded, "anchor", "left_anti"))
        parts = shared.join(crowded, "anchor", "left_semi").groupBy(KEY).agg(F.collect_set(F.struct("start", "windows")).alias("parts"))
        if texts is None:
            texts = materialize(packed.join(parts, KEY).select(*KEY, _only(window)("packed", "parts").alias("packed")), "crowded-texts")
        anchor_words = (anchor_words + window + 1) // 2
        finer = materialize(_places(texts.join(parts, KEY), window, anchor_words), "finer-passages")
        shared = materialize(_shared(finer), "shared-passages")
        release(finer)
    release(texts)
    return materialize(reduce(DataFrame.unionByName, settled, shared), "split-passages") if settled else shared


def _owners(shard: pd.DataFrame, window: int) -> pd.DataFrame:
    """For the passages of a shard, runs of windows and the smallest document that has them."""
    split = [text.split() for text in shard["words"]]
    lengths = np.array([len(words) for words in split])
    codes = pd.factorize(np.array([w for words in split for w in (*words, b"")], dtype=object))[0]
    passage = np.repeat(np.arange(len(split)), lengths + 1)
    offset = np.arange(len(codes)) - np.repeat(np.cumsum(lengths + 1) - lengths - 1, lengths + 1)
    ends = np.flatnonzero((offset >= window - 1) & (offset < lengths[passage]))
    index = FMIndex(codes, window)
    length, low, high = index.matches(ends)
    owner = shard["low"].to_numpy()[passage]
    best = owner[ends]
    repeated = np.flatnonzero(length == window)
    if len(repeated):
        # Intervals of different windows do not overlap, so one pass gives all minima.
        begin, which = np.unique(low[repeated], return_inverse=True)
        end = np.zeros(len(begin), dtype=np.int64)
        end[which] = high[repeated]
        by_order = np.append(owner[index.order], np.iinfo(np.int64).max)
        best[repeated] = np.minimum.reduceat(by_order, np.stack([begin, end], axis=1).ravel())[::2][which]
    of, window_no = passage[ends], offset[ends] - window + 1
    first = np.flatnonzero(np.concatenate([[True], (of[1:] != of[:-1]) | (best[1:] != best[:-1])]))
    last = np.append(first[1:], len(ends)) - 1
    rows = shard.iloc[of[first]]
    runs = pd.DataFrame(
        {"anchor": rows["anchor"].to_numpy(), "digest": rows["digest"].to_numpy(), "first": window_no[first], "last": window_no[last], "owner": best[first]}
    )
    return runs[runs["owner"].to_numpy() < rows["high"].to_numpy()]


def _search(passage_texts: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """Indexes ``passage_texts(anchor, digest, low, high, words)`` shard by shard."""

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for frame in frames:
            held.append(frame)
            size += frame["words"].str.len().sum()
            if size >= shard_bytes:
                rows = pd.concat(held)
                open_anchor = rows["anchor"] == rows["anchor"].iloc[-1]  # may go on in the next frame
                held, size = [rows[open_anchor]], rows["words"][open_anchor].str.len().sum()
                if not open_anchor.all():
                    yield _owners(rows[~open_anchor].drop_duplicates(["anchor", "digest"]), window)
        if held and len(rows := pd.concat(held)):
            yield _owners(rows.drop_duplicates(["anchor", "digest"]), window)

    return passage_texts.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(search, RUNS)


def _passage_texts(texts: DataFrame, places: DataFrame) -> DataFrame:
    """Each different passage once, with its words and the smallest and largest document."""
    place = F.struct(*KEY, "start", "windows")
    different = places.groupBy("anchor", "digest").agg(F.min(place).alias("at"), F.max("doc_id").alias("high"))
    wanted = different.groupBy(*[F.col(f"at.{k}").alias(k) for k in KEY]).agg(
        F.collect_list(F.struct("anchor", "digest", "high", "at.start", "at.windows")).alias("wanted")
    )
    return texts.join(wanted, KEY)


def _with_words(wanted: DataFrame, window: int) -> DataFrame:
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, words, places in zip(frame["doc_id"], _words(frame), frame["wanted"]):
                for p in places:
                    passage = b" ".join(words[p["start"] : p["start"] + p["windows"] + window - 1])
                    rows.append((p["anchor"], p["digest"], doc_id, p["high"], passage))
            yield pd.DataFrame(rows, columns=["anchor", "digest", "low", "high", "words"])

    return wanted.mapInPandas(read, "anchor long, digest long, low long, high long, words binary")


def _keyed(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.select(docs[doc_id].cast("long").alias("doc_id"), F.xxhash64(docs[text]).alias("text_key"), docs[text].alias("text"))


def _cut(packed: pd.Series, cuts: pd.Series) -> pd.DataFrame:
    rows = []
    for words, spans in zip(_words(pd.DataFrame({"packed": packed})), cuts):
        steps = np.zeros(len(words) + 1, dtype=np.int64)
        for span in spans if spans is not None else ():
            steps[span["start"]] += 1
            steps[min(span["end"], len(words))] -= 1
        gone = np.cumsum(steps[:-1]) > 0
        rows.append((len(words), int(gone.sum()), b" ".join(w for w, out in zip(words, gone) if not out).decode()))
    return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])


def remove_repeated_passages(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    window: int = WINDOW,
    crowd: int = CROWD,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words that
    stay, joined by one space.

    A word goes if it lies in ``window`` consecutive words that a document with a smaller id (an
    integer) has too. All documents are judged as they came in, not by what is left of them.
    Words are runs of anything but ASCII white space and are compared as they are.

    Null and empty texts have no words. Rows with the same id do not affect each other, and rows
    without an id are left whole and affect none. Other columns are ignored.
    """
    keyed = _keyed(docs, doc_id, text)
    texts = keyed.where("doc_id is not null and text is not null")
    packed = texts.select(*KEY, pack("text").alias("packed"))
    every = materialize(_places(texts, window, ANCHOR_WORDS), "passages")
    copies = materialize(_copies(every), "copies")
    places = _shared_places(every.join(copies, KEY, "left_anti"), packed, window, crowd)
    release(every)
    runs = materialize(_search(_with_words(_passage_texts(packed, places), window), window, shard_bytes), "repeats")
    # One row per passage, so that each place joins once, however many runs its passage has.
    by_passage = runs.groupBy("anchor", "digest").agg(F.collect_list(F.struct("first", "last", "owner")).alias("runs"))
    earlier = F.filter("runs", lambda run: run["owner"] < F.col("doc_id"))
    spans = F.transform(
        earlier,
        lambda run: F.struct((F.col("start") + run["first"]).alias("start"), (F.col("start") + run["last"] + window).alias("end")),
    )
    cuts = (
        places.join(by_passage, ["anchor", "digest"])
        .where(F.exists("runs", lambda run: run["owner"] < F.col("doc_id")))
        .groupBy(KEY)
        .agg(F.flatten(F.collect_set(spans)).alias("cuts"))
    )
    whole = F.array(F.struct(F.lit(0).alias("start"), F.lit((1 << 31) - 1).alias("end")))
    cuts = cuts.union(copies.select(*KEY, whole.alias("cuts")))
    cut = F.pandas_udf(_cut, "n_words long, n_removed long, kept string")
    result = keyed.select(*KEY, pack("text").alias("packed")).join(cuts, KEY, "left").select("doc_id", cut("packed", "cuts").alias("cut"))
    return result.select("doc_id", "cut.n_words", "cut.n_removed", "cut.kept")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each row of ``documents`` without passages of 50 words that an earlier one has."""
    kept = remove_repeated_passages(load_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
