"""Finds stretches of a text that repeat themselves, and collapses them.

Crawled and generated texts get stuck in loops: the same words again and again. Such a run is a
stretch of words with a period, at least four times as long as that. A grammar of each batch of
texts (see :mod:`reviewlens.llm.word_grammar`) holds every repeated part once, so a part that
occurs a thousand times is searched once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.passages import word_hashes, words_of
from reviewlens.llm.word_grammar import find_runs

CHARS_AT_ONCE = 4_000_000  # text that is searched together, more only if one text is longer

RUNS = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _search(texts: list[str | None]) -> Iterator[tuple[list[dict], str]]:
    """The runs of each text and what stays of it."""
    split = [words_of(text) for text in texts]
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    ends = np.cumsum(sizes)
    runs = find_runs(word_hashes([w for words in split for w in words]), np.repeat(np.arange(len(split)), sizes))
    steps = np.zeros(int(ends[-1]) + 1, np.int64)
    np.add.at(steps, runs["begin"] + runs["period"], 1)
    np.add.at(steps, runs["end"], -1)
    stays = np.cumsum(steps[:-1]) == 0
    cut = np.searchsorted(runs["begin"], np.append(0, ends)).tolist()
    spans = list(runs.itertuples(index=False, name=None))
    for number, words in enumerate(split):
        first, own = int(ends[number] - sizes[number]), spans[cut[number] : cut[number + 1]]
        if own:
            words = [w for w, stay in zip(words, stays[first : first + len(words)].tolist()) if stay]
        found = [{"start": begin - first, "length": end - begin, "period": period} for begin, end, period in own]
        yield found, b" ".join(words).decode()


def _search_all(texts: pd.Series) -> pd.DataFrame:
    rows, held, chars = [], [], 0
    for text in texts:
        if held and chars + len(text or "") > CHARS_AT_ONCE:
            rows.extend(_search(held))
            held, chars = [], 0
        held.append(text)
        chars += len(text or "")
    if held:
        rows.extend(_search(held))
    return pd.DataFrame(rows, columns=["runs", "collapsed"])


def periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``runs`` and ``collapsed``.

    A run is a stretch of at least 6 consecutive words, and at least 4 times its period, that no
    neighbouring word continues; its period is the smallest distance at which all its words recur.
    ``runs`` gives ``start`` (a word's number, from 0), ``length`` and ``period``, by start, then
    period. ``collapsed`` has the words that stay if each run keeps its first period only, joined
    by one space. Words are runs of anything but ASCII white space and are compared as they are.

    Null and empty texts have no words and no runs. Repeated rows stay, ids may be null, and
    other columns are ignored.
    """
    search = F.pandas_udf(_search_all, RUNS)
    return docs.select(docs[doc_id].alias("doc_id"), search(docs[text]).alias("found")).select(
        "doc_id", "found.runs", "found.collapsed"
    )


def run_digests(found: DataFrame) -> DataFrame:
    """Per row of :func:`periodic_runs` the number of runs, the run with the greatest exponent
    (length over period; on a tie the first) and digests of all runs and of the collapsed text."""
    ratio = F.lit(1000) * F.col("best.length")
    # Cross-multiplied, so that equal exponents are equal.
    best = F.aggregate(
        "runs",
        F.get("runs", F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.floor(ratio / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
