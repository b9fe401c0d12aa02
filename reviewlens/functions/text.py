"""The review tokenizer, as a native Spark expression and as a SQL function.

A review's words are the matches of ``[a-z]+('[a-z]+)*`` in its lower-cased text: runs of
ASCII letters, with an apostrophe kept only between two letters. Digits, accented letters,
curly apostrophes and every other character separate words. Stopwords of the chosen
preset are then removed, keeping order and repeats. NULL text has no words.

Everything stays inside the JVM (``lower``, ``regexp_extract_all`` and ``filter``), so the
tokenizer runs in whole-stage code generation with no Python in the hot path.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TOKEN_PATTERN = "[a-z]+('[a-z]+)*"

# Stopwords of the relational classifier (preset A): pronouns, helping verbs, articles,
# conjunctions and prepositions, 88 words.
STOPWORDS_A = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves",
    "you", "your", "yours", "yourself", "he", "him", "his", "himself",
    "she", "her", "hers", "herself", "it", "its", "itself", "they",
    "them", "their", "theirs", "themselves", "what", "which", "who",
    "whom", "this", "that", "these", "those", "am", "is", "are", "was",
    "were", "be", "been", "being", "have", "has", "had", "having",
    "do", "does", "did", "doing", "a", "an", "the", "and", "but", "if",
    "or", "because", "as", "until", "while", "of", "at", "by", "for",
    "with", "about", "against", "between", "into", "through", "during",
    "before", "after", "above", "below", "to", "from", "up", "down",
    "in", "out", "on", "off", "over", "under",
)

# The table-function classifier (preset B) uses the same list without "herself": 87 words.
STOPWORDS_B = tuple(w for w in STOPWORDS_A if w != "herself")

BUILTIN_STOPWORDS = {"A": STOPWORDS_A, "B": STOPWORDS_B}


def load_stopwords(stopword_sets: DataFrame, preset: str) -> tuple[str, ...]:
    """The stopwords one preset lists in a ``(preset, word)`` table.

    The table holds a fixed, small list per preset (it does not grow with the data), so
    it is read to the driver and inlined into the tokenizer as a literal set.
    """
    rows = stopword_sets.where(F.col("preset") == preset).select("word").collect()
    return tuple(sorted({r.word for r in rows}))


def raw_tokens(text: Column) -> Column:
    """All word matches of the lower-cased text, in order; an empty array for NULL text."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0)


def tokenize(text: Column, stopwords: Iterable[str]) -> Column:
    """The words of ``text`` minus ``stopwords``, keeping order and repeats."""
    stop = sorted(set(stopwords))
    tokens = raw_tokens(text)
    if not stop:
        return tokens
    return F.filter(tokens, lambda w: ~w.isin(stop))


def has_match(text: Column) -> Column:
    """True when the lower-cased text holds at least one word match (before stopwords)."""
    return F.lower(text).rlike("[a-z]")


def with_words(df: DataFrame, stopwords: Sequence[str], text_col: str = "text", out: str = "words") -> DataFrame:
    """Add the word list of ``text_col`` as column ``out``."""
    return df.withColumn(out, tokenize(F.col(text_col), stopwords))


def _sql_string(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_clean_text(spark: SparkSession, stopwords: Iterable[str], name: str = "clean_text") -> str:
    """Register ``name(text STRING) -> ARRAY<STRING>`` as a temporary SQL function.

    It is a SQL function (``CREATE FUNCTION ... RETURN``), which Spark inlines into the
    calling query, so ``SELECT clean_text(text) FROM reviews`` stays in the JVM as well.
    Spark does not accept a SQL function inside a generator, so to flatten the words call it
    in a subquery and explode its result:
    ``SELECT id, word FROM (SELECT id, clean_text(text) AS w FROM t) LATERAL VIEW explode(w) x AS word``.
    """
    stop = ", ".join(_sql_string(w) for w in sorted(set(stopwords)))
    body = f"regexp_extract_all(lower(coalesce(text, '')), {_sql_string(TOKEN_PATTERN)}, 0)"
    if stop:
        body = f"filter({body}, w -> NOT (w IN ({stop})))"
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING) RETURNS ARRAY<STRING> RETURN {body}"
    )
    return name
