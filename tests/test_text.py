"""The tokenizer: word rule, stopword presets, NULL handling and the SQL function."""

from __future__ import annotations

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from reviewlens.functions.text import (
    STOPWORDS_A,
    STOPWORDS_B,
    load_stopwords,
    register_clean_text,
    tokenize,
)
from reviewlens.sources.tables import load_table

DEMO = "YOYO. This is a small test sentece. We even see some punctuation! it's it' i"

CASES = [
    (DEMO, "A", ["yoyo", "small", "test", "sentece", "even", "see", "some", "punctuation", "it's"]),
    ("it’s", "A", ["s"]),
    ("rock'n'roll 'tis a''b", "A", ["rock'n'roll", "tis", "b"]),
    ("café b2b x_y", "A", ["caf", "b", "b", "x", "y"]),
    ("not good, NOT good", "A", ["not", "good", "not", "good"]),
    ("herself", "A", []),
    ("herself", "B", ["herself"]),
    ("123 !!", "A", []),
    ("", "A", []),
    (None, "A", []),
    ("It's rock'n'roll, 'tis a''b café b2b", "B", ["it's", "rock'n'roll", "tis", "b", "caf", "b", "b"]),
    ("\tGood\n\nFOOD&amp;<br/>drinks  ", "A", ["good", "food", "amp", "br", "drinks"]),
]


def words(spark, texts, preset):
    stop = STOPWORDS_A if preset == "A" else STOPWORDS_B
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    return [r.w for r in df.select("i", tokenize(F.col("text"), stop).alias("w")).orderBy("i").collect()]


@pytest.mark.parametrize("text,preset,expected", CASES)
def test_tokenizer_cases(spark, text, preset, expected):
    assert words(spark, [text], preset) == [expected]


def test_case_and_spacing_do_not_matter(spark):
    base, shouted, spaced = words(spark, ["Great food, slow service", "GREAT FOOD, SLOW SERVICE", "great  ...food,\t slow!! service"], "A")
    assert base == shouted == spaced == ["great", "food", "slow", "service"]


def test_preset_lists():
    assert len(STOPWORDS_A) == 88 and len(set(STOPWORDS_A)) == 88
    assert set(STOPWORDS_A) - set(STOPWORDS_B) == {"herself"} and len(STOPWORDS_B) == 87
    assert "not" not in STOPWORDS_A and "very" not in STOPWORDS_A


def test_stopword_table_matches_the_lists(spark, data_root):
    table = load_table(spark, os.path.join(data_root, "sf0.001"), "stopword_sets")
    assert set(load_stopwords(table, "A")) == set(STOPWORDS_A)
    assert set(load_stopwords(table, "B")) == set(STOPWORDS_B)


def test_sql_function_equals_column_expression(spark):
    name = register_clean_text(spark, STOPWORDS_A, "clean_text_test")
    texts = [t for t, _, _ in CASES]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    df.createOrReplaceTempView("texts_for_sql")
    via_sql = [r.w for r in spark.sql(f"SELECT i, {name}(text) AS w FROM texts_for_sql ORDER BY i").collect()]
    assert via_sql == words(spark, texts, "A")


def test_tokenizer_stays_in_the_jvm(spark):
    df = spark.createDataFrame([("a b",)], "text string").select(tokenize(F.col("text"), STOPWORDS_A).alias("w"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_random_texts_match_the_rule(spark):
    """Random texts over an alphabet of awkward characters, against the rule written
    directly in Python (match the pattern in the lower-cased text, drop stopwords)."""
    rnd = random.Random(17)
    alphabet = list("abcxyzABCXYZ'’ -_.,!?\t\n0123456789") + ["é", "É", "ß", "İ", "ü", "Ｆ", "😀", "&amp;", "<br/>", "the ", "It's "]
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randrange(0, 40))) for _ in range(400)]
    stop = set(STOPWORDS_A)
    want = [[w for w in re.findall(r"[a-z]+(?:'[a-z]+)*", t.lower()) if w not in stop] for t in texts]
    assert words(spark, texts, "A") == want
