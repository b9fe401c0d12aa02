"""Row numbering, top-k per group, evaluation and the sketches, against brute force."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from reviewlens.operators.evaluation import accuracy, confusion_counts
from reviewlens.operators.rows import top_k_per_group, with_row_ids
from reviewlens.operators.sketches import approx_distinct, heavy_hitters
from reviewlens.plans.reviews import bag_of_words, review_docs, token_rows


def test_row_ids_are_consecutive_over_many_partitions(spark):
    df = spark.range(0, 1000, numPartitions=9).where(F.col("id") % 3 != 0)
    ids = sorted(r.row_id for r in with_row_ids(df).select("row_id").collect())
    assert ids == list(range(1, df.count() + 1))


def test_row_ids_on_empty_input(spark):
    assert with_row_ids(spark.range(0)).count() == 0


def test_top_k_per_group_matches_sorting(spark):
    rnd = random.Random(11)
    # one hot group holding most rows, ties in the count broken by word
    rows = [("hot" if rnd.random() < 0.7 else rnd.choice("abc"), f"w{rnd.randrange(300)}", rnd.randrange(20)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "g string, word string, n int").dropDuplicates(["g", "word"])
    got = top_k_per_group(df, ["g"], [F.desc("n"), F.asc("word")], 5, spread_col="word", spread=8)
    got = sorted((r.g, r["rank"], r.word) for r in got.collect())
    want = []
    for g in {r[0] for r in df.collect()}:
        members = sorted(((r.n, r.word) for r in df.where(F.col("g") == g).collect()), key=lambda x: (-x[0], x[1]))[:5]
        want += [(g, i + 1, w) for i, (_, w) in enumerate(members)]
    assert got == sorted(want)


def test_accuracy_and_confusion(spark):
    preds = spark.createDataFrame([(0, 0), (0, 4), (4, 4), (4, 4)], "actual_score int, predicted_score int")
    row = accuracy(preds).first()
    assert row.total_reviews == 4 and row.accuracy_percentage == 75.0
    assert sorted(tuple(r) for r in confusion_counts(preds).collect()) == [(0, 0, 1), (0, 4, 1), (4, 4, 2)]
    empty = accuracy(preds.where("false")).first()
    assert empty.total_reviews == 0 and empty.accuracy_percentage is None


def test_approx_distinct_is_exact_for_small_sets(spark):
    df = spark.createDataFrame([(f"w{i % 737}",) for i in range(5000)], "w string")
    assert approx_distinct(df, "w") == 737


def test_approx_distinct_within_five_percent(spark):
    df = spark.range(0, 200_000).select((F.col("id") % 50_000).cast("string").alias("w"))
    assert abs(approx_distinct(df, "w") - 50_000) <= 0.05 * 50_000


def test_heavy_hitters_bounds(spark):
    rnd = random.Random(3)
    # a skewed vocabulary: a few very frequent words and a long tail
    words = [f"t{int(rnd.paretovariate(1.1))}" for _ in range(60_000)]
    df = spark.createDataFrame([(w,) for w in words], "w string").repartition(6)
    got = {r.value: r.n_estimate for r in heavy_hitters(df, "w", min_share=0.0045).collect()}
    exact = Counter(words)
    total = len(words)
    assert {w for w, c in exact.items() if c >= 0.005 * total} <= set(got)
    assert not {w for w, c in exact.items() if c < 0.004 * total} & set(got)
    assert all(abs(exact[w] - n) <= 0.0005 * total for w, n in got.items())


def test_bag_of_words_adds_up_to_the_token_count(spark, sf001):
    docs = review_docs(spark, sf001, "train", "A")
    bag = bag_of_words(docs)
    assert bag.agg(F.sum("word_count")).first()[0] == token_rows(docs).count()
    assert bag.where("word_count < 1").count() == 0
