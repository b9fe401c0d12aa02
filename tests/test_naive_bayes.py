"""Naive Bayes presets on hand-derived cases, against a brute-force Python model, and the
model's invariants (priors sum to 1, partitioning changes nothing, saved = in memory)."""

from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from reviewlens.functions.text import STOPWORDS_A, STOPWORDS_B, tokenize
from reviewlens.operators import naive_bayes as nb
from reviewlens.operators.evaluation import accuracy
from reviewlens.plans.classifier import load_model_tables, nb_indicative_words, save_model, saved_scorer, train_reviews

STOP = {"A": STOPWORDS_A, "B": STOPWORDS_B}


def docs(spark, rows, preset, extra="", columns="label int, text string"):
    df = spark.createDataFrame(rows, columns + extra)
    return df.withColumn("words", tokenize(F.col("text"), STOP[preset]))


def scores(spark, train_rows, test_rows, preset_name, classes=(0, 4)):
    preset = nb.PRESETS[preset_name]
    model = nb.train(docs(spark, train_rows, preset_name), preset, classes)
    scorer = model.scorer()
    scored = scorer.score(docs(spark, test_rows, preset_name), keep=["text"])
    out = scored.select("text", *scorer.log_scores(scored, "s"), scorer.predicted().alias("pred")).collect()
    return {r.text: r for r in out}


# The five-row demo: three training and two held-out reviews (made-up review text).
DEMO_TRAIN = [
    (0, "I love this place, it’s wonderful and fantastic!"),
    (4, "Awful experience, would not recommend."),
    (0, "Excellent service, very satisfied."),
]
DEMO_TEST = [(4, "Terrible food, never coming back."), (0, "Best restaurant in town, absolutely amazing.")]


@pytest.mark.parametrize("preset", ["A", "B"])
def test_five_row_demo(spark, preset):
    got = scores(spark, DEMO_TRAIN, DEMO_TEST, preset)
    for text in (t for _, t in DEMO_TEST):
        assert got[text].s0 == pytest.approx(-115.534720, abs=1e-6)
        assert got[text].s4 == pytest.approx(-116.227867, abs=1e-6)
        assert got[text].pred == 0
    model = nb.train(docs(spark, DEMO_TRAIN, preset), nb.PRESETS[preset], (0, 4))
    preds = model.scorer().predict(docs(spark, DEMO_TEST, preset))
    assert accuracy(preds).first().accuracy_percentage == 50.0


SEPARATE_TRAIN = [(0, "bad bad good"), (4, "good good bad")]
SEPARATE_TEST = [(0, "good"), (0, "bad bad bad good"), (0, "zzz"), (0, "the !!!")]
EXPECTED = {
    "A": {
        "good": (-1.609438, -1.203973, 4),
        "bad bad bad good": (-2.120264, -2.120264, 4),
        "zzz": (-23.718998, -23.718998, 4),
    },
    "B": {
        "good": (-1.609438, -1.203973, 4),
        "bad bad bad good": (-3.141915, -3.952845, 0),
        "zzz": (-23.718998, -23.718998, 0),
        "the !!!": (-0.693147, -0.693147, 0),
    },
}


@pytest.mark.parametrize("preset", ["A", "B"])
def test_presets_separate(spark, preset):
    got = scores(spark, SEPARATE_TRAIN, SEPARATE_TEST, preset)
    assert set(got) == set(EXPECTED[preset])
    for text, (s0, s4, pred) in EXPECTED[preset].items():
        assert got[text].s0 == pytest.approx(s0, abs=1e-6)
        assert got[text].s4 == pytest.approx(s4, abs=1e-6)
        assert got[text].pred == pred


def test_wordless_training_document_counts_only_for_b(spark):
    rows = SEPARATE_TRAIN + [(4, "the")]
    for preset, want in (("A", {0: 0.5, 4: 0.5}), ("B", {0: 1 / 3, 4: 2 / 3})):
        model = nb.train(docs(spark, rows, preset), nb.PRESETS[preset], (0, 4))
        got = {r.score: r.prob_of_score for r in model.priors().collect()}
        assert got == pytest.approx(want)


def test_unseen_pair_gets_the_floor_even_if_the_word_is_known(spark):
    rows = SEPARATE_TRAIN + [(4, "superb")]
    model = nb.train(docs(spark, rows, "A"), nb.PRESET_A, (0, 4))
    lik = {(r.score, r.word): r.p_word_given_score for r in model.likelihoods().collect()}
    assert lik[(4, "superb")] == pytest.approx(2 / 7)
    assert (0, "superb") not in lik
    got = scores(spark, rows, [(0, "superb")], "A")["superb"]
    # three documents with words, one of class 0: prior 1/3, and the floor for (superb, 0)
    assert got.s0 == pytest.approx(math.log(1 / 3) + math.log(1e-10), abs=1e-9)


def test_missing_class(spark):
    only_zero = [(0, "good food"), (0, "bad food")]
    test = [(4, "good")]
    assert scores(spark, only_zero, test, "A") == {}
    b = scores(spark, only_zero, test, "B")["good"]
    assert b.s4 is None and b.pred == 0


def brute_force(train, test, preset, classes):
    """Straight Python Naive Bayes over (label, words) pairs."""
    counts = {c: Counter() for c in classes}
    docs_per = Counter()
    for label, words in train:
        if label not in classes:
            continue
        if preset == "A" and not words:
            continue
        docs_per[label] += 1
        counts[label].update(words)
    vocab = set().union(*[set(c) for c in counts.values()])
    total_docs = sum(docs_per.values())
    out = []
    for label, words in test:
        if preset == "A" and not words:
            continue
        terms = set(words) if preset == "A" else words
        s = {}
        for c in classes:
            if docs_per[c] == 0:
                continue
            n_c = sum(counts[c].values())
            s[c] = math.log(docs_per[c] / total_docs) + sum(
                math.log((counts[c][w] + 1) / (n_c + len(vocab))) if counts[c][w] else math.log(1e-10) for w in terms
            )
        if preset == "A" and len(s) < len(classes):
            continue
        best = max(s.values())
        ordered = sorted(s) if preset == "B" else sorted(s, reverse=True)
        pred = next(c for c in ordered if math.isclose(s[c], best, rel_tol=0, abs_tol=1e-9))
        out.append((label, pred))
    return sorted(out)


VOCAB = ["good", "bad", "food", "slow", "great", "awful", "tasty", "the", "cold", "nice"]


def random_rows(seed, n, classes):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        k = rnd.choice([0, 0, 1, 3, 8])
        rows.append((rnd.choice(classes), " ".join(rnd.choice(VOCAB) for _ in range(k)) if k else rnd.choice(["", None, "!!!"])))
    return rows


@pytest.mark.parametrize("preset,classes", [("A", (0, 4)), ("B", (0, 4)), ("B", (0, 1, 2, 3, 4))])
def test_matches_brute_force(spark, preset, classes):
    train = random_rows(1, 120, classes)
    test = random_rows(2, 60, classes)
    model = nb.train(docs(spark, train, preset), nb.PRESETS[preset], classes)
    got = sorted(tuple(r) for r in model.scorer().predict(docs(spark, test, preset)).collect())
    stop = set(STOP[preset])

    def toks(t):
        import re

        return [w for w in re.findall(r"[a-z]+(?:'[a-z]+)*", (t or "").lower()) if w not in stop]

    want = brute_force([(l, toks(t)) for l, t in train], [(l, toks(t)) for l, t in test], preset, classes)
    assert got == want


def test_priors_sum_to_one_and_partitioning_changes_nothing(spark):
    train = random_rows(3, 200, (0, 4))
    test = random_rows(4, 80, (0, 4))
    base = docs(spark, train, "B")
    results = []
    for parts in (1, 7):
        model = nb.train(base.repartition(parts), nb.PRESET_B, (0, 4))
        assert sum(r.prob_of_score for r in model.priors().collect()) == pytest.approx(1.0)
        scored = model.scorer().score(docs(spark, test, "B").repartition(parts), keep=["text"])
        results.append(sorted((r.text or "", str(r.score_0), str(r.score_1)) for r in scored.collect()))
    assert results[0] == results[1]


def test_saved_model_predicts_like_the_model_in_memory(spark, tmp_path):
    train = docs(spark, random_rows(5, 150, (0, 4)), "A")
    test = docs(spark, random_rows(6, 60, (0, 4)), "A")
    model = nb.train(train, nb.PRESET_A, (0, 4))
    in_memory = sorted(tuple(r) for r in model.scorer().predict(test, ["text"]).collect())
    save_model(model, str(tmp_path / "model"))
    fresh = spark.newSession()
    scorer = saved_scorer(load_model_tables(fresh, str(tmp_path / "model")), nb.PRESET_A, (0, 4))
    reloaded = sorted(tuple(r) for r in scorer.predict(test, ["text"]).collect())
    assert reloaded == in_memory


def test_per_group_models_equal_separate_models(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["x", "y", None]), l, t) for l, t in random_rows(8, 200, (0, 4))]
    schema = "grp string, label int, text string"
    train = docs(spark, rows[:150], "B", columns=schema)
    test = docs(spark, rows[150:], "B", columns=schema)
    together = nb.train(train, nb.PRESET_B, (0, 4), by=["grp"]).scorer().predict(test, ["text"])
    got = sorted((r.grp or "", r.text or "", r.predicted_score) for r in together.collect())
    want = []
    for g in ("x", "y", None):
        cond = F.col("grp").isNull() if g is None else F.col("grp") == g
        if train.where(cond).count() == 0:
            continue
        sep = nb.train(train.where(cond), nb.PRESET_B, (0, 4)).scorer().predict(test.where(cond), ["grp", "text"])
        want += [(r.grp or "", r.text or "", r.predicted_score) for r in sep.collect()]
    assert got == sorted(want)


def test_no_training_documents(spark):
    empty = [(2, "good food")]  # a label outside the classes: nothing to train on
    for preset in ("A", "B"):
        model = nb.train(docs(spark, empty, preset), nb.PRESETS[preset], (0, 4))
        assert model.priors().count() == 0 and model.likelihoods().count() == 0
        preds = [tuple(r) for r in model.scorer().predict(docs(spark, [(0, "good")], preset)).collect()]
        # preset A scores nothing; under preset B no class competes, so there is no prediction
        assert preds == ([] if preset == "A" else [(0, None)])


def test_indicative_words_match_brute_force(spark, sf001):
    model = train_reviews(spark, sf001, "A")
    n = {(r.score, r.word): r.n for r in model.word_class_counts().collect()}
    both = {w for (c, w) in n if c == 0} & {w for (c, w) in n if c == 4}
    ratio = {w: Fraction(n[(4, w)] + 1, n[(0, w)] + 1) for w in both}
    top4 = sorted(both, key=lambda w: (-ratio[w], w))[:20]
    top0 = sorted(both, key=lambda w: (ratio[w], w))[:20]
    got = sorted((r.score, r["rank"], r.word) for r in nb_indicative_words(model).collect())
    want = sorted([(4, i + 1, w) for i, w in enumerate(top4)] + [(0, i + 1, w) for i, w in enumerate(top0)])
    assert got == want
