"""Cross-validation, label audit and promotion against models that are trained anew each time."""

from __future__ import annotations

from collections import Counter

import pytest

from plain_bayes import PlainModel, made_up_reviews
from reviewlens.operators import naive_bayes as nb
from reviewlens.plans import model_choice as M
from reviewlens.plans import telling_words as W


def test_cross_validation(spark):
    rows = [(i % 5, *row) for i, row in enumerate(made_up_reviews(60, seed=1))]
    schema = "fold int, label int, words array<string>"
    got = M.tune_smoothing(spark.createDataFrame(rows, schema)).collect()
    want = {}
    for alpha in M.ALPHAS:
        for floor in M.FLOORS:
            models = [PlainModel([r[1:] for r in rows if r[0] != fold], alpha, floor) for fold in range(5)]
            judged = [(models[fold].judge(words), label) for fold, label, words in rows if words]
            want[alpha, floor] = (len(judged), pytest.approx(100 * sum(j[0] == label for j, label in judged) / len(judged)))
    assert {(r.alpha, r.floor): (r.total_reviews, r.accuracy_percentage) for r in got} == want
    assert [r.accuracy_percentage for r in got] == sorted((r.accuracy_percentage for r in got), reverse=True)


def test_cross_validation_without_a_class(spark):
    schema = "fold int, label int, words array<string>"
    got = M.tune_smoothing(spark.createDataFrame([(0, 0, ["bad"]), (1, 0, ["cold"]), (2, 4, ["good"])], schema)).collect()
    assert len(got) == 9 and {r.total_reviews for r in got} == {2}  # fold 2 has no other document of class 4
    none = M.tune_smoothing(spark.createDataFrame([], schema)).collect()
    assert len(none) == 9 and {(r.total_reviews, r.accuracy_percentage) for r in none} == {(0, None)}


def test_label_audit(spark):
    # Two reviews in three have an id of their own; the others are repeats and edits of one another.
    rows = [(f"r{i}" if i % 3 else f"r{i % 4}", label, " ".join(words), words) for i, (label, words) in enumerate(made_up_reviews(45, seed=2))]
    rows += rows[:6] + [("only", 0, "nowhere else", ["nowhere", "else"]), (None, 4, "bad awful bad", ["bad", "awful", "bad"])]
    want = Counter()
    for review, label, text, words in rows:
        judged = PlainModel([(r[1], r[3]) for r in rows if r[0] != review]).judge(words)
        if judged and judged[0] != label:
            want[review, label, text, judged[0], round(abs(judged[1][4] - judged[1][0]), 7)] += 1
    got = M.label_audit(spark.createDataFrame(rows, "review_id string, label int, text string, words array<string>")).collect()
    assert want and Counter((*r[:4], round(abs(r.margin), 7)) for r in got) == want
    assert [r.margin for r in got] == sorted((r.margin for r in got), reverse=True)


def test_only_a_better_model_replaces_the_one_in_service(spark, tmp_path):
    def docs(*rows):
        return spark.createDataFrame([(label, text.split()) for label, text in rows], "label int, words array<string>")

    good = nb.train(docs((4, "good food"), (0, "bad food")), nb.PRESET_A, (0, 4))
    misled = nb.train(docs((0, "good food"), (4, "bad food")), nb.PRESET_A, (0, 4))
    half = nb.train(docs((4, "good")), nb.PRESET_A, (0, 4))
    held_out = docs((4, "good"), (0, "bad"), (0, ""))
    served = M.ServedModels(spark, str(tmp_path))
    served.put_in_service(served.save(misled))
    for candidate, wins in ((half, False), (misled, False), (good, True)):
        rows = {r.model: r for r in M.challenge(served, misled, candidate, held_out).collect()}
        assert (rows["current"].in_service, rows["candidate"].in_service) == (not wins, wins)
        assert rows["current"].accuracy_percentage == 0 and served.number_in_service() == (4 if wins else 1)
        if candidate is half:
            assert rows["candidate"][1:4] == (1, 0, None)
    saved = {(r.score, r.word): r.p_word_given_score for r in served.in_service().likelihoods.collect()}
    assert saved[4, "good"] == pytest.approx(2 / 5) and (0, "good") not in saved


def test_words_behind_errors(spark):
    train, test = made_up_reviews(50, seed=3), made_up_reviews(60, seed=4) + [(0, ["good", "new", "soup"])] * 2
    plain = PlainModel(train)
    want = Counter()
    for i, (label, words) in enumerate(test):
        judged = plain.judge(words)
        if judged and judged[0] != label:
            ratio = {w: plain.p(w, judged[0]) / plain.p(w, label) for w in set(words)}
            best = sorted((-round(r, 9), w) for w, r in ratio.items() if r > 1 + 1e-12)[:5]
            want.update((str(i), label, judged[0], rank, w) for rank, (_, w) in enumerate(best, 1))
    model = nb.train(spark.createDataFrame(train, "label int, words array<string>"), nb.PRESET_A, (0, 4))
    docs = spark.createDataFrame([(str(i), *row) for i, row in enumerate(test)], "review_id string, label int, words array<string>")
    got = W.error_words(model, docs).collect()
    assert want and Counter(tuple(r)[:5] for r in got) == want and all(r.push > 0 for r in got)


def test_words_that_set_a_group_apart(spark):
    from math import log

    rows = [(f"b{i % 4 if i % 3 else 0}", words) for i, (_, words) in enumerate(made_up_reviews(70, seed=5))] + [("b9", ["mould", "food"])]
    groups = {b: Counter(w for g, words in rows if g == b for w in words) for b, _ in rows}
    everywhere = sum(groups.values(), Counter())
    want = []
    for b, own in groups.items():
        size, rest, ranked = own.total(), everywhere.total() - own.total(), []
        for w, a in own.items():
            c = everywhere[w] - a
            if a * rest > c * size:
                share = everywhere[w] / everywhere.total()
                ranked.append((-2 * (a * log(a / (size * share)) + (c * log(c / (rest * share)) if c else 0)), w, a))
        want += [(b, rank, w, a, pytest.approx(-weight)) for rank, (weight, w, a) in enumerate(sorted(ranked)[:3], 1)]
    schema = "business_id string, words array<string>"
    assert sorted(map(tuple, W.distinctive_words(spark.createDataFrame(rows, schema), "business_id", k=3).collect())) == sorted(want, key=lambda r: r[:2])
    for few in ([], [("b1", ["cold"])]):  # nothing to compare with
        assert W.distinctive_words(spark.createDataFrame(few, schema), "business_id").count() == 0
