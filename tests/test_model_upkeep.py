"""Models and what is derived from them against plain Python over the same tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from math import log

import pytest

from reviewlens.plans import classifier as C
from reviewlens.plans import model_upkeep as M
from test_jobs import WORD, predictions, stopwords, tables


class Counts:
    """Word counts of labelled texts, and the model tables that follow from them."""

    def __init__(self, rows, stop, with_words=True):
        self.docs, self.words = Counter(), {0: Counter(), 4: Counter()}
        for label, text in rows:
            found = [w for w in WORD.findall((text or "").lower()) if w not in stop]
            self.docs[label] += bool(found) or not with_words
            self.words[label].update(found)
        self.v = len(self.words[0] | self.words[4])

    def likelihoods(self):
        return {(c, w): (n + 1) / (own.total() + self.v) for c, own in self.words.items() for w, n in own.items()}


def labelled(rows):
    return [(r["label"], r["text"]) for r in rows if r["label"] in (0, 4)]


def as_dict(df):
    return {(r.score, r.word): r.p_word_given_score for r in df.collect()}


@pytest.mark.parametrize("preset", ["A", "B"])
def test_model_tables(spark, sf001, tables, preset):
    rows = labelled(tables("review_train"))
    want = Counts(rows, stopwords(tables, preset), with_words=preset == "A")
    jobs = {
        "A": (C.nb_a_priors_job, C.nb_a_class_totals_job, C.nb_vocabulary_size_job, C.nb_a_likelihoods_job),
        "B": (C.nb_b_priors_job, C.nb_b_class_totals_job, C.nb_b_vocabulary_size_job, C.nb_b_likelihoods_job),
    }
    priors, totals, size, likelihoods = (job(spark, sf001) for job in jobs[preset])
    assert dict(map(tuple, priors.collect())) == pytest.approx({c: n / want.docs.total() for c, n in want.docs.items()})
    assert dict(map(tuple, totals.collect())) == {c: own.total() for c, own in want.words.items()}
    assert size.first().v == want.v
    assert as_dict(likelihoods) == pytest.approx(want.likelihoods())


def test_share_of_unseen_words(spark, sf001, tables):
    stop = stopwords(tables, "A")
    train = Counts(labelled(tables("review_train")), stop)
    test = Counts(labelled(tables("review_test")), stop)
    for row in C.test_unseen_word_rate_job(spark, sf001).collect():
        own = test.words[row.actual_score]
        unseen = sum(n for w, n in own.items() if not train.words[0][w] + train.words[4][w])
        assert (row.tokens, row.unseen_tokens) == (own.total(), unseen) and row.unseen_share == pytest.approx(unseen / own.total())


def test_backtest(spark, sf001, tables):
    stop, years = stopwords(tables, "A"), defaultdict(list)
    for r in tables("review_train"):
        if r["label"] in (0, 4) and r["posted_at"] and any(w not in stop for w in WORD.findall((r["text"] or "").lower())):
            years[r["posted_at"].year].append((r["label"], r["text"]))
    want = {}
    for year in sorted(years)[1:]:
        train = [row for y in years if y < year for row in years[y]]
        right = sum(guess == label for guess, (label, _) in zip(predictions(train, years[year], stop, True, True), years[year]))
        want[year] = (len(train), len(years[year]), pytest.approx(100 * right / len(years[year])))
    assert {r.year: tuple(r)[1:] for r in M.nb_a_backtest_job(spark, sf001).collect()} == want


def test_later_reviews_leave_earlier_years_alone(spark):
    rows = [(2020, 0, ["bad"]), (2020, 4, ["good"]), (2021, 4, ["good", "new"]), (2021, 0, ["good"]), (2023, 4, ["new"])]
    later = [(2024, 0, ["good", "new"]), (2023, 0, ["new"]), (2019, 0, ["old"]), (2022, 4, [])]
    schema = "year int, label int, words array<string>"
    few = {r.year: r for r in M.backtest(spark.createDataFrame(rows, schema)).collect()}
    more = {r.year: r for r in M.backtest(spark.createDataFrame(rows + later[:2], schema)).collect()}
    assert set(few) == {2021, 2023} and few[2021] == more[2021] and more[2023].total_reviews == 2
    # With 2019, the year 2020 has earlier documents, but of one class only.
    assert {r.year for r in M.backtest(spark.createDataFrame(rows + later, schema)).collect()} == {2021, 2023, 2024}
    assert M.backtest(spark.createDataFrame([], schema)).count() == 0


def test_treatments_of_unseen_words(spark, sf001, tables):
    stop = stopwords(tables, "A")
    model = Counts(labelled(tables("review_train")), stop)
    seen = model.likelihoods()
    right, total = Counter(), 0
    for label, text in labelled(tables("review_test")):
        words = {w for w in WORD.findall((text or "").lower()) if w not in stop}
        total += bool(words)
        for name in ("ignored", "floor", "smoothed") if words else ():
            score = {}
            for c in (0, 4):
                unseen = {"ignored": 0, "floor": log(1e-10), "smoothed": -log(model.words[c].total() + model.v)}[name]
                score[c] = log(model.docs[c] / model.docs.total()) + sum(log(seen[c, w]) if (c, w) in seen else unseen for w in words)
            right[name] += (0 if score[0] > score[4] + 1e-9 else 4) == label
    found = {r.treatment: r for r in M.nb_a_unseen_word_comparison_job(spark, sf001).collect()}
    assert {n: r.total_reviews for n, r in found.items()} == dict.fromkeys(right, total)
    assert {n: r.accuracy_percentage for n, r in found.items()} == pytest.approx({n: 100 * k / total for n, k in right.items()})
    assert found["floor"].accuracy_percentage == C.nb_a_evaluate_job(spark, sf001).first().accuracy_percentage
