"""Keeping a preset A model up to date, and watching how it does over time.

A saved model is kept as its counts (:func:`reviewlens.operators.naive_bayes.count_words`), which
add up. So new reviews are folded in by adding their counts, and a review that is edited by taking
the old ones off, without a look at the reviews that were counted before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.functions.text import tokenize
from reviewlens.operators import naive_bayes as nb
from reviewlens.operators.evaluation import accuracy
from reviewlens.operators.merge import VersionedTable, merge_latest
from reviewlens.operators.rows import spread
from reviewlens.plans.classifier import save_model, train_reviews
from reviewlens.plans.feed import RECORD_SCHEMA, current_reviews, feed, feed_records
from reviewlens.plans.reviews import BINARY_CLASSES, review_docs, review_file, stopwords
from reviewlens.session import job_dir, materialize
from reviewlens.sources.feed import parse_feed

COUNT_SCHEMA = T.StructType(
    [T.StructField("word", T.StringType()), T.StructField("n_0", T.LongType()), T.StructField("n_1", T.LongType())]
)


def training_docs(records: DataFrame, stop: Sequence[str]) -> DataFrame:
    """``(label, words)`` of the feed records that are meant for training."""
    return records.where("mode = 'train'").select("label", tokenize(F.col("text"), stop).alias("words"))


# ---------------------------------------------------------------------------------------
# Adding new reviews to a saved model
# ---------------------------------------------------------------------------------------


class GrowingModel:
    """A preset A model for classes 0 and 4 that new reviews are added to, stored below ``path``.

    ``counts`` has the word counts, and ``added`` the current version of every feed review that
    they include. Version ``n`` of both belongs together; the counts are written last, so an
    update that breaks off leaves the model as it was and can simply run again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.counts = VersionedTable(spark, f"{path}/counts", COUNT_SCHEMA)
        self.added = VersionedTable(spark, f"{path}/added", RECORD_SCHEMA)

    def start(self, docs: DataFrame) -> None:
        """Begin with the counts of ``docs(label, words)``, unless the model exists already."""
        if self.counts.latest() is None:
            self.counts.write(nb.count_words(docs, nb.PRESET_A, BINARY_CLASSES), 0)

    def add(self, records: DataFrame, stop: Sequence[str]) -> None:
        """Fold in parsed feed records, each review in its latest version. Records that are included
        already, or older than what is, change nothing."""
        version = self.counts.latest()
        merged = merge_latest(self.added.read(version), feed_records(records))
        self.added.write(merged.table, version + 1)
        signed = [
            nb.count_words(training_docs(part, stop), nb.PRESET_A, BINARY_CLASSES).select("word", *[(sign * F.col(n)).alias(n) for n in ("n_0", "n_1")])
            for part, sign in ((merged.changed, 1), (merged.replaced, -1))
        ]
        total = self.counts.read(version).union(signed[0]).union(signed[1]).groupBy("word").agg(F.sum("n_0").alias("n_0"), F.sum("n_1").alias("n_1"))
        self.counts.write(total.where("n_0 > 0 or n_1 > 0"), version + 1)

    def model(self) -> nb.NaiveBayesModel:
        return nb.model_from_counts(self.counts.read(), nb.PRESET_A, BINARY_CLASSES)


def nb_a_model_update_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the feed's labelled reviews into the model of the training file and save its four
    tables; returns the updated likelihoods."""
    growing = GrowingModel(spark, job_dir(spark, data_dir, "nb_a_model_update"))
    growing.start(review_docs(spark, data_dir, "train", "A", keep=()))
    growing.add(parse_feed(feed(spark, data_dir)), stopwords(spark, data_dir, "A"))
    return save_model(growing.model(), f"{growing.path}/model").likelihoods


# ---------------------------------------------------------------------------------------
# Comparing two training runs
# ---------------------------------------------------------------------------------------


def model_drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compares two likelihood tables: for each class and word whether it was ``gained``, ``lost`` or
    ``kept``, both likelihoods and their ratio, the strongest changes first."""
    keys = ["score", "word"]
    both = before.select(*keys, F.col("p_word_given_score").alias("p_before")).join(
        after.select(*keys, F.col("p_word_given_score").alias("p_after")), keys, "full"
    )
    change = F.when(F.col("p_before").isNull(), "gained").when(F.col("p_after").isNull(), "lost").otherwise("kept")
    ratio = F.col("p_after") / F.col("p_before")
    changed = both.select(*keys, change.alias("change"), "p_before", "p_after", ratio.alias("ratio"))
    return changed.orderBy(F.desc_nulls_last(F.greatest(F.col("ratio"), 1 / F.col("ratio"))), *keys)


def nb_a_model_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changes if preset A is trained on the feed's current reviews, not on the training file."""
    out = job_dir(spark, data_dir, "nb_a_model_drift")
    arrived = training_docs(current_reviews(parse_feed(feed(spark, data_dir))), stopwords(spark, data_dir, "A"))
    before = save_model(train_reviews(spark, data_dir, "A"), f"{out}/before")
    after = save_model(nb.train(arrived, nb.PRESET_A, BINARY_CLASSES), f"{out}/after")
    return model_drift(before.likelihoods, after.likelihoods)


# ---------------------------------------------------------------------------------------
# How the model would have done over time
# ---------------------------------------------------------------------------------------


def _before(history: str, year: str) -> Column:
    """The last entry of a list of yearly totals, by year, from before ``year``."""
    return F.try_element_at(F.filter(history, lambda h: h["year"] < F.col(year)), F.lit(-1))


def backtest(docs: DataFrame) -> DataFrame:
    """Predicts the documents of each year with a preset A model of all earlier years:
    ``(year, training_reviews, total_reviews, accuracy_percentage)``.

    ``docs(year, label, words)`` has labels 0 and 4. One aggregation counts the words of every
    year. Each word then keeps its running totals, one entry for each year that it occurs in, so
    the models of all years take one row per word, and a word of a test document is joined once.
    """
    docs = docs.where(F.size("words") > 0)
    counted = nb.count_words(docs, nb.PRESET_A, BINARY_CLASSES, by=["year"])
    yearly = F.array_sort(F.collect_list(F.struct("year", "n_0", "n_1")))
    zero = F.array().cast("array<struct<year: int, n_0: bigint, n_1: bigint>>")

    def add(done, now):
        last = F.try_element_at(done, F.lit(-1))
        total = [(F.coalesce(last[n], F.lit(0)) + now[n]).alias(n) for n in ("n_0", "n_1")]
        return F.concat(done, F.array(F.struct(now["year"].alias("year"), *total)))

    history = counted.groupBy("word").agg(yearly.alias("years")).select("word", F.aggregate("years", zero, add).alias("totals"))
    history = materialize(history, "yearly-totals")

    # One row for each year: the documents, words and distinct words of each class before it.
    words = history.where("word is not null")
    first = words.groupBy(F.col("totals")[0]["year"].alias("year")).agg(F.count("*").alias("v"))
    tokens = counted.where("word is not null").groupBy("year").agg(F.sum("n_0").alias("tokens_0"), F.sum("n_1").alias("tokens_1"))
    seen = counted.where("word is null").select("year", F.col("n_0").alias("docs_0"), F.col("n_1").alias("docs_1"))
    per_year = sorted(seen.join(tokens, "year", "left").join(first, "year", "left").collect(), key=lambda r: r["year"])
    names = ["docs_0", "docs_1", "tokens_0", "tokens_1", "v"]
    sums, rows = [0] * len(names), []
    for row in per_year:
        rows.append((row["year"], *sums))
        sums = [total + (row[name] or 0) for total, name in zip(sums, names)]
    before = docs.sparkSession.createDataFrame(rows, "year int, " + ", ".join(f"{n} long" for n in names)).where("docs_0 > 0 and docs_1 > 0")

    numbered = docs.select("year", "label", F.array_distinct("words").alias("words"), F.monotonically_increasing_id().alias("doc"))
    found = numbered.select("doc", "year", "label", F.explode("words").alias("word")).join(words, "word", "left")
    known = found.withColumn("seen", _before("totals", "year")).join(F.broadcast(before), "year")
    logs = []
    for c in (0, 1):
        n = F.col("seen")[f"n_{c}"]
        p = F.when(n > 0, nb.fixed(F.ln((n + 1) / (F.col(f"tokens_{c}") + F.col("v"))))).otherwise(nb.ln_floor(nb.FLOOR))
        logs.append(F.sum(p).cast(nb.SUM_TYPE).alias(f"sum_{c}"))
    summed = known.groupBy("doc", "year", "label", "docs_0", "docs_1").agg(*logs, F.count("*").alias("terms"))
    n_docs = F.col("docs_0") + F.col("docs_1")
    scores = [(F.col(f"sum_{c}") + nb.fixed(F.ln(F.col(f"docs_{c}") / n_docs))).cast(nb.SUM_TYPE) for c in (0, 1)]
    predicted = summed.select(
        "year", n_docs.alias("training_reviews"), F.col("label").alias("actual_score"),
        nb.decide(scores, F.col("terms"), BINARY_CLASSES, nb.PRESET_A.ties_to_lower).alias("predicted_score"),
    )
    result = accuracy(predicted, by=["year", "training_reviews"])
    return result.select("year", "training_reviews", "total_reviews", "accuracy_percentage")


def nb_a_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preset A on the training file, year by year, always trained on the years before."""
    rows = review_file(spark, data_dir, "train").where(F.col("label").isin(list(BINARY_CLASSES)) & F.col("posted_at").isNotNull())
    words = tokenize(F.col("text"), stopwords(spark, data_dir, "A"))
    year = F.year(F.to_utc_timestamp("posted_at", F.current_timezone()))
    return backtest(spread(rows).select(year.alias("year"), F.col("label").cast("int").alias("label"), words.alias("words")))


# ---------------------------------------------------------------------------------------
# What unseen words do to the accuracy
# ---------------------------------------------------------------------------------------


def unseen_word_comparison(model: nb.NaiveBayesModel, docs: DataFrame) -> DataFrame:
    """``(treatment, total_reviews, accuracy_percentage)`` for three ways to treat a word that a
    class has not seen in training: ``ignored``, the fixed ``floor``, or ``smoothed`` like a word
    with no occurrences.

    One pass gives each document's sum over the seen words and its number of unseen ones. All
    three scores follow from those.
    """
    scorer = model.scorer()
    numbered = docs.select(F.col("label").alias("actual_score"), F.array_distinct("words").alias("words"), F.monotonically_increasing_id().alias("doc"))
    tokens = numbered.select("doc", "actual_score", F.explode("words").alias("word")).join(scorer.log_table, "word", "left")
    zero = F.lit(0).cast(nb.LOG_TYPE)
    parts = tokens.groupBy("doc", "actual_score").agg(
        *[F.sum(F.coalesce(f"lnp_{c}", zero)).cast(nb.SUM_TYPE).alias(f"seen_{c}") for c in (0, 1)],
        *[F.count_if(F.col(f"lnp_{c}").isNull()).alias(f"unseen_{c}") for c in (0, 1)],
        F.count("*").alias("terms"),
    )
    scored = model.with_stats(parts)
    n_docs = F.col("docs_0") + F.col("docs_1")
    unseen = {
        "ignored": [zero, zero],
        "floor": [nb.ln_floor(model.floor)] * 2,
        "smoothed": [nb.fixed(F.ln(1 / (F.col(f"total_{c}") + F.col("V")))) for c in (0, 1)],
    }
    results = []
    for treatment, terms in unseen.items():
        scores = [
            (F.col(f"seen_{c}") + F.col(f"unseen_{c}").cast("decimal(9,0)") * terms[c] + nb.fixed(F.ln(F.col(f"docs_{c}") / n_docs))).cast(nb.SUM_TYPE)
            for c in (0, 1)
        ]
        right = nb.decide(scores, F.col("terms"), model.classes, model.preset.ties_to_lower) == F.col("actual_score")
        results.append(F.struct(F.lit(treatment).alias("treatment"), F.count_if(right).alias("correct")))
    total = scored.where("docs_0 > 0 and docs_1 > 0").agg(F.count("*").alias("total_reviews"), F.array(*results).alias("results"))
    return total.select("total_reviews", F.inline("results")).select(
        "treatment", "total_reviews", F.try_divide(F.col("correct") * F.lit(100.0), F.col("total_reviews")).alias("accuracy_percentage")
    )


def nb_a_unseen_word_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unseen_word_comparison(train_reviews(spark, data_dir, "A"), review_docs(spark, data_dir, "test", "A", keep=()))
