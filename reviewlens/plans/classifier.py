"""Classifier jobs over the review files, for both presets.

Preset A follows the relational classifier: train four model tables (priors, class totals,
vocabulary size, likelihoods), score the held-out reviews into a posterior table, decide a
prediction table and report accuracy. Preset B follows the one-call classifier: build a
train/test-tagged table and train and predict from it in one job. Both are the same
distributed plan (:mod:`reviewlens.operators.naive_bayes`) with different settings.

Jobs that must keep their results write them below the session's shared folder
(``spark.checkpoint.dir``) and return them read back from storage.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import naive_bayes as nb
from reviewlens.operators.evaluation import accuracy, confusion_counts
from reviewlens.operators.rows import top_k_per_group
from reviewlens.plans.reviews import (
    BINARY_CLASSES,
    STAR_CLASSES,
    build_tagged_table,
    review_docs,
    review_file,
    review_tokens_sql,
    stopwords,
)
from reviewlens.functions.text import tokenize
from reviewlens.session import job_dir, materialize
from reviewlens.sources.tables import load_table, read_table, save_table, save_tables

MODEL_TABLES = ("priors", "class_totals", "vocabulary_size", "likelihoods")


# ---------------------------------------------------------------------------------------
# Model tables
# ---------------------------------------------------------------------------------------


@dataclass
class SavedModel:
    """The four model tables of a trained single model, read back from storage."""

    path: str
    priors: DataFrame
    class_totals: DataFrame
    vocabulary_size: DataFrame
    likelihoods: DataFrame


def save_model(model: nb.NaiveBayesModel, path: str) -> SavedModel:
    """Write (replacing any earlier run) the four model tables below ``path``."""
    spark = model.word_counts.sparkSession
    tables = {
        "priors": model.priors(),
        "class_totals": model.class_totals(),
        "vocabulary_size": model.vocabulary_size(),
        "likelihoods": model.likelihoods(),
    }
    save_tables({name: (df, f"{path}/{name}") for name, df in tables.items()})
    return load_model_tables(spark, path)


def load_model_tables(spark: SparkSession, path: str) -> SavedModel:
    return SavedModel(path, *[read_table(spark, f"{path}/{name}") for name in MODEL_TABLES])


def saved_scorer(saved: SavedModel, preset: nb.Preset, classes: Sequence[int]) -> nb.Scorer:
    """A scorer built only from saved priors and likelihoods (no retraining)."""
    return nb.scorer_from_tables(saved.priors, saved.likelihoods, preset, classes)


def train_reviews(spark: SparkSession, data_dir: str, preset: str, classes: Sequence[int] = BINARY_CLASSES) -> nb.NaiveBayesModel:
    """Train a preset on the training file's rows of ``classes``."""
    return nb.train(review_docs(spark, data_dir, "train", preset, classes, keep=()), nb.PRESETS[preset], classes)


def _model_path(spark: SparkSession, data_dir: str, preset: str, job: str) -> str:
    """Where one job keeps the model tables it trains (each job its own folder)."""
    return job_dir(spark, data_dir, f"{job}/model_{preset.lower()}")


# ---------------------------------------------------------------------------------------
# Preset A: the relational classifier
# ---------------------------------------------------------------------------------------


def nb_a_train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train preset A from the raw training file and save the four model tables; returns
    the saved likelihood table."""
    saved = save_model(train_reviews(spark, data_dir, "A"), _model_path(spark, data_dir, "A", "nb_a_train"))
    return saved.likelihoods


def nb_a_priors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return save_model(train_reviews(spark, data_dir, "A"), _model_path(spark, data_dir, "A", "nb_a_priors")).priors


def nb_a_class_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return save_model(train_reviews(spark, data_dir, "A"), _model_path(spark, data_dir, "A", "nb_a_class_totals")).class_totals


def nb_vocabulary_size_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return save_model(train_reviews(spark, data_dir, "A"), _model_path(spark, data_dir, "A", "nb_vocabulary_size")).vocabulary_size


def nb_a_likelihoods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return save_model(train_reviews(spark, data_dir, "A"), _model_path(spark, data_dir, "A", "nb_a_likelihoods")).likelihoods


def nb_word_class_counts(docs: DataFrame, classes: Sequence[int] = BINARY_CLASSES) -> DataFrame:
    """``(score, word, n, docs)``: occurrences of each word per class and the number of that
    class's documents containing it, from one scan and one aggregation: each document gives an
    entry per occurrence and one per distinct word."""
    kept = docs.where(F.col("label").isin(list(classes)))

    def entries(words: str | Column, occurrence: int) -> Column:
        return F.transform(words, lambda w: F.struct(w.alias("word"), F.lit(occurrence).alias("o"), F.lit(1 - occurrence).alias("d")))

    return (
        kept.select(F.col("label").alias("score"), F.inline(F.concat(entries("words", 1), entries(F.array_distinct("words"), 0))))
        .groupBy("score", "word")
        .agg(F.sum("o").cast("long").alias("n"), F.sum("d").cast("long").alias("docs"))
    )


def nb_word_class_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return nb_word_class_counts(review_docs(spark, data_dir, "train", "A", keep=()))


def _a_posteriors(scorer: nb.Scorer, test_docs: DataFrame, keep: Sequence[str] = ("review_id",)) -> DataFrame:
    scored = scorer.score(test_docs, keep)
    return scored.select(
        *keep,
        F.col("actual").alias("actual_score"),
        *scorer.log_scores(scored, "log_posterior_score_"),
        scorer.predicted().cast("int").alias("predicted_score"),
    )


def run_preset_a(spark: SparkSession, data_dir: str, keep: Sequence[str] = ("review_id",), job: str = "preset_a") -> dict:
    """The whole preset A job: typed raw files, saved model tables, a saved posterior table,
    a saved prediction table and the accuracy, kept in the folder of ``job``. Returns every
    table, read back."""
    out = job_dir(spark, data_dir, job)
    model = train_reviews(spark, data_dir, "A")
    saved = save_model(model, f"{out}/model")
    # The model in memory is already one row per word; scoring with it avoids pivoting the
    # saved likelihood table back by word (the saved tables hold the same values).
    scorer = model.scorer()
    test = review_docs(spark, data_dir, "test", "A", keep=keep)
    # Score once into the posterior table; it also keeps the prediction, decided on the exact
    # fixed-point scores before they are rounded to doubles, and the prediction table is a
    # projection of it.
    scored = save_table(_a_posteriors(scorer, test, keep), f"{out}/posteriors")
    predictions = save_table(scored.select(*keep, "actual_score", "predicted_score"), f"{out}/predictions")
    posteriors = scored.drop("predicted_score")
    return {
        "model": saved,
        "posteriors": posteriors,
        "predictions": predictions,
        "accuracy": accuracy(predictions),
    }


def nb_a_posteriors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_preset_a(spark, data_dir, job="nb_a_posteriors")["posteriors"]


def nb_a_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_preset_a(spark, data_dir, job="nb_a_predictions")["predictions"]


def nb_a_evaluate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_preset_a(spark, data_dir, job="nb_a_evaluate")["accuracy"]


def nb_confusion_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return confusion_counts(run_preset_a(spark, data_dir, job="nb_confusion_counts")["predictions"])


def nb_accuracy_by_business_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preset A accuracy per reviewed business (one global model). The per-business
    aggregation is partially combined per partition, so a business holding a large share of
    the rows does not land whole in one task."""
    preds = run_preset_a(spark, data_dir, keep=("review_id", "business_id"), job="nb_accuracy_by_business")["predictions"]
    return accuracy(preds, by=["business_id"])


def nb_a_predict_saved_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the held-out reviews from preset A model tables saved by a training run,
    read back in a fresh session (no retraining)."""
    path = _model_path(spark, data_dir, "A", "nb_a_predict_saved_model")
    save_model(train_reviews(spark, data_dir, "A"), path)
    fresh = spark.newSession()
    scorer = saved_scorer(load_model_tables(fresh, path), nb.PRESET_A, BINARY_CLASSES)
    test = review_docs(fresh, data_dir, "test", "A")
    return scorer.predict(test, ["review_id"])


def nb_indicative_words(model: nb.NaiveBayesModel, k: int = 20, low: int = 0, high: int = 4) -> DataFrame:
    """Words most favouring each class by ``r(w) = ln p(w, high) - ln p(w, low)``, over words
    observed in both classes: ``(score, rank, word, log_ratio)``, ties by word.

    ``r`` orders words like ``(n(w, high) + 1) / (n(w, low) + 1)``, whose equal values are equal
    to the last digit, so words are ranked by that."""
    hi, lo = model.classes.index(high), model.classes.index(low)
    odds = (F.col(f"n_{hi}") + 1) / (F.col(f"n_{lo}") + 1)
    sizes = (F.col(f"total_{lo}") + F.col("V")) / (F.col(f"total_{hi}") + F.col("V"))
    ratios = (
        model.with_stats(model.word_counts)
        .where((F.col(f"n_{hi}") > 0) & (F.col(f"n_{lo}") > 0))
        .select("word", odds.alias("odds"), F.ln(odds * sizes).alias("log_ratio"))
    )
    sides = F.array(*[F.struct(F.lit(c).alias("score"), key.alias("key")) for c, key in ((high, -F.col("odds")), (low, F.col("odds")))])
    both = ratios.select("word", "log_ratio", F.inline(sides))
    ranked = top_k_per_group(both, ["score"], [F.asc("key"), F.asc("word")], k, spread_col="word")
    return ranked.select("score", F.col("rank").cast("int").alias("rank"), "word", "log_ratio")


def nb_indicative_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return nb_indicative_words(train_reviews(spark, data_dir, "A"))


def test_unseen_word_rate(model: nb.NaiveBayesModel, test_docs: DataFrame) -> DataFrame:
    """Per actual class of the held-out rows: token occurrences, occurrences of words not in
    the training vocabulary, and their share."""
    vocab = model.word_counts.select("word", F.lit(True).alias("seen"))
    tokens = test_docs.select(F.col("label").alias("actual_score"), F.explode("words").alias("word"))
    counts = tokens.groupBy("actual_score", "word").agg(F.count(F.lit(1)).alias("n"))  # frequent words join once
    return (
        counts.join(vocab, "word", "left")
        .groupBy("actual_score")
        .agg(F.sum("n").alias("tokens"), F.sum(F.when(F.col("seen").isNull(), F.col("n")).otherwise(0)).alias("unseen_tokens"))
        .withColumn("unseen_share", F.col("unseen_tokens") / F.col("tokens"))
    )


def test_unseen_word_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    model = train_reviews(spark, data_dir, "A")
    return test_unseen_word_rate(model, review_docs(spark, data_dir, "test", "A", keep=()))


# ---------------------------------------------------------------------------------------
# Preset B: the one-call train-and-predict classifier
# ---------------------------------------------------------------------------------------


def nb_b_priors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of each class among all training reviews; reads the labels alone."""
    counts = load_table(spark, data_dir, "review_train").where(F.col("label").isin(0, 4)).groupBy("label").count()
    total = counts.agg(F.sum("count").alias("total"))
    return counts.join(F.broadcast(total)).select(
        F.col("label").cast("int").alias("score"), (F.col("count") / F.col("total")).alias("prob_of_score")
    )


def nb_b_class_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_reviews(spark, data_dir, "B").class_totals()


def nb_b_vocabulary_size_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_reviews(spark, data_dir, "B").vocabulary_size()


def nb_b_likelihoods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_reviews(spark, data_dir, "B").likelihoods()


def nb_b_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preset B log scores of every held-out row of classes 0 and 4, wordless rows included."""
    scorer = train_reviews(spark, data_dir, "B").scorer()
    scored = scorer.score(review_docs(spark, data_dir, "test", "B"), ["review_id"])
    return scored.select("review_id", F.col("actual").alias("actual_score"), *scorer.log_scores(scored, "log_score_"))


def tagged_docs(tagged: DataFrame, stop: Sequence[str]) -> DataFrame:
    return tagged.withColumn("words", tokenize(F.col("review"), stop))


def fit_predict_tagged(spark: SparkSession, tagged: DataFrame, stop: Sequence[str], classes=BINARY_CLASSES,
                       by: Sequence[str] = (), keep: Sequence[str] = (), key: Sequence[str] = ()) -> DataFrame:
    """Preset B in one call over a tagged table: train on its ``train`` rows, predict its
    ``test`` rows, told apart by ``key`` if there is one."""
    return nb.fit_predict(tagged_docs(tagged, stop), nb.PRESET_B, classes, by=by, keep=keep, key=key)


def _tagged_reviews(spark: SparkSession, data_dir: str, job: str, classes=BINARY_CLASSES) -> DataFrame:
    return build_tagged_table(
        spark,
        review_file(spark, data_dir, "train"),
        review_file(spark, data_dir, "test"),
        job_dir(spark, data_dir, job) + "/tagged",
        classes,
    )


def _binary_predictions(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    tagged = _tagged_reviews(spark, data_dir, job)
    return fit_predict_tagged(spark, tagged, stopwords(spark, data_dir, "B"))


def nb_b_fit_predict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _binary_predictions(spark, data_dir, "nb_b_fit_predict")


def nb_b_evaluate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw files to tagged table, one-call train and predict, held-out accuracy."""
    return accuracy(_binary_predictions(spark, data_dir, "nb_b_evaluate"))


def _star_predictions(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    tagged = _tagged_reviews(spark, data_dir, job, STAR_CLASSES)
    return fit_predict_tagged(spark, tagged, stopwords(spark, data_dir, "B"), STAR_CLASSES)


def nb_five_class_evaluate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return accuracy(_star_predictions(spark, data_dir, "nb_five_class_evaluate"))


def nb_five_class_confusion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return confusion_counts(_star_predictions(spark, data_dir, "nb_five_class_confusion"))


def nb_b_fit_predict_by_business_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preset B with one model per business: every count is taken within a business and its
    held-out rows are scored with that business's model."""
    train = review_docs(spark, data_dir, "train", "B", keep=("business_id",))
    test = review_docs(spark, data_dir, "test", "B", keep=("business_id",))
    model = nb.train(train, nb.PRESET_B, BINARY_CLASSES, by=["business_id"])
    return model.scorer().predict(test)


def nb_preset_disagreement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows that both presets predict, where their predictions differ.

    The held-out rows get a key once and are written once, so both presets score exactly the
    same keyed rows and their predictions are joined on that key."""
    test = (
        review_file(spark, data_dir, "test")
        .where(F.col("label").isin(list(BINARY_CLASSES)))
        .select("review_id", F.col("label").cast("int").alias("label"), "text")
        .withColumn("doc_key", F.monotonically_increasing_id())
    )
    test = materialize(test, "keyed-test-rows")
    preds = {}
    for preset in ("A", "B"):
        stop = stopwords(spark, data_dir, preset)
        scorer = train_reviews(spark, data_dir, preset).scorer()
        docs = test.select("doc_key", "review_id", "label", tokenize(F.col("text"), stop).alias("words"))
        preds[preset] = scorer.predict(docs, ["doc_key", "review_id"], key=["doc_key"])
    a = preds["A"].select("doc_key", "review_id", "actual_score", F.col("predicted_score").alias("predicted_a"))
    b = preds["B"].select("doc_key", F.col("predicted_score").alias("predicted_b"))
    return a.join(b, "doc_key").where(F.col("predicted_a") != F.col("predicted_b")).select(
        "review_id", "actual_score", "predicted_a", "predicted_b"
    )


def nb_b_accuracy_by_business_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preset B held-out accuracy per reviewed business, from one global model trained on the
    training file (classes 0 and 4): ``(business_id, total_reviews, accuracy_percentage)``."""
    scorer = train_reviews(spark, data_dir, "B").scorer()
    preds = scorer.predict(review_docs(spark, data_dir, "test", "B", keep=("business_id",)), ["business_id"])
    return accuracy(preds, by=["business_id"])


# Independent SQL (DuckDB dialect) over the tables registered as views under their own names;
# tests compare the job with it.
NB_WORD_CLASS_COUNTS_SQL = review_tokens_sql("train", "A") + """
SELECT label AS score, word, count(*) AS n, count(DISTINCT doc) AS docs FROM tokens GROUP BY label, word
"""
