"""Choosing and checking a preset A model before anyone relies on it.

* :func:`tune_smoothing` compares settings by cross-validation.
* :func:`label_audit` finds training reviews that all other reviews speak against.
* :func:`nb_a_retrain_and_promote_job` retrains, and replaces the model in service if that pays.

None of them trains a model per fold or per review. Word counts add up, so the counts of "all
reviews but these" are the whole counts less those of the reviews left out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions.text import tokenize
from reviewlens.operators import naive_bayes as nb
from reviewlens.operators.merge import list_children, mark_finished
from reviewlens.operators.rows import spread
from reviewlens.plans.classifier import SavedModel, load_model_tables, save_model
from reviewlens.plans.feed import current_reviews, feed
from reviewlens.plans.model_upkeep import training_docs
from reviewlens.plans.reviews import BINARY_CLASSES, labelled, review_docs, review_file, stopwords
from reviewlens.session import job_dir, materialize
from reviewlens.sources.feed import parse_feed

CLASS_INDEX = range(len(BINARY_CLASSES))


def _score(logs: Column, seen: Column, unseen: Column, size: Column, floor: float, share: Column) -> Column:
    """The log score of a class: ``logs`` is the sum of ``ln(n + alpha)`` over the ``seen`` words,
    which all have the denominator ``size``."""

    def times(count: Column, term: Column) -> Column:
        return count.cast("decimal(9,0)") * term

    return (logs - times(seen, nb.fixed(F.ln(size))) + times(unseen, nb.ln_floor(floor)) + nb.fixed(F.ln(share))).cast(nb.SUM_TYPE)


def _log_sum(n: Column, alpha: float) -> Column:
    """The sum of ``ln(n + alpha)`` over the words with ``n > 0``."""
    return F.coalesce(F.sum(F.when(n > 0, nb.fixed(F.ln(n + F.lit(alpha))))), F.lit(0)).cast(nb.SUM_TYPE)


# ---------------------------------------------------------------------------------------
# Smoothing and floor
# ---------------------------------------------------------------------------------------

ALPHAS = (0.1, 1.0, 10.0)
FLOORS = (1e-10, 1e-4, 1e-2)
FOLDS = 5


def tune_smoothing(docs: DataFrame, alphas: Sequence[float] = ALPHAS, floors: Sequence[float] = FLOORS, folds: int = FOLDS) -> DataFrame:
    """Accuracy of preset A for every pair of smoothing ``alpha`` and ``floor`` for unseen words:
    ``(alpha, floor, total_reviews, accuracy_percentage)``, the best first.

    ``docs(fold, label, words)`` has folds from 0; each document is predicted from the other folds.
    A word of a document is joined once for all pairs: they differ only in the constants that its
    count is put together with. A fold whose training documents lack a class is not predicted.
    """
    docs = docs.where(F.size("words") > 0)
    counted = nb.count_words(docs, nb.PRESET_A, BINARY_CLASSES, by=["fold"])
    # rest_<i>[f]: how often the word occurs in class i outside fold f.
    outside = [
        F.array(*[F.coalesce(F.sum(F.when(F.col("fold") != f, F.col(f"n_{i}"))), F.lit(0)) for f in range(folds)]).alias(f"rest_{i}")
        for i in CLASS_INDEX
    ]
    words = materialize(counted.groupBy("word").agg(*outside), "counts-outside-folds")

    is_word, rest = F.col("word").isNotNull(), [F.col(f"rest.rest_{i}") for i in CLASS_INDEX]
    per_fold = words.select("word", F.posexplode(F.arrays_zip("rest_0", "rest_1")).alias("fold", "rest")).groupBy("fold").agg(
        *[F.sum(F.when(~is_word, rest[i])).alias(f"docs_{i}") for i in CLASS_INDEX],
        *[F.sum(F.when(is_word, rest[i])).alias(f"tokens_{i}") for i in CLASS_INDEX],
        F.count_if(is_word & (rest[0] + rest[1] > 0)).alias("v"),
    )

    numbered = docs.select("fold", "label", F.array_distinct("words").alias("words"), F.monotonically_increasing_id().alias("doc"))
    known = numbered.select("doc", "fold", "label", F.explode("words").alias("word")).join(words, "word")
    n = [F.get(f"rest_{i}", F.col("fold")) for i in CLASS_INDEX]
    summed = known.groupBy("doc", "fold", "label").agg(
        *[_log_sum(n[i], alpha).alias(f"logs_{i}_{a}") for i in CLASS_INDEX for a, alpha in enumerate(alphas)],
        *[F.count_if(n[i] > 0).alias(f"seen_{i}") for i in CLASS_INDEX],
        F.count("*").alias("terms"),
    )
    scored = summed.join(F.broadcast(per_fold.where("docs_0 > 0 and docs_1 > 0")), "fold")  # one row for each fold

    results = []
    for a, alpha in enumerate(alphas):
        for floor in floors:
            scores = [
                _score(
                    F.col(f"logs_{i}_{a}"), F.col(f"seen_{i}"), F.col("terms") - F.col(f"seen_{i}"),
                    F.col(f"tokens_{i}") + F.lit(alpha) * F.col("v"), floor, F.col(f"docs_{i}") / (F.col("docs_0") + F.col("docs_1")),
                )
                for i in CLASS_INDEX
            ]
            right = nb.decide(scores, F.col("terms"), BINARY_CLASSES, nb.PRESET_A.ties_to_lower) == F.col("label")
            results.append(F.struct(F.lit(float(alpha)).alias("alpha"), F.lit(float(floor)).alias("floor"), F.count_if(right).alias("correct")))
    total = scored.agg(F.count("*").alias("total_reviews"), F.array(*results).alias("results"))
    share = F.try_divide(F.col("correct") * F.lit(100.0), F.col("total_reviews"))
    return (
        total.select("total_reviews", F.inline("results"))
        .select("alpha", "floor", "total_reviews", share.alias("accuracy_percentage"))
        .orderBy(F.desc_nulls_last("accuracy_percentage"), "alpha", "floor")
    )


def nb_a_tune_smoothing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare settings on the training file alone. An author's reviews share a fold, so none is
    predicted from others in the same style."""
    rows = spread(labelled(review_file(spark, data_dir, "train"), BINARY_CLASSES).select("user_id", "label", "text"))
    fold = F.coalesce(F.pmod("user_id", F.lit(FOLDS)), F.lit(0)).cast("int")
    return tune_smoothing(rows.select(fold.alias("fold"), "label", tokenize(F.col("text"), stopwords(spark, data_dir, "A")).alias("words")))


# ---------------------------------------------------------------------------------------
# Doubtful labels
# ---------------------------------------------------------------------------------------


def label_audit(docs: DataFrame) -> DataFrame:
    """Documents that a preset A model of all others puts in the other class: ``(review_id, label,
    text, predicted_score, margin)``, the clearest first.

    "Others" are the rows of ``docs(review_id, label, text, words)`` with another ``review_id``, so
    a copy of a review doesn't confirm its label. Equal rows are judged once and each listed.
    """
    document = ["review_id", "label", "digest"]
    docs = docs.withColumn("digest", F.unhex(F.sha2("text", 256)))
    worded = docs.where(F.size("words") > 0)
    model = nb.train(worded, nb.PRESET_A, BINARY_CLASSES)

    # What each review adds to the counts. A row without a word counts the documents, and a review
    # with many versions is spread over tasks by its words.
    marker = F.array(F.lit(None).cast("string"))
    tokens = worded.select(*document, F.explode(F.concat("words", marker)).alias("word")).repartition("review_id", "word")
    same_word = Window.partitionBy("review_id", "word")
    bag = tokens.groupBy(*document, "word").agg(F.count("*").alias("times")).select(
        "*",
        *[F.sum(F.when(F.col("label") == c, F.col("times")).otherwise(0)).over(same_word).alias(f"own_{i}") for i, c in enumerate(BINARY_CLASSES)],
        (F.row_number().over(same_word.orderBy("label", "digest")) == 1).alias("first"),
    )
    is_word = F.col("word").isNotNull()
    rest = [F.col(f"n_{i}") - F.col(f"own_{i}") for i in CLASS_INDEX]
    judged = bag.join(model.word_counts, "word", "left").groupBy(*document).agg(
        *[_log_sum(rest[i], 1.0).alias(f"logs_{i}") for i in CLASS_INDEX],
        *[F.count_if(rest[i] > 0).alias(f"seen_{i}") for i in CLASS_INDEX],
        F.count("word").alias("terms"),
        F.sum(F.when(~is_word, F.col("times"))).alias("copies"),
        F.sum(F.when(is_word, F.col("times"))).alias("tokens"),
        F.count_if(F.col("first") & (rest[0] + rest[1] == 0)).alias("only_here"),
    )

    same_review = Window.partitionBy("review_id")

    def own(column: str, c: int) -> Column:
        return F.sum(F.when(F.col("label") == c, F.col(column)).otherwise(0)).over(same_review)

    others = model.with_stats(judged).select(
        *document, "terms", *[f"{name}_{i}" for name in ("logs", "seen") for i in CLASS_INDEX],
        *[(F.col(f"docs_{i}") - own("copies", c)).alias(f"docs_{i}") for i, c in enumerate(BINARY_CLASSES)],
        *[(F.col(f"total_{i}") - own("tokens", c)).alias(f"tokens_{i}") for i, c in enumerate(BINARY_CLASSES)],
        (F.col("V") - F.sum("only_here").over(same_review)).alias("v"),
    )
    scores = [
        _score(
            F.col(f"logs_{i}"), F.col(f"seen_{i}"), F.col("terms") - F.col(f"seen_{i}"),
            F.col(f"tokens_{i}") + F.col("v"), model.floor, F.col(f"docs_{i}") / (F.col("docs_0") + F.col("docs_1")),
        ).alias(f"score_{i}")
        for i in CLASS_INDEX
    ]
    scored = others.where("docs_0 > 0 and docs_1 > 0").select(*document, "terms", *scores)
    predicted = nb.decide([F.col("score_0"), F.col("score_1")], F.col("terms"), BINARY_CLASSES, nb.PRESET_A.ties_to_lower)
    lead = (F.col("score_1") - F.col("score_0")).cast("double")
    doubtful = scored.select(*document, predicted.cast("int").alias("predicted_score"), lead.alias("lead")).where("predicted_score <> label")
    margin = F.when(F.col("predicted_score") == BINARY_CLASSES[1], F.col("lead")).otherwise(-F.col("lead"))
    found = nb.null_safe_join(docs.select(*document, "text"), doubtful, document)
    return found.select("review_id", "label", "text", "predicted_score", margin.alias("margin")).orderBy(F.desc("margin"))


def nb_a_label_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reviews of the training file that are probably mislabelled."""
    rows = spread(labelled(review_file(spark, data_dir, "train"), BINARY_CLASSES).select("review_id", "label", "text"))
    return label_audit(rows.withColumn("words", tokenize(F.col("text"), stopwords(spark, data_dir, "A"))))


# ---------------------------------------------------------------------------------------
# The model in service
# ---------------------------------------------------------------------------------------

IN_SERVICE = "_in_service"


class ServedModels:
    """Numbered models saved below ``path``. The one that was put in service last is used.

    Putting a model in service writes one small file after all its tables, so whoever predicts
    meanwhile finds either the old model or the new one, each of them whole.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _folder(self, number: int) -> str:
        return f"{self.path}/model-{number:06d}"

    def save(self, model: nb.NaiveBayesModel) -> int:
        """Save a model beside the earlier ones and return its number; it isn't in service yet."""
        taken = [int(name.removeprefix("model-")) for name in list_children(self.spark, self.path) if name.startswith("model-")]
        number = max(taken, default=0) + 1
        save_model(model, self._folder(number))
        return number

    def put_in_service(self, number: int) -> None:
        mark_finished(self.spark, f"{self.path}/{IN_SERVICE}/{number:06d}")

    def number_in_service(self) -> int | None:
        return max((int(name) for name in list_children(self.spark, f"{self.path}/{IN_SERVICE}") if name.isdigit()), default=None)

    def in_service(self) -> SavedModel:
        number = self.number_in_service()
        if number is None:
            raise ValueError(f"No model below {self.path} is in service")
        return load_model_tables(self.spark, self._folder(number))


def judge(model: nb.NaiveBayesModel, held_out: DataFrame) -> tuple[int, int]:
    """How many held-out documents a model predicts, and how many of them correctly."""
    right = F.count_if(F.col("actual_score") == F.col("predicted_score"))
    return tuple(model.scorer().predict(held_out).agg(F.count("*"), right).first())


def challenge(served: ServedModels, current: nb.NaiveBayesModel, candidate: nb.NaiveBayesModel, held_out: DataFrame) -> DataFrame:
    """Save ``candidate`` and put it in service if it gets more held-out documents right than
    ``current``, the model in service. One row for each says how it did."""
    number = served.save(candidate)
    results = {"current": (current, *judge(current, held_out)), "candidate": (candidate, *judge(candidate, held_out))}
    wins = results["candidate"][2] > results["current"][2]
    if wins:
        served.put_in_service(number)
    rows = []
    for name, (model, total, right) in results.items():
        trained = model.stats.first()
        rows.append((name, trained["docs_0"] + trained["docs_1"], total, 100.0 * right / total if total else None, wins == (name == "candidate")))
    schema = "model string, training_reviews bigint, total_reviews bigint, accuracy_percentage double, in_service boolean"
    return served.spark.createDataFrame(rows, schema)


def nb_a_retrain_and_promote_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put the model of the training file in service, then challenge it with one that has learnt from
    the feed's current reviews too."""
    known = materialize(nb.count_words(review_docs(spark, data_dir, "train", "A", keep=()), nb.PRESET_A, BINARY_CLASSES), "word-counts")
    arrived = training_docs(current_reviews(parse_feed(feed(spark, data_dir))), stopwords(spark, data_dir, "A"))
    both = known.union(nb.count_words(arrived, nb.PRESET_A, BINARY_CLASSES)).groupBy("word").agg(*[F.sum(f"n_{i}").alias(f"n_{i}") for i in CLASS_INDEX])
    current, candidate = (nb.model_from_counts(counts, nb.PRESET_A, BINARY_CLASSES) for counts in (known, materialize(both, "word-counts")))
    served = ServedModels(spark, job_dir(spark, data_dir, "nb_a_retrain_and_promote"))
    served.put_in_service(served.save(current))
    return challenge(served, current, candidate, review_docs(spark, data_dir, "test", "A", keep=()))
