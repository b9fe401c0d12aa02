"""Words that explain something: why a review was misjudged, and what a business is blamed for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import naive_bayes as nb
from reviewlens.operators.rows import top_k_per_group
from reviewlens.plans.classifier import train_reviews
from reviewlens.plans.reviews import review_docs
from reviewlens.session import materialize


def error_words(model: nb.NaiveBayesModel, docs: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` words that did most to put a document in the wrong one of two classes: ``(review_id,
    actual_score, predicted_score, rank, word, push)``.

    ``push`` is how much more likely, in logarithms, the word is in the predicted class. The wrong
    class of a document is known before its prediction, so one pass over the words gives both the
    scores and the words that push that way. Words with equal push rank alphabetically.
    """
    numbered = docs.select(
        "review_id", F.col("label").alias("actual_score"), F.array_distinct("words").alias("words"), F.monotonically_increasing_id().alias("doc")
    )
    document = ["doc", "review_id", "actual_score"]
    tokens = model.with_stats(numbered.select(*document, F.explode("words").alias("word")).join(model.word_counts, "word", "left"))

    n = [F.coalesce(f"n_{i}", F.lit(0)) for i in (0, 1)]
    size = [F.col(f"total_{i}") + F.col("V") for i in (0, 1)]
    logs = [F.when(n[i] > 0, nb.fixed(F.ln((n[i] + 1) / size[i]))).otherwise(nb.ln_floor(model.floor)) for i in (0, 1)]
    # Likelihoods as numerator and denominator: equal ratios of whole numbers are equal doubles.
    upper = [F.when(n[i] > 0, (n[i] + 1).cast("double")).otherwise(model.floor) for i in (0, 1)]
    lower = [F.when(n[i] > 0, size[i].cast("double")).otherwise(1.0) for i in (0, 1)]

    def odds(wrong: int, right: int) -> Column:
        return (upper[wrong] / upper[right]) / (lower[wrong] / lower[right])

    towards_wrong = F.when(F.col("actual_score") == model.classes[0], odds(1, 0)).otherwise(odds(0, 1))
    pushing = F.when(F.col("odds") > 1, F.struct((-F.col("odds")).alias("order"), "word"))
    judged = tokens.select(*document, "word", towards_wrong.alias("odds"), *[logs[i].alias(f"log_{i}") for i in (0, 1)]).groupBy(*document).agg(
        *[F.sum(f"log_{i}").cast(nb.SUM_TYPE).alias(f"sum_{i}") for i in (0, 1)],
        F.count("*").alias("terms"),
        F.collect_list(pushing).alias("pushing"),  # at most the words of one document
    )
    scored = model.with_stats(judged).where("docs_0 > 0 and docs_1 > 0")
    scores = [F.col(f"sum_{i}") + nb.fixed(F.ln(F.col(f"docs_{i}") / (F.col("docs_0") + F.col("docs_1")))) for i in (0, 1)]
    predicted = nb.decide(scores, F.col("terms"), model.classes, model.preset.ties_to_lower)
    wrong = scored.withColumn("predicted_score", predicted.cast("int")).where("predicted_score <> actual_score")
    strongest = F.slice(F.array_sort("pushing"), 1, k)
    return wrong.select("review_id", "actual_score", "predicted_score", F.posexplode(strongest).alias("place", "found")).select(
        "review_id", "actual_score", "predicted_score", (F.col("place") + 1).alias("rank"), "found.word", F.ln(-F.col("found.order")).alias("push")
    )


def nb_a_explain_errors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words behind every wrong prediction of preset A on the held-out reviews."""
    return error_words(train_reviews(spark, data_dir, "A"), review_docs(spark, data_dir, "test", "A"))


def distinctive_words(docs: DataFrame, by: str, k: int = 10) -> DataFrame:
    """The ``k`` words of each group that set it apart from all other groups: ``(<by>, rank, word, n,
    weight)``.

    A word qualifies if it makes up a larger share of the group's words than of the others'. Its
    weight is the log-likelihood ratio of the two shares, which is high only for a difference that
    chance does not explain; so rare words don't win by one occurrence. Words are counted by group
    and word, which spreads a group with many documents over its words.
    """
    counts = materialize(docs.select(by, F.explode("words").alias("word")).groupBy(by, "word").agg(F.count("*").alias("n")), "words-by-group")
    everywhere = counts.groupBy("word").agg(F.sum("n").alias("n_all"))
    groups = counts.groupBy(by).agg(F.sum("n").alias("size"))
    total = F.lit(counts.agg(F.sum("n")).first()[0] or 0)

    n, elsewhere = F.col("n"), F.col("n_all") - F.col("n")
    size, rest = F.col("size"), total - F.col("size")

    def term(count: Column, of: Column) -> Column:
        expected = of.cast("double") * F.col("n_all") / total
        return F.when(count > 0, count * F.ln(count / expected)).otherwise(0.0)

    weighed = (
        nb.null_safe_join(counts.join(everywhere, "word"), groups, [by])
        .where(n / size > F.try_divide(elsewhere, rest))  # no other group: nothing is typical
        .select(by, "word", "n", (2 * (term(n, size) + term(elsewhere, rest))).alias("weight"))
    )
    ranked = top_k_per_group(weighed, [by], [F.desc("weight"), F.asc("word")], k, spread_col="word")
    return ranked.select(by, F.col("rank").cast("int").alias("rank"), "word", "n", "weight")


def business_complaint_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the customers of each business complain about: the words that set its worst reviews apart
    from those of all other businesses."""
    return distinctive_words(review_docs(spark, data_dir, "train", "A", classes=(0,), keep=("business_id",)), "business_id")
