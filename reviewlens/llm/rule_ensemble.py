"""Document quality by a sparse ensemble of rules over text statistics.

A forest of shallow trees proposes rules: each path from a root is a conjunction of bounds on
statistics. A lasso logistic regression gives most rules the weight zero. The others are
compiled into one column expression, so scoring needs no Python.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import ASCII_SPACE, free_names
from reviewlens.llm.labelled import TRAINING_ROWS, fit_logistic, held_out, training_rows
from reviewlens.session import materialize
from reviewlens.sources.tables import load_table

STATISTICS = (
    "chars", "words", "word_length", "distinct_words", "distinct_lines", "upper_share", "symbol_share", "digit_share",
    "mark_share",
)
KEEP_FROM = 0.7  # documents with a lower score are rejected
PENALTY = 0.001
TREES = 20
DEPTH = 3


class Rule(NamedTuple):
    """Bounds ``(statistic, above, threshold)`` that hold together, and the rule's weight."""

    bounds: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def column(self, statistics: Column) -> Column:
        holds = F.lit(True)
        for name, above, threshold in self.bounds:
            value = statistics[name]
            holds = holds & (value > threshold if above else value <= threshold)
        return holds


class RuleModel(NamedTuple):
    rules: tuple[Rule, ...]
    intercept: float

    def score(self, statistics: Column) -> Column:
        """The probability of good quality."""
        odds = F.lit(self.intercept)
        for rule in self.rules:
            odds = odds + F.when(rule.column(statistics), rule.weight).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def with_statistics(df: DataFrame, text: Column, name: str) -> DataFrame:
    """``df`` with a struct of the ``STATISTICS`` of whole texts; null counts as empty."""
    content, words, lines = free_names(df, "content", "words", "lines")
    df = df.withColumn(content, F.coalesce(text, F.lit("")))
    df = df.withColumn(words, F.filter(F.split(content, ASCII_SPACE), lambda w: w != "")).withColumn(
        lines, F.filter(F.split(content, "\n"), lambda line: line != "")
    )
    chars = F.greatest(F.length(content), F.lit(1))

    def share(pattern: str) -> Column:
        return F.regexp_count(content, F.lit(pattern)) / chars

    n_words, n_lines = F.greatest(F.size(words), F.lit(1)), F.greatest(F.size(lines), F.lit(1))
    values = {
        "chars": F.length(content).cast("double"),
        "words": F.size(words).cast("double"),
        "word_length": F.length(content) / n_words,
        "distinct_words": F.size(F.array_distinct(words)) / n_words,
        "distinct_lines": F.size(F.array_distinct(lines)) / n_lines,
        "upper_share": share(r"\p{Lu}"),
        "symbol_share": share(r"[#*$%&|<>=_{}\[\]\\/@^~+]"),
        "digit_share": share(r"[0-9]"),
        "mark_share": share(r"[.,;:!?]"),
    }
    return df.withColumn(name, F.struct(*[values[s].alias(s) for s in STATISTICS])).drop(content, words, lines)


def _paths(node, bounds: tuple = ()) -> set[tuple]:
    """All conjunctions from the root of a fitted tree to a node below it."""
    found = {bounds} if bounds else set()
    if node.subtreeDepth() > 0:
        split = node.split()
        name, threshold = STATISTICS[split.featureIndex()], split.threshold()
        for above, child in ((False, node.leftChild()), (True, node.rightChild())):
            # A later bound on the same side of a statistic is the tighter one.
            rest = tuple(b for b in bounds if b[:2] != (name, above))
            found |= _paths(child, tuple(sorted((*rest, (name, above, threshold)))))
    return found


def fit_rules(rows: DataFrame, trees: int = TREES, depth: int = DEPTH, penalty: float = PENALTY) -> RuleModel:
    """Fit the ensemble on ``rows(text, label)``. Without rows, or with one class only, there
    are no rules and the score is the same for every text."""
    known = with_statistics(rows, F.col("text"), "statistics").select("statistics", "label")
    known = materialize(known, "quality-statistics")
    if known.select("label").distinct().count() < 2:
        return RuleModel((), fit_logistic(known.select(array_to_vector(F.array(F.lit(0.0))).alias("features"), "label"), 0)[1])
    vector = array_to_vector(F.array(*[F.col("statistics")[s] for s in STATISTICS]))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, subsamplingRate=0.7, minInstancesPerNode=5, seed=7)
    model = forest.fit(known.select(vector.alias("features"), "label"))
    found = sorted(set().union(*[_paths(tree._call_java("rootNode")) for tree in model.trees]))
    rules = [Rule(bounds) for bounds in found]
    holds = array_to_vector(F.array(*[rule.column(F.col("statistics")).cast("double") for rule in rules]))
    features = materialize(known.select(holds.alias("features"), "label"), "quality-rules")
    weights, intercept = fit_logistic(features, penalty, lasso=True)
    return RuleModel(tuple(Rule(r.bounds, float(w)) for r, w in zip(rules, weights) if w), intercept)


def quality_scores(
    docs: DataFrame, model: RuleModel, doc_id: str = "doc_id", text: str = "text", keep_from: float = KEEP_FROM
) -> DataFrame:
    """Per row ``doc_id``, ``held_out``, ``score`` (0 to 1, higher is better) and ``predicted``
    (1 from ``keep_from`` on). Null and empty texts are scored like any other."""
    known = with_statistics(docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text")), F.col("text"), "statistics")
    scored = known.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("statistics")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= keep_from).cast("int"))


def keep_good(docs: DataFrame, model: RuleModel, text: str = "text", keep_from: float = KEEP_FROM) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``keep_from``, with all their columns."""
    (statistics,) = free_names(docs, "statistics")
    return with_statistics(docs, docs[text], statistics).where(model.score(F.col(statistics)) >= keep_from).drop(statistics)


def fit_quality(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> RuleModel:
    """The rule ensemble for ``labels.quality``, fitted on at most ``limit`` documents."""
    return fit_rules(training_rows(docs, labels, "quality", limit=limit))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all ``documents``, learned from ``labels``."""
    docs = load_table(spark, data_dir, "documents")
    return quality_scores(docs, fit_quality(docs, load_table(spark, data_dir, "labels")))
