"""Multinomial Naive Bayes over bags of words, as distributed DataFrame jobs.

Notation: ``n(w,c)`` is the number of occurrences of word ``w`` in training documents of
class ``c``, ``N(c)`` its sum over words and ``V`` the number of distinct training words over
all classes. The likelihood of an observed pair is ``(n(w,c) + 1) / (N(c) + V)``; a pair never
seen in training (even when ``w`` occurs in another class) gets a fixed floor, ``1e-10``.
A document's score for class ``c`` is ``ln prior(c)`` plus the sum of ``ln p(w,c)`` over its
words, and the predicted class is the one with the highest score.

Two presets differ in five settings (:class:`Preset`):

* **A** (the relational classifier): each distinct word of a document counts once, priors
  count only documents that have words, wordless test documents are not predicted, exact
  ties go to the higher class, and no document is scored unless every class was trained.
* **B** (the one-call train-and-predict classifier): every occurrence counts, priors count
  all documents, wordless test documents are predicted from the priors alone, exact ties go
  to the lower class, and only classes seen in training compete.

Plan shape, chosen for scale:

* Training is one aggregation keyed by word, with the per-class counts as columns of one
  row per word. Map-side partial aggregation collapses hot words before the shuffle, so a
  word holding a third of all tokens costs no more than any other.
* ``N(c)``, ``V`` and the document counts per class are one-row aggregates (one row per
  group when training per group); for a single model they are read to the driver as
  literals, a size bounded by the number of classes.
* Scoring joins each test token to the model once, by word, and sums per document. The
  model side is not broadcast by hint; Spark broadcasts it when its measured size is under
  the broadcast threshold and otherwise shuffles both sides, with AQE splitting skewed
  (frequent-word) partitions.
* Log terms are fixed-point decimals (18 places), so per-document sums are exact and do not
  depend on the order rows arrive in: an exact tie is detected as a tie on every run.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.session import materialize

FLOOR = 1e-10

# Fixed-point types of one log term and of a document's sum of terms.
LOG_TYPE = T.DecimalType(20, 18)
SUM_TYPE = T.DecimalType(30, 18)


@dataclass(frozen=True)
class Preset:
    """How a classifier counts words, treats wordless documents and breaks ties."""

    stopwords: str  # key of the preset's stopword list
    distinct_words: bool  # score each distinct word once (True) or every occurrence
    keep_wordless: bool  # wordless docs count in priors and are predicted from priors alone
    ties_to_lower: bool  # an exact tie goes to the lowest class (True) or the highest
    require_all_classes: bool  # score nothing unless every class has training documents


PRESET_A = Preset("A", distinct_words=True, keep_wordless=False, ties_to_lower=False, require_all_classes=True)
PRESET_B = Preset("B", distinct_words=False, keep_wordless=True, ties_to_lower=True, require_all_classes=False)
PRESETS = {"A": PRESET_A, "B": PRESET_B}


def _n(i: int) -> str:
    return f"n_{i}"


def _docs(i: int) -> str:
    return f"docs_{i}"


def _total(i: int) -> str:
    return f"total_{i}"


def _lnp(i: int) -> str:
    return f"lnp_{i}"


def _lnprior(i: int) -> str:
    return f"lnprior_{i}"


def _score(i: int) -> str:
    return f"score_{i}"


def fixed(x: Column) -> Column:
    """A log value as an exact fixed-point decimal."""
    return x.cast(LOG_TYPE)


TERMS = "_terms"  # how many words a score is the sum of


def ln_floor(floor: float) -> Column:
    """The fixed-point log of the likelihood floor, computed like every other log term."""
    return fixed(F.ln(F.lit(float(floor))))


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (a NULL group is a group of its own)."""
    keys = list(keys)
    renamed = right.select(
        *[F.col(k).alias(f"__key_{k}") for k in keys], *[c for c in right.columns if c not in keys]
    )
    cond = [left[k].eqNullSafe(renamed[f"__key_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"__key_{k}" for k in keys])


# ---------------------------------------------------------------------------------------
# Training
# ---------------------------------------------------------------------------------------


@dataclass
class NaiveBayesModel:
    """A trained model: per-word class counts plus small per-class statistics.

    ``word_counts`` has one row per (group, word) seen in training, with ``n_<i>`` the
    occurrences in the i-th class. ``stats`` has one row per group (a single row without
    groups) with ``docs_<i>`` (training documents), ``total_<i>`` (``N``) and ``V``.
    """

    preset: Preset
    classes: tuple[int, ...]
    by: tuple[str, ...]
    word_counts: DataFrame
    stats: DataFrame
    floor: float = FLOOR
    _single_stats: dict | None = field(default=None, repr=False, compare=False)

    # -- per-class statistics ----------------------------------------------------------

    def with_stats(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Attach the per-group statistics to ``df``: literals for a single model (its one
        statistics row is read once), a join on the group columns otherwise."""
        if not self.by:
            if self._single_stats is None:
                row = self.stats.first()
                self._single_stats = row.asDict() if row is not None else {}
            return df.select("*", *[F.lit(v).alias(k) for k, v in self._single_stats.items()])
        return null_safe_join(df, self.stats, self.by, how)

    def priors(self) -> DataFrame:
        """``(by..., score, prob_of_score)``, one row per class with training documents."""
        all_docs = sum((F.col(_docs(i)) for i in range(len(self.classes))), F.lit(0))
        rows = F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("score"),
                        F.try_divide(F.col(_docs(i)).cast("double"), all_docs).alias("prob_of_score"),
                        F.col(_docs(i)).alias("_d"),
                    )
                    for i, c in enumerate(self.classes)
                ]
            )
        )
        return (
            self.stats.select(*self.by, rows)
            .where(F.col("_d") > 0)
            .drop("_d")
        )

    def class_totals(self) -> DataFrame:
        """``(by..., score, total_word_count)``, one row per class with at least one token."""
        rows = F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("score"), F.col(_total(i)).alias("total_word_count"))
                    for i, c in enumerate(self.classes)
                ]
            )
        )
        return self.stats.select(*self.by, rows).where(F.col("total_word_count") > 0)

    def vocabulary_size(self) -> DataFrame:
        """``(by..., v)``: distinct training words over all classes."""
        return self.stats.select(*self.by, F.col("V").alias("v"))

    # -- likelihoods ---------------------------------------------------------------------

    def likelihoods(self) -> DataFrame:
        """``(by..., score, word, p_word_given_score)`` for observed pairs only."""
        with_stats = self.with_stats(self.word_counts)
        rows = F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("score"),
                        F.col(_n(i)).alias("_n"),
                        ((F.col(_n(i)) + 1) / (F.col(_total(i)) + F.col("V"))).alias("p_word_given_score"),
                    )
                    for i, c in enumerate(self.classes)
                ]
            )
        )
        return (
            with_stats.select(*self.by, "word", rows)
            .where(F.col("_n") > 0)
            .select(*self.by, "score", "word", "p_word_given_score")
        )

    def word_class_counts(self) -> DataFrame:
        """``(by..., score, word, n)`` for observed pairs."""
        rows = F.inline(
            F.array(*[F.struct(F.lit(c).alias("score"), F.col(_n(i)).alias("n")) for i, c in enumerate(self.classes)])
        )
        return self.word_counts.select(*self.by, "word", rows).where(F.col("n") > 0).select(
            *self.by, "score", "word", "n"
        )

    def scorer(self) -> "Scorer":
        """The model in scoring form: one row per word with a fixed-point log likelihood
        per class (NULL where the pair was not observed) and the log priors."""
        with_stats = self.with_stats(self.word_counts)
        log_table = with_stats.select(
            *self.by,
            "word",
            *[
                F.when(
                    F.col(_n(i)) > 0,
                    fixed(F.ln((F.col(_n(i)) + 1) / (F.col(_total(i)) + F.col("V")))),
                ).alias(_lnp(i))
                for i in range(len(self.classes))
            ],
        )
        all_docs = sum((F.col(_docs(i)) for i in range(len(self.classes))), F.lit(0))
        source = self.stats
        if not self.by:
            # Evaluate the log priors of a single model on a one-partition frame of literals.
            source = self.with_stats(self.stats.sparkSession.range(1))
        log_priors = source.select(
            *self.by,
            *[
                F.when(F.col(_docs(i)) > 0, fixed(F.ln(F.col(_docs(i)) / all_docs))).alias(_lnprior(i))
                for i in range(len(self.classes))
            ],
        )
        return Scorer(self.preset, self.classes, self.by, log_table, log_priors, self.floor)


def count_words(
    docs: DataFrame,
    preset: Preset,
    classes: Sequence[int],
    by: Sequence[str] = (),
    label_col: str = "label",
    words_col: str = "words",
) -> DataFrame:
    """``(by..., word, n_<i>...)``: the occurrences of each word per class. The row whose word is
    NULL has the number of documents per class instead.

    All that a model consists of follows from these counts, and they add up: the counts of two
    sets of documents, summed by word, are those of both together.
    """
    label = F.col(label_col)
    kept = docs.where(label.isin(list(classes))).select(*by, label.cast("int").alias("_label"), F.col(words_col).alias("_words"))
    if not preset.keep_wordless:
        kept = kept.where(F.size("_words") > 0)
    # One NULL-word marker per document counts the documents. Map-side partial aggregation
    # collapses the markers (and any hot word) before the shuffle.
    marker = F.array(F.lit(None).cast("string"))
    return (
        kept.select(*by, "_label", F.explode(F.concat("_words", marker)).alias("word"))
        .groupBy(*by, "word")
        .agg(*[F.count_if(F.col("_label") == c).alias(_n(i)) for i, c in enumerate(classes)])
    )


def model_from_counts(
    counted: DataFrame, preset: Preset, classes: Sequence[int], by: Sequence[str] = (), floor: float = FLOOR, materialized: bool = True
) -> NaiveBayesModel:
    """The model for the counts of :func:`count_words`."""
    classes, by = tuple(int(c) for c in classes), tuple(by)
    word = F.col("word")
    stats = counted.groupBy(*by).agg(
        *[F.coalesce(F.sum(F.when(word.isNull(), F.col(_n(i)))), F.lit(0)).cast("long").alias(_docs(i)) for i in range(len(classes))],
        *[F.coalesce(F.sum(F.when(word.isNotNull(), F.col(_n(i)))), F.lit(0)).cast("long").alias(_total(i)) for i in range(len(classes))],
        F.count_if(word.isNotNull()).cast("long").alias("V"),
    )
    if by:
        if materialized:
            stats = materialize(stats, "class-stats")
        return NaiveBayesModel(preset, classes, by, counted.where(word.isNotNull()), stats, floor)
    # A single model's statistics are one row (a global aggregate always yields one); it is kept
    # on the driver and also as a one-row frame for the model tables.
    row = stats.first()
    stats = counted.sparkSession.createDataFrame([tuple(row)], stats.schema).coalesce(1)
    model = NaiveBayesModel(preset, classes, by, counted.where(word.isNotNull()), stats, floor)
    model._single_stats = row.asDict()
    return model


def train(
    docs: DataFrame,
    preset: Preset,
    classes: Sequence[int],
    by: Sequence[str] = (),
    label_col: str = "label",
    words_col: str = "words",
    floor: float = FLOOR,
    materialized: bool = True,
) -> NaiveBayesModel:
    """Train on documents with an integer label and a word list (one row per document).

    Only rows whose label is one of ``classes`` are used. With ``by``, one independent model
    is trained per group of those columns (a NULL value is a group of its own).

    The per-word counts are written once to the shared folder (:func:`materialize`), so the
    statistics pass and every later scoring pass read them instead of re-tokenizing the corpus.
    """
    counted = count_words(docs, preset, classes, by, label_col, words_col)
    if materialized:
        counted = materialize(counted, "word-class-counts")
    return model_from_counts(counted, preset, classes, by, floor, materialized)


# ---------------------------------------------------------------------------------------
# Scoring
# ---------------------------------------------------------------------------------------


def decide(scores: Sequence[Column], terms: Column, classes: Sequence[int], ties_to_lower: bool) -> Column:
    """The class with the highest score, each the sum of ``terms`` logarithms.

    Equal products of different factors can have logarithms whose sums differ in the last
    digits, so scores count as tied within the rounding error of their terms.
    """
    best = F.greatest(*scores) if len(scores) > 1 else scores[0]
    slack = (terms + 1) * F.lit(1e-14)
    order = range(len(classes)) if ties_to_lower else reversed(range(len(classes)))
    return F.coalesce(*[F.when(best - scores[i] <= slack, F.lit(classes[i])) for i in order])


@dataclass
class Scorer:
    """A model in scoring form.

    ``log_table``: ``(by..., word, lnp_<i>...)`` with fixed-point ``ln p(w, c_i)``, NULL for
    pairs not observed. ``log_priors``: ``(by..., lnprior_<i>...)``, NULL for classes without
    training documents.
    """

    preset: Preset
    classes: tuple[int, ...]
    by: tuple[str, ...]
    log_table: DataFrame
    log_priors: DataFrame
    floor: float = FLOOR
    _prior_values: dict | None = field(default=None, repr=False, compare=False)

    def _with_priors(self, df: DataFrame) -> DataFrame:
        if not self.by:
            if self._prior_values is None:
                row = self.log_priors.first()
                self._prior_values = (
                    row.asDict() if row is not None else {_lnprior(i): None for i in range(len(self.classes))}
                )
            return df.select("*", *[F.lit(v).cast(LOG_TYPE).alias(k) for k, v in self._prior_values.items()])
        return null_safe_join(df, self.log_priors, self.by, "inner")

    def score(
        self,
        docs: DataFrame,
        keep: Sequence[str] = (),
        label_col: str = "label",
        words_col: str = "words",
        key: Sequence[str] = (),
    ) -> DataFrame:
        """Score documents: one row per scored document with ``actual`` (its label),
        the columns in ``keep``, and ``score_<i>`` (a fixed-point decimal) per class.

        ``key`` names columns that tell the documents apart. Without it every input row is its
        own document (repeated rows each get a row) under a generated number; that is only safe
        for rows that come in the same order if a task runs again, as those of a file scan do. Under preset A
        wordless documents get no row, and no row is produced unless all classes were
        trained; under preset B wordless documents score their log priors. Documents of a
        group the model has no training row for get no row.
        """
        k = len(self.classes)
        by = list(self.by)
        keep = [c for c in keep if c not in by]
        words = F.col(words_col)
        if self.preset.distinct_words:
            words = F.array_distinct(words)
        explode = F.explode_outer if self.preset.keep_wordless else F.explode
        carried = [*by, *keep, "actual"]
        doc = F.struct(*key) if key else F.monotonically_increasing_id()
        ided = docs.select(*by, *keep, F.col(label_col).cast("int").alias("actual"), words.alias("_words"), doc.alias("_doc"))
        tokens = ided.select("_doc", *carried, explode("_words").alias("word"))
        matched = tokens.join(self.log_table, on=[*by, "word"], how="left") if not by else _join_words(
            tokens, self.log_table, by
        )
        floor = ln_floor(self.floor)
        zero = F.lit(Decimal(0)).cast(LOG_TYPE)
        sums = matched.groupBy("_doc", *carried).agg(
            *[
                F.sum(F.when(F.col("word").isNull(), zero).otherwise(F.coalesce(F.col(_lnp(i)), floor)))
                .cast(SUM_TYPE)
                .alias(f"_sum_{i}")
                for i in range(k)
            ],
            F.count("*").alias(TERMS),
        )
        scored = self._with_priors(sums).select(
            "_doc",
            *carried,
            TERMS,
            *[(F.col(f"_sum_{i}") + F.col(_lnprior(i))).cast(SUM_TYPE).alias(_score(i)) for i in range(k)],
        )
        if self.preset.require_all_classes:
            for i in range(k):
                scored = scored.where(F.col(_score(i)).isNotNull())
        return scored.drop("_doc")

    def predicted(self) -> Column:
        """The predicted class of a scored row: highest score, exact ties by the preset."""
        scores = [F.col(_score(i)) for i in range(len(self.classes))]
        return decide(scores, F.col(TERMS), self.classes, self.preset.ties_to_lower)

    def predict(self, docs: DataFrame, keep: Sequence[str] = (), **kw) -> DataFrame:
        """``(by..., keep..., actual_score, predicted_score)`` per scored document."""
        scored = self.score(docs, keep, **kw)
        return scored.select(
            *self.by,
            *[c for c in keep if c not in self.by],
            F.col("actual").alias("actual_score"),
            self.predicted().cast("int").alias("predicted_score"),
        )

    def log_scores(self, scored: DataFrame, prefix: str) -> list[Column]:
        """The fixed-point scores of :meth:`score` as doubles named ``<prefix><class>``."""
        return [F.col(_score(i)).cast("double").alias(f"{prefix}{c}") for i, c in enumerate(self.classes)]


def _join_words(tokens: DataFrame, log_table: DataFrame, by: Sequence[str]) -> DataFrame:
    renamed = log_table.select(
        *[F.col(k).alias(f"__key_{k}") for k in by], F.col("word").alias("__key_word"),
        *[c for c in log_table.columns if c not in (*by, "word")],
    )
    cond = [tokens[k].eqNullSafe(renamed[f"__key_{k}"]) for k in by] + [tokens["word"] == renamed["__key_word"]]
    return tokens.join(renamed, cond, "left").drop(*[f"__key_{k}" for k in by], "__key_word")


def scorer_from_tables(
    priors: DataFrame,
    likelihoods: DataFrame,
    preset: Preset,
    classes: Sequence[int],
    floor: float = FLOOR,
) -> Scorer:
    """Rebuild a single-model scorer from saved ``(score, prob_of_score)`` and
    ``(score, word, p_word_given_score)`` tables, without retraining.

    The likelihoods are pivoted back to one row per word (one aggregation keyed by word)."""
    classes = tuple(int(c) for c in classes)
    log_table = likelihoods.groupBy("word").agg(
        *[
            F.max(F.when(F.col("score") == c, fixed(F.ln("p_word_given_score")))).alias(_lnp(i))
            for i, c in enumerate(classes)
        ]
    )
    log_priors = priors.agg(
        *[
            F.max(F.when(F.col("score") == c, fixed(F.ln("prob_of_score")))).alias(_lnprior(i))
            for i, c in enumerate(classes)
        ]
    )
    return Scorer(preset, classes, (), log_table, log_priors, floor)


def fit_predict(
    tagged: DataFrame,
    preset: Preset,
    classes: Sequence[int],
    by: Sequence[str] = (),
    keep: Sequence[str] = (),
    mode_col: str = "data_mode",
    label_col: str = "label",
    words_col: str = "words",
    train_mode: str = "train",
    test_mode: str = "test",
    key: Sequence[str] = (),
) -> DataFrame:
    """Train on the ``train`` rows of a tagged table and predict its ``test`` rows (rows of
    any other mode are ignored): ``(by..., keep..., actual_score, predicted_score)``. For
    ``key`` see :meth:`Scorer.score`."""
    mode = F.col(mode_col)
    model = train(tagged.where(mode == train_mode), preset, classes, by, label_col, words_col)
    test = tagged.where((mode == test_mode) & F.col(label_col).isin(list(classes)))
    return model.scorer().predict(test, keep, label_col=label_col, words_col=words_col, key=key)
