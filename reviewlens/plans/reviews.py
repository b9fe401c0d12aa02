"""Jobs over the raw review files: typing, tokenizing, counting and checking them.

The review files are ``review_train`` (the training side) and ``review_test`` (the held-out
side) in a data folder, with the preset stopword lists in ``stopword_sets``. Every row of a
file is its own document: repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.text import has_match, load_stopwords, register_clean_text, tokenize
from reviewlens.operators.rows import preview, spread, top_k_per_group, with_row_ids
from reviewlens.operators.sketches import approx_distinct, heavy_hitters
from reviewlens.session import job_dir
from reviewlens.sources.tables import (
    REVIEW_SCHEMA,
    TAGGED_SCHEMA,
    append_rows,
    create_table,
    load_records,
    load_table,
    load_typed,
    read_table,
    table_path,
)

BINARY_CLASSES = (0, 4)
STAR_CLASSES = (0, 1, 2, 3, 4)


# ---------------------------------------------------------------------------------------
# Inputs
# ---------------------------------------------------------------------------------------


def review_file(spark: SparkSession, data_dir: str, side: str = "train") -> DataFrame:
    """A raw review file, read with its declared schema (``side`` is train or test)."""
    return load_typed(spark, table_path(data_dir, f"review_{side}"), REVIEW_SCHEMA)


def stopwords(spark: SparkSession, data_dir: str, preset: str) -> tuple[str, ...]:
    """The stopword list of a preset, from the data folder's ``stopword_sets`` table."""
    return load_stopwords(load_table(spark, data_dir, "stopword_sets"), preset)


def labelled(reviews: DataFrame, classes: Sequence[int]) -> DataFrame:
    """Rows whose label is one of ``classes`` (NULL and other labels dropped), label as int.

    The label filter is a plain ``IN`` on the file's column, so it reaches the Parquet scan."""
    return reviews.where(F.col("label").isin(list(classes))).withColumn("label", F.col("label").cast("int"))


def review_docs(
    spark: SparkSession,
    data_dir: str,
    side: str,
    preset: str,
    classes: Sequence[int] = BINARY_CLASSES,
    keep: Sequence[str] = ("review_id",),
) -> DataFrame:
    """Documents of one side for the classifier: ``(keep..., label, words)``."""
    stop = stopwords(spark, data_dir, preset)
    rows = spread(labelled(review_file(spark, data_dir, side), classes).select(*keep, "label", "text"))
    return rows.select(*keep, "label", tokenize(F.col("text"), stop).alias("words"))


# ---------------------------------------------------------------------------------------
# Typing and tokenizing
# ---------------------------------------------------------------------------------------


def tokenize_reviews(spark: SparkSession, reviews: DataFrame, stop: Sequence[str], function: str) -> DataFrame:
    """``(review_id, text, words)`` for every row, through the SQL function ``function``."""
    name = register_clean_text(spark, stop, function)
    return reviews.selectExpr("review_id", "text", f"{name}(text) AS words")


def review_tokenize_job(spark: SparkSession, data_dir: str, preset: str = "A") -> DataFrame:
    """Every training review with its ordered word list under a stopword preset, computed by
    the ``clean_text_<preset>`` SQL function (also usable from any SQL query)."""
    stop = stopwords(spark, data_dir, preset)
    return tokenize_reviews(spark, review_file(spark, data_dir, "train"), stop, f"clean_text_{preset.lower()}")


def prepare(reviews: DataFrame, classes: Sequence[int] = BINARY_CLASSES) -> DataFrame:
    """Numbered labelled reviews of the chosen classes: ``(row_id, review_id, review_text, score)``,
    ``row_id`` running 1..n in no defined order."""
    typed = labelled(reviews, classes).select(
        "review_id", F.col("text").alias("review_text"), F.col("label").alias("score")
    )
    return with_row_ids(typed).select("row_id", "review_id", "review_text", "score")


def review_prepare_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare(review_file(spark, data_dir, "train"))


def review_test_prepare_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare(review_file(spark, data_dir, "test"))


def token_rows(docs: DataFrame, keep: Sequence[str] = ("review_id",)) -> DataFrame:
    """One row per word occurrence: ``(keep..., word, score)``; wordless documents give none."""
    return docs.select(*keep, F.explode("words").alias("word"), F.col("label").alias("score"))


def review_token_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return token_rows(review_docs(spark, data_dir, "train", "A"))


def bag_of_words(docs: DataFrame, keep: Sequence[str] = ("review_id",)) -> DataFrame:
    """Per document and distinct word, the occurrences: ``(keep..., word, word_count, score)``.

    Each row is its own document (ids may repeat), so documents get a generated key. All
    words of a document sit in one input partition, so the map-side partial aggregation
    already produces the final rows and the shuffle only moves the result.
    """
    keyed = docs.withColumn("__doc", F.monotonically_increasing_id())
    return (
        keyed.select("__doc", *keep, F.col("label").alias("score"), F.explode("words").alias("word"))
        .groupBy("__doc", *keep, "score", "word")
        .agg(F.count(F.lit(1)).alias("word_count"))
        .select(*keep, "word", "word_count", "score")
    )


def review_bag_of_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bag_of_words(review_docs(spark, data_dir, "train", "A"))


def review_test_bag_of_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bag_of_words(review_docs(spark, data_dir, "test", "A"))


# ---------------------------------------------------------------------------------------
# Loading and inspecting
# ---------------------------------------------------------------------------------------


def review_load_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training file as a raw table of one semi-structured (VARIANT) value per row."""
    return load_records(spark, table_path(data_dir, "review_train"))


def review_load_typed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training file read with its declared schema (fails on a differing file)."""
    return review_file(spark, data_dir, "train")


def review_preview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five unchanged rows of the training file, to look at."""
    return preview(load_table(spark, data_dir, "review_train"), 5)


def top_words_per_class(docs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words of each label, ties by word: ``(label, rank, word, n)``."""
    counts = (
        docs.select("label", F.explode("words").alias("word"))
        .groupBy("label", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ranked = top_k_per_group(counts, ["label"], [F.desc("n"), F.asc("word")], k, spread_col="word")
    return ranked.select("label", F.col("rank").cast("int").alias("rank"), "word", "n")


def top_words_per_class_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_words_per_class(review_docs(spark, data_dir, "train", "A", STAR_CLASSES, keep=()))


# ---------------------------------------------------------------------------------------
# Checking the raw files
# ---------------------------------------------------------------------------------------

FILE_ISSUES = (
    "label_null",
    "label_out_of_range",
    "text_null",
    "text_no_words",
    "repeated_row",
    "review_id_conflict",
)


def row_digest(df: DataFrame) -> Column:
    """A SHA-256 digest of a row's full content (all columns, NULLs included): equal rows
    have equal digests, and two different rows collide with probability about 2^-128 even
    over 10^19 rows, so the digest stands in for the row wherever rows are compared. Timestamps
    enter in full microseconds, of which JSON text would keep only the milliseconds."""
    columns = [F.unix_micros(c).alias(c) if kind == "timestamp" else F.col(c) for c, kind in df.dtypes]
    return F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256)


def validate_reviews(reviews: DataFrame, file: str) -> DataFrame:
    """Counts of data problems in one review file: ``(file, issue, n)``, all six issues.

    Each row is reduced to its review id, its issue flags and a digest of its full content;
    rows are then collapsed to distinct (review id, digest) pairs with their multiplicity,
    so the shuffle moves a few dozen bytes per row instead of whole texts. Every row-level
    issue is a multiplicity-weighted count over the distinct rows, and conflicts are review
    ids carried by more than one distinct row (a second shuffle keyed by review id).
    Identical rows, however many, are combined map-side before the first shuffle.
    """
    label = F.col("label")
    text = F.col("text")
    flags = {
        "label_null": label.isNull(),
        "label_out_of_range": label.isNotNull() & ~label.between(0, 4),
        "text_null": text.isNull(),
        "text_no_words": text.isNotNull() & ~has_match(text),
    }
    slim = reviews.select(
        "review_id", row_digest(reviews).alias("__digest"), *[c.alias(name) for name, c in flags.items()]
    )
    distinct_rows = slim.groupBy("review_id", "__digest").agg(
        F.count(F.lit(1)).alias("__c"), *[F.max(name).alias(name) for name in flags]
    )

    def weighted(name):
        return F.sum(F.when(F.col(name), F.col("__c")).otherwise(0))

    per_id = distinct_rows.groupBy("review_id").agg(
        F.count(F.lit(1)).alias("__variants"),
        F.sum(F.col("__c") - 1).alias("repeated_row"),
        *[weighted(name).alias(name) for name in flags],
    )
    totals = per_id.agg(
        *[F.coalesce(F.sum(i), F.lit(0)).alias(i) for i in FILE_ISSUES[:5]],
        F.count_if(F.col("review_id").isNotNull() & (F.col("__variants") > 1)).alias("review_id_conflict"),
    )
    rows = F.inline(F.array(*[F.struct(F.lit(i).alias("issue"), F.col(i).cast("long").alias("n")) for i in FILE_ISSUES]))
    return totals.select(F.lit(file).alias("file"), rows)


def review_file_validate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data problems of both raw review files, by file and issue."""
    train = validate_reviews(load_table(spark, data_dir, "review_train"), "review_train")
    test = validate_reviews(load_table(spark, data_dir, "review_test"), "review_test")
    return train.unionByName(test)


# ---------------------------------------------------------------------------------------
# The train/test-tagged table
# ---------------------------------------------------------------------------------------


def tagged_rows(reviews: DataFrame, mode: str, classes: Sequence[int] = BINARY_CLASSES) -> DataFrame:
    """``(data_mode, label, review)`` rows of one side."""
    return labelled(reviews, classes).select(
        F.lit(mode).alias("data_mode"), F.col("label"), F.col("text").alias("review")
    )


def build_tagged_table(
    spark: SparkSession,
    train: DataFrame,
    test: DataFrame,
    path: str,
    classes: Sequence[int] = BINARY_CLASSES,
) -> DataFrame:
    """Create the typed tagged table at ``path`` (declared schema), append the training rows,
    then the held-out rows, and return the table read back."""
    create_table(spark, path, TAGGED_SCHEMA)
    append_rows(tagged_rows(train, "train", classes), path, TAGGED_SCHEMA)
    append_rows(tagged_rows(test, "test", classes), path, TAGGED_SCHEMA)
    return read_table(spark, path, TAGGED_SCHEMA)


def tagged_reviews_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_tagged_table(
        spark,
        review_file(spark, data_dir, "train"),
        review_file(spark, data_dir, "test"),
        job_dir(spark, data_dir, "tagged_reviews") + "/tagged",
    )


# ---------------------------------------------------------------------------------------
# Independent SQL (DuckDB dialect) for the review-file queries, over the tables registered as
# views under their own names. Tests run it next to the Spark jobs and compare.
# ---------------------------------------------------------------------------------------


def review_tokens_sql(side: str, preset: str, classes: str = "0, 4", prefix: str = "", first: bool = True) -> str:
    """CTEs ``<prefix>docs(doc, review_id, business_id, label, text)`` and
    ``<prefix>tokens(doc, review_id, business_id, label, word)`` for one review file, one
    stopword preset and some classes; ``first`` opens the WITH clause."""
    opener = "WITH" if first else ","
    return f"""
{opener} {prefix}docs AS (
  SELECT row_number() OVER () AS doc, review_id, business_id, CAST(label AS INTEGER) AS label, text
  FROM review_{side} WHERE label IN ({classes})
),
{prefix}raw_tokens AS (
  SELECT doc, review_id, business_id, label,
         unnest(regexp_extract_all(lower(replace(coalesce(text, ''), 'İ', 'i' || chr(775))), '[a-z]+(''[a-z]+)*', 0)) AS word
  FROM {prefix}docs
),
{prefix}tokens AS (
  SELECT * FROM {prefix}raw_tokens
  WHERE word NOT IN (SELECT word FROM stopword_sets WHERE preset = '{preset}')
)"""


REVIEW_TOKEN_ROWS_SQL = review_tokens_sql("train", "A") + """
SELECT review_id, word, label AS score FROM tokens
"""

REVIEW_BAG_OF_WORDS_SQL = review_tokens_sql("train", "A") + """
SELECT review_id, word, count(*) AS word_count, label AS score FROM tokens GROUP BY doc, review_id, word, label
"""

REVIEW_TEST_BAG_OF_WORDS_SQL = review_tokens_sql("test", "A") + """
SELECT review_id, word, count(*) AS word_count, label AS score FROM tokens GROUP BY doc, review_id, word, label
"""

TOP_WORDS_PER_CLASS_SQL = review_tokens_sql("train", "A", "0, 1, 2, 3, 4") + """
, counts AS (SELECT label, word, count(*) AS n FROM tokens GROUP BY label, word)
SELECT label, rank, word, n FROM (
  SELECT label, CAST(row_number() OVER (PARTITION BY label ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
  FROM counts)
WHERE rank <= 20
"""

REVIEW_FILE_VALIDATE_SQL = """
WITH files AS (
  SELECT 'review_train' AS file, * FROM review_train
  UNION ALL
  SELECT 'review_test' AS file, * FROM review_test
),
distinct_rows AS (
  SELECT *, count(*) AS c FROM files GROUP BY ALL
),
conflicts AS (
  SELECT file, count(*) FILTER (WHERE variants > 1) AS review_id_conflict FROM (
    SELECT file, review_id, count(*) AS variants FROM distinct_rows
    WHERE review_id IS NOT NULL GROUP BY file, review_id)
  GROUP BY file
),
per_file AS (
  SELECT d.file,
    sum(CASE WHEN label IS NULL THEN c ELSE 0 END) AS label_null,
    sum(CASE WHEN label IS NOT NULL AND label NOT BETWEEN 0 AND 4 THEN c ELSE 0 END) AS label_out_of_range,
    sum(CASE WHEN text IS NULL THEN c ELSE 0 END) AS text_null,
    sum(CASE WHEN text IS NOT NULL AND NOT regexp_matches(lower(text), '[a-z]') THEN c ELSE 0 END) AS text_no_words,
    sum(c - 1) AS repeated_row,
    any_value(k.review_id_conflict) AS review_id_conflict
  FROM distinct_rows d JOIN conflicts k ON d.file = k.file
  GROUP BY d.file
)
SELECT file, issue, CAST(n AS BIGINT) AS n FROM per_file
UNPIVOT (n FOR issue IN (label_null, label_out_of_range, text_null, text_no_words, repeated_row, review_id_conflict))
"""


# ---------------------------------------------------------------------------------------
# Monitoring estimates
# ---------------------------------------------------------------------------------------


def approx_vocabulary_size_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct training words (classes 0 and 4, preset A tokens),
    from a theta sketch; exact for small vocabularies."""
    words = review_docs(spark, data_dir, "train", "A", keep=()).select(F.explode("words").alias("word"))
    v = approx_distinct(words, "word")
    return spark.createDataFrame([(v,)], "v_estimate bigint")


def approx_top_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent training words (labels 0..4, preset A tokens) and their approximate counts,
    from one bounded-memory pass: every word with at least 0.5 % of all tokens is reported,
    none below 0.4 %, each count within 0.05 % of the token total."""
    words = review_docs(spark, data_dir, "train", "A", STAR_CLASSES, keep=()).select(F.explode("words").alias("word"))
    return heavy_hitters(words, "word", min_share=0.0045).select(F.col("value").alias("word"), "n_estimate")
