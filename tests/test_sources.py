"""Loading: typed reads refuse differing files, raw records round-trip exactly, and the
relational formulation runs as Spark SQL over registered views."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.functions.text import STOPWORDS_A, register_clean_text
from reviewlens.plans.reviews import review_docs, review_prepare_job, review_preview_job, token_rows
from reviewlens.sources.tables import (
    REVIEW_SCHEMA,
    TAGGED_SCHEMA,
    append_rows,
    create_table,
    load_records,
    load_typed,
    read_table,
    register_tables,
    table_path,
    typed_from_records,
)


def test_records_round_trip(spark, sf001):
    path = table_path(sf001, "review_train")
    records = load_records(spark, path)
    assert records.schema["data"].dataType == T.VariantType()
    back = typed_from_records(records)
    typed = load_typed(spark, path)
    assert back.count() == typed.count()
    assert back.exceptAll(typed).count() == 0 and typed.exceptAll(back).count() == 0
    missing = records.select(F.variant_get("data", "$.no_such_field", "string").alias("x"))
    assert missing.where(F.col("x").isNotNull()).count() == 0


def test_typed_read_refuses_a_differing_file(spark, tmp_path):
    bad = tmp_path / "bad.parquet"
    spark.createDataFrame([("r", 1, "t", "b", 1)], "review_id string, label int, text string, business_id string, user_id bigint").write.parquet(str(bad))
    with pytest.raises(ValueError, match="'label'"):
        load_typed(spark, str(bad), REVIEW_SCHEMA)
    short = tmp_path / "short.parquet"
    spark.createDataFrame([("r", 1)], "review_id string, label bigint").write.parquet(str(short))
    with pytest.raises(ValueError, match="'text' is missing"):
        load_typed(spark, str(short), REVIEW_SCHEMA)


def test_typed_read_checks_every_file_of_a_folder(spark, tmp_path):
    path = str(tmp_path / "reviews.parquet")
    columns = "review_id string, label bigint, text string, business_id string, user_id bigint, posted_at timestamp"
    spark.createDataFrame([("r", 1, "t", "b", 1, None)] * 3, columns).repartition(3).write.parquet(path)
    assert load_typed(spark, path).count() == 3
    spark.createDataFrame([("r", 1, "b", 1, None)], columns.replace("text string, ", "")).coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(ValueError, match="part-.*'text' is missing"):
        load_typed(spark, path)


def test_typed_table_appends(spark, tmp_path):
    path = str(tmp_path / "tagged")
    create_table(spark, path, TAGGED_SCHEMA)
    append_rows(spark.createDataFrame([("train", 4, "good")], "data_mode string, label bigint, review string"), path, TAGGED_SCHEMA)
    append_rows(spark.createDataFrame([("test", 0, None)], "data_mode string, label bigint, review string"), path, TAGGED_SCHEMA)
    got = read_table(spark, path, TAGGED_SCHEMA)
    assert got.schema == TAGGED_SCHEMA
    assert sorted(tuple(r) for r in got.collect()) == [("test", 0, None), ("train", 4, "good")]


def test_token_rows_as_spark_sql_over_views(spark, sf001):
    register_tables(spark, sf001, ["review_train"])
    register_clean_text(spark, STOPWORDS_A, "clean_text")
    via_sql = spark.sql(
        """
        SELECT review_id, word, score
        FROM (
          SELECT review_id, clean_text(text) AS words, CAST(label AS INT) AS score
          FROM review_train WHERE label IN (0, 4)
        ) LATERAL VIEW explode(words) t AS word
        """
    )
    via_frames = token_rows(review_docs(spark, sf001, "train", "A"))
    assert via_sql.exceptAll(via_frames).count() == 0 and via_frames.exceptAll(via_sql).count() == 0


def test_prepare_numbers_the_labelled_rows(spark, sf001):
    prepared = review_prepare_job(spark, sf001)
    ids = sorted(r.row_id for r in prepared.select("row_id").collect())
    assert ids == list(range(1, len(ids) + 1))
    typed = load_typed(spark, table_path(sf001, "review_train"))
    want = typed.where(F.col("label").isin(0, 4)).select(
        "review_id", F.col("text").alias("review_text"), F.col("label").cast("int").alias("score")
    )
    got = prepared.drop("row_id")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_preview_rows_are_unchanged_input_rows(spark, sf001):
    rows = review_preview_job(spark, sf001)
    assert rows.count() == 5
    assert rows.exceptAll(load_typed(spark, table_path(sf001, "review_train"))).count() == 0
