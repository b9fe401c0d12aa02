"""The history of reviews: every version with the time span in which it was current."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.operators.merge import VersionedTable
from reviewlens.plans.feed import feed, feed_records
from reviewlens.session import job_dir
from reviewlens.sources.feed import parse_feed

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("feed_seq", T.LongType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("text", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
    ]
)


def add_to_history(history: DataFrame, records: DataFrame) -> DataFrame:
    """``history`` with the versions in ``records`` (parsed feed records with a review id) added.

    A version is told by its review and ``posted_at``. If it arrives more than once, its last arrival
    stands. Spans follow from the versions alone, so neither the order of arrival nor a repeated run
    changes them. A version without ``posted_at`` comes before all others.
    """
    columns = HISTORY_SCHEMA.names[:-1]
    arrived = records.withColumnRenamed("posted_at", "valid_from").select(*columns)
    versions = (
        history.select(*columns)
        .unionByName(arrived)
        .groupBy("review_id", "valid_from")
        .agg(F.max_by(F.struct(*columns), "feed_seq").alias("row"))
        .select("row.*")
    )
    of_review = Window.partitionBy("review_id").orderBy(F.asc_nulls_first("valid_from"))
    return versions.withColumn("valid_to", F.lead("valid_from").over(of_review))


def reviews_as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The version of each review that was current at ``moment``."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(moment))
    return history.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment))))


def update_history(spark: SparkSession, parsed: DataFrame, path: str) -> DataFrame:
    """Add parsed feed records to the history table at ``path`` and return it."""
    table = VersionedTable(spark, path, HISTORY_SCHEMA)
    version = table.latest()
    return table.write(add_to_history(table.read(version), feed_records(parsed)), (version or 0) + 1)


def feed_review_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history table after adding the whole feed to it."""
    return update_history(spark, parse_feed(feed(spark, data_dir)), job_dir(spark, data_dir, "feed_review_history") + "/history")
