"""Held-out evaluation of predictions ``(actual_score, predicted_score)``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accuracy(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Row count and accuracy on a 0-100 scale, overall or per group of ``by``.

    Without groups the result is one row even for no predictions; its accuracy is then NULL.
    """
    total = F.count(F.lit(1))
    correct = F.count_if(F.col("actual_score") == F.col("predicted_score"))
    grouped = predictions.groupBy(*by) if by else predictions
    return grouped.agg(
        total.alias("total_reviews"),
        F.try_divide(correct * F.lit(100.0), total).alias("accuracy_percentage"),
    )


def confusion_counts(predictions: DataFrame) -> DataFrame:
    """Count of rows per (actual_score, predicted_score) pair that occurs."""
    return predictions.groupBy("actual_score", "predicted_score").agg(F.count(F.lit(1)).alias("n"))
