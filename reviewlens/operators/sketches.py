"""Cheap, bounded-memory estimates over token streams.

* :func:`approx_distinct` estimates a number of distinct values with a theta sketch,
  which needs one pass, a fixed-size sketch per partition and no shuffle of the values
  themselves. Counts that fit into the sketch are exact.
* :func:`heavy_hitters` finds the frequent values and their approximate counts with a fixed
  number of counters per partition.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, column: str, log_entries: int = 14) -> int:
    """Estimated number of distinct non-NULL values of ``column``: exact up to about
    ``2 ** log_entries`` values, within about one per cent beyond."""
    sketch = F.expr(f"theta_sketch_estimate(theta_sketch_agg(`{column}`, {log_entries}))")
    return int(df.agg(sketch.alias("v")).first()["v"] or 0)


def heavy_hitters(values: DataFrame, column: str, min_share: float, tracked: int = 20_000) -> DataFrame:
    """``(value, n_estimate)`` for the values that make up at least ``min_share`` of all
    non-NULL ones, by their estimated count.

    One pass and one aggregation. Each partition keeps ``tracked`` counters, so an estimate is
    off by at most ``3.5 / tracked`` of all values; values that close to ``min_share`` may be
    taken for more or less frequent than they are.
    """
    most = math.ceil(1 / min_share) + 1  # no more values can be that frequent
    found = values.where(F.col(column).isNotNull()).agg(
        F.expr(f"approx_top_k(`{column}`, {most}, {max(tracked, most)})").alias("top"), F.count("*").alias("total")
    )
    return (
        found.select("total", F.inline("top"))
        .where(F.col("count") >= F.col("total") * min_share)
        .select(F.col("item").alias("value"), F.col("count").alias("n_estimate"))
    )
