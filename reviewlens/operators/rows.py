"""Row-level operators: dense row numbering and top-k per group, both without funnelling
a whole table (or a whole group) through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def with_row_ids(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Number the rows 1..n, consecutively, in no defined order.

    A global ``row_number()`` would pull every row into a single task. Instead each row gets
    its partition's offset plus its index within the partition: one small aggregate counts
    the rows of every partition (one row per partition), a running sum over those counts
    gives the offsets, and a broadcast join of the offsets (size bounded by the number of
    partitions, not by the data) numbers the rows where they are. No row is shuffled.

    The two passes see the same rows in the same partitions because a file scan, and any
    row-by-row plan on top of it, partitions its input deterministically.
    """
    tagged = df.withColumn("__mid", F.monotonically_increasing_id())
    part = F.shiftright(F.col("__mid"), _ROW_BITS)
    counts = tagged.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    ).fillna(0, subset=["__off"])
    local_index = F.col("__mid") - F.shiftleft(F.col("__part"), _ROW_BITS)
    return (
        tagged.withColumn("__part", part)
        .join(F.broadcast(offsets), "__part")
        .withColumn(name, F.col("__off") + local_index + 1)
        .drop("__mid", "__part", "__off")
    )


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    k: int,
    spread_col: str,
    rank_col: str = "rank",
    spread: int = 64,
) -> DataFrame:
    """The first ``k`` rows of every group of ``by`` under ``order`` (a total order), ranked
    1..k in ``rank_col``.

    A group may hold most of the table (a hot class or business), so ranking each group in
    one window would put it in one task. The rows of a group are first spread over
    ``spread`` sub-groups by a hash of ``spread_col``; each sub-group keeps its own top k,
    and the final ranking then sees at most ``k * spread`` rows per group.
    """
    by = list(by)
    bucket = F.pmod(F.xxhash64(F.col(spread_col)), F.lit(spread))
    local = Window.partitionBy(*by, "__bucket").orderBy(*order)
    pre = (
        df.withColumn("__bucket", bucket)
        .withColumn("__local", F.row_number().over(local))
        .where(F.col("__local") <= k)
        .drop("__local", "__bucket")
    )
    final = Window.partitionBy(*by).orderBy(*order)
    return pre.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Up to ``n`` unchanged rows, whichever are cheapest to reach."""
    return df.limit(n)


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy row work (tokenizing long texts) every core.

    An input read as fewer partitions than the session has cores (a small file stored as one
    row group) is redistributed round-robin to one partition per core; an input that already
    has at least that many partitions, as any large table does, is returned unchanged, so
    no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
