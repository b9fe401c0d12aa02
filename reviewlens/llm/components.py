"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.session import materialize, release


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the smallest node around it."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Point a node and all its smaller neighbours at the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(smallest.select("a", F.col("m").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node that has a link; ``root`` is the smallest node of its
    component.

    ``links`` has two columns of one orderable type; self-links are ignored. The links are
    rewired towards the smallest node in alternating passes until each component is a star.
    The number of passes grows with the logarithm of the longest chain. Only counts reach
    the driver, and every pass is written to the shared folder, so a lost executor costs one
    pass at most.
    """
    a, b = links.columns
    current = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct()
    current, seen = materialize(current, "links"), None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        before, current = current, materialize(_small_star(_large_star(current)).distinct(), "links")
        release(before)
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
