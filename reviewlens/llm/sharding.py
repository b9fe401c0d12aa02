"""Sharding by rendezvous hashing: every shard bids for a record, the best bid takes it.

A bid depends on the record's key, the shard's number and its weight alone. A new shard can
only win records for itself, so no record ever moves between old shards, and a shard gets
records in proportion to its weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import free_names
from reviewlens.session import materialize
from reviewlens.sources.tables import load_table

SHARDS = 24
RECORD_OVERHEAD = 8  # bytes that a record takes beside its text


def _bid(key: Column, shard: int, weight: float) -> Column:
    """An exponential waiting time with rate ``weight``, drawn from the hash of key and shard."""
    draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(draw) / F.lit(float(weight))


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, whose bid for ``key`` is lowest; equal bids go to the lower shard.

    Null keys are one key. Weights are relative and positive.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive, one for each shard")
    bids = [F.struct(_bid(key, i, w).alias("bid"), F.lit(i).alias("shard")) for i, w in enumerate(weights)]
    return (F.least(*bids) if len(bids) > 1 else bids[0]).getField("shard")


def number_within(df: DataFrame, group: str, order: Sequence[str], slot: str, pieces: int) -> DataFrame:
    """Number the rows of each ``group`` without gaps from 0 in a column ``slot``.

    Each group is cut into ``pieces`` by a hash of the rows' values and the input partition
    that they come from, so that neither a large group nor a repeated row fills one task.
    ``df`` must be a scan of files, whose partitions are the same each time it is read.
    Rows are numbered within their piece, and each piece starts where the one before it ends.
    Only ``groups x pieces`` counts are broadcast.
    """
    piece, start, n = free_names(df, "piece", "start", "piece_rows")
    cut = df.withColumn(piece, F.pmod(F.xxhash64(*order, F.spark_partition_id()), F.lit(pieces)).cast("int"))
    counts = cut.groupBy(group, piece).agg(F.count("*").alias(n))
    before = f"sum(`{n}`) over (partition by `{group}` order by `{piece}`) - `{n}`"
    starts = counts.select(group, piece, F.expr(before).alias(start))
    sort = ", ".join(f"`{c}`" for c in order)
    within = F.expr(f"row_number() over (partition by `{group}`, `{piece}` order by {sort})") - 1
    return (
        cut.withColumn(slot, within.cast("long"))
        .join(F.broadcast(starts), [group, piece])
        .withColumn(slot, F.col(slot) + F.col(start))
        .drop(piece, start)
    )


def assign_shards(
    docs: DataFrame, weights: Sequence[float], key: str = "doc_id", shard: str = "shard"
) -> DataFrame:
    """``docs`` with the column ``shard``. It needs no shuffle and no other row."""
    if shard in docs.columns:
        raise ValueError(f"the input already has a column {shard}")
    return docs.withColumn(shard, rendezvous_shard(docs[key], weights))


def write_shards(docs: DataFrame, weights: Sequence[float], path: str, key: str = "doc_id", files: int = 1) -> None:
    """Write ``docs`` as one folder ``shard=N`` for each shard below ``path``, each in about
    ``files`` files; all columns are kept. Fails if ``path`` exists."""
    placed = assign_shards(docs, weights, key)
    spread = F.pmod(F.xxhash64(*[placed[f"`{c}`"] for c in docs.columns]), F.lit(files))
    placed.repartition(len(weights) * files, "shard", spread).write.partitionBy("shard").parquet(path)


def shard_plan(
    docs: DataFrame,
    weights: Sequence[float] = (1.0,) * SHARDS,
    doc_id: str = "doc_id",
    text: str = "text",
    pieces: int = 64,
) -> DataFrame:
    """Where each record goes: its size and checksum, its shard, its slot in the shard, and its
    shard if one more of average weight were added.

    The key alone decides the shard, so repeated ids meet in one shard. A null text has no
    bytes and the checksum of an empty one. Other columns are ignored; an empty table gives an
    empty plan.
    """
    content = F.coalesce(docs[text].cast("binary"), F.lit(b""))
    placed = docs.select(
        docs[doc_id].alias("doc_id"),
        (F.octet_length(content) + F.lit(RECORD_OVERHEAD)).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(docs[doc_id], weights).alias("shard"),
        rendezvous_shard(docs[doc_id], [*weights, sum(weights) / len(weights)]).alias("grown_shard"),
    )
    # Written once: the pieces depend on the partition of a row, which must not change between
    # counting and numbering.
    placed = materialize(placed, "shard-plan")
    numbered = number_within(placed, "shard", ["doc_id", "size", "text_crc32"], "slot", pieces)
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard plan of all ``documents`` over 24 equal shards."""
    return shard_plan(load_table(spark, data_dir, "documents"))
