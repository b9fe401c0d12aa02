"""Compressed texts, for joins that have to send whole texts to other machines."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F


def packed_series(texts: pd.Series) -> pd.Series:
    compress = zstandard.ZstdCompressor(level=1).compress
    return texts.map(lambda text: compress(text.encode()), na_action="ignore")


def pack(text: str) -> Column:
    """The column ``text`` compressed; null stays null."""
    return F.pandas_udf(packed_series, "binary")(text)


def unpacked(packed: pd.Series) -> Iterator[str | None]:
    """The texts of a batch of :func:`pack`."""
    expand = zstandard.ZstdDecompressor().decompress
    return (None if value is None else expand(value).decode() for value in packed)
