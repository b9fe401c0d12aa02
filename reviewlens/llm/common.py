"""Small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Words are runs of anything but the six ASCII white-space characters, as a Java pattern.
ASCII_SPACE = r"[\x20\x09-\x0D]+"


def free_names(df: DataFrame, *wanted: str) -> list[str]:
    """Names for helper columns that do not clash with any column of ``df``."""
    taken = {c.lower() for c in df.columns}
    names = []
    for name in wanted:
        while name.lower() in taken:
            name = "_" + name
        taken.add(name.lower())
        names.append(name)
    return names
