"""Comparing a Spark result with a DuckDB result as multisets (or in order)."""

from __future__ import annotations

import math

import duckdb
import pandas as pd


def duck(data_dir: str, sql: str, tables: list[str]) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def rows(df: pd.DataFrame, digits: int = 9) -> list[tuple]:
    return [tuple(_norm(v, digits) for v in r) for r in df.itertuples(index=False, name=None)]


def _sort_key(row: tuple) -> tuple:
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, (float, int)) or isinstance(y, float) and isinstance(x, (float, int)):
        return math.isclose(float(x), float(y), rel_tol=rel, abs_tol=rel)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    return x == y


def assert_same(spark_df: pd.DataFrame, duck_df: pd.DataFrame, ordered: bool = False, rel: float = 1e-9) -> None:
    """Same columns and the same rows (as multisets unless ``ordered``), floats within ``rel``."""
    assert list(spark_df.columns) == list(duck_df.columns)
    a, b = rows(spark_df, 17), rows(duck_df, 17)
    assert len(a) == len(b), (len(a), len(b))
    if not ordered:
        a = sorted(a, key=lambda r: _sort_key(tuple(_norm(x, 6) for x in r)))
        b = sorted(b, key=lambda r: _sort_key(tuple(_norm(x, 6) for x in r)))
    mismatches = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel)]
    assert not mismatches, mismatches[:5]
