"""Comparison of a Spark result with rows from DuckDB or Python."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["video_raw", "comment_raw", "comment_probs", "api_payload", "analyze_request",
          "crawl_ledger", "tid_category", "tid_range"]


def duckdb_rows(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in v.asDict(recursive=False).items()}
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)
                                        and getattr(v, "ndim", 0) == 1):
        return [_norm(x) for x in list(v)]
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, float) and v.is_integer() and abs(v) < 2**53:
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "item") and not isinstance(v, (list, dict, str)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, f"{v:.6f}") if isinstance(v, float)
                 else (1, str(v)) for v in row)


def _close(x, y, rel: float) -> bool:
    if x is None or y is None:
        return x is None and y is None
    if isinstance(x, dict) and isinstance(y, dict):
        return x.keys() == y.keys() and all(_close(x[k], y[k], rel) for k in x)
    if isinstance(x, list) and isinstance(y, list):
        return len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    if isinstance(x, float) or isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    if isinstance(x, pd.Timestamp) or isinstance(y, pd.Timestamp):
        return pd.Timestamp(x) == pd.Timestamp(y)
    return x == y


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-6,
                     key: list[str] | None = None) -> None:
    """Equal multisets of rows, doubles (also nested ones) compared with a relative tolerance."""
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"row counts differ: {len(got)} != {len(want)}"
    cols = key or list(got.columns)
    g = sorted(([_norm(v) for v in r] for r in got.itertuples(index=False)),
               key=lambda r: _key([r[got.columns.get_loc(c)] for c in cols]))
    w = sorted(([_norm(v) for v in r] for r in want.itertuples(index=False)),
               key=lambda r: _key([r[want.columns.get_loc(c)] for c in cols]))
    for a, b in zip(g, w):
        for c, x, y in zip(got.columns, a, b):
            assert _close(x, y, rel), (c, a, b)
