"""Compare a Spark result with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().date() if v == v.normalize() else v.to_pydatetime()
    return v


def _key(x):
    if isinstance(x, float):
        x = float(f"{x:.6g}")
    return (x is None, type(x).__name__ if not isinstance(x, (int, float)) else "num", x if x is not None else 0)


def rows_of(records) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple(_key(x) for x in r))


def _same(a, b) -> bool:
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    return a == b


def assert_matches(df, sql: str, data_dir: str, columns: list[str] | None = None) -> None:
    """Same columns (by name), same multiset of rows, floats to about 6 digits."""
    cols = columns or df.columns
    got = rows_of(tuple(r[c] for c in cols) for r in df.select(*cols).collect())
    res = duck(data_dir).execute(sql)
    names = [d[0] for d in res.description]
    assert set(cols) <= set(names), f"oracle lacks {set(cols) - set(names)}"
    idx = [names.index(c) for c in cols]
    want = rows_of(tuple(r[i] for i in idx) for r in res.fetchall())
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_same(a, b) for a, b in zip(g, w)), f"{g} != {w}"
