"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import decimal
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(x)) if not isinstance(x, float) else (1, f"{x:.6e}") for x in row)


def rows_of(values) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in values), key=_key)


def close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same(spark_df, duck_rel, rel=1e-9, abs_tol=1e-9):
    cols = spark_df.columns
    got = rows_of([tuple(r) for r in spark_df.collect()])
    names = list(duck_rel.columns)
    missing = [c for c in cols if c not in names]
    assert not missing, f"reference lacks columns {missing}"
    idx = [names.index(c) for c in cols]
    want = rows_of([tuple(r[i] for i in idx) for r in duck_rel.fetchall()])
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert close(g, w, rel, abs_tol), f"row differs:\n  got  {g}\n  want {w}"
