"""Compare a Spark result with an expected pandas frame, NULL-aware and order-free."""

import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(df: pd.DataFrame):
    return [tuple(_norm(v) for v in row) for row in df.itertuples(index=False, name=None)]


def _sk(v):
    if v is None:
        return (1, "", 0.0)
    if isinstance(v, (bool, int, float)):
        return (0, "", round(float(v), 6))
    return (0, str(v), 0.0)


def _sort_key(row):
    return tuple(_sk(v) for v in row)


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(actual, expected: pd.DataFrame, keys=None, rel=1e-6, abs_=1e-6, columns=True):
    """actual: Spark DataFrame or pandas; expected: pandas. Rows compared as multisets."""
    a = actual.toPandas() if hasattr(actual, "toPandas") else actual
    if columns:
        assert list(a.columns) == list(expected.columns), (list(a.columns), list(expected.columns))
    else:
        expected = expected[list(a.columns)]
    ra, rb = _rows(a), _rows(expected)
    assert len(ra) == len(rb), f"row count {len(ra)} != {len(rb)}"
    cols = list(a.columns)
    if keys:
        idx = [cols.index(k) for k in keys]
        def k(r):
            return _sort_key(tuple(r[i] for i in idx)) + _sort_key(r)
    else:
        k = _sort_key
    ra.sort(key=k)
    rb.sort(key=k)
    for x, y in zip(ra, rb):
        for c, u, v in zip(cols, x, y):
            assert _close(u, v, rel, abs_), f"column {c}: {u!r} != {v!r}\n spark={x}\n sql={y}"
