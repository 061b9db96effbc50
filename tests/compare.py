"""Row-set comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("card_txns", "card_merchants", "risk_requests", "risk_decisions")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def _norm_value(v, digits: int):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (np.floating,)):
        return _norm_value(float(v), digits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat") and not isinstance(v, str):
        try:
            ts = pd.Timestamp(v)
            if ts.tzinfo is not None:
                ts = ts.tz_convert("UTC").tz_localize(None)
            return ts.isoformat()
        except (ValueError, TypeError):
            return str(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x, digits) for x in v)
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v
    return v


def normalise(rows, columns, digits: int = 15):
    out = [tuple(_norm_value(r[c], digits) for c in columns) for r in rows]
    return sorted(out, key=_order_key)


def _coarse(v):
    if isinstance(v, float):
        return ("f", float(f"{v:.3g}"))
    if isinstance(v, tuple):
        return ("t", tuple(_coarse(x) for x in v))
    return ("v", str(type(v)), str(v))


def _order_key(t):
    return tuple((x is None, _coarse(x)) for x in t)


def _close(a, b, rel, tol) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, tol) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def duck_rows(con, sql):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return [dict(zip(cols, row)) for row in res.fetchall()], cols


def assert_same(df, con, sql, rel: float = 1e-6, tol: float = 1e-6):
    s = spark_rows(df)
    d, dcols = duck_rows(con, sql)
    cols = df.columns
    assert sorted(cols) == sorted(dcols), (cols, dcols)
    ns, nd = normalise(s, cols), normalise(d, cols)
    assert len(ns) == len(nd), (len(ns), len(nd))
    diffs = [(a, b) for a, b in zip(ns, nd) if not _close(a, b, rel, tol)]
    assert not diffs, diffs[:3]
