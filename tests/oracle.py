"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("daily_sales", "uploaded_series", "fiscal_calendar", "articles", "merch_hierarchy",
          "sites", "anomaly_windows", "event_days", "holiday_dates", "model_specs")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duckdb_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(x) if not isinstance(x, (int, float)) else x) for x in row)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_matches(spark_df, sql: str, data_dir: str, rel: float = 1e-6,
                   abs_tol: float = 1e-6, key_cols=None):
    """Rows of ``spark_df`` equal the statement's rows as multisets, floats within tolerance."""
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    ocols, want_raw = duckdb_rows(sql, data_dir)
    index = [ocols.index(c) for c in cols]
    want = [tuple(_norm(r[i]) for i in index) for r in want_raw]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if key_cols:
        kidx = [cols.index(k) for k in key_cols]
        got.sort(key=lambda r: _sort_key([r[i] for i in kidx]))
        want.sort(key=lambda r: _sort_key([r[i] for i in kidx]))
    else:
        got.sort(key=_sort_key)
        want.sort(key=_sort_key)
    for g, w in zip(got, want):
        for c, a, b in zip(cols, g, w):
            assert _close(a, b, rel, abs_tol), f"column {c}: {a!r} != {b!r} in {g} vs {w}"
