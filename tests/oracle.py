"""Compare a Spark result with a DuckDB statement over the same Parquet tables.

Rows are compared as plain tuples (not through pandas), so a null double and a
NaN stay different values.
"""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((0, "") if x is None else (1, repr(x)) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        fa, fb = float(a), float(b)
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return abs(fa - fb) <= 1e-9 * max(1.0, abs(fa), abs(fb))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df, cols: list[str]) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def assert_same(actual, root: str, sql: str, key: list[str] | None = None) -> None:
    """The Spark frame ``actual`` holds the same multiset of rows as ``sql`` over ``root``
    (NaN equal to NaN, doubles within 1e-9 relative, maps compared as sorted items)."""
    cols, expected = duck_rows(root, sql)
    assert set(cols) <= set(actual.columns), (actual.columns, cols)
    e = sorted((tuple(_norm(x) for x in r) for r in expected), key=_sort_key)
    a = sorted(spark_rows(actual, cols), key=_sort_key)
    assert len(a) == len(e), f"row counts differ: spark {len(a)} vs duckdb {len(e)}"
    if key:
        idx = [cols.index(k) for k in key]
        a = sorted(a, key=lambda r: _sort_key([r[i] for i in idx]))
        e = sorted(e, key=lambda r: _sort_key([r[i] for i in idx]))
    bad = [(x, y) for x, y in zip(a, e) if not _close(x, y)]
    assert not bad, f"{len(bad)} of {len(a)} rows differ, first: {bad[:3]}"
