"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

import math
import os

import duckdb

TABLES = ["itinerary_lines", "itineraries", "fare_quotes", "airports", "airlines"]


def duck_rows(sql, folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is None else "", _sortable(x)) for x in row)


def _sortable(x):
    if x is None:
        return ""
    if isinstance(x, tuple):
        return str(x)
    return str(x) if not isinstance(x, (int, float)) else f"{x:030.10f}"


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if hasattr(a, "tzinfo") and hasattr(b, "tzinfo"):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_matches(df, sql, folder, rel=1e-9, ignore=()):
    """The Spark result equals the DuckDB result as a multiset of rows."""
    names, expected = duck_rows(sql, folder)
    assert list(df.columns) == names, (df.columns, names)
    keep = [i for i, n in enumerate(names) if n not in ignore]
    got = [tuple(r[i] for i in keep) for r in df.collect()]
    expected = [tuple(r[i] for i in keep) for r in expected]
    assert len(got) == len(expected), (len(got), len(expected))
    got_sorted = sorted(got, key=lambda r: _key(tuple(_norm(x) for x in r)))
    exp_sorted = sorted(expected, key=lambda r: _key(tuple(_norm(x) for x in r)))
    for g, e in zip(got_sorted, exp_sorted):
        assert all(_close(a, b, rel) for a, b in zip(g, e)), (g, e)
