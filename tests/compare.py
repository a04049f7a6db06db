"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "catalog_tracks", "track_vectors", "playlist_docs", "chart_store", "lookup_responses",
    "track_store", "artist_store", "lookup_queue", "service_records",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def rows_of_spark(df, digits):
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql, digits):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, sorted((tuple(_norm(v, digits) for v in r) for r in res.fetchall()), key=_key)


def _close(a, b, tol):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same(df, con, sql, digits: int = 4, tol: float = 1e-7):
    """Same columns, same row count and the same rows up to a float tolerance.

    Rows are ordered by values rounded to ``digits`` and then compared with
    ``tol``, so last-bit differences in sums or interpolation do not count.
    """
    cols, _ = rows_of_duck(con, f"SELECT * FROM ({sql}) LIMIT 0", digits)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got_raw = [tuple(_norm(v, 12) for v in r) for r in df.collect()]
    exp_raw = [tuple(_norm(v, 12) for v in r) for r in con.execute(sql).fetchall()]
    assert len(got_raw) == len(exp_raw), (len(got_raw), len(exp_raw))
    got = sorted(got_raw, key=lambda row: _key(tuple(_norm(v, digits) for v in row)))
    exp = sorted(exp_raw, key=lambda row: _key(tuple(_norm(v, digits) for v in row)))
    for g, e in zip(got, exp):
        assert _close(g, e, tol), (g, e)
