"""Order-insensitive comparison of result tables with a float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows, digits: int = 9):
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def same_rows(a, b, digits: int = 9) -> bool:
    """Whether two normalised results agree; floats may differ by a rounding step."""
    def close(x, y):
        if isinstance(x, float) and isinstance(y, float):
            return math.isclose(x, y, rel_tol=2 * 10.0 ** (1 - digits), abs_tol=1e-12)
        return x == y

    return len(a) == len(b) and all(len(p) == len(q) and all(map(close, p, q)) for p, q in zip(a, b))


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    import os
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def assert_same(spark_df, folder: str, sql: str, digits: int = 9):
    cols, expected = duckdb_rows(folder, sql)
    got = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    a, b = normalise(got, digits), normalise(expected, digits)
    if not same_rows(a, b, digits):
        extra = [r for r in a if r not in b][:5]
        missing = [r for r in b if r not in a][:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only in Spark: {extra}; only in SQL: {missing}")
