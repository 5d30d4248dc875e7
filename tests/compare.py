"""Comparing a Spark result with a DuckDB statement of the same result, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    got = rel.fetchall()
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    return [tuple(norm(r[i]) for i in idx) for r in got]


def _sort_key(row):
    return repr(tuple(None if isinstance(x, float) else x for x in row))


def assert_same_rows(got: list[tuple], expected: list[tuple], rel: float = 1e-9) -> None:
    """Multiset equality of rows, with floats compared to a relative tolerance."""
    import math

    assert len(got) == len(expected)
    for g, e in zip(sorted(got, key=_sort_key), sorted(expected, key=_sort_key)):
        assert len(g) == len(e)
        for a, b in zip(g, e):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None and math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), (g, e)
            else:
                assert a == b, (g, e)
