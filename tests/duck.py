"""Run a DuckDB statement over the landed Parquet tables and compare results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def duck_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for f in sorted(os.listdir(base_dir)):
        if not f.endswith(".parquet"):
            continue
        path = os.path.join(base_dir, f)
        pattern = os.path.join(path, "**", "*.parquet") if os.path.isdir(path) else path
        con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{pattern}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(df, base_dir: str, sql: str) -> None:
    """The DataFrame and the statement give the same columns and the same multiset of rows."""
    cols, expected = duck_rows(base_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = normalized(tuple(r) for r in df.collect())
    want = normalized(expected)
    if got != want:
        only_got = [r for r in got if r not in set(want)][:5]
        only_want = [r for r in want if r not in set(got)][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; "
                             f"only in Spark: {only_got}; only expected: {only_want}")
