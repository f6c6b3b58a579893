"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from payguard import sql as refsql

TABLES = ["payments", "accounts", "sim_swaps", "outages", "account_snapshots",
          "topic_messages", "tree_nodes"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if isinstance(v, bool):
        return int(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(round(x, 4) if isinstance(x, float) else x))
                 for x in row)


def _same(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
        return math.isclose(x, float(y), rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(y, float) and isinstance(x, int):
        return math.isclose(float(x), y, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_same(a, b) for a, b in zip(x, y))
    return x == y


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c], 6) for c in columns) for r in df.select(*columns).collect()]


def rows_of_sql(con, statement, columns, places=6):
    res = con.execute(statement)
    names = [d[0] for d in res.description]
    out = []
    for r in res.fetchall():
        m = dict(zip(names, r))
        out.append(tuple(_norm(m[c], places) for c in columns))
    return out


def assert_matches(df, data_dir: str, name: str | None = None, statement: str | None = None,
                   columns=None, places: int = 6):
    """The Spark frame equals the SQL result as a multiset of rows."""
    statement = statement or refsql.render(name)
    columns = columns or df.columns
    con = duck(data_dir)
    a = sorted(rows_of_spark(df, columns), key=_key)
    b = sorted(rows_of_sql(con, statement, columns, places), key=_key)
    assert len(a) == len(b), f"{len(a)} spark rows vs {len(b)} sql rows"
    bad = [(x, y) for x, y in zip(a, b) if not _same(x, y)]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
