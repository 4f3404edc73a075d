"""Compare a Spark result with DuckDB SQL over the same catalogue tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

CATALOGUE_TABLES = ("title_basics", "title_ratings", "title_principals", "name_basics", "vote_stream", "documents")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in CATALOGUE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same(df, con, sql: str, ordered: bool = False) -> int:
    cols, expected = rows_of_duck(con, sql)
    assert list(df.columns) == list(cols), (df.columns, cols)
    got = rows_of_spark(df)
    if ordered:
        # Rows must arrive in position order; the first column is the position.
        assert [r[0] for r in got] == list(range(1, len(got) + 1))
    got = sorted(got, key=_key)
    expected = sorted(expected, key=_key)
    assert len(got) == len(expected), (len(got), len(expected))
    for a, b in zip(got, expected):
        assert a == b, (a, b)
    return len(got)
