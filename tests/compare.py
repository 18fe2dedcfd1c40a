"""Helpers that compare a Spark result with SQL run in DuckDB over the same tables."""

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["feed_messages", "stored_events", "stored_posts", "movie_ratings", "movie_tags", "text_lines"]


def duck(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v, digits):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer():
            return int(v)
        return round(v, digits)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        return v.tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if v is pd.NaT:
        return None
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows(frame: pd.DataFrame, digits: int = 6):
    out = []
    for rec in frame.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v, digits) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df, digits: int = 6):
    return rows(df.toPandas(), digits)


def assert_matches_sql(df, base: str, sql: str, digits: int = 6):
    expected = duck(base, sql)
    got = df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = rows(got, digits), rows(expected, digits)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert x == y, (x, y)
