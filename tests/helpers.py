"""Comparison helpers: Spark results against DuckDB statements and brute-force versions."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``root`` registered as a view by name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.timestamp()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    if isinstance(v, int):
        return int(v)
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    return normalized([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list[tuple]:
    return normalized(con.execute(sql).fetchall())


def assert_same_bag(df, con, sql: str, columns: list[str] | None = None) -> None:
    """The Spark result equals the DuckDB result as a multiset of rows (and column names)."""
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    got_names = df.columns
    assert got_names == (columns or names), (got_names, names)
    expected = normalized(rel.fetchall())
    got = spark_rows(df)
    assert len(got) == len(expected), (len(got), len(expected))
    if got != expected:
        diff_a = [r for r in got if r not in set(expected)][:5]
        diff_b = [r for r in expected if r not in set(got)][:5]
        raise AssertionError(f"rows differ; only in Spark: {diff_a}; only in DuckDB: {diff_b}")
