"""Run reference SQL in DuckDB over a folder of Parquet tables and compare
the result with a Spark DataFrame as a multiset of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "cities", "demographics", "stations", "daily_weather", "searches", "listing_feed",
    "listing_pages", "listings", "zip_codes", "income", "submissions", "crime",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(root)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def as_multiset(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(df, root: str, sql: str, digits: int = 9) -> None:
    """Spark rows of ``df`` equal the SQL's rows (column order of ``df``)."""
    cols, expected = run_sql(root, sql)
    assert cols == df.columns, (cols, df.columns)
    got = as_multiset([tuple(r) for r in df.collect()], digits)
    want = as_multiset(expected, digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected rows, e.g. {list(extra)[:3]}"
    )


def assert_same_rows_in_duckdb(df, root: str, sql: str, scratch: str) -> None:
    """Like ``assert_same_rows`` for results too large to hold as Python
    rows: the Spark rows are written to Parquet and DuckDB compares the two
    multisets with ``EXCEPT ALL`` in both directions (values compared exactly)."""
    path = os.path.join(scratch, "spark_rows")
    df.write.mode("overwrite").parquet(path)
    con = duck(root)
    con.execute(f"CREATE VIEW want AS {sql}")
    con.execute(f"CREATE VIEW got AS SELECT * FROM read_parquet('{path}/*.parquet')")
    want_cols = [d[0] for d in con.execute("SELECT * FROM want LIMIT 0").description]
    assert want_cols == df.columns, (want_cols, df.columns)
    cols = ", ".join(f'"{c}"' for c in want_cols)
    missing = con.execute(f"SELECT count(*) FROM (SELECT {cols} FROM want EXCEPT ALL SELECT {cols} FROM got)").fetchone()[0]
    extra = con.execute(f"SELECT count(*) FROM (SELECT {cols} FROM got EXCEPT ALL SELECT {cols} FROM want)").fetchone()[0]
    sample = con.execute(f"SELECT {cols} FROM want EXCEPT ALL SELECT {cols} FROM got LIMIT 3").fetchall()
    assert missing == 0 and extra == 0, f"{missing} expected rows missing, {extra} unexpected, e.g. {sample}"
