"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.normalize()) if v == v.to_integral_value() else str(v.normalize()))
    if isinstance(v, float):
        return ("num", round(v, 6))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_duckdb(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(df, sql: str, folder: str, check_columns: bool = True):
    cols, expected = rows_of_duckdb(sql, folder)
    got = [tuple(r) for r in df.collect()]
    if check_columns:
        assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    e, g = multiset(expected), multiset(got)
    missing = e - g
    extra = g - e
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
    return len(got)
