"""Order-insensitive comparison of a Spark result with DuckDB SQL."""

from __future__ import annotations

import glob
import math
import os
from datetime import datetime, timezone

import duckdb

def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 9))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bin", bytes(v))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("map", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    return ("str", str(v))


def rows_of_spark(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_duck(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def assert_same(df, sql: str, folder: str):
    scols, srows = rows_of_spark(df)
    dcols, drows = rows_of_duck(duck(folder), sql)
    assert scols == dcols, (scols, dcols)
    assert len(srows) == len(drows), (len(srows), len(drows))
    s_sorted, d_sorted = sorted(srows, key=repr), sorted(drows, key=repr)
    for a, b in zip(s_sorted, d_sorted):
        assert a == b, (a, b)
