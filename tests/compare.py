"""Compare a Spark result with DuckDB reference SQL, order-insensitively."""

from __future__ import annotations

import datetime as dt
import math
import os
import time
from decimal import Decimal

import duckdb

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ("quote_bars", "quote_lines", "text_lines", "keyed_values")


class Result:
    def __init__(self, columns, rows):
        self.columns = list(columns)
        self.rows = [tuple(r) for r in rows]


def duck(folder: str, sql: str) -> Result:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return Result(columns, cur.fetchall())


def _norm(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if a == "NaN" or b == "NaN":
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        fa, fb = float(a), float(b)
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-12)
    return a == b


def assert_same(spark_df, expected: Result, key: list[str] | None = None, rel: float = 1e-9):
    columns = spark_df.columns
    assert columns == expected.columns, (columns, expected.columns)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in expected.rows]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    idx = [columns.index(k) for k in key] if key else list(range(len(columns)))

    def sort(row):
        return _key([row[i] for i in idx]) + _key(row)

    got.sort(key=sort)
    want.sort(key=sort)
    bad = [(g, w) for g, w in zip(got, want)
           if not all(_close(a, b, rel) for a, b in zip(g, w))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
