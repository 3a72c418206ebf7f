"""Helpers: run expected-rows SQL in DuckDB and compare results with Spark output as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["observations", "api_responses", "indicator_series", "series_rules", "regions", "chart_requests"]


def duck(base_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if f == 0:
            return 0.0
        return round(f, places)
    if isinstance(v, int) and not isinstance(v, bool):
        return round(float(v), places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    return v


def spark_rows(df, columns):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def assert_same_rows(spark_df, base_dir: str, sql: str, places: int = 6, columns=None):
    cols, expected = duck(base_dir, sql)
    columns = columns or spark_df.columns
    idx = [cols.index(c) for c in columns]
    want = Counter(tuple(norm(r[i], places) for i in idx) for r in expected)
    got = Counter(tuple(norm(v, places) for v in r) for r in spark_rows(spark_df, columns))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
