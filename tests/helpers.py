"""Small helpers for comparing Spark results with DuckDB and Python."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

TABLES = ["staff_raw", "staff_table", "reject_log", "load_rows", "extract_files", "pair_reviews", "orders"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def rows_of(records) -> list[tuple]:
    out = [tuple(norm(x) for x in r) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def duck(folder: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def same_as_sql(df, folder: str, sql: str):
    con = duck(folder)
    rel = con.execute(sql)
    exp = rel.fetchall()
    cols = [d[0] for d in rel.description]
    assert df.columns == cols
    got = rows_of(df.collect())
    want = rows_of(exp)
    assert got == want
