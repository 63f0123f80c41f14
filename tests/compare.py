"""Order-insensitive comparison of a Spark result with a DuckDB result."""

import datetime as dt
import decimal
import math
from collections import Counter


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v != 0 else "0"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return bool(v)
    return v


def spark_rows(df):
    cols = df.columns
    return cols, Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())


def duck_rows(con, sql, cols):
    rel = con.sql(sql)
    got = [c.lower() for c in rel.columns]
    idx = [got.index(c.lower()) for c in cols]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rel.fetchall())


def assert_same(df, con, sql):
    cols, left = spark_rows(df)
    right = duck_rows(con, sql, cols)
    if left != right:
        only_l = list((left - right).items())[:5]
        only_r = list((right - left).items())[:5]
        raise AssertionError(f"{sum(left.values())} spark rows vs {sum(right.values())} duckdb rows; "
                             f"spark only: {only_l}; duckdb only: {only_r}")
