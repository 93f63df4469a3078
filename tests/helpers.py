"""Comparison helpers for test results."""

import datetime as dt
import decimal
import os

import duckdb

from tillsight.sources.schemas import SCHEMAS


def canon(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(canon(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    return v


def sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def canon_rows(rows):
    return sorted((tuple(canon(x) for x in r) for r in rows), key=sort_key)


def duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in SCHEMAS:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        elif not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def assert_same(spark_rows, duck_rows, label=""):
    a, b = canon_rows(spark_rows), canon_rows(duck_rows)
    if a != b:
        only_a = [r for r in a if r not in b][:5]
        only_b = [r for r in b if r not in a][:5]
        raise AssertionError(f"{label}: {len(a)} vs {len(b)} rows\nspark only: {only_a}\nsql only: {only_b}")
