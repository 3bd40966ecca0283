"""Helpers comparing a Spark DataFrame with DuckDB SQL over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def normalise(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, digits) + 0.0
    if isinstance(v, Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(normalise(x, digits) for x in v)
    return v


def duck_rows(folder: str, sql: str, tables=("vertices", "edges", "graphml_elements")):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return [tuple(normalise(x) for x in r) for r in rows]


def spark_rows(df):
    return [tuple(normalise(x) for x in r) for r in df.collect()]


def assert_same_bag(actual, expected):
    a, e = Counter(actual), Counter(expected)
    missing = e - a
    extra = a - e
    assert not missing and not extra, (
        f"{len(actual)} vs {len(expected)} rows; missing {list(missing.items())[:5]}, "
        f"extra {list(extra.items())[:5]}"
    )
