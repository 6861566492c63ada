"""Comparison of Spark results with reference results."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
from pyspark.sql import Row

TABLES = ("regions", "locations", "location_changes", "shipments", "order_lines")


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    return repr(row)


def normalized(rows):
    return sorted((_norm(r) for r in rows), key=_key)


def assert_same_rows(spark_rows, expected_rows):
    got = normalized(spark_rows)
    want = normalized(expected_rows)
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; missing {missing}; unexpected {extra}"
        )


def plan_text(df, mode: str = "formatted") -> str:
    """The text of ``df.explain(mode)``."""
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()
