"""Comparison of a Spark job with its reference SQL run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["frames", "trip_carry", "frame_payloads", "frames_mirror", "places", "ocv_curve",
          "app_log", "watch_vins"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        f = float(v)
        if f == int(f) and not isinstance(v, str):
            return int(f)
        return v
    except (TypeError, ValueError):
        return v


def rows_of(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=repr)


def compare(spark, tables_dir: str, job, sql: str, ordered: bool = False):
    """Returns (spark_rows, duck_rows) normalised for equality checks."""
    got = job(spark, tables_dir)
    columns = got.columns
    spark_rows = [r.asDict() for r in got.collect()]
    con = duck(tables_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    duck_rows = [dict(zip(names, r)) for r in res.fetchall()]
    columns = [c for c in columns if c in names]
    if ordered:
        a = [tuple(_norm(r[c]) for c in columns) for r in spark_rows]
        b = [tuple(_norm(r[c]) for c in columns) for r in duck_rows]
        return a, b
    return rows_of(spark_rows, columns), rows_of(duck_rows, columns)
