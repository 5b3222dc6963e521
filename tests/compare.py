"""Comparison of a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as _dt
import math
import os
from decimal import Decimal
from importlib import resources

import duckdb

TABLES = [
    "raw_customers",
    "raw_orders",
    "raw_payments",
    "dq_checks",
    "dq_issue_log",
    "dq_column_catalog",
    "test_coverage",
]


def sql_text(name: str) -> str:
    return resources.files("dqlens.sql").joinpath(f"{name}.sql").read_text()


def sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files("dqlens.sql").iterdir() if p.name.endswith(".sql"))


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def diff(spark_cols, spark_rows, duck_cols, duck_rows_) -> str | None:
    """None when both results hold the same rows (any order, floats within tolerance)."""
    if [c.lower() for c in spark_cols] != [c.lower() for c in duck_cols]:
        return f"columns differ: {spark_cols} vs {duck_cols}"
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows_), key=_key)
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        if not all(_close(u, v) for u, v in zip(x, y)):
            return f"row {i} differs: {x} vs {y}"
    return None
