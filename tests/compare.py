"""Helpers that compare a Spark result with the result of a DuckDB statement."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ("purchase_lines", "segment_rules", "customer_accounts", "market_assumptions",
          "purchase_feed")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6))
                 for x in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def diff_rows(spark_rows, duck_rows, rel: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between two row multisets (order ignored); empty when they agree."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    out = []
    if len(a) != len(b):
        out.append(f"row count spark={len(a)} duckdb={len(b)}")
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(_close(x, y, rel) for x, y in zip(ra, rb)):
            out.append(f"spark={ra}\n  duck={rb}")
            if len(out) >= limit:
                break
    return out
