"""Compare a Spark result with DuckDB running reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["topic_messages", "sms", "call_data", "users_extracts", "cell_site_extracts", "device_tac_lookup"]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(folder: str, sql: str) -> list[tuple]:
    return duck(folder).execute(sql).fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "as_tuple"):  # Decimal
        return round(float(v), digits)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__ if v is not None else ""), str(v)) for v in row)


def normalize(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=_key)


def assert_same(spark_rows, duck_rows, digits: int = 6, label: str = "") -> None:
    a = normalize([tuple(r) for r in spark_rows], digits)
    b = normalize(duck_rows, digits)
    assert len(a) == len(b), f"{label}: {len(a)} Spark rows vs {len(b)} reference rows"
    for i, (x, y) in enumerate(zip(a, b)):
        if x != y:
            # floats may differ in the last digits after summation order changes
            ok = len(x) == len(y) and all(
                (p == q) or (isinstance(p, float) and isinstance(q, float) and math.isclose(p, q, rel_tol=1e-9, abs_tol=1e-6))
                for p, q in zip(x, y)
            )
            assert ok, f"{label}: row {i} differs\nspark:     {x}\nreference: {y}"
