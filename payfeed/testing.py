"""Helpers to check a job's DataFrame against reference SQL run by DuckDB over
the same Parquet extracts (used by the test suite; DuckDB is optional)."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

from pyspark.sql import DataFrame

TABLES = ("employee_master", "pay_history", "deductions", "deduction_codes", "customer", "orders", "lineitem")


def duckdb_connection(source_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        elif not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, bytes):
        return value
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return float(value)
    return value


def normalized_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def compare_with_sql(df: DataFrame, sql: str, source_dir: str, float_tol: float = 1e-6) -> list[str]:
    """Differences between `df` and the SQL result (column names, then rows as
    multisets); an empty list means equal."""
    con = duckdb_connection(source_dir)
    rel = con.sql(sql)
    problems = []
    if [c.lower() for c in rel.columns] != [c.lower() for c in df.columns]:
        problems.append(f"columns differ: {df.columns} vs {rel.columns}")
        return problems
    expected = normalized_rows(rel.fetchall())
    actual = normalized_rows(df.collect())
    if expected != actual:
        missing = expected - actual
        extra = actual - expected
        problems.append(f"{sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected rows; "
                        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}")
    return problems
