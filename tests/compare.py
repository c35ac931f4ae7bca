"""Compare a Spark result with a DuckDB statement over the same input tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from holdfast.plans.sql import statement
from holdfast.sources.inputs import INPUT_TABLES


def duckdb_rows(data_dir: str, name: str, as_of: str = "2026-12-31") -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in INPUT_TABLES:
        path = os.path.join(data_dir, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(statement(name, as_of))
    return rel.columns, rel.fetchall()


def _norm(value, rel_tol: float):
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _close(a, b, rel_tol: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel_tol, abs_tol=abs_tol)
    return a == b


def assert_same_rows(
    spark_df,
    data_dir: str,
    name: str,
    keys: list[str] | None,
    rel_tol: float = 1e-9,
    abs_tol: float = 1e-6,
    as_of: str = "2026-12-31",
) -> int:
    """Assert that the Spark result and the DuckDB statement hold the same rows.

    With ``keys`` rows are matched by key and values compared with tolerance;
    without keys the rows are compared as multisets of exact values.
    Returns the number of rows compared.
    """
    columns, expected = duckdb_rows(data_dir, name, as_of)
    actual_cols = spark_df.columns
    assert actual_cols == columns, f"columns differ: {actual_cols} vs {columns}"
    actual = [tuple(r) for r in spark_df.collect()]
    assert len(actual) == len(expected), f"{name}: {len(actual)} rows vs {len(expected)} expected"
    if not keys and len(actual) == 1:
        bad = [
            (col, a, b)
            for col, a, b in zip(columns, actual[0], expected[0])
            if not _close(_norm(a, rel_tol), _norm(b, rel_tol), rel_tol, abs_tol)
        ]
        assert not bad, f"{name}: single row differs: {bad}"
        return 1
    if not keys:
        norm = lambda rows: Counter(tuple(_norm(v, rel_tol) for v in r) for r in rows)
        assert norm(actual) == norm(expected), f"{name}: rows differ"
        return len(actual)
    idx = [columns.index(k) for k in keys]
    by_key = {tuple(r[i] for i in idx): r for r in expected}
    assert len(by_key) == len(expected), f"{name}: expected key not unique"
    bad = []
    for row in actual:
        key = tuple(row[i] for i in idx)
        other = by_key.get(key)
        if other is None:
            bad.append((key, "missing in expected"))
            continue
        for col, a, b in zip(columns, row, other):
            if not _close(_norm(a, rel_tol), _norm(b, rel_tol), rel_tol, abs_tol):
                bad.append((key, col, a, b))
    assert not bad, f"{name}: {len(bad)} differences, first {bad[:5]}"
    return len(actual)
