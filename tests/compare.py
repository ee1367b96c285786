"""Row-set comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

LANDED_TABLES = ["mutation_lines", "mutation_lines_legacy", "mutation_lines_update", "rule_sets"]


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in LANDED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, bool):
            out.append((1, str(v)))
        elif isinstance(v, (int, float)):
            out.append((2, round(float(v), 4)))
        elif isinstance(v, (datetime.date, datetime.datetime)):
            out.append((3, v.isoformat()))
        else:
            out.append((4, str(v)))
    return tuple(out)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(df, con, sql: str) -> None:
    rel = con.sql(sql)
    expected = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    assert df.columns == rel.columns, (df.columns, rel.columns)
    assert len(got) == len(expected), (len(got), len(expected))
    for a, b in zip(sorted(got, key=_sort_key), sorted(expected, key=_sort_key)):
        assert all(_close(x, y) for x, y in zip(a, b)), (a, b)
