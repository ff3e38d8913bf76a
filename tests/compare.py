"""Compare a Spark result with DuckDB's answer to the reference SQL."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

LANDING_TABLES = ["extract_files", "crm_extract_lines", "churn_scores", "new_applicants"]


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDING_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, cursor.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return value
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    try:
        import decimal
        if isinstance(value, decimal.Decimal):
            return float(value)
    except ImportError:
        pass
    return value


def _sort_key(row):
    return repr(tuple(f"{v:.6g}" if isinstance(v, float) else v for v in row))


def normalized(rows):
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_sort_key)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def rows_equal(got, want):
    return len(got) == len(want) and all(_close(a, b) for a, b in zip(got, want))


def assert_same(spark_df, folder: str, sql: str):
    expected_cols, expected = duckdb_rows(folder, sql)
    got = spark_df.collect()
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in expected_cols]
    got_rows, want_rows = normalized([tuple(r) for r in got]), normalized(expected)
    assert len(got_rows) == len(want_rows)
    mismatches = [(g, w) for g, w in zip(got_rows, want_rows) if not rows_equal(g, w)]
    assert not mismatches, mismatches[:3]
